-- sector_codes: result rows of the job, stated over the raw input tables.
with c as (select gics_sector, count(*) as n_companies from companies group by gics_sector)
select gics_sector, cast(row_number() over (order by gics_sector) - 1 as int) as code, n_companies from c
