-- chronological_split: result rows of the job, stated over the raw input tables.
with px as (
  select nullif(upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')), '') as ticker, trade_date as day,
    open, high, low, close, adj_close, volume, fetched_at from price_history
), ranked as (
  select *, row_number() over (partition by ticker, day
      order by fetched_at desc, close desc nulls last, adj_close desc nulls last, open desc nulls last,
               high desc nulls last, low desc nulls last, volume desc nulls last) as rn from px
), chosen as (
  select *, (close is null or close <= 0 or (high is not null and low is not null and high < low)) as invalid
  from ranked where rn = 1
), bars as (
  select ticker, day, open, high, low, close, adj_close, volume, fetched_at from chosen where not invalid
),
o as (select ticker, day, row_number() over (partition by ticker order by day) as pos, count(*) over (partition by ticker) as n from bars)
select ticker, day, cast(pos as int) as pos, case when pos <= floor(0.8 * n) then 'train' else 'test' end as split from o
