-- error_histogram: result rows of the job, stated over the raw input tables.
with s as (
  select *, actual - predicted as r,
    case when actual <> 0 then abs((actual - predicted) / actual) * 100 end as pe
  from forecast_runs where predicted is not null
),
st as (select run_id, min(r) as lo, max(r) as hi, (max(r) - min(r)) / 30 as w from s group by run_id),
b as (select s.run_id, cast(case when st.w > 0 then least(floor((s.r - st.lo) / st.w) + 1, 30) else 1 end as int) as bin
      from s join st using (run_id)),
c as (select run_id, bin, count(*) as cnt from b group by run_id, bin),
g as (select run_id, lo, w, unnest(range(1, 31)) as bin from st)
select g.run_id, cast(g.bin as int) as bin, g.lo + (g.bin - 1) * g.w as bin_low, g.lo + g.bin * g.w as bin_high,
  coalesce(c.cnt, 0) as count
from g left join c on g.run_id = c.run_id and g.bin = c.bin
