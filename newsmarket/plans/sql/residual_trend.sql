-- residual_trend: result rows of the job, stated over the raw input tables.
with s as (
  select *, actual - predicted as r,
    case when actual <> 0 then abs((actual - predicted) / actual) * 100 end as pe
  from forecast_runs where predicted is not null
), x as (select run_id, r, cast(target_date - date '1970-01-01' as double) as x from s)
select run_id, count(*) as n,
  case when min(x) <> max(x) then regr_slope(r, x) end as slope,
  case when min(x) <> max(x) then regr_intercept(r, x) end as intercept
from x group by run_id
