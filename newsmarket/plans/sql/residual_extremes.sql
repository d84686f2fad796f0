-- residual_extremes: result rows of the job, stated over the raw input tables.
with s as (
  select *, actual - predicted as r,
    case when actual <> 0 then abs((actual - predicted) / actual) * 100 end as pe
  from forecast_runs where predicted is not null
)
select run_id, max(r) as max_residual, (list(target_date order by r desc, target_date asc))[1] as max_date,
  min(r) as min_residual, (list(target_date order by r asc, target_date asc))[1] as min_date
from s group by run_id
