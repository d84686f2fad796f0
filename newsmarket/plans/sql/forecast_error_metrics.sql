-- forecast_error_metrics: result rows of the job, stated over the raw input tables.
with s as (
  select *, actual - predicted as r,
    case when actual <> 0 then abs((actual - predicted) / actual) * 100 end as pe
  from forecast_runs where predicted is not null
)
select run_id, split, any_value(model) as model, any_value(symbol) as symbol, count(*) as n,
  avg(r * r) as mse, sqrt(avg(r * r)) as rmse, avg(abs(r)) as mae,
  case when var_pop(actual) <> 0 then 1 - avg(r * r) / var_pop(actual) end as r2,
  avg(pe) as mape, avg(r) as mean_residual, stddev_pop(r) as std_residual,
  min(abs(r)) as min_abs_error, max(abs(r)) as max_abs_error,
  case when count(pe) > 0 then 100.0 * count(*) filter (where pe > 1) / count(pe) end as pct_over_1
from s group by run_id, split
