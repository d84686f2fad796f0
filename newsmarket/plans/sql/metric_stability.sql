-- metric_stability: result rows of the job, stated over the raw input tables.
with s as (
  select *, actual - predicted as r,
    case when actual <> 0 then abs((actual - predicted) / actual) * 100 end as pe
  from forecast_runs where predicted is not null
),
runs as (select run_id, any_value(model) as model, sqrt(avg(r * r)) as rmse, avg(pe) as mape,
  case when var_pop(actual) <> 0 then 1 - avg(r * r) / var_pop(actual) end as r2,
  avg(r) as res_mean, stddev_samp(r) as res_std from s group by run_id)
select model, count(*) as n_runs, avg(rmse) as rmse_mean, stddev_samp(rmse) as rmse_std,
  avg(mape) as mape_mean, stddev_samp(mape) as mape_std, avg(r2) as r2_mean, stddev_samp(r2) as r2_std,
  avg(res_mean) as residual_mean, avg(res_std) as residual_std_mean
from runs group by model
