-- forecast_residuals: result rows of the job, stated over the raw input tables.
select pred_id, run_id, target_date, actual - predicted as residual,
  abs(actual - predicted) as abs_error,
  case when actual <> 0 then abs((actual - predicted) / actual) * 100 end as pct_error
from forecast_runs
