-- compare_cohorts: result rows of the job, stated over the raw input tables.
with s as (
  select *, actual - predicted as r,
    case when actual <> 0 then abs((actual - predicted) / actual) * 100 end as pe
  from forecast_runs where predicted is not null
),
w as (select * from (values (date '2019-05-01', date '2019-09-30'), (date '2020-01-01', date '2020-03-31')) t(window_start, window_end))
select model, window_start, window_end, count(*) as n, sqrt(avg(r * r)) as rmse, avg(abs(r)) as mae, avg(pe) as mape,
  case when var_pop(actual) <> 0 then 1 - avg(r * r) / var_pop(actual) end as r2
from s join w on s.target_date between w.window_start and w.window_end
group by model, window_start, window_end
