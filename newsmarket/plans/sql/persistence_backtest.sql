-- persistence_backtest: result rows of the job, stated over the raw input tables.
with idx as (
  select quote_date as date, open, high, low, close, adj_close, volume from (
    select *, row_number() over (partition by quote_date order by close desc nulls last, adj_close desc nulls last,
      open desc nulls last, high desc nulls last, low desc nulls last, volume desc nulls last) as rn from index_bars) where rn = 1
),
w as (select * from (values (date '2019-05-01', date '2019-09-30'), (date '2020-01-01', date '2020-03-31')) t(window_start, window_end)),
rows as (select w.window_start, w.window_end, idx.date, idx.close from idx join w on idx.date between w.window_start and w.window_end where close is not null),
p as (select *, lag(close) over (partition by window_start order by date) as prev from rows),
m as (select window_start, window_end, count(*) as n_targets, avg((close - prev) * (close - prev)) as mse, avg(abs(close - prev)) as mae,
      var_pop(close) as v from p where prev is not null group by window_start, window_end)
select w.window_start, w.window_end, coalesce(n_targets, 0) as n_targets, mse, sqrt(mse) as rmse, mae,
  case when v <> 0 then 1 - mse / v end as r2
from w left join m using (window_start, window_end)
