-- price_indicators: result rows of the job, stated over the raw input tables.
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
series as (
  select ticker, day, close, volume,
    row_number() over w as n,
    lag(close, 1) over w as close_lag_1, lag(close, 2) over w as close_lag_2, lag(close, 3) over w as close_lag_3,
    lag(close, 4) over w as close_lag_4, lag(close, 5) over w as close_lag_5,
    count(*) over (w rows between 9 preceding and current row) as n10,
    avg(close) over (w rows between 9 preceding and current row) as a10,
    stddev_samp(close) over (w rows between 9 preceding and current row) as s10,
    list(close) over (w rows between unbounded preceding and current row) as closes
  from bars
  window w as (partition by ticker order by day)
), recursions as (
  select *,
    list_reduce(closes, lambda acc, x: (1 - 2.0 / 13) * acc + (2.0 / 13) * x)
      - list_reduce(closes, lambda acc, x: (1 - 2.0 / 27) * acc + (2.0 / 27) * x) as macd,
    list_transform(range(1, len(closes) + 1),
      lambda i: case when i = 1 then 0.0 else closes[i] - closes[i - 1] end) as diffs
  from series
), smoothed as (
  select *,
    list_reduce(list_transform(diffs, lambda d: greatest(d, 0.0)), lambda acc, x: (1 - 1.0 / 14) * acc + (1.0 / 14) * x) as up,
    list_reduce(list_transform(diffs, lambda d: greatest(-d, 0.0)), lambda acc, x: (1 - 1.0 / 14) * acc + (1.0 / 14) * x) as down
  from recursions
)
select ticker, day, close, volume, close_lag_1, close_lag_2, close_lag_3, close_lag_4, close_lag_5,
  close / close_lag_1 - 1 as daily_return,
  case when n10 = 10 then a10 end as ma_10,
  case when n10 = 10 then s10 end as volatility,
  case when n >= 26 then macd end as trend_macd,
  case when n >= 14 then (case when down = 0 then 100.0 else 100.0 - 100.0 / (1.0 + up / down) end) end as momentum_rsi
from smoothed
