-- vendor_bars_in_range: result rows of the job, stated over the raw input tables.
select symbol, trade_date as date, cast(open as double) as open, cast(high as double) as high,
  cast(low as double) as low, cast(close as double) as close, cast(adj_close as double) as adj_close,
  cast(volume as bigint) as volume
from price_history
where trade_date >= date '2019-05-01' and trade_date < date '2019-10-01'
