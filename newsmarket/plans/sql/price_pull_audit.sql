-- price_pull_audit: result rows of the job, stated over the raw input tables.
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
base as (select nullif(upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')), '') as ticker, * from price_history),
agg as (select ticker, count(*) as n_rows, count(distinct trade_date) as n_days, min(trade_date) as first_day,
        max(trade_date) as last_day from base group by ticker),
dis as (select ticker, count(*) as n_distinct from (select distinct * from base) group by ticker),
rev as (select ticker, count(*) as n_revised from (select ticker, trade_date from base group by ticker, trade_date
        having count(distinct fetched_at) > 1) group by ticker),
q as (select ticker, count(*) as n_quarantined from chosen where invalid group by ticker)
select agg.ticker, n_rows, n_rows - n_distinct as n_repeats, n_days, coalesce(n_revised, 0) as n_revised,
  coalesce(n_quarantined, 0) as n_quarantined, first_day, last_day
from agg join dis using (ticker) left join rev using (ticker) left join q using (ticker)
