-- news_return_response: result rows of the job, stated over the raw input tables.
with ingested as (
  select row_id,
    case
      when regexp_full_match(date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}( UTC|[+-]\d{2}:\d{2})')
        then try_strptime(substr(date, 1, 10) || ' ' || substr(date, 12, 8), '%Y-%m-%d %H:%M:%S')
      when regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') then try_strptime(date, '%Y-%m-%d')
      when regexp_full_match(date, '\d{2}/\d{2}/\d{4}') then try_strptime(date, '%d/%m/%Y')
    end as published,
    nullif(upper(regexp_replace(stock_symbol, '^\s+|\s+$', '', 'g')), '') as ticker,
    publisher, article_title as title, article, lsa_summary, luhn_summary, textrank_summary, lexrank_summary
  from news_archive
), ingest as (
  select row_id, published, cast(published as date) as day, ticker, publisher, title, article,
    lsa_summary, luhn_summary, textrank_summary, lexrank_summary
  from ingested where published is not null
), px as (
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
topic as (select row_id from ingest where len(list_filter(['import tax','tariff','trade war','customs duty','import duty',
    'export tax','trade policy','international trade','global trade','trade agreement'], lambda p:
        coalesce(contains(lower(title), p), false) or coalesce(contains(lower(article), p), false)
        or coalesce(contains(lower(lsa_summary), p), false) or coalesce(contains(lower(luhn_summary), p), false)
        or coalesce(contains(lower(textrank_summary), p), false) or coalesce(contains(lower(lexrank_summary), p), false))) > 0),
flags as (select ticker, day, bool_or(row_id in (select row_id from topic)) as any_topic from ingest where ticker is not null group by ticker, day),
r as (select ticker, day, lead(close) over (partition by ticker order by day) / close - 1 as nr,
      lead(1) over (partition by ticker order by day) as has_next from bars),
c as (select r.*, case when f.any_topic then 'tariff' when f.any_topic is not null then 'general' else 'none' end as cohort
      from r left join flags f using (ticker, day) where has_next is not null)
select cohort, count(*) as n_days, avg(nr) as mean_next_return, avg(abs(nr)) as mean_abs_next_return, stddev_samp(nr) as std_next_return
from c group by cohort
