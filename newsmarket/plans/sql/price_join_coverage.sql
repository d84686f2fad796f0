-- price_join_coverage: result rows of the job, stated over the raw input tables.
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
j as (select ingest.ticker, b.day as bday from ingest left join bars b on ingest.ticker = b.ticker and ingest.day = b.day)
select count(*) as n_articles, count(*) filter (where ticker is null) as n_no_ticker,
  count(*) filter (where ticker is not null and bday is null) as n_no_bar, count(bday) as n_matched from j
