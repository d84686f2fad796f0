-- monthly_news_volume: result rows of the job, stated over the raw input tables.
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
) select cast(year(day) as int) as year, cast(month(day) as int) as month, count(*) as n_articles from ingest group by all
