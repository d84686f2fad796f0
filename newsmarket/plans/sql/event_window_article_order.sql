-- event_window_article_order: result rows of the job, stated over the raw input tables.
with ingested as (
  select row_id,
    case
      when regexp_full_match(date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}( UTC|[+-]\d{2}:\d{2})')
        then try_strptime(substr(date, 1, 10) || ' ' || substr(date, 12, 8), '%Y-%m-%d %H:%M:%S')
      when regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') then try_strptime(date, '%Y-%m-%d')
      when regexp_full_match(date, '\d{2}/\d{2}/\d{4}') then try_strptime(date, '%d/%m/%Y')
    end as published,
    nullif(upper(regexp_replace(stock_symbol, '^\s+|\s+$', '', 'g')), '') as ticker
  from news_archive
), windowed as (
  select row_id, published, cast(published as date) as day, ticker
  from ingested
  where published is not null
    and (cast(published as date) between date '2019-05-01' and date '2019-09-30'
         or cast(published as date) between date '2020-01-01' and date '2020-03-31')
) select row_id, ticker, day,
    row_number() over (partition by ticker order by published, row_id) - 1 as original_index
  from windowed
