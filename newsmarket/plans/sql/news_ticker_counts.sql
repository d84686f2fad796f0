-- news_ticker_counts: result rows of the job, stated over the raw input tables.
with t as (select nullif(upper(regexp_replace(stock_symbol, '^\s+|\s+$', '', 'g')), '') as ticker from news_archive),
c as (select ticker, count(*) as n_articles from t group by ticker)
select ticker, n_articles, cast(row_number() over (order by n_articles desc, ticker asc nulls last) as int) as rank from c
