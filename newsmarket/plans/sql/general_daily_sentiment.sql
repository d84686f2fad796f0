-- general_daily_sentiment: result rows of the job, stated over the raw input tables.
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
), inwin as (select * from ingest where (day between date '2019-05-01' and date '2019-09-30' or day between date '2020-01-01' and date '2020-03-31')),
melted as (
  select row_id, 'article_title' as text_column, day, ticker, title as text from inwin
  union all select row_id, 'article', day, ticker, article from inwin
  union all select row_id, 'lsa_summary', day, ticker, lsa_summary from inwin
  union all select row_id, 'luhn_summary', day, ticker, luhn_summary from inwin
  union all select row_id, 'textrank_summary', day, ticker, textrank_summary from inwin
  union all select row_id, 'lexrank_summary', day, ticker, lexrank_summary from inwin
), tok as (
  select *, list_filter(string_split_regex(lower(text), '[^a-z]+'), lambda t: t <> '') as toks from melted
), cnt as (
  select *, len(toks) as n_tok,
    len(list_filter(toks, lambda t: list_contains(['gain','gains','rally','rebound','surge','strong','higher','record','optimism','upgrade'], t))) as n_pos,
    len(list_filter(toks, lambda t: list_contains(['loss','slump','selloff','slide','weak','lower','tariff','tariffs','risk','downgrade'], t))) as n_neg
  from tok
), lg as (
  select *, case when n_tok > 0 then 50.0 * n_neg / n_tok else 0.0 end as l_neg,
    case when n_tok > 0 then 50.0 * n_pos / n_tok else 0.0 end as l_pos from cnt
), pr as (
  select *, exp(l_neg - greatest(l_neg, l_pos, 1.0)) as e_neg, exp(1.0 - greatest(l_neg, l_pos, 1.0)) as e_neu,
    exp(l_pos - greatest(l_neg, l_pos, 1.0)) as e_pos from lg
), probs as (
  select *, case when text is not null then e_neg / (e_neg + e_neu + e_pos) end as negative,
    case when text is not null then e_neu / (e_neg + e_neu + e_pos) end as neutral,
    case when text is not null then e_pos / (e_neg + e_neu + e_pos) end as positive from pr
), labeled as (
  select *, case when positive > 0.5 and positive > negative then 'positive'
                 when negative > 0.5 and negative > positive then 'negative'
                 when positive is not null then 'neutral' end as sentiment,
    positive - negative as score from probs
),
scored as (select row_id, text_column, day, ticker, negative, neutral, positive, sentiment, score from labeled)
select day, avg(score) as score, count(*) as n_texts from scored where score is not null group by day
