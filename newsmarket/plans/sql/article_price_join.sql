-- article_price_join: result rows of the job, stated over the raw input tables.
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
), a as (select row_id, ticker, day, title from ingest where ticker is not null),
tok as (
  select *, list_filter(string_split_regex(lower(title), '[^a-z]+'), lambda t: t <> '') as toks from a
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
  select *, case when title is not null then e_neg / (e_neg + e_neu + e_pos) end as negative,
    case when title is not null then e_neu / (e_neg + e_neu + e_pos) end as neutral,
    case when title is not null then e_pos / (e_neg + e_neu + e_pos) end as positive from pr
), labeled as (
  select *, case when positive > 0.5 and positive > negative then 'positive'
                 when negative > 0.5 and negative > positive then 'negative'
                 when positive is not null then 'neutral' end as sentiment,
    positive - negative as score from probs
)
select row_id, labeled.ticker, labeled.day, score, open, high, low, close, volume
from labeled join bars on labeled.ticker = bars.ticker and labeled.day = bars.day
