-- eval_sequences: result rows of the job, stated over the raw input tables.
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
), inwin as (select * from ingest where (day between date '2019-01-01' and date '2020-12-31')),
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
scored as (select row_id, text_column, day, ticker, negative, neutral, positive, sentiment, score from labeled), px as (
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
daily as (select day, avg(score) as score from scored where score is not null group by day),
panel as (
select ticker, bars.day, open, high, low, close, volume, coalesce(daily.score, 0.0) as sentiment_score
from bars left join daily on bars.day = daily.day
where bars.day between date '2019-01-01' and date '2020-12-31'
),
clean as (
  select * from panel where open is not null and high is not null and low is not null and close is not null and volume is not null and sentiment_score is not null
), bounds as (
  select ticker, min(cast(open as double)) as lo_open, max(cast(open as double)) as hi_open, min(cast(high as double)) as lo_high, max(cast(high as double)) as hi_high, min(cast(low as double)) as lo_low, max(cast(low as double)) as hi_low, min(cast(close as double)) as lo_close, max(cast(close as double)) as hi_close, min(cast(volume as double)) as lo_volume, max(cast(volume as double)) as hi_volume, min(cast(sentiment_score as double)) as lo_sentiment_score, max(cast(sentiment_score as double)) as hi_sentiment_score from clean group by ticker
), scaled as (
  select ticker, day, [case when hi_open = lo_open then 0.0 else (cast(open as double) - lo_open) / (hi_open - lo_open) end, case when hi_high = lo_high then 0.0 else (cast(high as double) - lo_high) / (hi_high - lo_high) end, case when hi_low = lo_low then 0.0 else (cast(low as double) - lo_low) / (hi_low - lo_low) end, case when hi_close = lo_close then 0.0 else (cast(close as double) - lo_close) / (hi_close - lo_close) end, case when hi_volume = lo_volume then 0.0 else (cast(volume as double) - lo_volume) / (hi_volume - lo_volume) end, case when hi_sentiment_score = lo_sentiment_score then 0.0 else (cast(sentiment_score as double) - lo_sentiment_score) / (hi_sentiment_score - lo_sentiment_score) end] as f, case when hi_close = lo_close then 0.0 else (cast(close as double) - lo_close) / (hi_close - lo_close) end as c
  from clean join bounds using (ticker)
), seq as (
  select ticker, list(f) over (w rows between 89 preceding and current row) as x,
    lead(c, 1) over w as y, lead(day, 1) over w as target_date
  from scaled
  window w as (partition by ticker order by day)
)
select ticker, target_date, x, y from seq where len(x) = 90 and target_date is not null
