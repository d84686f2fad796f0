-- stream_score_drops: result rows of the job, stated over the raw input tables.
with latest as (
  select file_key, max_by(body, {'landed_at': landed_at, 'drop_id': drop_id}) as body
  from topic_drops group by file_key
), valid as (
  select file_key, json_extract(body, '$[*]') as recs
  from latest
  where not starts_with(body, chr(65279)) and json_valid(body) and json_type(body) = 'ARRAY'
), objects as (
  select * from valid where coalesce(list_bool_and(list_transform(recs, lambda x: json_type(x) = 'OBJECT')), true)
), records as (
  select file_key, cast(i - 1 as integer) as record, recs[i] as rec
  from objects, range(1, len(recs) + 1) as r(i)
), fields as (
  select file_key, record, json_extract_string(rec, '$.source') as source, json_extract_string(rec, '$.title') as title,
    cast(try_strptime(json_extract_string(rec, '$.published'), '%Y-%m-%d') as date) as published,
    json_extract_string(rec, '$.summary') as text
  from records
), nonempty as (
  select * from fields where length(text) > 0
), tok as (
  select *, list_filter(string_split_regex(lower(text), '[^a-z]+'), lambda t: t <> '') as toks from nonempty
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
  select *, e_neg / (e_neg + e_neu + e_pos) as negative, e_neu / (e_neg + e_neu + e_pos) as neutral,
    e_pos / (e_neg + e_neu + e_pos) as positive from pr
)
select file_key, record, source, title, published,
  case when neutral = greatest(neutral, positive, negative) then 'neutral'
       when positive = greatest(neutral, positive, negative) then 'positive'
       else 'negative' end as label,
  greatest(neutral, positive, negative) as confidence
from probs
