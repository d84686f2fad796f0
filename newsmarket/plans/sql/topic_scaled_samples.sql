-- topic_scaled_samples: result rows of the job, stated over the raw input tables.
with top as (
  select reply_id, published,
    case when inference_result is null then 'missing' when len(inference_result) = 0 then 'empty' else 'ok' end as status,
    (list_sort(list_transform(range(1, len(inference_result) + 1), lambda i: {'s': inference_result[i].score, 'neg_i': -i, 'label': inference_result[i].label}), 'DESC'))[1] as best
  from summary_replies
), labels as (
  select reply_id, published, case when status = 'ok' then best.label end as label,
    case when status = 'ok' then best.s end as confidence, status from top
), idx as (
  select quote_date as date, open, high, low, close, adj_close, volume from (
    select *, row_number() over (partition by quote_date order by close desc nulls last, adj_close desc nulls last,
      open desc nulls last, high desc nulls last, low desc nulls last, volume desc nulls last) as rn from index_bars) where rn = 1
),
conf as (select published as date, avg(confidence) as score from labels where status = 'ok' and published is not null group by published),
tbl as (select idx.*, conf.score from idx left join conf using (date) where date between date '2019-05-01' and date '2019-09-30'),
clean as (
  select * from tbl
  where open is not null and high is not null and low is not null and close is not null
    and volume is not null and score is not null
), stats as (
  select avg(open) as mo, stddev_pop(open) as so, avg(high) as mh, stddev_pop(high) as sh,
    avg(low) as ml, stddev_pop(low) as sl, avg(close) as mc, stddev_pop(close) as sc,
    avg(volume) as mv, stddev_pop(volume) as sv, avg(score) as ms, stddev_pop(score) as ss
  from clean
), z as (
  select date,
    [case when so = 0 then 0.0 else (open - mo) / so end,
     case when sh = 0 then 0.0 else (high - mh) / sh end,
     case when sl = 0 then 0.0 else (low - ml) / sl end,
     case when sc = 0 then 0.0 else (close - mc) / sc end,
     case when sv = 0 then 0.0 else (volume - mv) / sv end,
     case when ss = 0 then 0.0 else (score - ms) / ss end] as x,
    case when sc = 0 then 0.0 else (close - mc) / sc end as zc
  from clean, stats
), paired as (
  select lead(date) over (order by date) as target_date, x, lead(zc) over (order by date) as y from z
) select target_date, x, y from paired where target_date is not null
