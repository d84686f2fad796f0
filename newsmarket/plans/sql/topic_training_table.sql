-- topic_training_table: result rows of the job, stated over the raw input tables.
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
conf as (select published as date, avg(confidence) as score from labels where status = 'ok' and published is not null group by published)
select idx.*, conf.score from idx left join conf using (date) where date between date '2019-05-01' and date '2019-09-30'
