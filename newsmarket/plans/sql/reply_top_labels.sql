-- reply_top_labels: result rows of the job, stated over the raw input tables.
with top as (
  select reply_id, published,
    case when inference_result is null then 'missing' when len(inference_result) = 0 then 'empty' else 'ok' end as status,
    (list_sort(list_transform(range(1, len(inference_result) + 1), lambda i: {'s': inference_result[i].score, 'neg_i': -i, 'label': inference_result[i].label}), 'DESC'))[1] as best
  from summary_replies
), labels as (
  select reply_id, published, case when status = 'ok' then best.label end as label,
    case when status = 'ok' then best.s end as confidence, status from top
) select * from labels
