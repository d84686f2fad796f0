-- drop_file_status: result rows of the job, stated over the raw input tables.
with latest as (
  select file_key, count(*) as deliveries,
    max_by({'landed_at': landed_at, 'body': body}, {'landed_at': landed_at, 'drop_id': drop_id}) as d
  from topic_drops group by file_key
), parsed as (
  select file_key, deliveries, d.landed_at as last_landed_at, d.body as body,
    (not starts_with(d.body, chr(65279)) and json_valid(d.body) and json_type(d.body) = 'ARRAY') as is_array
  from latest
), checked as (
  select *, case when is_array then json_extract(body, '$[*]') end as recs from parsed
), status as (
  select *, coalesce(is_array and coalesce(list_bool_and(list_transform(recs, lambda x: json_type(x) = 'OBJECT')), true), false) as ok
  from checked
)
select file_key, deliveries, last_landed_at, case when ok then 'ok' else 'error' end as status,
  cast(case when ok then len(recs) else 0 end as integer) as n_records,
  cast(case when ok then len(list_filter(recs, lambda x: length(json_extract_string(x, '$.summary')) > 0)) else 0 end as bigint) as n_scored
from status
