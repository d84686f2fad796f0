-- serving_request_validation: result rows of the job, stated over the raw input tables.
with parsed as (
  select request_id, content_type, body, json_valid(body) as valid from serving_requests
), typed as (
  select *, case when valid and json_type(body) = 'OBJECT' then json_type(body, '$.inputs') end as inputs_type
  from parsed
), listed as (
  select *, case when inputs_type = 'ARRAY' then json_extract(body, '$.inputs[*]') end as rows from typed
), reasons as (
  select *,
    case
      when content_type <> 'application/json' then 'content_type'
      when not valid then 'invalid_json'
      when inputs_type is distinct from 'ARRAY' then 'no_inputs'
      when len(rows) = 0 then 'empty'
      when not list_bool_and(list_transform(rows, lambda r: json_type(r) = 'ARRAY' and json_array_length(r) = 6)) then 'shape'
      when not list_bool_and(list_transform(rows, lambda r: list_bool_and(list_transform(json_extract(r, '$[*]'),
        lambda v: json_type(v) in ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE'))))) then 'type'
    end as reason
  from listed
)
select request_id, case when reason is null then 'ok' else 'rejected' end as status, reason,
  case when reason is null then cast(len(rows) as integer) end as n_rows,
  case when reason is null then list_transform(rows, lambda r: list_transform(json_extract(r, '$[*]'), lambda v: cast(v as double))) end as inputs
from reasons
