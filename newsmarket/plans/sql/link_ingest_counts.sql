-- link_ingest_counts: result rows of the job, stated over the raw input tables.
with files as (
  select file_id, file_name, crawled_at, body,
    case when not starts_with(body, chr(65279)) and json_valid(body) then json_type(body) end as kind
  from link_files
), parts as (
  select *,
    case when kind is not null and json_type(body, '$.articles') = 'ARRAY' then json_extract(body, '$.articles[*]') end as articles,
    case when kind = 'ARRAY' then json_extract(body, '$[*]') end as top_list,
    case when kind = 'OBJECT' then coalesce(
      case when json_type(body, '$.urls') = 'ARRAY' then json_extract(body, '$.urls[*]') end,
      case when json_type(body, '$.links') = 'ARRAY' then json_extract(body, '$.links[*]') end,
      case when json_type(body, '$.items') = 'ARRAY' then json_extract(body, '$.items[*]') end,
      case when json_type(body, '$.data') = 'ARRAY' then json_extract(body, '$.data[*]') end) end as keyed,
    case when kind = 'OBJECT' then list_filter(flatten(list_transform(
      list_transform(json_keys(body), lambda k: json_extract(body, '$."' || k || '"')),
      lambda v: case when json_type(v) = 'ARRAY' then json_extract(v, '$[*]') else [v] end)),
      lambda x: json_type(x) = 'VARCHAR' and starts_with(json_extract_string(x, '$'), 'http')) end as loose
  from files
), chosen as (
  select file_id, file_name, crawled_at, coalesce(articles, top_list, coalesce(keyed, loose)) as links from parts
), http as (
  select *, list_transform(list_filter(coalesce(links, []), lambda x: json_type(x) = 'VARCHAR' and starts_with(json_extract_string(x, '$'), 'http')),
    lambda x: json_extract_string(x, '$')) as urls
  from chosen
)
select file_name, sum(coalesce(len(links), 0))::bigint as found, sum(len(urls))::bigint as accepted
from http group by rollup (file_name)
