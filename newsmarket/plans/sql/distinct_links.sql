-- distinct_links: result rows of the job, stated over the raw input tables.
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
),
items as (
  select file_id, file_name, crawled_at, cast(i - 1 as integer) as pos, links[i] as item
  from chosen, range(1, coalesce(len(links), 0) + 1) as r(i)
), http_items as (
  select file_id, file_name, crawled_at, pos, json_extract_string(item, '$') as url
  from items where json_type(item) = 'VARCHAR' and starts_with(json_extract_string(item, '$'), 'http')
), parsed as (
  select *, regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) as path from http_items
), matched as (
  select *, regexp_matches(path, '/news/articles/(\d{4}-\d{2}-\d{2})(/([^/]*)|$)') as ok_path,
    regexp_extract(path, '/news/articles/(\d{4}-\d{2}-\d{2})(/([^/]*)|$)', 1) as raw_day,
    regexp_extract(path, '/news/articles/(\d{4}-\d{2}-\d{2})(/([^/]*)|$)', 2) as seg,
    regexp_extract(path, '/news/articles/(\d{4}-\d{2}-\d{2})(/([^/]*)|$)', 3) as seg_slug
  from parsed
), fields as (
  select file_id, file_name, crawled_at, pos, url,
    case when ok_path then cast(try_strptime(raw_day, '%Y-%m-%d') as date) end as day,
    case when ok_path then (case when length(seg) > 0 then seg_slug else 'unknown' end) end as slug
  from matched
), link_rows as (
  select file_id, file_name, crawled_at, pos, url, day, slug,
    case when slug is not null then array_to_string(list_transform(
      regexp_extract_all(replace(slug, '-', ' '), '(\p{L}+|[^\p{L}]+)', 1),
      lambda r: case when regexp_matches(r, '^\p{L}') then upper(r[1]) || lower(r[2:]) else r end), '') end as title,
    case when slug is null then 'no_match' when day is null then 'bad_date' else 'ok' end as status
  from fields
)
select url, count(distinct file_id) as n_files, min(crawled_at) as first_crawled from link_rows group by url
