-- page_published_dates: result rows of the job, stated over the raw input tables.
with tags as (
  select page_id,
    regexp_extract(html, '(?is)<meta\s[^>]*\bname\s*=\s*"article\.published"[^>]*>', 0) as tag
  from web_pages where html is not null
), content as (
  select page_id, trim(regexp_extract(tag, '(?is)\bcontent\s*=\s*"([^"]*)"', 1), E' \t\n\r') as c
  from tags where tag <> ''
), parsed as (
  select page_id,
    case
      when regexp_matches(c, '^(\d{4}-\d{2}-\d{2})([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?$')
        then cast(try_strptime(substr(c, 1, 10), '%Y-%m-%d') as date)
      when regexp_matches(c, '^[A-Za-z]+ \d{1,2}, \d{4}$')
        then cast(coalesce(try_strptime(c, '%B %d, %Y'), try_strptime(c, '%b %d, %Y')) as date)
    end as published
  from content
)
select page_id, published from parsed where published is not null
