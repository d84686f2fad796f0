-- harvest_page_links: result rows of the job, stated over the raw input tables.
with anchors as (
  select page_id, unnest(regexp_extract_all(html, '(?is)<a\s[^>]*?\bhref\s*=\s*"([^"]*)"', 1)) as href
  from web_pages where html is not null
)
select 'https://news.example.com' || href as link, count(distinct page_id) as n_pages
from anchors where starts_with(href, '/news/articles') group by 1
