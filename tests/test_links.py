"""Link-list parsing checked against a plain Python reading of the same files."""

import datetime
import json
import os
import re

import pytest

from newsmarket.plans import batch
from newsmarket.sources import links as link_src

KEYS = ("urls", "links", "items", "data")


def chosen(body):
    if body.startswith("\ufeff"):
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if isinstance(doc, dict) and isinstance(doc.get("articles"), list):
        return doc["articles"]
    if isinstance(doc, list):
        return doc
    if isinstance(doc, dict):
        for k in KEYS:
            if isinstance(doc.get(k), list):
                return doc[k]
        out = []
        for v in doc.values():
            for item in (v if isinstance(v, list) else [v]):
                if isinstance(item, str) and item.startswith("http"):
                    out.append(item)
        return out
    return None


def title_of(slug):
    return re.sub(r"[^\W\d_]+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), slug.replace("-", " "))


def parse_url(url):
    m = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", url)
    path = m.group(1) if m else ""
    m = re.search(r"/news/articles/(\d{4}-\d{2}-\d{2})(/([^/]*)|$)", path)
    if not m:
        return None, None, None, "no_match"
    slug = m.group(3) if m.group(2) else "unknown"
    try:
        day = datetime.date.fromisoformat(m.group(1))
        status = "ok"
    except ValueError:
        day, status = None, "bad_date"
    return day, slug, title_of(slug), status


def expected_rows(files):
    out = []
    for fid, name, body in files:
        lst = chosen(body) or []
        for pos, item in enumerate(lst):
            if isinstance(item, str) and item.startswith("http"):
                out.append((fid, name, pos, item, *parse_url(item)))
    return sorted(out, key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_link_rows_match_python(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    files = [(r.file_id, r.file_name, r.body) for r in
             spark.read.parquet(f"{root}/link_files.parquet").collect()]
    got = sorted((tuple(r) for r in batch.link_file_ingest(spark, root).collect()), key=str)
    assert got == expected_rows(files)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_counts_and_manifest(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    files = spark.read.parquet(f"{root}/link_files.parquet").collect()
    counts = {r.file_name: (r.found, r.accepted) for r in batch.link_ingest_counts(spark, root).collect()}
    total_found = total_acc = 0
    for f in files:
        lst = chosen(f.body) or []
        acc = sum(1 for i in lst if isinstance(i, str) and i.startswith("http"))
        assert counts[f.file_name] == (len(lst), acc)
        total_found += len(lst)
        total_acc += acc
    assert counts[None] == (total_found, total_acc)
    manifest = {r.file_id: r for r in batch.link_manifest(spark, root).collect()}
    for f in files:
        urls = sorted({i for i in (chosen(f.body) or []) if isinstance(i, str) and i.startswith("http")})
        assert manifest[f.file_id].articles == urls
        assert manifest[f.file_id].total_articles == len(urls)


def test_shapes_and_urls(spark):
    bodies = [
        (1, "a.json", json.dumps({"articles": [], "urls": ["https://h/news/articles/2019-05-02/x"]})),
        (2, "b.json", json.dumps(["https://h/news/articles/2019-02-30/bad-day", 5, None, {"u": "http://x"},
                                  "https://h/news/articles/2019-05-02", "https://h/news/articles/2019-05-02/",
                                  "https://h/news/articles/2019-05-02/100f-rise?q=1#frag", "ftp://nope",
                                  "https://h/other/path"])),
        (3, "c.json", json.dumps({"page": "https://h/news/articles/2020-01-01/b", "next": "https://h/more",
                                  "count": 3, "list": ["x", "http://y"]})),
        (4, "d.json", "\ufeff" + json.dumps(["https://h/news/articles/2019-05-02/x"])),
        (5, "e.json", '{"articles": ["https://h/news/articles/2019-05-02/x"'),
        (6, "f.json", json.dumps({"links": "not a list", "data": ["https://h/news/articles/2019-05-03/y"]})),
        (7, "g.json", json.dumps("https://h/news/articles/2019-05-02/x")),
    ]
    df = spark.createDataFrame([(i, n, datetime.datetime(2020, 1, 1), b) for i, n, b in bodies],
                               "file_id long, file_name string, crawled_at timestamp_ntz, body string")
    got = sorted((tuple(r)[:-1] for r in link_src.link_rows(df).drop("crawled_at").collect()), key=str)
    want = [r[:-1] for r in expected_rows(bodies)]
    assert got == sorted(want, key=str)
    by_url = {r.url: r for r in link_src.link_rows(df).collect()}
    assert by_url["https://h/news/articles/2019-02-30/bad-day"].status == "bad_date"
    assert by_url["https://h/news/articles/2019-05-02"].slug == "unknown"
    assert by_url["https://h/news/articles/2019-05-02/"].slug == ""
    assert by_url["https://h/news/articles/2019-05-02/100f-rise?q=1#frag"].title == "100F Rise"
    assert by_url["https://h/other/path"].status == "no_match"
    unreadable = {r.file_id: r.read_status for r in link_src.unreadable_files(df).collect()}
    assert unreadable == {4: "invalid_json", 5: "invalid_json", 7: "unknown_shape"}


def test_distinct_links_and_hosts(spark, sf001):
    rows = batch.link_rows(spark, sf001).collect()
    exact = {}
    for r in rows:
        exact.setdefault(r.url, set()).add(r.file_id)
    got = {r.url: r.n_files for r in batch.distinct_links(spark, sf001).collect()}
    assert got == {u: len(f) for u, f in exact.items()}
    hosts = {}
    for r in rows:
        h = re.match(r"^[a-z]+://([^/?#:]*)", r.url.lower()).group(1)
        hosts.setdefault(h, set()).add(r.url)
    for r in batch.approx_distinct_links_per_host(spark, sf001).collect():
        assert abs(r.distinct_links - len(hosts[r.host])) <= 0.05 * len(hosts[r.host])
