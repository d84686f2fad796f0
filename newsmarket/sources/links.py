"""Crawled link-list files of any JSON shape, read as tables of links.

One row of the input holds one landed file (``file_id``, ``file_name``,
``crawled_at``, ``body``).  The list of links is found in this order: key
``articles`` holding a list (even empty); a top-level list; the first of keys
``urls``, ``links``, ``items``, ``data`` holding a list; else the top-level
string values and string items of top-level list values that start with
``http``, in document order.  Invalid JSON, including a body that starts with
a byte-order mark, yields nothing.

Everything runs as Spark expressions over ``VARIANT`` values, so a file is
parsed once, inside the task that reads it, with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmarket.functions.json_text import SURE_TO_FIT, allow_repeated_keys, parse_json_text
from newsmarket.functions.urls import parse_article_url, url_host

_FALLBACK_KEYS = ("urls", "links", "items", "data")


def _is_http_string(item: Column) -> Column:
    return (F.schema_of_variant(item) == "STRING") & F.try_variant_get(item, "$", "string").startswith("http")


def chosen_list(body: Column) -> tuple[Column, Column]:
    """The link list of a file as ``array<variant>`` and the file's read status."""
    doc = parse_json_text(body)
    kind = F.schema_of_variant(doc)
    is_object = kind.startswith("OBJECT")
    articles = F.try_variant_get(doc, "$.articles", "array<variant>")
    top_list = F.when(kind.startswith("ARRAY"), F.try_variant_get(doc, "$", "array<variant>"))
    keyed = F.coalesce(*[F.try_variant_get(doc, f"$.{k}", "array<variant>") for k in _FALLBACK_KEYS])
    # Top-level values in document order (a VARIANT object sorts its keys,
    # a JSON map keeps them as written).
    entries = F.map_values(F.from_json(F.when(doc.isNotNull(), body), "map<string,variant>"))
    loose = F.flatten(
        F.transform(
            entries,
            lambda v: F.when(F.schema_of_variant(v).startswith("ARRAY"), F.try_variant_get(v, "$", "array<variant>"))
            .otherwise(F.array(v)),
        )
    )
    loose = F.filter(loose, _is_http_string)
    chosen = F.coalesce(articles, top_list, F.when(is_object, F.coalesce(keyed, loose)))
    status = (
        F.when(doc.isNull() & (F.octet_length(body) > SURE_TO_FIT), F.lit("too_large"))
        .when(doc.isNull(), F.lit("invalid_json"))
        .when(chosen.isNull(), F.lit("unknown_shape"))
        .otherwise(F.lit("ok"))
    )
    return chosen, status


def read_link_files(files: DataFrame) -> DataFrame:
    """Attach ``links`` (the chosen list) and ``read_status`` to each file row.

    ``too_large`` marks a file that could not be parsed and is so long that its
    size may be the reason.
    """
    files = allow_repeated_keys(files)
    chosen, status = chosen_list(F.col("body"))
    return files.select("file_id", "file_name", "crawled_at", chosen.alias("links"), status.alias("read_status"))


def link_rows(files: DataFrame) -> DataFrame:
    """One row per list item that is a string starting ``http``, with its parsed URL.

    ``pos`` is the item's zero-based place in the chosen list; repeats are kept.
    """
    parsed = read_link_files(files)
    items = parsed.select(
        "file_id", "file_name", "crawled_at", F.posexplode("links").alias("pos", "item")
    ).where(_is_http_string(F.col("item")))
    url = F.try_variant_get(F.col("item"), "$", "string")
    return items.select(
        "file_id", "file_name", "crawled_at", F.col("pos").cast("int").alias("pos"), url.alias("url")
    ).withColumn("parsed", parse_article_url(F.col("url"))).select(
        "file_id", "file_name", "crawled_at", "pos", "url",
        F.col("parsed.day").alias("day"), F.col("parsed.slug").alias("slug"),
        F.col("parsed.title").alias("title"), F.col("parsed.status").alias("status"),
    )


def link_counts(files: DataFrame) -> DataFrame:
    """Links found and accepted per file, plus a grand-total row with a null name.

    Both counts come from the parsed list of each file, so no join is needed;
    the total is the only rollup level.
    """
    parsed = read_link_files(files)
    per_file = parsed.select(
        "file_name",
        F.coalesce(F.size("links"), F.lit(0)).cast("long").alias("found"),
        F.coalesce(F.size(F.filter("links", _is_http_string)), F.lit(0)).cast("long").alias("accepted"),
    )
    return per_file.rollup("file_name").agg(
        F.sum("found").cast("long").alias("found"), F.sum("accepted").cast("long").alias("accepted")
    )


def link_manifest(files: DataFrame) -> DataFrame:
    """Per file: crawl time, distinct link count and the distinct links sorted by code point.

    Each file's links are already one array in one row, so the manifest is a
    projection with no shuffle.
    """
    parsed = read_link_files(files)
    urls = F.transform(F.filter(F.coalesce("links", F.array().cast("array<variant>")), _is_http_string),
                       lambda i: F.try_variant_get(i, "$", "string"))
    distinct_sorted = F.array_sort(F.array_distinct(urls))
    return parsed.select(
        "file_id",
        F.col("crawled_at").cast("timestamp_ntz").alias("last_updated"),
        F.size(distinct_sorted).cast("int").alias("total_articles"),
        distinct_sorted.alias("articles"),
    )


def distinct_links(rows: DataFrame) -> DataFrame:
    """One row per exact URL string with the files it appears in and the earliest crawl."""
    return rows.groupBy("url").agg(
        F.count_distinct("file_id").alias("n_files"),
        F.min(F.col("crawled_at").cast("timestamp_ntz")).alias("first_crawled"),
    )


def links_per_host(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct links per host (HyperLogLog++) and exact row counts."""
    return rows.withColumn("host", url_host(F.col("url"))).groupBy("host").agg(
        F.approx_count_distinct("url", rsd).cast("long").alias("distinct_links"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def unreadable_files(files: DataFrame) -> DataFrame:
    """Files whose body is not JSON or has no recognisable link list."""
    return read_link_files(files).where(F.col("read_status") != "ok").select(
        "file_id", "file_name", "crawled_at", "read_status"
    )


def append_link_table(rows: DataFrame, path: str) -> None:
    """Append parsed links with their source file name; a rerun appends again."""
    rows.select("file_id", "file_name", "pos", "url", "day", "slug", "title", "status").write.mode(
        "append"
    ).parquet(path)
