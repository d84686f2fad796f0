"""Article links that a crawler still has to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmarket.functions.urls import parse_article_url

LIST_LINKS = 10_000  # links in one written list


def crawl_backlog(links: DataFrame, fetches: DataFrame) -> DataFrame:
    """Links that were collected but never fetched, or fetched without getting an article body.

    ``links`` are parsed link rows; ``fetches`` holds ``page_id``, ``url``,
    ``fetched_at`` and the body ``status`` of every fetch.  Both sides shrink to one
    row per URL before they meet, and a URL leaves the list once any fetch of
    it got a body.
    """
    known = links.where("status = 'ok'").groupBy("url").agg(F.count_distinct("file_id").alias("n_files"))
    fetched = fetches.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"), F.max("fetched_at").cast("timestamp_ntz").alias("last_fetched_at"),
        F.max_by("status", F.struct("fetched_at", "page_id")).alias("last_status"), F.bool_or(F.col("status") == "ok").alias("done"))
    candidate = F.col("n_files").isNotNull() | (parse_article_url(F.col("url"))["status"] == "ok")
    return known.join(fetched, "url", "full").where(candidate & ~F.coalesce("done", F.lit(False))).select(
        "url", F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "last_fetched_at",
        F.coalesce("last_status", F.lit("never_fetched")).alias("reason"))


def write_link_lists(urls: DataFrame, path: str) -> None:
    """Write links as JSON lists, one of bounded length a line, that the link readers take as files."""
    lists = F.lit(urls.count() // LIST_LINKS + 1)
    (urls.groupBy(F.pmod(F.xxhash64("url"), lists).alias("list"))
     .agg(F.to_json(F.sort_array(F.collect_list("url"))).alias("value")).select("value").write.text(path))
