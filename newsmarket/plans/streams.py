"""Streaming jobs run over the input tables as landing folders.

Each job starts a stream with an ``availableNow`` trigger, lets it process
everything that has landed, and returns the sink's current view as a batch
DataFrame.  Checkpoints and sinks live in a fresh folder under the shared
scratch root.
"""

from __future__ import annotations

from pyspark.sql import types as T

from newsmarket.session import read_table, scratch_path, stream_table
from newsmarket.sources.pages import extract_page_articles, archive_by_day
from newsmarket.streaming import drops, links, replies


def stream_score_drops(spark, root):
    """Score article files as they land; per key the latest delivery's records, top label and confidence."""
    out = scratch_path(spark, "topic-drops")
    drops.start_drop_stream(stream_table(spark, root, "topic_drops", drops.DROP_SCHEMA), out)
    return drops.current_drop_results(spark, out)


def stream_topic_daily_confidence(spark, root):
    """Keep the topic track's daily confidence current as replies stream in; late replies update their day."""
    out = scratch_path(spark, "topic-confidence")
    replies.start_daily_confidence(stream_table(spark, root, "summary_replies", replies.REPLY_SCHEMA), out)
    return replies.current_daily_confidence(spark, out)


def stream_link_ingest(spark, root):
    """Ingest link files continuously as they land, appending parsed links and per-file counts."""
    out = scratch_path(spark, "link-ingest")
    links.start_link_stream(stream_table(spark, root, "link_files", links.LINK_FILE_SCHEMA), out)
    return links.current_links(spark, out)


ARCHIVE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("source", T.StringType()),
    T.StructField("title", T.StringType()), T.StructField("summary", T.StringType()),
    T.StructField("link", T.StringType()), T.StructField("content", T.StringType()),
    T.StructField("published", T.DateType()), T.StructField("bucket", T.StringType()),
])


def archive_articles_by_day(spark, root):
    """Append extracted articles to an empty day-bucketed archive and read it back."""
    out = scratch_path(spark, "article-archive")
    archive_by_day(extract_page_articles(read_table(spark, root, "web_pages")), out)
    back = spark.read.schema(ARCHIVE_SCHEMA).json(out)
    return back.select("page_id", "bucket", "source", "title", "summary", "link", "content")
