"""Ingest crawled link files continuously as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmarket.sources.links import link_counts, link_rows, unreadable_files
from newsmarket.streaming.sinks import run_available, write_batch

LINK_FILE_SCHEMA = "file_id bigint, file_name string, crawled_at timestamp_ntz, body string"


def process_link_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Append a micro-batch's parsed links, per-file counts and unreadable files.

    An unreadable file is recorded once and never retried: the file source
    has already committed it.
    """
    files = batch.persist()
    write_batch(link_rows(files).drop("crawled_at"), f"{out}/links", batch_id)
    write_batch(link_counts(files).where(F.col("file_name").isNotNull()), f"{out}/counts", batch_id)
    write_batch(unreadable_files(files), f"{out}/unreadable", batch_id)
    files.unpersist()


def start_link_stream(stream: DataFrame, out: str) -> None:
    writer = stream.writeStream.foreachBatch(lambda df, bid: process_link_batch(df, bid, out))
    run_available(writer, f"{out}/_checkpoint")


def current_links(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/links").select("file_id", "pos", "url", "day", "slug", "title", "status")
