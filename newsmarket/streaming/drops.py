"""Score article files as they land; the latest delivery of each key wins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmarket.sources.drops import drop_status, latest_deliveries, score_drop_records
from newsmarket.streaming.sinks import latest_per_key, replace_by_key, run_available, write_batch

DROP_SCHEMA = "drop_id bigint, file_key string, landed_at timestamp_ntz, body string"
RESULT_SCHEMA = ("record int, source string, title string, published date, label string, confidence double, "
                 "landed_at timestamp_ntz, drop_id bigint, file_key string")


def process_drop_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Score the latest delivery per key in one micro-batch and record each key's status.

    The results of a key replace those of its earlier deliveries.  A delivery
    older than the one already scored changes nothing.  A key whose delivery
    has nothing to score keeps one row without a record, so that the results
    of an earlier delivery go away.
    """
    spark = batch.sparkSession
    deliveries = latest_deliveries(batch).persist()
    write_batch(drop_status(deliveries).join(deliveries.select("file_key", "drop_id"), "file_key"), f"{out}/status", batch_id)
    newest = current_drop_status(spark, out).select("file_key", "drop_id")
    due = deliveries.join(newest, ["file_key", "drop_id"], "left_semi")
    scored = due.select("file_key", "landed_at", "drop_id").join(score_drop_records(due), "file_key", "left")
    replace_by_key(scored, f"{out}/results", "file_key")
    deliveries.unpersist()


def start_drop_stream(stream: DataFrame, out: str) -> None:
    """Run the scoring stream over everything landed so far, checkpointed under ``out``."""
    writer = stream.writeStream.foreachBatch(lambda df, bid: process_drop_batch(df, bid, out))
    run_available(writer, f"{out}/_checkpoint")


def current_drop_status(spark: SparkSession, out: str) -> DataFrame:
    """Per key: deliveries so far and the status of the latest one."""
    st = spark.read.parquet(f"{out}/status")
    total = st.groupBy("file_key").agg(F.sum("deliveries").alias("deliveries"))
    latest = latest_per_key(st, ["file_key"], ["last_landed_at", "drop_id"]).drop("deliveries", "batch_id")
    return latest.dropDuplicates(["file_key"]).join(total, "file_key")


def current_drop_results(spark: SparkSession, out: str) -> DataFrame:
    """Scored records of the latest delivery of each key."""
    return spark.read.schema(RESULT_SCHEMA).parquet(f"{out}/results").where("record is not null").select(
        "file_key", "record", "source", "title", "published", "label", "confidence")
