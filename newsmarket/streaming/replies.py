"""Keep the topic track's daily confidence current as classifier replies arrive.

No watermark is set: a reply arriving however late still updates its day,
so the state store keeps one running mean per day (bounded by the calendar).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmarket.operators.sentiment import reply_top_labels
from newsmarket.streaming.sinks import latest_per_key, run_available, write_batch

REPLY_SCHEMA = ("reply_id bigint, source string, title string, published date, "
                "inference_result array<struct<label:string,score:double>>")


def daily_confidence_updates(replies: DataFrame) -> DataFrame:
    """Streaming aggregate of the mean top-label confidence per published day."""
    top = reply_top_labels(replies).where((F.col("status") == "ok") & F.col("published").isNotNull())
    return top.groupBy(F.col("published").alias("day")).agg(
        F.avg("confidence").alias("score"), F.count(F.lit(1)).alias("n_replies")
    )


def start_daily_confidence(stream: DataFrame, out: str) -> None:
    """Emit changed days each micro-batch and upsert them into the daily table by day."""
    writer = daily_confidence_updates(stream).writeStream.outputMode("update").foreachBatch(
        lambda df, bid: write_batch(df, f"{out}/daily", bid)
    )
    run_available(writer, f"{out}/_checkpoint")


def current_daily_confidence(spark: SparkSession, out: str) -> DataFrame:
    """The daily table: per day, the row written by the latest micro-batch."""
    daily = spark.read.parquet(f"{out}/daily")
    return latest_per_key(daily, ["day"], ["batch_id"]).select("day", "score", "n_replies")
