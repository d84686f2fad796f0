"""Idempotent micro-batch sinks and merge-on-read views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows under ``batch_id=<id>``; a replay overwrites the same folder."""
    df.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")


def replace_by_key(df: DataFrame, path: str, key: str) -> None:
    """Write one folder of rows for each value of ``key``, in place of what that folder held.

    Folders of other keys stay as they are, and writing the same rows again
    changes nothing.
    """
    (df.repartition(key).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(path))


def latest_per_key(df: DataFrame, keys, order_cols) -> DataFrame:
    """Keep, per key, the rows of the greatest ordering value (merge-on-read upsert)."""
    w = Window.partitionBy(*keys)
    marked = df.withColumn("_best", F.max(F.struct(*order_cols)).over(w))
    return marked.where(F.struct(*order_cols) == F.col("_best")).drop("_best")


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
