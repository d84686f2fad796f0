"""Article files landed for scoring: one row per delivery (``file_key``, ``landed_at``, ``body``).

A body is a JSON array of records ``{source, title, summary, link, content,
published}``.  Only the latest delivery of each key counts; a body that is
not a JSON array of objects is an error and the whole file is discarded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmarket.functions.json_text import allow_repeated_keys, parse_json_text
from newsmarket.functions.scoring import LexiconScorer, top_label, with_scores
from newsmarket.functions.urls import result_key


def latest_deliveries(drops: DataFrame) -> DataFrame:
    """Per file key: number of deliveries and the latest one (largest ``landed_at``, then id)."""
    latest = F.max_by(F.struct("drop_id", "landed_at", "body"), F.struct("landed_at", "drop_id"))
    return drops.groupBy("file_key").agg(
        F.count(F.lit(1)).alias("deliveries"), latest.alias("d")
    ).select(
        "file_key", "deliveries", F.col("d.drop_id").alias("drop_id"),
        F.col("d.landed_at").cast("timestamp_ntz").alias("landed_at"), F.col("d.body").alias("body"),
    )


def parse_records(body: Column) -> tuple[Column, Column]:
    """The records of a body as ``array<variant>`` (null on error) and ``ok``/``error``."""
    doc = parse_json_text(body)
    arr = F.when(F.schema_of_variant(doc).startswith("ARRAY"), F.try_variant_get(doc, "$", "array<variant>"))
    all_objects = F.forall(arr, lambda e: F.coalesce(F.schema_of_variant(e).startswith("OBJECT"), F.lit(False)))
    records = F.when(all_objects, arr)
    status = F.when(records.isNotNull(), F.lit("ok")).otherwise(F.lit("error"))
    return records, status


def _field(rec: Column, name: str) -> Column:
    return F.try_variant_get(rec, f"$.{name}", "string")


def score_drop_records(deliveries: DataFrame, scorer: LexiconScorer | None = None) -> DataFrame:
    """One row per record with a present, non-empty summary, scored with its top label."""
    deliveries = allow_repeated_keys(deliveries)
    records, _ = parse_records(F.col("body"))
    rows = deliveries.select("file_key", F.posexplode(records).alias("record", "rec"))
    summary = _field(F.col("rec"), "summary")
    rows = rows.select(
        "file_key", F.col("record").cast("int").alias("record"),
        _field(F.col("rec"), "source").alias("source"),
        _field(F.col("rec"), "title").alias("title"),
        F.try_to_date(_field(F.col("rec"), "published"), "yyyy-MM-dd").alias("published"),
        summary.alias("summary"),
    ).where(F.col("summary").isNotNull() & (F.length("summary") > 0))
    scored = with_scores(rows, "summary", scorer)
    label, conf = top_label(F.col("negative"), F.col("neutral"), F.col("positive"))
    return scored.select("file_key", "record", "source", "title", "published",
                         label.alias("label"), conf.alias("confidence"))


def drop_status(deliveries: DataFrame) -> DataFrame:
    """Per key: deliveries, latest landing time, status, record count and scored count.

    The scored count is the number of records with a present, non-empty
    summary (exactly the records the scoring emits), read from the parsed
    array in the same pass rather than by scoring and joining back.
    """
    deliveries = allow_repeated_keys(deliveries)
    records, status = parse_records(F.col("body"))
    with_summary = F.filter(records, lambda r: F.coalesce(F.length(_field(r, "summary")) > 0, F.lit(False)))
    return deliveries.select(
        "file_key", "deliveries", F.col("landed_at").alias("last_landed_at"), status.alias("status"),
        F.coalesce(F.size(records), F.lit(0)).cast("int").alias("n_records"),
        F.coalesce(F.size(with_summary), F.lit(0)).cast("long").alias("n_scored"),
    )


def drop_result_keys(drops: DataFrame) -> DataFrame:
    """Each distinct landed key with the key its results are written under."""
    return drops.select("file_key").distinct().select("file_key", result_key(F.col("file_key")).alias("result_key"))
