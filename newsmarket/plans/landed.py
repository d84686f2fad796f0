"""Jobs over landed CSV files: article archives, vendor quote exports and score files.

Jobs that write tables take ``out``, a folder that must not hold those tables
yet; without it they use a fresh folder under the shared scratch root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsmarket.operators import landed_files
from newsmarket.session import read_table, scratch_path


def archive_csv_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Landed archive files of any column layout as one scored table, a row per record and text column.

    Writes ``records`` (parsed once; those with an unreadable date apart, under
    ``status``), ``scored`` (by source file and text column) and ``report`` (texts per
    file, column and sentiment, counted from the scored table).
    """
    out = out or scratch_path(spark, "csv-archive")
    landed_files.archive_records(read_table(spark, root, "archive_files")).write.partitionBy("status").parquet(f"{out}/records")
    scored = landed_files.score_archive_records(spark.read.parquet(f"{out}/records"))
    scored.write.partitionBy("file_name", "text_column").parquet(f"{out}/scored")
    scored = spark.read.schema(scored.schema).parquet(f"{out}/scored")
    landed_files.label_counts(scored).write.parquet(f"{out}/report")
    return scored.select("file_id", "record", "text_column", "published", "ticker", "text", "sentiment", "score")


def quote_export_bars(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed daily bars of a quote vendor's CSV exports; also kept as JSON records.

    The records lie in ``bars``, in one folder for each date range that was exported.
    """
    out = out or scratch_path(spark, "quote-bars")
    bars = landed_files.quote_bars(read_table(spark, root, "quote_exports"))
    bars.write.partitionBy("date_range").json(f"{out}/bars")
    return spark.read.schema(bars.schema).json(f"{out}/bars").drop("date_range")


def undated_score_files(spark: SparkSession, root: str) -> DataFrame:
    """Score files as dated series; records of files without dates get consecutive days by ticker."""
    return landed_files.dated_scores(read_table(spark, root, "score_files"))
