"""Readers and writers for landed CSV and JSON files.

Multi-line CSV and JSON files cannot be split, so each is read by one task;
callers convert them to Parquet once and work from there.  Readers keep the
name of the file every row came from, taken from the ``_metadata`` column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "﻿"

# Column names of a quote-vendor export, in the order the vendor writes them.
QUOTE_COLUMNS = ("Open", "High", "Low", "Close", "Adj Close", "Volume")


def _csv_reader(spark: SparkSession, schema=None):
    reader = (spark.read.option("header", True).option("multiLine", True)
              .option("escape", '"').option("encoding", "UTF-8"))
    return reader.schema(schema) if schema is not None else reader


def _strip_bom(df: DataFrame) -> DataFrame:
    first = df.columns[0] if df.columns else None
    if first and first.startswith(BOM):
        df = df.withColumnRenamed(first, first[len(BOM):])
    return df


def read_csv_table(spark: SparkSession, path: str | Sequence[str], schema=None) -> DataFrame:
    """A headered CSV (quoted newlines, CRLF and a leading byte-order mark allowed).

    A CRLF inside a quoted field comes back as a single newline.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return _strip_bom(_csv_reader(spark, schema).csv(paths))


def scan_directory(spark: SparkSession, folder: str, schema=None) -> DataFrame:
    """Every ``.csv`` file directly in ``folder`` (any case), with its file name.

    Files may differ in their columns and the order of them: those with the
    same header line are read together and then joined by column name.
    """
    lines = spark.read.option("pathGlobFilter", "*.[cC][sS][vV]").text(folder)
    place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    headers = lines.select(F.col("_metadata.file_path").alias("path"), "value", place.alias("place")).groupBy("path").agg(
        F.min_by("value", "place").alias("header"))
    layouts = headers.groupBy(F.regexp_replace("header", "^\ufeff|\\r$", "").alias("header")).agg(F.collect_list("path").alias("paths"))
    parts = [_strip_bom(_csv_reader(spark, schema).csv(row["paths"])).withColumn("file_name", F.col("_metadata.file_name"))
             for row in layouts.orderBy("header").collect()]
    if not parts:
        raise FileNotFoundError(f"no CSV files in {folder}")
    return reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts)


def read_json_records(spark: SparkSession, paths: str | Sequence[str], schema=None) -> DataFrame:
    """Records of JSON-array files, one row per record, nested structs flattened.

    Paths that do not exist are skipped; broken files yield no rows.  Raises
    when no file exists or none holds a record.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    present = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        if hp.getFileSystem(conf).globStatus(hp):
            present.append(p)
    if not present:
        raise FileNotFoundError(f"none of the record files exist: {paths}")
    reader = spark.read.option("multiLine", True).option("mode", "DROPMALFORMED")
    df = (reader.schema(schema) if schema is not None else reader).json(present)
    if df.isEmpty():
        raise ValueError(f"no records could be read from {present}")
    return flatten_structs(df)


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Replace every struct column by its fields, recursively (``a.b`` becomes ``a_b``)."""
    out, nested = [], True
    while nested:
        nested = False
        out = []
        for f in df.schema.fields:
            if f.dataType.typeName() == "struct":
                nested = True
                out += [F.col(f"`{f.name}`.`{c.name}`").alias(f"{f.name}{sep}{c.name}") for c in f.dataType.fields]
            else:
                out.append(F.col(f"`{f.name}`"))
        df = df.select(out)
    return df


def read_quote_export(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Daily bars from vendor CSV exports whose second header row names the ticker.

    Each file's first data row has an empty date and the symbol in every price
    column; that row gives the file's ticker, and the other rows become typed
    bars.  Unparseable values turn into nulls instead of failing the read.
    """
    raw = read_csv_table(spark, path).withColumn("_file", F.col("_metadata.file_path"))
    date_col = raw.columns[0]
    is_symbol_row = F.col(date_col).isNull() | (F.trim(F.col(date_col)) == "")
    symbols = raw.where(is_symbol_row).groupBy("_file").agg(F.first(F.col("Close"), ignorenulls=True).alias("symbol"))
    bars = raw.where(~is_symbol_row)
    typed = bars.select(
        "_file",
        F.try_to_date(F.col(date_col), "yyyy-M-d").alias("trade_date"),
        *[F.col(f"`{c}`").try_cast("double").alias(c.lower().replace(" ", "_")) for c in QUOTE_COLUMNS[:-1]],
        F.col("Volume").try_cast("double").try_cast("bigint").alias("volume"),
    )
    # One symbol row per file: the lookup side is as small as the file count.
    return typed.join(symbols, "_file", "left").select(
        F.upper(F.trim("symbol")).alias("symbol"), "trade_date", "open", "high", "low", "close", "adj_close", "volume"
    )


def write_csv_table(df: DataFrame, path: str, bom: bool = False) -> None:
    """Overwrite ``path`` with a headered CSV; with ``bom`` the header starts with U+FEFF."""
    out = df
    if bom and df.columns:
        out = df.withColumnRenamed(df.columns[0], BOM + df.columns[0])
    out.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


def append_url_info(links: DataFrame, path: str) -> None:
    """Append parsed links with their source file name to a CSV table; no deduplication."""
    links.write.mode("append").option("header", True).option("escape", '"').csv(path)


def write_json_records(df: DataFrame, uri: str, start: str | None = None, end: str | None = None) -> str:
    """Write records as JSON lines under a key naming the date range; returns the key."""
    target = uri.rstrip("/")
    if start and end:
        target = f"{target}/{start.replace('-', '')}_{end.replace('-', '')}"
    df.write.mode("overwrite").json(target)
    return target
