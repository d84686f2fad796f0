"""Vendor price pulls: current bars, audits, splits and persistence forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsmarket.functions.text import canonical_ticker

BAR_FIELDS = ("open", "high", "low", "close", "adj_close", "volume", "fetched_at")


def _chosen_bars(prices: DataFrame) -> DataFrame:
    """For each ticker and day, the row of the latest pull (ties: largest close, nulls last).

    ``max_by`` over a struct ordering is a hash aggregate with map-side
    partial aggregation, so repeated pulls collapse before the shuffle.
    Remaining fields break exact ties so the choice is deterministic.
    """
    keyed = prices.select(
        canonical_ticker("symbol").alias("ticker"), F.col("trade_date").alias("day"),
        *[F.col(c) for c in BAR_FIELDS],
    )
    order = F.struct("fetched_at", "close", "adj_close", "open", "high", "low", "volume")
    row = F.struct(*[F.col(c) for c in BAR_FIELDS])
    chosen = keyed.groupBy("ticker", "day").agg(F.max_by(row, order).alias("bar"))
    flat = chosen.select("ticker", "day", *[F.col(f"bar.{c}").alias(c) for c in BAR_FIELDS])
    reason = (
        F.when(F.col("close").isNull(), F.lit("null_close"))
        .when(F.col("close") <= 0, F.lit("non_positive_close"))
        .when(F.col("high").isNotNull() & F.col("low").isNotNull() & (F.col("high") < F.col("low")),
              F.lit("high_below_low"))
    )
    return flat.withColumn("reason", reason)


def latest_price_bars(prices: DataFrame) -> DataFrame:
    """One current, valid bar per ticker and day; later pulls replace earlier ones.

    An invalid chosen bar is left out and no older pull takes its place.
    """
    return _valid_bars(_chosen_bars(prices))


def _valid_bars(chosen: DataFrame) -> DataFrame:
    return chosen.where(F.col("reason").isNull()).select(
        "ticker", "day", "open", "high", "low", "close", "adj_close", "volume",
        F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
    )


def upsert_bars(spark, new_pulls: DataFrame, table_path: str) -> str:
    """Merge new pulls into a bar table keyed by ticker and day; returns the folder of the new version.

    A version holds the chosen bar of every key, rejected ones too, with the
    ``reason``: an older pull that arrives late must not take the place of a
    newer bar that was rejected.  Merging the same pulls again gives the same
    table.  A version counts once its write is committed, so a broken-off merge
    leaves the table as it was; its number is not used again.
    """
    versions = _versions(spark, table_path)
    merged = new_pulls.select("symbol", "trade_date", *BAR_FIELDS)
    current = max((v for v, done in versions.items() if done), default=None)
    if current is not None:
        merged = merged.unionByName(_read_version(spark, table_path, current).select(
            F.col("ticker").alias("symbol"), F.col("day").alias("trade_date"), *BAR_FIELDS))
    target = f"{table_path}/version={max(versions, default=-1) + 1}"
    _chosen_bars(merged).write.parquet(target)
    return target


def _versions(spark, table_path: str) -> dict[int, bool]:
    """The versions of a bar table and whether each is complete."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return {}
    paths = [status.getPath() for status in fs.listStatus(folder)]
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return {int(p.getName().removeprefix("version=")): fs.exists(marker(p, "_SUCCESS"))
            for p in paths if p.getName().startswith("version=")}


def _read_version(spark, table_path: str, version: int | None = None) -> DataFrame:
    if version is None:
        version = max((v for v, done in _versions(spark, table_path).items() if done), default=None)
        if version is None:
            raise FileNotFoundError(f"no bar table in {table_path}")
    return spark.read.parquet(f"{table_path}/version={version}")


def read_bar_table(spark, table_path: str) -> DataFrame:
    """The valid bars of the current version of a table written by :func:`upsert_bars`."""
    return _valid_bars(_read_version(spark, table_path))


def quarantined_bars(spark, table_path: str) -> DataFrame:
    """The rejected bars of the current version, with the reason."""
    return _read_version(spark, table_path).where(F.col("reason").isNotNull())


def price_pull_audit(prices: DataFrame) -> DataFrame:
    """Per ticker: rows, exact repeats, days, revised days, quarantined days, first and last day.

    Exact repeats are found by grouping on every column (one shuffle with
    map-side combine); per-day figures are then rolled up per ticker.
    """
    cols = prices.columns
    distinct_rows = prices.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    per_day = distinct_rows.groupBy(canonical_ticker("symbol").alias("ticker"), F.col("trade_date").alias("day")).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("fetched_at").alias("pulls"),
    )
    flags = _chosen_bars(prices).select("ticker", "day", F.col("reason").isNotNull().alias("quarantined"))
    joined = per_day.join(flags, ["ticker", "day"], "left")
    return joined.groupBy("ticker").agg(
        F.sum("rows").cast("long").alias("n_rows"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("long").alias("n_repeats"),
        F.count_distinct("day").alias("n_days"),
        F.count_if(F.col("pulls") > 1).alias("n_revised"),
        F.count_if(F.coalesce(F.col("quarantined"), F.lit(False))).alias("n_quarantined"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def series_window(key: str = "ticker", order: str = "day") -> Window:
    """Rows of one series in time order."""
    return Window.partitionBy(key).orderBy(order)


def chronological_split(bars: DataFrame, frac: float = 0.8, key: str = "ticker", order: str = "day") -> DataFrame:
    """Label each row ``train`` or ``test``: the first ``floor(frac * n)`` rows of a series train.

    ``pos`` is the one-based place in time order; the result does not depend
    on the input's order or partitioning.
    """
    w = series_window(key, order)
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    pos = F.row_number().over(w)
    return bars.select(
        "*", pos.cast("int").alias("pos"),
        F.when(pos <= F.floor(n * F.lit(frac)), F.lit("train")).otherwise(F.lit("test")).alias("split"),
    )


def persistence_forecasts(bars: DataFrame, key: str = "ticker", order: str = "day") -> DataFrame:
    """Tomorrow's close predicted to equal today's; each series' first row has no forecast."""
    w = series_window(key, order)
    return bars.select(
        key, F.col(order).alias("target_date"), F.col("close").alias("actual"),
        F.lag("close", 1).over(w).alias("predicted"), F.row_number().over(w).alias("_rn"),
    ).where(F.col("_rn") > 1).drop("_rn")


def index_daily_bars(index_bars: DataFrame) -> DataFrame:
    """One index bar per date: exact repeats once, else the largest close (nulls last)."""
    fields = ("open", "high", "low", "close", "adj_close", "volume")
    order = F.struct("close", "adj_close", "open", "high", "low", "volume")
    return index_bars.groupBy(F.col("quote_date").alias("date")).agg(
        F.max_by(F.struct(*fields), order).alias("bar")
    ).select("date", *[F.col(f"bar.{c}").alias(c) for c in fields])


def price_bars(quotes: DataFrame, start: str | None = None, end: str | None = None,
               date_col: str = "trade_date") -> DataFrame:
    """Vendor quotes shaped as date, OHLC, adjusted close and integer volume.

    ``start`` is inclusive and ``end`` exclusive, as quote vendors take a
    range.  The date filter is a plain column predicate, so it reaches the
    Parquet scan.
    """
    rows = quotes
    if start:
        rows = rows.where(F.col(date_col) >= F.lit(start).cast("date"))
    if end:
        rows = rows.where(F.col(date_col) < F.lit(end).cast("date"))
    keep = [F.col("symbol")] if "symbol" in quotes.columns else []
    return rows.select(
        *keep, F.col(date_col).alias("date"),
        *[F.col(c).cast("double").alias(c) for c in ("open", "high", "low", "close", "adj_close")],
        F.col("volume").try_cast("bigint").alias("volume"),
    )
