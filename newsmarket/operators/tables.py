"""Whole-table operators: ordering, ordinals, unions and join coverage."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsmarket.session import stage

_LOW_BITS = (1 << 33) - 1


def sort_panel(df: DataFrame, cols: Sequence[str] = ("ticker", "day")) -> DataFrame:
    """Ascending order by ``cols`` (ticker and day, or day alone for one series)."""
    return df.orderBy(*cols)


def preview(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order``, as a report shows them."""
    return df.orderBy(*order).limit(n)


def row_ordinal(df: DataFrame, order: Sequence[str], by: Sequence[str] = (), name: str = "original_index") -> DataFrame:
    """Zero-based position of each row in ``order`` (within each ``by`` group).

    The rows are sorted once and written to the scratch folder with their
    index, as a second sort could divide them differently.  The index comes from ``monotonically_increasing_id`` and a table of
    per-partition offsets (one row per partition) turns it into a global
    position.  Nothing is gathered into one task however large a group is;
    within a group the position is the global one minus the group's first.
    """
    keys = list(by) + list(order)
    ranked = stage(df.orderBy(*keys).withColumn("_mid", F.monotonically_increasing_id()), "sorted-rows")
    ranked = ranked.withColumn("_part", F.shiftright("_mid", 33)).withColumn("_local", F.col("_mid").bitwiseAND(_LOW_BITS))
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"))
    # One offset row per partition: a size bound known before the join.
    pos = ranked.join(F.broadcast(offsets), "_part").withColumn("_pos", F.col("_offset") + F.col("_local"))
    if by:
        # One row per group; the join is null-safe so a null group keeps its rows.
        first = pos.groupBy(*by).agg(F.min("_pos").alias("_first")).select(
            *[F.col(k).alias(f"_g_{k}") for k in by], "_first")
        cond = [pos[k].eqNullSafe(first[f"_g_{k}"]) for k in by]
        pos = pos.join(first, cond).withColumn("_pos", F.col("_pos") - F.col("_first")).drop(
            "_first", *[f"_g_{k}" for k in by])
    return pos.withColumn(name, F.col("_pos").cast("long")).drop("_mid", "_part", "_local", "_offset", "_pos")


def synthetic_dates(df: DataFrame, order: Sequence[str], start: str = "2020-01-01", by: Sequence[str] = (),
                    name: str = "date") -> DataFrame:
    """Date undated rows one day apart from ``start`` in ``order``."""
    with_pos = row_ordinal(df, order, by, "_ord")
    return with_pos.withColumn(name, F.date_add(F.lit(start).cast("date"), F.col("_ord").cast("int"))).drop("_ord")


def union_prices(dfs: Sequence[DataFrame]) -> DataFrame:
    """Stack price periods by column name, filling absent columns with nulls; repeats stay."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_reports(dfs: Sequence[DataFrame]) -> DataFrame:
    """Stack per-file reports that share one layout."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def merge_archive(old: DataFrame, new: DataFrame) -> DataFrame:
    """Existing plus new articles; duplicates are kept as the crawler keeps them."""
    return old.unionByName(new, allowMissingColumns=True)


def join_coverage(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """One row: left rows, rows that found a right-side match and rows that did not.

    The right side is reduced to its distinct keys first, so repeated keys
    there never multiply left rows.
    """
    keys = right.select(*on).distinct().withColumn("_probe", F.lit(True))
    joined = left.join(keys, list(on), "left")
    return joined.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_probe").isNotNull()).alias("n_matched"),
        F.count_if(F.col("_probe").isNull()).alias("n_unmatched"),
    )


def unmatched_rows(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left rows without a right-side match."""
    return left.join(right.select(*on).distinct(), list(on), "left_anti")


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> DataFrame:
    """Exact quantiles of ``col``, linear between ranks, without gathering values into one task.

    One row per probability ``q`` with its ``value``, null when the column has no values.

    Distinct values are counted with partial aggregation, range-sorted, and
    turned into global running counts with per-partition offsets; each target
    rank (two per probability, a table of known size) then finds the one
    value whose run of ranks covers it.
    """
    vals = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    ranked = stage(vals.orderBy("_v").withColumn("_mid", F.monotonically_increasing_id()), "sorted-values")
    ranked = ranked.withColumn("_part", F.shiftright("_mid", 33))
    running = ranked.withColumn("_cum", F.sum("_c").over(
        Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)))
    sizes = ranked.groupBy("_part").agg(F.sum("_c").alias("_size"))
    offsets = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_off"),
                           F.sum("_size").over(Window.partitionBy()).alias("_n"))
    # One offset row per partition: a size bound known before the join.
    cum = running.join(F.broadcast(offsets), "_part").select(
        "_v", (F.col("_cum") + F.col("_off") - F.col("_c")).alias("_from"),
        (F.col("_cum") + F.col("_off")).alias("_to"))
    total = offsets.agg(F.max("_n").alias("_n"))
    targets = total.select(F.explode(F.array(*[
        F.struct(F.lit(float(q)).alias("q"), (F.lit(float(q)) * (F.col("_n") - 1)).alias("_pos")) for q in probs
    ])).alias("t")).select("t.q", "t._pos")
    ranks = targets.select(
        "q", F.explode(F.array(
            F.struct(F.floor("_pos").cast("long").alias("_rank"), (1 - (F.col("_pos") - F.floor("_pos"))).alias("_w")),
            F.struct(F.ceil("_pos").cast("long").alias("_rank"), (F.col("_pos") - F.floor("_pos")).alias("_w")),
        )).alias("r")).select("q", "r._rank", "r._w")
    # Two ranks per probability: a broadcast side of known size for the range condition.
    hits = cum.join(F.broadcast(ranks), (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
    found = hits.groupBy("q").agg(
        F.sum(F.col("_v") * F.col("_w")).alias("_mix"), F.max("_v").alias("_hi"), F.min("_v").alias("_lo"))
    # A rank of weight zero still matched; when both ranks hit one value the mix is that value.
    value = F.when(F.col("_hi") == F.col("_lo"), F.col("_lo")).otherwise(F.col("_mix"))
    grid = F.explode(F.array(*[F.lit(float(q)) for q in probs])).alias("q")
    return df.sparkSession.range(1).select(grid).join(found.select("q", value.alias("value")), "q", "left")
