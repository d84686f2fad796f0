"""Mixing of sources to target weights: how often each document enters the mix."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsmarket.session import stage

_SETTLED = "unit long, size long, part double, more int, source string, block long"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add each source's ``target``, from its ``source`` and ``source_size``.

    Sources in code-point order, null last, take the ``weights`` in turn and
    divide ``share`` times the size of all.  A source gets at most ``most``
    times its own size, and what it can't take goes to the others by weight.
    So all targets are weight times one level, or the cap where that is less.
    """
    nth = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    listed = sizes.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), nth % len(weights)))
    listed = listed.withColumn("cap", F.col("source_size") * most)
    rising = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    every, before = Window.partitionBy(), rising.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(every) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    listed = listed.withColumn("level", level)
    fits = F.when(F.col("cap") >= F.col("weight") * F.col("level"), F.col("level"))
    shared = F.first(fits, ignorenulls=True).over(rising.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return listed.select(*sizes.columns, F.coalesce(F.least("cap", F.col("weight") * shared), "cap").alias("target"))


def settle(rows: pd.DataFrame, last: bool) -> pd.DataFrame:
    """Round the ``part`` of each row to 0 or 1 so that the sum of ``part * size`` stays.

    Two rows at a time trade size: one's part rises as the other's falls until
    one of them is whole.  Chance decides the direction so that each part keeps
    its expectation.  One row may stay open.  If this is the ``last``
    level it is rounded by chance, and smaller rows turn to make up for what
    that adds or takes away.  Rows of similar size trade first, and the random numbers depend
    on the rows alone, so that a rerun gives the same result.
    """
    rows = rows.sort_values(["size", "unit"], ascending=False, ignore_index=True)
    chance = np.random.default_rng(int(np.bitwise_xor.reduce(rows["unit"].to_numpy(np.int64))) & (2**63 - 1))
    part, size = rows["part"].tolist(), rows["size"].tolist()
    luck = chance.random(len(rows) + 1).tolist()
    a = -1
    for b in range(len(part)):
        if size[b] == 0:
            part[b] = float(luck[b] < part[b])
        if part[b] in (0.0, 1.0):
            continue
        if a < 0:
            a = b
            continue
        ratio = size[b] / size[a]
        up, down = min(1 - part[a], part[b] * ratio), min(part[a], (1 - part[b]) * ratio)
        step = up if luck[b] * (up + down) < down else -down
        part[a], part[b] = _whole(part[a] + step), _whole(part[b] - step / ratio)
        open_rows = [i for i in (a, b) if part[i] not in (0.0, 1.0)]
        a = open_rows[0] if open_rows else -1
    if last and a >= 0:
        whole = float(luck[-1] < part[a])
        owed, part[a] = (part[a] - whole) * size[a], whole
        for i in range(len(part)):
            turned = 1.0 if owed > 0 else 0.0
            if i != a and part[i] != turned and 0 < size[i] <= abs(owed):
                part[i], owed = turned, owed - size[i] if owed > 0 else owed + size[i]
    rows["part"] = part
    rows["more"] = [int(p) if p in (0.0, 1.0) else None for p in part]
    rows["more"] = rows["more"].astype("Int32")
    return rows


def _settler(last: bool):
    return lambda rows: settle(rows, last)


def _whole(part: float) -> float:
    return float(round(part)) if abs(part - round(part)) < 1e-9 else part


def mix_sources(documents: DataFrame, size: str, weights: Sequence[float], share: float = 1.5,
                most: float = 2.0, block: int = 10_000) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to documents with a ``source`` and a ``size`` column.

    Every document of a source should enter the mix target / source_size
    times.  It gets the whole part of that for sure, and the rest is rounded by
    trading between documents of a source (see ``settle``), so that a source
    misses its target by less than one document.  Blocks of up to about
    ``block`` documents settle first, and what each leaves open settles with
    that of other blocks, level by level.

    Rows alike in ``doc_id``, ``source`` and ``text`` are one unit and get
    equal copies.  A source without words has a target of 0 and gives
    no copies.  A null source is a source.  Names that the result
    adds replace those of the input.
    """
    names = [c for c in documents.columns if c not in ("source_size", "target", "copies")]
    keyed = documents.select(*names, F.xxhash64(F.struct("doc_id", "source"), F.hash("doc_id"), "text").alias("_unit"))
    units = stage(keyed.groupBy(F.col("_unit").alias("unit"), "source")
                  .agg(F.sum(size).cast("long").alias("size"), F.count("*").alias("rows")), "mix-units")
    totals = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("units"))
    targets = stage(source_targets(totals, weights, share, most)
                    .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
                    .withColumn("blocks", F.ceil(F.col("units") / block)), "mix-targets")
    same = units["source"].eqNullSafe(targets["source"])
    rows = units.join(targets.drop("units"), same).select(
        "unit", "size", (F.col("rate") - F.floor("rate")).alias("part"), F.lit(None).cast("int").alias("more"),
        units["source"], F.pmod(F.xxhash64("unit"), "blocks").alias("block"))
    settled, blocks = [], targets.agg(F.max("blocks")).first()[0] or 1
    while True:
        last = blocks == 1
        rows = stage(rows.groupBy("source", "block").applyInPandas(_settler(last), _SETTLED), "mix-level")
        settled.append(rows.where("more is not null").select("unit", "more"))
        if last:
            break
        blocks = -(-blocks // block)
        rows = rows.where("more is null").withColumn("block", F.pmod("block", F.lit(blocks)))
    more = settled[0]
    for level in settled[1:]:
        more = more.union(level)
    rates = targets.select(F.col("source").alias("_source"), "source_size", "target", F.floor("rate").cast("int").alias("_whole"))
    return (keyed.join(more.toDF("_unit", "_more"), "_unit").join(rates, F.col("source").eqNullSafe(F.col("_source")))
            .select(*names, "source_size", "target", (F.col("_whole") + F.col("_more")).alias("copies")))


def repeat_by_copies(mixed: DataFrame) -> DataFrame:
    """One row per copy, without the column ``copies``; documents with none go."""
    return (mixed.where("copies > 0").withColumn("copies", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .drop("copies"))
