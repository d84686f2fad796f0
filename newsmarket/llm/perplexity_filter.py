"""Text quality by the perplexity of smoothed n-gram models trained on trusted text.

Trusted texts are dealt into two folds with a model each, so that they too can
be scored by a model that hasn't seen them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsmarket.session import passing_tables, stage

ORDER = 5  # bytes of UTF-8 in the longest grams
FREQUENT = 1 << 19  # grams that tasks look up, at most; all others are joined
SMALL = 1 << 22     # trusted ids that may be sent to every task; with more of them, texts are shuffled to their ids
FOLDS = (0, 1)
_CHUNK = 1 << 19
_SLOT_BITS = 23


def _slots(grams: np.ndarray) -> np.ndarray:
    """A number below 2**_SLOT_BITS for each gram, which few others share."""
    return (grams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def _grams(text: str | None) -> np.ndarray:
    """The number of each run of ORDER bytes; the text starts after white space."""
    data = np.frombuffer((" " * (ORDER - 1) + (text or "")).encode("utf-8", "surrogatepass"), np.uint8).astype(np.int64)
    count = len(data) - ORDER + 1
    found = data[:count]
    for i in range(1, ORDER):
        found = found << 8 | data[i : i + count]
    return found


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams in order, with the sums of their rows of counts."""
    grams, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(grams, kind="stable")
    grams = grams[order]
    heads = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
    return grams[heads], np.add.reduceat(counts[order], heads)


def count_grams(texts: DataFrame) -> DataFrame:
    """``gram`` with its ``total`` over all texts, and ``count_0`` and ``count_1`` in those whose ``fold`` is 0 and 1.

    Tasks sum before the shuffle, and pass on what they have whenever it fills
    a few chunks.
    """
    columns = ("total", "count_0", "count_1")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting, size = [], {0: [], 1: [], None: []}, 0

        def settle() -> None:
            for fold, texts_grams in waiting.items():
                if texts_grams:
                    grams, counts = np.unique(np.concatenate(texts_grams), return_counts=True)
                    held.append((grams, np.stack([counts, counts * (fold == 0), counts * (fold == 1)], axis=1)))
                    texts_grams.clear()

        def rows() -> pa.RecordBatch:
            grams, counts = _summed(held)
            return pa.record_batch({"gram": grams} | {c: counts[:, i].copy() for i, c in enumerate(columns)})

        for batch in batches:
            for text, fold in zip(batch["text"], batch["fold"].to_pylist()):
                found = _grams(text.as_py())
                if len(found):
                    waiting[fold].append(found)
                    size += len(found)
                if size >= _CHUNK:
                    settle()
                    size = 0
                    if sum(len(x) for x, _ in held) > 2 * _CHUNK:
                        held[:] = [_summed(held)]
                        if len(held[0][0]) > _CHUNK:
                            yield rows()
                            held.clear()
        settle()
        if held:
            yield rows()

    return (texts.select("text", "fold").mapInArrow(run, "gram long, total long, count_0 long, count_1 long")
            .groupBy("gram").agg(*(F.sum(c).alias(c) for c in columns)))


def gram_probabilities(counted: DataFrame) -> DataFrame:
    """``gram``, ``total``, ``p_0`` and ``p_1``, each fold's log probability of the gram's last byte after the others.

    This is interpolated Kneser-Ney smoothing with three discounts, trained on
    ``count_0`` and on ``count_1``.  The longest grams keep their counts; a
    shorter one counts the different grams that it ends.  Each order takes one
    window over the up to 256 grams of a context, and one join with the next
    lower order's probabilities.  Grams without a count get what the shorter
    ones say.
    """
    counts = {ORDER: counted}
    for n in range(ORDER - 1, 0, -1):
        ending = F.col("gram").bitwiseAND((1 << 8 * n) - 1).alias("gram")
        counts[n] = stage(counts[n + 1].groupBy(ending).agg(
            *(F.count_if(F.col(f"count_{k}") > 0).alias(f"count_{k}") for k in FOLDS)), "shorter-grams")
    few = [F.count_if(F.col(f"count_{k}") == i).alias(f"seen_{k}_{i}") for k in FOLDS for i in range(1, 5)]
    every = reduce(DataFrame.union, (c.select(F.lit(n).alias("n"), "count_0", "count_1") for n, c in counts.items()))
    seen = {r["n"]: [[r[f"seen_{k}_{i}"] for i in range(1, 5)] for k in FOLDS] for r in every.groupBy("n").agg(*few).collect()}
    lower = counted.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("gram"), *(F.lit(1.0 / 256).alias(f"p_{k}") for k in FOLDS))
    for n in range(1, ORDER + 1):
        lower = _interpolate(counts[n], seen.get(n, [[0] * 4] * len(FOLDS)), lower, n)
    return lower.select("gram", "total", *(F.log(f"p_{k}").alias(f"p_{k}") for k in FOLDS))


def _discount(count: Column, seen: list[int]) -> Column:
    """What a gram's count gives up; ``seen`` is the number of grams counted once, twice, three and four times."""
    part = seen[0] / (seen[0] + 2 * seen[1]) if seen[0] else 0.5
    discounts = [min(max(i - (i + 1) * part * seen[i] / seen[i - 1], 0.1), i - 0.1) if seen[i - 1] else 0.5 for i in (1, 2, 3)]
    return F.when(count == 0, 0.0).when(count == 1, discounts[0]).when(count == 2, discounts[1]).otherwise(discounts[2])


def _interpolate(counts: DataFrame, seen: list[list[int]], lower: DataFrame, n: int) -> DataFrame:
    """Probabilities of order ``n`` in each fold, in place of the counts."""
    alike = Window.partitionBy(F.shiftright("gram", 8))
    held = counts.select("*", F.col("gram").bitwiseAND((1 << 8 * (n - 1)) - 1).alias("ending"),
                         *(_discount(F.col(f"count_{k}"), seen[k]).alias(f"discount_{k}") for k in FOLDS))
    held = held.select("*", *(F.nullif(F.sum(f"count_{k}").over(alike), F.lit(0)).alias(f"total_{k}") for k in FOLDS),
                       *(F.sum(f"discount_{k}").over(alike).alias(f"freed_{k}") for k in FOLDS))

    def mixed(k: int) -> Column:
        own = F.coalesce((F.col(f"count_{k}") - F.col(f"discount_{k}")) / F.col(f"total_{k}"), F.lit(0.0))
        return own + F.coalesce(F.col(f"freed_{k}") / F.col(f"total_{k}"), F.lit(1.0)) * F.col(f"p_{k}")

    names = [c for c in counts.columns if c not in ("count_0", "count_1")]
    return held.join(lower.withColumnRenamed("gram", "ending"), "ending").select(*names, *(mixed(k).alias(f"p_{k}") for k in FOLDS))


def mean_logs(texts: DataFrame, probabilities: DataFrame) -> DataFrame:
    """``p_0`` and ``p_1``, each fold's mean log probability per byte, for each ``row`` of ``texts`` with its ``lang``.

    Tasks look up the most frequent grams in a table that has no more than
    FREQUENT rows.  All others are joined with their probabilities, and as each
    of them is rare, no task of the join gets many alike.  An empty or null text
    has no mean.
    """
    level = F.floor(F.log2("total"))
    rows, least = 0, 64
    for found in sorted(probabilities.groupBy(level.alias("level")).count().collect(), reverse=True):
        rows += found["count"]
        if rows > FREQUENT:
            break
        least = found["level"]
    frequent = probabilities.where(level >= least).select("gram", "p_0", "p_1").toArrow().sort_by("gram")
    keys = np.append(frequent["gram"].to_numpy(), np.int64(-1))
    logs = np.append(frequent["p_0"].to_numpy() + 1j * frequent["p_1"].to_numpy(), 0.0)  # one look-up for both
    del frequent

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.zeros(1 << _SLOT_BITS, np.int32)
        places[_slots(keys[:-1])] = np.arange(len(keys) - 1, dtype=np.int32)
        for batch in batches:
            sums, sizes, rare = [], [], []
            for text in batch["text"]:
                found = _grams(text.as_py())
                spot = places[_slots(found)]
                other = np.flatnonzero(keys[spot] != found)  # absent, or another gram has its slot
                spot[other] = np.searchsorted(keys[:-1], found[other])
                known = keys[spot] == found
                sums.append(logs[spot[known]].sum())
                sizes.append(len(found))
                rare.append(found[~known])
            ends = pa.array(np.cumsum([0, *map(len, rare)]), pa.int32())
            yield pa.record_batch({
                "row": batch["row"], "lang": batch["lang"], "p_0": pa.array(np.real(sums), pa.float64()),
                "p_1": pa.array(np.imag(sums), pa.float64()), "n": pa.array(sizes, pa.int64()),
                "rare": pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int64), *rare])))})

    looked_up = stage(texts.select("row", "lang", "text").mapInArrow(
        run, "row long, lang string, p_0 double, p_1 double, n long, rare array<long>"), "frequent-grams")
    others = (looked_up.select("row", F.explode("rare").alias("gram")).join(probabilities.select("gram", "p_0", "p_1"), "gram")
              .groupBy("row").agg(F.sum("p_0").alias("p_0"), F.sum("p_1").alias("p_1")))
    # rows that repeat have their sums and sizes added alike, so that the mean stays
    parts = looked_up.select("row", "lang", "p_0", "p_1", "n").unionByName(others, allowMissingColumns=True)
    size = F.nullif(F.sum("n"), F.lit(0))
    return parts.groupBy("row").agg(F.max("lang").alias("lang"), *(
        (F.sum(f"p_{k}") / size).alias(f"p_{k}") for k in FOLDS))


def judge_quality(documents: DataFrame, trusted: DataFrame, quantile: float = 0.99) -> DataFrame:
    """Add ``perplexity``, ``limit`` and ``kept`` to documents with ``doc_id``, ``text`` and ``lang``.

    ``trusted`` names the ``doc_id`` of texts known to be good.  Two models are
    trained, each on about half of them, and equal texts share a half.  A
    language's limit is the ``quantile`` of its trusted texts' perplexity under
    the model that hasn't seen them, which is how good new texts score; a
    language without trusted texts, or a null one, takes the limit of all
    languages.  Texts without a half take the mean of both models' log
    probabilities.  Texts above their limit are rejected, and so are empty and
    null texts, which have no perplexity.  Without any trusted text there is no
    limit.  Repeated rows are judged alike; columns of the three names are
    replaced.
    """
    names = [c for c in documents.columns if c not in ("perplexity", "limit", "kept")]
    row = F.xxhash64("doc_id", "lang", "text")
    good = trusted.select("doc_id", F.lit(True).alias("trusted")).distinct()
    half = F.pmod(F.xxhash64("text"), F.lit(len(FOLDS))).cast("int")
    texts = documents.select("doc_id", "lang", "text", row.alias("row"), half.alias("half"))
    known = F.broadcast(good) if good.count() <= SMALL else good
    marked = texts.join(known, "doc_id", "left").withColumn("fold", F.when(F.col("trusted"), F.col("half")))
    folds = texts.select("doc_id", "row", "half").join(good, "doc_id").select("row", F.col("half").alias("fold")).distinct()
    unseen = F.when(F.col("fold") == 0, F.col("p_1")).when(F.col("fold") == 1, F.col("p_0")).otherwise((F.col("p_0") + F.col("p_1")) / 2)
    with passing_tables(documents.sparkSession):
        probabilities = stage(gram_probabilities(stage(count_grams(marked), "gram-counts")), "gram-probabilities")
        scores = stage(mean_logs(texts, probabilities).join(folds, "row", "left")
                       .select("row", "lang", "fold", F.exp(-unseen).alias("perplexity")), "perplexities", lasting=True)
    limits = scores.where("fold is not null").rollup("lang").agg(
        F.percentile_approx("perplexity", quantile, 10_000).alias("top"), F.grouping("lang").alias("all"))
    limits = limits.where("all = 1 or lang is not null").collect()
    overall = next((row["top"] for row in limits if row["all"]), None)
    by_language = {row["lang"]: row["top"] for row in limits if not row["all"] and row["top"] is not None}
    limit = F.lit(overall).cast("double")
    if by_language:
        table = F.create_map(*(F.lit(x) for pair in by_language.items() for x in pair))
        limit = F.coalesce(F.try_element_at(table, "lang"), limit)
    judged = (documents.select(*names, row.alias("_row"))
              .join(scores.select(F.col("row").alias("_row"), "perplexity"), "_row", "left").select(*names, "perplexity"))
    return judged.withColumn("limit", limit).withColumn(
        "kept", F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True)))
