"""Document fingerprints that add up over paragraphs, in any order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUMS, SUM_MODULUS = 4, 1 << 56  # every paragraph counts in these
LEVELS, WIDTH = 24, 16          # half of the phrases go to the first level's lanes, a quarter to the next
LANES, LANE_MODULUS = LEVELS * WIDTH, 1 << 8
_CROWDED = WIDTH * 3 // 4       # with more lanes in use, most hold several phrases
_PHRASE = r"(?:[^ \n]*[^ \n.!?] ){0,5}[^ \n]+"  # up to six words of one sentence


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def text_print(text: Column) -> Column:
    """A vector of sums over a text's paragraphs, as an array of longs.

    A paragraph is a line, and each adds its hash and those of its phrases to
    the vector modulo a power of two.  So equal multisets of paragraphs have equal vectors, and a
    paragraph can be added or taken out without the rest of the text.  A null
    text is an empty one.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.transform(F.split(text, "\n", -1), lambda line: F.xxhash64(line))
    phrases = F.regexp_extract_all(text, F.lit(_PHRASE), F.lit(0))
    return F.concat(_let(lines, _sums), _let(F.transform(phrases, lambda phrase: _marked(F.xxhash64(phrase))), _lanes))


def _sums(hashes: Column) -> Column:
    def total(i: int) -> Column:
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda a, h: F.pmod(
            a + F.pmod(F.xxhash64(h, F.lit(i)), F.lit(SUM_MODULUS)), F.lit(SUM_MODULUS)))

    return F.array(*map(total, range(SUMS)))


def _marked(phrase_hash: Column) -> Column:
    """The level, lane and value of a phrase; the level is the number of zeros that its hash ends with."""
    last = 1 << (LEVELS - 1)
    ending = phrase_hash.bitwiseAND(last - 1).bitwiseOR(F.lit(last))
    return F.struct(F.bit_count(ending.bitwiseAND(-ending) - 1).alias("level"),
                    F.pmod(F.shiftright(phrase_hash, LEVELS), F.lit(WIDTH)).cast("int").alias("lane"),
                    (F.pmod(F.shiftright(phrase_hash, 32), F.lit(LANE_MODULUS - 1)) + 1).alias("value"))


def _lanes(marked: Column) -> Column:
    def level_lanes(own: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(WIDTH - 1)), lambda lane: F.aggregate(
            own, F.lit(0).cast("long"),
            lambda a, m: F.when(m.lane == lane, F.pmod(a + m.value, F.lit(LANE_MODULUS))).otherwise(a)))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), lambda level: _let(
        F.filter(marked, lambda m: m.level == level), level_lanes)))


def combine_prints(one: Column, other: Column, sign: int = 1) -> Column:
    """The vector with another one's paragraphs added, or with ``sign=-1`` taken out."""
    return F.zip_with(F.transform(one, lambda x, i: F.struct(x.alias("x"), i.alias("i"))), other, lambda a, b: F.pmod(
        a.x + sign * b, F.when(a.i < SUMS, F.lit(SUM_MODULUS)).otherwise(F.lit(LANE_MODULUS))))


def print_likeness(one: Column, other: Column) -> Column:
    """From 0 to 1: of the lanes in use by either text, the part that agrees.  1 only for equal vectors.

    In a crowded level any edit changes nearly every lane, so only the levels
    after the last crowded one count.
    """
    agree = F.zip_with(F.slice(one, SUMS + 1, LANES), F.slice(other, SUMS + 1, LANES),
                       lambda x, y: F.when((x != 0) | (y != 0), (x == y).cast("double")))
    none = F.array().cast("array<double>")

    def sparse(lanes: Column) -> Column:
        levels = F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), lambda level: F.filter(
            F.slice(lanes, level * WIDTH + 1, WIDTH), lambda x: x.isNotNull()))
        return F.aggregate(levels, none, lambda a, used: F.when(F.size(used) > _CROWDED, none).otherwise(F.concat(a, used)))

    same = _let(_let(agree, sparse), lambda used: F.aggregate(used, F.lit(0.0), lambda a, x: a + x) / F.greatest(F.size(used), F.lit(1)))
    return F.when(one == other, 1.0).otherwise(F.least(F.lit(0.999), same))


def print_text(vector: Column) -> Column:
    """The vector as hexadecimal digits of fixed width."""
    return F.array_join(F.transform(vector, lambda x, i: F.when(i < SUMS, F.lpad(F.hex(x), 14, "0"))
                                    .otherwise(F.lpad(F.hex(x), 2, "0"))), "")


def with_next_row(rows: DataFrame, order: str, columns: list[str], buckets: int = 256) -> DataFrame:
    """Add ``next_<column>`` from the row that follows in descending ``order``; after the last comes the first.

    Rows are cut into ranges of ``order``, each sorted by itself, and only the
    first row of each range is looked up across ranges.  Nulls come last; rows
    of the same ``order`` follow each other by the hash of ``columns``.
    """
    cuts = rows.agg(F.percentile_approx(order, [i / buckets for i in range(1, buckets)], 10 * buckets)).first()[0] or []
    reached = F.filter(F.array(*map(F.lit, sorted(set(cuts)))).cast("array<long>"), lambda cut: cut <= F.col(order))
    ranged = rows.withColumn("_range", F.coalesce(F.when(F.col(order).isNotNull(), F.size(reached)), F.lit(-1)))
    ranged = ranged.withColumn("_tie", F.xxhash64(*columns))
    inside = Window.partitionBy("_range").orderBy(F.desc_nulls_last(order), "_tie")
    value = F.struct(*columns)
    light = ranged.select("_range", F.struct(F.coalesce(order, F.lit(0)).alias("o"), (-F.col("_tie")).alias("t")).alias("_top"))
    tops = light.groupBy("_range").agg(F.max("_top").alias("_top"))
    heads = (ranged.join(F.broadcast(tops), "_range")
             .where((F.coalesce(order, F.lit(0)) == F.col("_top.o")) & (-F.col("_tie") == F.col("_top.t")))
             .groupBy("_range").agg(F.first(value).alias("_head")))
    along = Window.orderBy(F.desc("_range"))
    follows = heads.select("_range", F.coalesce(F.lead("_head").over(along), F.first("_head").over(
        along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("_head"))
    joined = ranged.withColumn("_next", F.lead(value).over(inside)).join(F.broadcast(follows), "_range")
    chosen = joined.withColumn("_next", F.coalesce("_next", "_head"))
    return chosen.select(*rows.columns, *(F.col(f"_next.{c}").alias(f"next_{c}") for c in columns))
