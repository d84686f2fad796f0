"""Documents whose sets of word shingles overlap enough, and the groups that such links form."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmarket.llm.bitmaps import in_bitmap, key_bitmap
from newsmarket.llm.components import connected_components
from newsmarket.llm.words import WordHashes, shingle_set, words_of
from newsmarket.session import passing_tables, stage

COUNTER_BITS = 22  # shingle counters: 2**22 of them, whatever the data holds
PRINT_LONGS = 16   # 1024 bits that bound two sets' overlap from above
PIVOTS = 8         # lists of one set agree on up to this many partners in the first search
_SLICES = 64
_KNOWN_WORDS = 100_000  # whose hashes a task remembers


def similar_documents(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Each document's shingle count and its group of similar documents.

    Two documents link when their shared shingles are at least ``percent`` of
    all shingles that either has.  A group is what links connect.  Returns one
    row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` of the group), ``row_id`` (see ``row_name``) and
    ``first_row``, the ``row_id`` of the group's row with the smallest
    ``doc_id``; rows without one come last.

    This is a search for sets with T shared elements.  Each set leaves out its
    T-1 most frequent shingles, whose lists are long: any two sets that
    share T must still meet in a short list.  The short lists are merged by a
    join, and the long ones are only probed, by binary search in the partner's
    sorted set.  A group of n copies has n*n links, so the merge runs twice:
    first each set meets a few chosen partners in its lists, then only
    members of groups that are still apart meet, and pairs whose bit prints
    or places in the lists rule out T shared elements never leave the join.

    A text with fewer words than a shingle is one shingle.  An empty, blank or
    null text has none and stays alone.  Equal sets are handled as one.  Rows
    with a null ``doc_id`` take part, and a group of only such rows has a null
    ``component_id``.
    """
    with passing_tables(documents.sparkSession):
        return stage(_placed(documents, shingle, percent), "similar-groups", lasting=True)


def row_name() -> Column:
    """A number for each row, which only rows alike in ``doc_id`` and ``text`` share."""
    return F.xxhash64("doc_id", "text")


def _placed(documents: DataFrame, shingle: int, percent: int) -> DataFrame:
    texts = documents.select("doc_id", "text", row_name().alias("row_id"))
    counts = _shingle_counts(texts, shingle)
    sets = stage(texts.mapInArrow(_describe(counts, shingle, percent),
                                  "doc_id long, row_id long, set_id long, n long, rare array<long>, bits array<long>"),
                 "shingle-sets")
    lists = _short_lists(sets)
    near = _links(_first_partners(lists, percent), lists, texts, shingle, percent)
    groups = connected_components(near)
    rest = _links(_partners_apart(lists, groups, percent), lists, texts, shingle, percent)
    groups = connected_components(near.union(rest))
    placed = (sets.select("doc_id", "row_id", "set_id", "n").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("group", F.coalesce("component", "set_id")))
    row = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_id")
    first = placed.where("n > 0").groupBy("group").agg(F.min(row).alias("first"))
    first = placed.join(first, "group", "left").withColumn("first", F.when(F.col("n") > 0, F.col("first")).otherwise(row))
    return first.select("doc_id", F.col("n").alias("n_shingles"), F.col("first.doc_id").alias("component_id"),
                        "row_id", F.col("first.row_id").alias("first_row"))


def _shingle_counts(texts: DataFrame, shingle: int) -> np.ndarray:
    """How often shingles occur, in a fixed number of counters that each serve many shingles.

    Only an order of all shingles is needed, with those of common passages
    last; shared counters disturb it a little but never make it wrong.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = WordHashes(_KNOWN_WORDS), np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in batches:
            for text in batch["text"]:
                found = shingle_set(known.of(words_of(text.as_py(), lower=True)), shingle)
                np.add.at(total, _counter(found), 1)
        yield from _sliced(total.reshape(_SLICES, -1))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((_SLICES, (1 << COUNTER_BITS) // _SLICES), np.int64)
        for batch in batches:
            for part, data in zip(batch["part"].to_pylist(), batch["counts"]):
                total[part] += np.frombuffer(zstandard.decompress(data.as_buffer()), np.uint32)
        yield from _sliced(total)

    parts = (texts.select("text").mapInArrow(count, "part int, counts binary").repartition(_SLICES, "part")
             .mapInArrow(add, "part int, counts binary").toArrow().to_pandas())
    total = np.zeros((_SLICES, (1 << COUNTER_BITS) // _SLICES), np.uint32)
    for part, data in zip(parts["part"], parts["counts"]):
        total[part] = np.frombuffer(zstandard.decompress(data), np.uint32)
    return total.reshape(-1)


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _sliced(total: np.ndarray) -> Iterator[pa.RecordBatch]:
    used = np.flatnonzero(total.any(axis=1))
    if len(used):
        yield pa.record_batch({"part": pa.array(used, pa.int32()), "counts": pa.array(
            [zstandard.compress(np.minimum(total[i], 2**32 - 1).astype(np.uint32).tobytes()) for i in used], pa.binary())})


def _describe(counts: np.ndarray, shingle: int, percent: int):
    """Per document: its set's name and size, its rarest shingles and a bit print."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes(_KNOWN_WORDS)
        for batch in batches:
            names, sizes, rare, prints = [], [], [], []
            for text in batch["text"]:
                found = shingle_set(known.of(words_of(text.as_py(), lower=True)), shingle)
                size = len(found)
                spare = size - -(-percent * size // 100) + 1 if size else 0
                order = np.lexsort((found, counts[_counter(found)]))[:spare]
                names.append(_set_name(found))
                sizes.append(size)
                rare.append(found[order].view(np.int64))
                odd = np.bincount((found & np.uint64(64 * PRINT_LONGS - 1)).astype(np.int64),
                                  minlength=64 * PRINT_LONGS) & 1
                prints.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "row_id": batch["row_id"],
                "set_id": pa.array(names, pa.int64()), "n": pa.array(sizes, pa.int64()),
                "rare": _lists(rare), "bits": _lists(prints)})

    return run


def _set_name(found: np.ndarray) -> int:
    """64 bits of a whole set, which equal sets share."""
    return WordHashes()[found.tobytes()] - (1 << 63)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(arrays), pa.int64()))


def _short_lists(sets: DataFrame) -> DataFrame:
    """One row per distinct set, with those of its rarest shingles that another set lists too.

    ``at`` has each one's place among all shingles of the set, the rarest first.
    """
    # half of a hash is enough to skip nearly all shingles that only one document has
    short = F.transform("rare", lambda x: x.bitwiseAND(0xFFFFFFFF))
    shared = sets.select(F.explode(short).alias("shingle")).groupBy("shingle").count().where("count > 1")
    found = key_bitmap(shared, "shingle")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare = [x.values.to_numpy() for x in batch["rare"]]
            at = [np.flatnonzero(in_bitmap(found, x.view(np.uint64))) for x in rare]
            if rare:
                out = batch.set_column(batch.schema.get_field_index("rare"), "rare", _lists([x[i] for x, i in zip(rare, at)]))
                yield out.append_column("at", _lists(at)).filter(pa.array([len(i) > 0 for i in at]))

    bits = [F.col("bits")[i].alias(f"bits{i}") for i in range(PRINT_LONGS)]
    return stage(sets.select("set_id", "row_id", "n", "rare", "bits")
                 .mapInArrow(keep, "set_id long, row_id long, n long, rare array<long>, bits array<long>, at array<long>")
                 .dropDuplicates(["set_id"]).select("set_id", "row_id", "n", "rare", "at", *bits), "short-lists")


def _may_link(a: str, b: str, percent: int):
    """Whether two sets can share enough by their sizes and bit prints.

    Each bit that differs stands for at least one shingle that only one has.
    """
    apart = sum((F.bit_count(F.col(f"{a}.bits{i}").bitwiseXOR(F.col(f"{b}.bits{i}"))) for i in range(PRINT_LONGS)),
                F.lit(0))
    both = F.col(f"{a}.n") + F.col(f"{b}.n")
    return (100 + percent) * F.greatest(apart, F.abs(F.col(f"{a}.n") - F.col(f"{b}.n"))) <= (100 - percent) * both


def _first_partners(lists: DataFrame, percent: int) -> DataFrame:
    """Each set with the first member of each of its lists, by one of a few orders.

    Two sets are often first in one list each; their pair comes once, with the smaller name as ``a``.
    """
    salt = F.xxhash64(F.pmod("shingle", F.lit(PIVOTS)))
    rows = lists.select("set_id", F.explode("rare").alias("shingle"))
    firsts = (rows.groupBy("shingle").agg(F.min(F.col("set_id").bitwiseXOR(salt)).alias("first"))
              .select("shingle", F.col("first").bitwiseXOR(salt).alias("partner")))
    pairs = (rows.join(firsts, "shingle").where("set_id <> partner")
             .select(F.least("set_id", "partner").alias("a"), F.greatest("set_id", "partner").alias("b")).distinct())
    return (pairs.join(lists.drop("rare").alias("x"), F.col("a") == F.col("x.set_id"))
            .join(lists.drop("rare").alias("y"), F.col("b") == F.col("y.set_id"))
            .where(_may_link("x", "y", percent)).select("a", "b"))


def _partners_apart(lists: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All pairs that may link, meet in a list and are in different groups so far.

    Where two sets meet first, what follows in either must still hold all that
    they have to share.  The smaller set has to share more of itself than the
    larger one, so it only enters the lists of its very rarest shingles.  This
    keeps apart the pages of one template that are not quite alike enough:
    their own words come before those of the template.
    """
    rows = (lists.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
            .withColumn("component", F.coalesce("component", "set_id")))
    bits = [f"bits{i}" for i in range(PRINT_LONGS)]
    light = rows.select("component", "n", F.inline(F.arrays_zip("rare", "at")))
    entered = (100 + percent) * (F.col("n") - F.col("at")) >= 2 * percent * F.col("n")
    still = (light.groupBy("rare").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max(entered).alias("entered"))
             .where("low < high and entered").select("rare"))
    rows = _in_lists(rows.select("set_id", "component", "n", *bits, "rare", "at"), key_bitmap(still, "rare"))
    rows = rows.select("set_id", "component", "n", *bits, F.inline(F.arrays_zip("rare", "at")))
    x, y = rows.alias("x"), rows.where(entered).alias("y")
    smaller = F.struct("y.n", "y.set_id") < F.struct("x.n", "x.set_id")
    left = F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at"))
    enough = (100 + percent) * left >= percent * (F.col("x.n") + F.col("y.n"))
    return (x.join(y, (F.col("x.rare") == F.col("y.rare")) & smaller & enough
                   & (F.col("x.component") != F.col("y.component")) & _may_link("x", "y", percent))
            .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct())


def _in_lists(sets: DataFrame, found: np.ndarray) -> DataFrame:
    """The sets with only those of their rarest shingles that are in the bitmap, so that prints aren't shuffled for others."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            met = [in_bitmap(found, x.values.to_numpy().view(np.uint64)) for x in batch["rare"]]
            if any(x.any() for x in met):
                for name in ("rare", "at"):
                    thin = _lists([x.values.to_numpy()[i] for x, i in zip(batch[name], met)])
                    batch = batch.set_column(batch.schema.get_field_index(name), name, thin)
                yield batch.filter(pa.array([x.any() for x in met]))

    return sets.mapInArrow(keep, sets.schema)


def _links(pairs: DataFrame, lists: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs whose whole sets share enough, as ``a`` and ``b``."""
    pairs = stage(pairs, "pairs")
    ends = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    found = key_bitmap(lists.join(ends, "set_id", "left_semi"), "row_id")

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, given, packer = WordHashes(_KNOWN_WORDS), set(), zstandard.ZstdCompressor()
        for batch in batches:
            rows = batch.filter(pa.array(in_bitmap(found, batch["row_id"].to_numpy().view(np.uint64))))
            names = [_set_name(shingle_set(known.of(words_of(t.as_py(), lower=True)), shingle)) for t in rows["text"]]
            first = [not (name in given or given.add(name)) for name in names]
            packed = [packer.compress((t.as_py() or "").encode("utf-8", "surrogatepass")) for t in rows["text"]]
            yield pa.record_batch({"set_id": pa.array(names, pa.int64()), "text": pa.array(packed, pa.binary())}).filter(
                pa.array(first, pa.bool_()))

    def enough(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, unpacker = WordHashes(_KNOWN_WORDS), zstandard.ZstdDecompressor()

        def shingles(packed: pa.BinaryScalar) -> np.ndarray:
            text = unpacker.decompress(packed.as_py()).decode("utf-8", "surrogatepass")
            return shingle_set(known.of(words_of(text, lower=True)), shingle)

        for batch in batches:
            linked = []
            for texts_of_pair in zip(batch["text"], batch["other"]):
                small, large = sorted(map(shingles, texts_of_pair), key=len)
                spot = np.minimum(np.searchsorted(large, small), len(large) - 1)
                shared = int((large[spot] == small).sum())
                linked.append(100 * shared >= percent * (len(small) + len(large) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    whole = stage(texts.mapInArrow(wanted, "set_id long, text binary"), "whole-texts")
    met = pairs.join(whole.toDF("a", "text"), "a").join(whole.toDF("b", "other"), "b").select("a", "b", "text", "other")
    return stage(met.mapInArrow(enough, "a long, b long").distinct(), "links")
