"""Removal of passages that an earlier document already has, found by windows of doubling length."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsmarket.llm.bitmaps import in_bitmap, key_bitmap
from newsmarket.llm.words import WordHashes, window_hashes, words_of

SHORTEST = 7
_GAPS = re.compile(rb"([\x20\x09-\x0D]+)")


def window_levels(window: int) -> list[int]:
    """Window lengths from a short one up to ``window``, each at most twice the one before."""
    levels = [window]
    while levels[0] > SHORTEST:
        levels.insert(0, (levels[0] + 1) // 2)
    return levels


def remove_repeated_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """Cut each word inside a run of ``window`` words that also starts in a document with a smaller ``doc_id``.

    Runs are judged on the texts as given, not on what is left of them.
    Returns the input's columns with ``text`` cut, and ``n_words`` and
    ``n_removed`` in front of any of the same name.  Only words are cut, each
    with the white space before it; a text without cuts stays as it is.

    The search goes up level by level.  A run can only repeat at one length if
    the shorter runs inside it repeat, so only runs made of repeated shorter
    ones are extended, and the search ends where none are left.  At a level
    below the last, one shorter run of each longer one is enough: the one with
    the smallest hash, which is the same in every copy.  What repeats goes to
    the next level as a bitmap of fixed size.

    A null text counts as having no words and stays null.  A null ``doc_id``
    has no order, so such a row neither loses words nor takes any.  Rows with
    the same ``doc_id`` take nothing from each other.  An empty table gives an
    empty table.
    """
    levels = window_levels(window)
    texts = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    found = None
    for short, long in zip(levels, levels[1:]):
        seen = texts.mapInArrow(_anchors(short, long, levels, found), "doc_id long, hash long")
        # half of a hash is enough to skip nearly all windows that only one document has
        repeated = (seen.groupBy(F.col("hash").bitwiseAND(0xFFFFFFFF).alias("hash")).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                    .where("first < last"))
        found = key_bitmap(repeated, "hash")
        if not found.any():
            break
    if found is not None and not found.any():
        cuts = texts.select("doc_id").limit(0).withColumn("_spots", F.array().cast("array<long>"))
    else:
        cuts = _cuts(texts, levels, found)
    names = [c for c in documents.columns if c not in ("n_words", "n_removed")]
    rows = documents.select(*names).join(cuts, "doc_id", "left")
    schema = rows.select(*names).schema.add("n_words", "long").add("n_removed", "long")
    return rows.select(*names, "_spots").mapInArrow(_cut_words(window, pa_names=schema.names), schema)


def _cuts(texts: DataFrame, levels: list[int], found: np.ndarray | None) -> DataFrame:
    """Per document, the starts of the windows that an earlier document has.

    A batch settles repeats inside itself, so that a passage which a third of
    all documents share reaches the shuffle once per batch.  Settled rows have
    no hash and are spread by their place.
    """
    starts = texts.mapInArrow(_candidates(levels, found), "doc_id long, spot long, hash long")
    starts = starts.select("doc_id", "spot", F.coalesce("hash", F.xxhash64("doc_id", "spot")).alias("key"),
                           F.isnull("hash").alias("settled"))
    first = F.min("doc_id").over(Window.partitionBy("key"))
    return (starts.withColumn("first", first).where("settled or first < doc_id")
            .groupBy("doc_id").agg(F.collect_list("spot").alias("_spots")))


def _smallest_inside(short: np.ndarray, span: int) -> np.ndarray:
    """For each run of ``span`` consecutive values, the place of the smallest."""
    places = np.arange(len(short) - span + 1)
    best = places.copy()
    for offset in range(1, span):
        other = places + offset
        best = np.where(short[other] < short[best], other, best)
    return best


def _open_windows(hashes: np.ndarray, levels: list[int], found: np.ndarray | None, upto: int) -> np.ndarray:
    """Starts of the windows of length ``upto`` whose chosen shorter window repeats."""
    count = len(hashes) - upto + 1
    if count <= 0:
        return np.empty(0, np.int64)
    if found is None:
        return np.arange(count)
    short = levels[levels.index(upto) - 1]
    inside = window_hashes(hashes, short)
    return np.flatnonzero(in_bitmap(found, inside)[_smallest_inside(inside, upto - short + 1)])


def _anchors(short: int, long: int, levels: list[int], found: np.ndarray | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            ids, values = [], []
            for doc_id, text in zip(batch["doc_id"].to_numpy(), batch["text"].to_pylist()):
                hashes = known.of(words_of(text))
                if len(hashes) < long:
                    continue
                inside = window_hashes(hashes, short)
                chosen = np.unique(_smallest_inside(inside, long - short + 1))
                if found is not None:
                    chosen = np.intersect1d(chosen, _open_windows(hashes, levels, found, short))
                chosen = np.unique(inside[chosen])
                ids.append(np.full(len(chosen), doc_id))
                values.append(chosen)
            if ids:
                yield pa.record_batch({"doc_id": np.concatenate(ids).astype(np.int64),
                                       "hash": np.concatenate(values).view(np.int64)})

    return run


def _candidates(levels: list[int], found: np.ndarray | None):
    window = levels[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            ids, spots, values = [], [], []
            for doc_id, text in zip(batch["doc_id"].to_numpy(), batch["text"].to_pylist()):
                hashes = known.of(words_of(text))
                places = _open_windows(hashes, levels, found, window)
                if len(places):
                    ids.append(np.full(len(places), doc_id))
                    spots.append(places | (_mark(text) << 32))
                    values.append(window_hashes(hashes, window)[places])
            if not ids:
                continue
            ids, spots, values = np.concatenate(ids).astype(np.int64), np.concatenate(spots), np.concatenate(values)
            order = np.lexsort((ids, values))
            head = np.r_[True, np.diff(values[order]) != 0]
            settled = np.empty(len(ids), bool)
            settled[order] = ids[order] > ids[order][np.flatnonzero(head)][np.cumsum(head) - 1]
            yield pa.record_batch({"doc_id": ids, "spot": spots, "hash": pa.array(values.view(np.int64), mask=settled)})

    return run


def _mark(text: str) -> int:
    """31 bits of a text, which tell apart different texts under one ``doc_id``."""
    return zlib.crc32(text.encode("utf-8", "surrogatepass")) >> 1


def _cut_words(window: int, pa_names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, spots in zip(batch["text"].to_pylist(), batch["_spots"]):
                words = len(words_of(text))
                cut = None
                if spots.is_valid and text is not None:
                    places = spots.values.to_numpy()
                    places = places[places >> 32 == _mark(text)] & 0xFFFFFFFF
                    steps = np.bincount(places, minlength=words + 1) - np.bincount(places + window, minlength=words + 1)
                    cut = np.cumsum(steps)[:words] > 0
                texts.append(text if cut is None or not cut.any() else _without(text, cut))
                counts.append(words)
                removed.append(0 if cut is None else int(cut.sum()))
            columns = {name: batch[name] for name in batch.schema.names if name != "_spots"}
            columns |= {"text": pa.array(texts, batch["text"].type), "n_words": pa.array(counts, pa.int64()),
                        "n_removed": pa.array(removed, pa.int64())}
            yield pa.record_batch([columns[name] for name in pa_names], names=pa_names)

    return run


def _without(text: str, cut: np.ndarray) -> str:
    parts = _GAPS.split(text.encode("utf-8", "surrogatepass"))
    first = 0 if parts[0] else 2  # leading white space gives an empty part before it
    kept = [i for i, gone in zip(range(first, len(parts), 2), cut) if not gone]
    joined = b"".join((parts[i - 1] if i and n else b"") + parts[i] for n, i in enumerate(kept))
    return joined.decode("utf-8", "surrogatepass")
