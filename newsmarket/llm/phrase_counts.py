"""Phrases whose words keep together, from exact counts of all runs of up to four words.

Every place in a text starts a suffix.  The suffixes are dealt into groups by
their first words so that each group fits in memory.  A group sorts its
suffixes, which lays out the top four levels of its part of a suffix tree, and
reads how often a phrase occurs from the total of the leaves below its node.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsmarket.llm.bitmaps import in_bitmap, key_bitmap
from newsmarket.llm.words import WordHashes, mix
from newsmarket.session import stage

WORDS = ("w1", "w2", "w3", "w4")  # columns of a phrase; 0 where it is shorter
GROUP_SUFFIXES = 200_000          # the memory budget of a group
_CHUNK_WORDS = 2_000_000          # that a task works on at once
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STOP = np.uint64(xxhash.xxh3_64_intdigest(b"."))

# A-Z in lower case; every character that ends a piece becomes a full stop.
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz.........")


def phrase_collocations(documents: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """The phrases of two to four words that keep together most, by language.

    Texts are cut into pieces at punctuation and line ends; a phrase lies in one
    piece.  It is a candidate if it occurs ``least`` times.  Cut in two, it scores
    2,000,000 times its count over the sum of its parts' counts, rounded down, and
    its worst cut counts.  It is left out if a longer candidate holds it and
    occurs at least 80 % as often.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (its
    parts' counts), ``n`` (all words of the language) and ``score`` for the first
    ``top`` phrases of each language.  A null ``lang`` counts as ``und``, a null text
    as empty; an empty table gives no rows.  Words are told apart by 64-bit hashes.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counted = stage(_word_counts(texts, least), "word-counts")
    words = counted.where("word is not null")
    phrases = stage(count_phrases(texts, words, least), "phrases")
    best = _scored(_not_inside_others(phrases), phrases, words)
    for share in (F.pmod("id", F.lit(256)), F.lit(0)):  # ties stay until their words are known
        order = Window.partitionBy("lang", share).orderBy(F.desc("score"), F.desc("a"))
        best = best.withColumn("place", F.rank().over(order)).where(F.col("place") <= top)
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"])
    spelled = (best.select("id", "lang", "a", "l", "r", "score", F.posexplode(F.array(*WORDS)).alias("at", "key"))
               .join(words.select("key", "word"), "key").groupBy("id", "lang", "a", "l", "r", "score")
               .agg(F.array_join(in_order, " ").alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (spelled.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .join(counted.where("word is null").select("lang", "n"), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def _tokens(text: str | None) -> list[bytes]:
    """The words of a text, with a full stop wherever a piece ends."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).replace(b".", b" . ").split()


def _keys(hashes: np.ndarray, lang: str) -> np.ndarray:
    """Names of a language's words; 0 stands for the end of a piece."""
    keys = mix(hashes * _STEP ^ np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))) | np.uint64(1)
    return np.where(hashes == _STOP, np.uint64(0), keys)


def _word_counts(texts: DataFrame, least: int = 1) -> DataFrame:
    """``lang``, ``word``, its count ``n`` of ``least`` or more and its name ``key``; a row without a word counts them all."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                found.setdefault(lang, Counter()).update(_tokens(text.as_py()))
                if len(found[lang]) > _CHUNK_WORDS // 4:
                    yield told(lang, found.pop(lang))
        for lang, counts in found.items():
            yield told(lang, counts)

    def told(lang: str, counts: Counter) -> pa.RecordBatch:
        counts.pop(b".", None)
        return pa.record_batch({
            "lang": pa.array([lang] * (len(counts) + 1)), "word": pa.array([*counts, None], pa.binary()),
            "n": pa.array([*counts.values(), counts.total()], pa.int64())})

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, words = np.array(batch["lang"].to_pylist(), object), batch["word"].to_pylist()
            hashes = np.array([_STOP if word is None else xxhash.xxh3_64_intdigest(word) for word in words], np.uint64)
            keys = np.zeros(len(words), np.uint64)
            for lang in set(langs):
                keys[langs == lang] = _keys(hashes[langs == lang], lang)
            yield batch.append_column("key", pa.array(keys.view(np.int64)))

    rows = texts.mapInArrow(count, "lang string, word binary, n long")
    counted = rows.groupBy("lang", F.col("word").cast("string").alias("word")).agg(F.sum("n").alias("n"))
    # only words that stay are named, so that names aren't shuffled
    return counted.where(F.col("word").isNull() | (F.col("n") >= least)).mapInArrow(
        name, "lang string, word string, n long, key long")


def count_phrases(texts: DataFrame, words: DataFrame, least: int, budget: int = GROUP_SUFFIXES) -> DataFrame:
    """Phrases of two to four words (``w1`` to ``w4``) that occur ``least`` times, with their count ``a``.

    A suffix ends before the first word or pair of words that is rarer than
    that.  Pairs decide the group.  A pair with more suffixes than the budget is
    extended: its suffixes are dealt to several groups by their further words,
    and the groups' totals for one phrase are added up.  All other totals are
    final, so rarer phrases end in their group.
    """
    context = texts.sparkSession.sparkContext
    word_bits = context.broadcast(key_bitmap(words, "key", _bitmap_bits(words)))
    pairs = stage(texts.mapInArrow(_pairs(word_bits), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
                  .where(F.col("n") >= least), "word-pairs")
    groups, *extended = _group_plan(pairs, budget)
    plan = context.broadcast((key_bitmap(pairs, "pair", _bitmap_bits(pairs)), groups, *extended))
    row = ", ".join(f"{w} long" for w in WORDS)
    suffixes = texts.mapInArrow(_suffixes(word_bits, plan), f"part long, {row}, n long")
    totals = suffixes.groupBy("part").applyInArrow(_leaf_totals(least, int(groups[-1])), f"{row}, n long")
    return totals.groupBy(*WORDS).agg(F.sum("n").alias("a")).where(F.col("a") >= least)


def _bitmap_bits(keys: DataFrame) -> int:
    """Eight bits a key, up to 32 MB; a fuller bitmap lets more rows pass but loses none."""
    return min(28, max(16, (8 * keys.count()).bit_length()))


def _group_plan(pairs: DataFrame, budget: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which group each slot of word pairs goes to, and the pairs that need several groups.

    Both are at most a few entries for each budget's worth of suffixes.
    """
    total = pairs.agg(F.sum("n")).first()[0] or 0
    slots = 1 << min(22, max(6, (8 * total // budget).bit_length()))
    light = (pairs.where(F.col("n") <= budget).groupBy(F.pmod("pair", F.lit(slots)).alias("slot"))
             .agg(F.sum("n").alias("n")).toArrow().to_pandas())
    sizes = np.zeros(slots, np.int64)
    sizes[light["slot"]] = light["n"]
    groups = (np.cumsum(sizes) - sizes) // budget
    heavy = pairs.where(F.col("n") > budget).toArrow().to_pandas()
    names, spans = heavy["pair"].to_numpy(np.int64), heavy["n"].to_numpy(np.int64) // budget + 1
    order = np.argsort(names)
    names, spans = names[order], spans[order]
    return groups, names, spans, groups[-1] + 1 + np.cumsum(spans) - spans


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The word names of many texts in a row, each text followed by the end of a piece."""
    known, held, size = WordHashes(), [], 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            held += [_keys(known.of(_tokens(text.as_py())), lang), np.zeros(1, np.uint64)]
            size += len(held[-2]) + 1
            if size > _CHUNK_WORDS:
                yield np.concatenate(held)
                held, size = [], 0
    if held:
        yield np.concatenate(held)


def _frequent_pairs(keys: np.ndarray, word_bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where two frequent words follow each other, and the names of those pairs."""
    good = (keys != 0) & in_bitmap(word_bits, keys)
    places = np.flatnonzero(good[:-1] & good[1:])
    return places, mix(keys[places] * _STEP + keys[places + 1])


def _pairs(word_bits):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys in _chunks(batches):
            pairs, counts = np.unique(_frequent_pairs(keys, word_bits.value)[1], return_counts=True)
            yield pa.record_batch({"pair": pa.array(pairs.view(np.int64)), "n": pa.array(counts, pa.int64())})

    return run


def _suffixes(word_bits, plan):
    """The suffixes of each task, equal ones added up, with the group they belong to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_bits, groups, heavy, spans, starts = plan.value
        for keys in _chunks(batches):
            places, pairs = _frequent_pairs(keys, word_bits.value)
            stay = in_bitmap(pair_bits, pairs)
            places, pairs = places[stay], pairs[stay]
            goes_on = np.zeros(len(keys) + 2, bool)
            goes_on[places] = True
            third = goes_on[places + 1]
            fourth = third & goes_on[places + 2]
            padded = np.append(keys, np.zeros(2, np.uint64))
            w3 = np.where(third, padded[places + 2], np.uint64(0))
            w4 = np.where(fourth, padded[np.minimum(places + 3, len(keys))], np.uint64(0))
            names = mix(mix(pairs + w3) * _STEP + w4)
            names, first, counts = np.unique(names, return_index=True, return_counts=True)
            places, pairs = places[first], pairs[first].view(np.int64)
            by_pair = np.argsort(pairs)  # rows that begin alike compress better side by side
            names, first, counts, places, pairs = (x[by_pair] for x in (names, first, counts, places, pairs))
            part = groups[pairs & (len(groups) - 1)]
            if len(heavy):
                spot = np.minimum(np.searchsorted(heavy, pairs), len(heavy) - 1)
                dealt = starts[spot] + (names % spans[spot].astype(np.uint64)).astype(np.int64)
                part = np.where(heavy[spot] == pairs, dealt, part)
            columns = [keys[places], keys[places + 1], w3[first], w4[first]]
            yield pa.record_batch({"part": pa.array(part)} | {w: pa.array(c.view(np.int64)) for w, c in zip(WORDS, columns)}
                                  | {"n": pa.array(counts, pa.int64())})

    return run


def _leaf_totals(least: int, last_whole: int):
    """Counts of all phrases that a group's suffixes start with, without those known to be rarer than ``least``.

    Groups up to ``last_whole`` have all suffixes of their pairs.  Beyond it only
    equal suffixes are sure to share a group, so only phrases of full length are counted to the end.
    """
    def run(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        columns = [group[w].to_numpy() for w in WORDS]
        order = np.lexsort(columns[::-1])
        columns, leaves = [c[order] for c in columns], group["n"].to_numpy()[order]
        new = np.r_[True, np.zeros(len(order) - 1, bool)]
        out = []
        for depth, column in enumerate(columns, 1):
            new[1:] |= column[1:] != column[:-1]  # a node starts where any of its words changes
            if depth > 1:
                starts = np.flatnonzero(new)
                totals = np.add.reduceat(leaves, starts)
                final = depth == len(WORDS) or key[0].as_py() <= last_whole
                stay = (column[starts] != 0) & (totals >= (least if final else 1))
                starts, totals = starts[stay], totals[stay]
                node = [c[starts] if i < depth else np.zeros(len(starts), np.int64) for i, c in enumerate(columns)]
                out.append(pa.table([*node, totals], names=[*WORDS, "n"]))
        return pa.concat_tables(out)

    return run


def _name(*words: Column | str) -> Column:
    """One name for a phrase of up to four words."""
    return F.xxhash64(*words, *[F.lit(0).cast("long")] * (len(WORDS) - len(words)))


def _by_length(pick) -> Column:
    """``pick(words)`` of the words that a phrase has."""
    return F.when(F.col("w3") == 0, pick(WORDS[:2])).when(F.col("w4") == 0, pick(WORDS[:3])).otherwise(pick(WORDS))


def _not_inside_others(phrases: DataFrame) -> DataFrame:
    """Phrases that no longer one holds nearly as often.

    A phrase inside a much longer one lies in one that is a single word longer
    and at least as frequent, so only those are compared.
    """
    inner = _by_length(lambda w: F.array(_name(*w[:-1]), _name(*w[1:])))
    longer = (phrases.where("w3 <> 0").select("a", F.explode(inner).alias("id"))
              .groupBy("id").agg(F.max("a").alias("longer")))
    return (phrases.withColumn("id", _name(*WORDS)).join(longer, "id", "left")
            .where("longer is null or 100 * longer < 80 * a").drop("longer"))


def _scored(chosen: DataFrame, phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Each chosen phrase with its language, score and the parts of its worst cut."""
    counts = phrases.select(_name(*WORDS).alias("part"), F.col("a").alias("count")).union(
        words.select(_name("key"), "n"))
    cuts = _by_length(lambda w: F.array(*[
        F.struct(F.lit(k).alias("k"), _name(*w[:k]).alias("first"), _name(*w[k:]).alias("rest")) for k in range(1, len(w))]))
    cut = (chosen.select("id", "a", F.inline(cuts))
           .join(counts.toDF("first", "l"), "first").join(counts.toDF("rest", "r"), "rest")
           .withColumn("score", F.expr("2000000 * cast(a as decimal(20, 0)) div (l + r)")))
    worst = cut.groupBy("id").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return (chosen.join(worst, "id").join(words.select(F.col("key").alias("w1"), "lang"), "w1")
            .select("id", "lang", "a", "cut.l", "cut.r", "cut.score", *WORDS))
