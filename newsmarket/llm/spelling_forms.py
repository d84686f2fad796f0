"""Spelling variants: words one letter apart, and the common form that each rare one belongs to.

Two words are one letter apart when, around one place, they have the same
beginning and the same rest.  Beginnings are nodes of a trie of the words and
rests are nodes of a trie of the reversed words, so both get whole numbers and
a dictionary of number pairs finds the neighbours exactly.
"""

from __future__ import annotations

from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmarket.session import stage

PART_WORDS = 200_000  # that one task numbers at a time
_LETTERS = r"([A-Za-zÀ-ÿ]+)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LOCAL = 1 << 31      # node numbers from here on were given inside a part


def text_words(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters of every whole text, A-Z in lower case."""
    return documents.select("doc_id", F.explode(
        F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(_LETTERS), 1)).alias("word"))


def count_words(words: DataFrame, letters: int = 5, least: int = 3) -> DataFrame:
    """``word`` and its count ``n``, for words of enough letters that occur often enough."""
    return (words.where(F.char_length("word") >= letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least))


def spelling_forms(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """For each word the near word that it is probably a variant of, and where such steps end.

    ``words`` holds distinct, not null ``word`` with a count ``n``.  Two are near if
    one letter inserted, deleted or replaced turns one into the other.  The
    ``form`` of a word is its most frequent near word (the first in code-point
    order among equals) if that is at least twice as frequent, else null; ``root``
    is where a chain of forms ends, the word itself if it has none.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` (near words) and ``form_n``
    (the form's count).  An empty table gives no rows.  Nothing depends on how
    many words share a beginning: a pair of numbers fits at most one word for
    each letter of the alphabet, and one without the letter.
    """
    words = stage(words.select("word", "n"), "words")
    parts = words.count() // part_words + 1
    begins = _trie_nodes(words, F.col("word"), parts).toDF("word", "id", "begins")
    rests = _trie_nodes(words, F.reverse("word"), parts).select(F.reverse("word").alias("word"), F.col("nodes").alias("rests"))
    words = stage(words.join(begins, "word").join(rests, "word"), "trie-nodes")
    best = stage(_near_words(words), "near-words")
    names = words.select("id", "word", "n")
    forms = stage(names.join(best, "id").where("best.n >= 2 * n").select("id", F.expr("-best.back").alias("form")), "forms")
    ends = _chain_ends(forms)
    return (names.join(best.select("id", "n_near"), "id", "left").join(forms, "id", "left").join(ends, "id", "left")
            .join(names.toDF("form", "form_word", "form_n"), "form", "left")
            .join(names.toDF("root", "root_word", "root_n"), "root", "left")
            .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))


def _trie_nodes(words: DataFrame, spelling: Column, parts: int) -> DataFrame:
    """``word`` as spelled, its number ``id`` in sorted order and the numbers of all its beginnings.

    Sorted words are numbered in parts.  A beginning that goes on into the next
    part is one of the part's last word, so the last words, one a part, settle
    those numbers for all parts.
    """
    spelled = stage(words.select(spelling.alias("word")).repartitionByRange(parts, "word")
                    .withColumn("part", F.spark_partition_id()), "sorted-words")
    lasts = [r["last"] for r in spelled.groupBy("part").agg(F.max("word").alias("last")).orderBy("last").collect()]
    paths: list[list[int]] = []
    for part, last in enumerate(lasts):
        shared = _shared(last, lasts[part - 1]) if part else 0
        known = paths[-1][: shared + 1] if part else [0]
        paths.append(known + [(part + 1 << 32) + depth for depth in range(len(known), len(last) + 1)])

    def number(group: pa.Table) -> pa.Table:
        spellings = sorted(group["word"].to_pylist())
        part = bisect_left(lasts, spellings[-1])
        anchors = [(lasts[i], paths[i]) for i in (part - 1, part) if i >= 0]
        path, previous, given, nodes = [0], "", (part + 1 << 32) + _LOCAL, []
        for word in spellings:
            path = path[: _shared(word, previous) + 1]
            for last, known in anchors:
                path += known[len(path) : _shared(word, last) + 1]
            fresh = len(word) + 1 - len(path)
            path += range(given, given + fresh)
            given, previous = given + fresh, word
            nodes.append(path)
        ids = range(part << 32, (part << 32) + len(spellings))
        return pa.table({"word": spellings, "id": pa.array(ids, pa.int64()), "nodes": pa.array(nodes, pa.list_(pa.int64()))})

    return spelled.groupBy("part").applyInArrow(number, "word string, id long, nodes array<long>")


def _shared(a: str, b: str) -> int:
    """How many letters two words have in common at their beginning."""
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return i
    return min(len(a), len(b))


def _near_words(words: DataFrame) -> DataFrame:
    """``id``, ``n_near`` and ``best`` (``n`` and minus the id, in ``back``) of words that have a near one.

    A word stands in the dictionary whole, split at each place, and with each
    letter skipped.  Two words that skip a letter there have another letter in
    its place; one that skips it and a whole one differ by that letter.  Skipping
    any letter of a run like ``ll`` leaves the same word, so only the first counts
    for that.
    """
    length = F.char_length("word")
    whole = F.transform(F.sequence(F.lit(0), length), lambda i: F.struct(
        F.get("begins", i).alias("begin"), F.get("rests", length - i).alias("rest"), F.lit("whole").alias("role")))
    repeats = lambda i: (i > 0) & (F.substring("word", i, F.lit(1)) == F.substring("word", i + 1, F.lit(1)))
    skips = F.transform(F.sequence(F.lit(0), length), lambda i: F.struct(
        F.get("begins", i).alias("begin"), F.get("rests", length - i - 1).alias("rest"),
        F.when(repeats(i), "again").otherwise("skip").alias("role")))
    places = words.select("id", "n", F.inline(F.concat(whole, F.slice(skips, F.lit(1), length))))
    met = (places.groupBy("begin", "rest").agg(F.collect_list(F.struct("id", "n", "role")).alias("members"))
           .where(F.size("members") > 1).select("members", F.inline("members")))
    near = F.filter("members", lambda other: (other["id"] != F.col("id")) & F.when(
        F.col("role") == "whole", other["role"] == "skip").when(F.col("role") == "again", other["role"] != "whole").otherwise(True))
    best = F.array_max(F.transform(near, lambda other: F.struct(other["n"].alias("n"), (-other["id"]).alias("back"))))
    return (met.select("id", F.size(near).alias("size"), best.alias("best")).where("size > 0")
            .groupBy("id").agg(F.sum("size").alias("n_near"), F.max("best").alias("best")))


def _chain_ends(forms: DataFrame) -> DataFrame:
    """``id`` and ``root``: where the steps from ``id`` to ``form`` end.

    Every step at least doubles the count, so chains are short; each round
    doubles the number of steps taken.
    """
    ends = forms.toDF("id", "root")
    while True:
        further = ends.toDF("root", "further")
        taken = stage(ends.join(further, "root", "left").select("id", F.coalesce("further", "root").alias("root"), "further"),
                      "chain-ends")
        ends = taken.select("id", "root")
        if taken.where("further is not null").isEmpty():
            return ends
