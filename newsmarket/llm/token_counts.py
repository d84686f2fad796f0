"""Token counts of a byte-pair vocabulary, by merging many words at once in arrays."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newsmarket.llm.words import words_of


def merge_counts(symbols: np.ndarray, sizes: np.ndarray, pairs: np.ndarray, ranks: np.ndarray, merged: np.ndarray) -> np.ndarray:
    """How many symbols of each sequence are left when no pair can be merged.

    ``symbols`` holds all sequences one after the other, ``sizes`` their
    lengths.  ``pairs`` are the sorted keys ``left << 32 | right`` with their
    ``ranks`` and ``merged`` symbols.  In each round every sequence merges its
    own lowest-ranked pair, wherever it occurs.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    left = sizes.copy()
    none = np.iinfo(np.int64).max
    while len(symbols) > 1:
        keys = symbols[:-1] << 32 | symbols[1:]
        spot = np.minimum(np.searchsorted(pairs, keys), len(pairs) - 1)
        rank = np.where((pairs[spot] == keys) & (owner[:-1] == owner[1:]), ranks[spot], none)
        best = np.full(len(sizes), none)
        np.minimum.at(best, owner[:-1], rank)
        hit = (rank != none) & (rank == best[owner[:-1]])
        if not hit.any():
            break
        places = np.flatnonzero(hit)
        run = np.cumsum(np.r_[True, np.diff(places) > 1])  # in a run such as a-a-a every other pair merges
        nth = np.arange(len(places)) - np.searchsorted(run, run)
        places = places[nth % 2 == 0]
        symbols = symbols.copy()
        symbols[places] = merged[spot[places]]
        stay = np.ones(len(symbols), bool)
        stay[places + 1] = False
        left = left - np.bincount(owner[places], minlength=len(sizes))
        # a sequence without a pair left is finished and needs no further round
        stay &= best[owner] != none
        symbols, owner = symbols[stay], owner[stay]
    return left


class WordTokens(dict):
    """Token counts of white-space separated words, remembered up to ``limit`` of them.

    The vocabulary must belong to a tokenizer that never joins text across
    white space and drops the space itself; the count of a text is then the
    sum over its words.  The tokenizer's own normalizer and splitter cut a word
    into pre-tokens, and strings of its added tokens count as one token.
    """

    def __init__(self, path: str, limit: int = 1_000_000):
        super().__init__()
        self.limit = limit
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.tokenizer, model = Tokenizer.from_file(path), spec["model"]
        self.vocabulary, self.end = model["vocab"], model["end_of_word_suffix"] or ""
        added = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        ids = self.vocabulary
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pairs, self.ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)[order]

    def learn(self, words: set[bytes]) -> None:
        """Count the tokens of words not seen before, all together."""
        if len(self) + len(words) > self.limit:
            self.clear()
        words = [w for w in words if w not in self]
        owner, symbols, sizes = [], [], []
        fixed = np.zeros(len(words), np.int64)
        for i, word in enumerate(words):
            text = word.decode("utf-8", "surrogatepass")
            fixed[i] = len(self.added.findall(text))
            for part in self.added.split(text):
                for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(part)):
                    found = [self.vocabulary.get(c) for c in (*piece[:-1], piece[-1] + self.end)]
                    found = [s for s in found if s is not None]
                    owner.append(i)
                    symbols += found
                    sizes.append(len(found))
        if sizes:
            left = merge_counts(np.array(symbols, np.int64), np.array(sizes), self.pairs, self.ranks, self.merged)
            fixed += np.bincount(owner, weights=left, minlength=len(words)).astype(np.int64)
        self.update(zip(words, fixed.tolist()))


@cache
def word_tokens(path: str) -> WordTokens:
    """One memory of words per worker process, kept from task to task."""
    return WordTokens(path)


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to each document.

    Whole texts are counted, without begin or end tokens.  A null text counts
    as empty.  Columns of these names are replaced.  Every node must have the
    tokenizer file at ``tokenizer_path``.
    """
    @F.arrow_udf("long")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = word_tokens(tokenizer_path)
        for texts in batches:
            counts = []
            for text in texts.to_pylist():
                words = words_of(text)
                try:
                    counts.append(sum(map(known.__getitem__, words)))
                except KeyError:
                    known.learn(set(words))
                    counts.append(sum(map(known.__getitem__, words)))
            yield pa.array(counts, pa.int64())

    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return (documents.withColumns({"n_bytes": size, "n_tokens": tokens("text")})
            .withColumn("over_limit", F.col("n_tokens") > limit))
