"""Packing of tokenized documents into training sequences, in order and with few cuts."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import deque
from collections.abc import Iterator
from functools import cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from newsmarket.llm.words import words_of

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "token_ids array<int>")


def choose_cuts(ends: np.ndarray, penalties: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Cheapest way to every possible cut: its cost and the cut before it.

    ``ends`` are the places where a window may end, from 0 upwards and never
    more than ``size`` apart.  A window costs its padding and the penalty of
    its end.  As padding is ``size`` less the length, the best window start for
    an end has the least cost plus place among those in reach; a queue that
    keeps only candidates in rising order has it in front.
    """
    places = ends.tolist()
    cost, back, reach = [0.0] * len(places), [0] * len(places), [0.0] * len(places)  # reach: cost plus place
    queue: deque[int] = deque([0])
    first = 0
    for j, (end, extra) in enumerate(zip(places[1:], penalties[1:].tolist()), 1):
        while end - places[first] > size:
            queue.popleft()
            first = queue[0]
        back[j] = first
        cost[j] = value = reach[first] + size - end + extra
        reach[j] = value = value + end
        while queue and reach[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
        first = queue[0]
    return np.array(cost), np.array(back)


class WordIds(dict):
    """Token ids of white-space separated words as bytes, remembered up to ``limit`` of them.

    The tokenizer must never join text across white space and must drop the
    space itself; the ids of a text are then those of its words in order.
    Where it also lower-cases and parts letters from marks, a word of Latin
    letters with marks behind it is put together from its two parts, and the
    letters skip the search for normal forms and borders.
    """

    MARKS = b".,;:!?#*$%&"
    ACCENTED = "".join(c for c in map(chr, range(0xC0, 0x100)) if c.isalpha())

    def __init__(self, path: str, limit: int = 500_000):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        self.model = self.tokenizer.model
        added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        within = any(not t.translate(None, self.MARKS + ascii_letters.encode()) for t in added)  # such a word may hold one
        before = self.tokenizer.pre_tokenizer
        self.spelled = {ord(c): "".join(part for part, _ in before.pre_tokenize_str(c)) for c in self.ACCENTED} if before else {}
        self.letters = re.compile(b"(?:[A-Za-z]|%s)+" % b"|".join(c.encode() for c in self.ACCENTED)).fullmatch
        probe = ["Preparation", "THE.", "quizzically?!", "a,", *(f"{c}t{c}." for c in self.ACCENTED)]
        self.parts = not within
        self.parts = self.parts and all(self._from_parts(w.encode()) == self._encoded(w.encode()) for w in probe)
        self.clear()

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.uint32)

    def __missing__(self, word: bytes) -> bytes:
        ids = self._from_parts(word) if self.parts else None
        if ids is None:
            ids = self._encoded(word)
        if len(self) >= self.limit:
            self.clear()
        self[word] = ids
        return ids

    def _encoded(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "surrogatepass")
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _from_parts(self, word: bytes) -> bytes | None:
        """Ids of Latin letters with any marks behind them; None for other words."""
        letters = word.rstrip(self.MARKS)
        if letters.isalpha():  # of bytes, only ASCII letters are
            lower = letters.lower()
        elif self.letters(letters):
            lower = letters.decode().lower().encode()
        else:
            return None
        if len(letters) < len(word):
            return self[lower] + self[word[len(letters):]]
        if lower != word:
            return self[lower]
        text = word.decode()
        tokens = self.model.tokenize(text if text.isascii() else text.translate(self.spelled))
        return array("I", [t.id for t in tokens]).tobytes()


@cache
def word_ids(path: str) -> WordIds:
    """One memory of words per worker process, kept from task to task."""
    return WordIds(path)


class _Stretch:
    """Consecutive tokens that wait to be cut into windows."""

    def __init__(self):
        self.ids: list[np.ndarray] = []
        self.docs: list[tuple] = []  # document, its ids in all, how many of them came before
        self.count = 0

    def add(self, doc_id, total: int, start: int, ids: np.ndarray) -> None:
        self.ids.append(ids)
        self.docs.append((doc_id, total, start))
        self.count += len(ids)


def pack_documents(documents: DataFrame, tokenizer_path: str, size: int = 4096, end_id: int = 2,
                   sentence_ends: tuple[str, ...] = (".", "!", "?"), cut_penalty: float = 8.0,
                   with_ids: bool = True, stretch: int = 1 << 20) -> DataFrame:
    """Cut the stream of all documents' tokens into sequences of at most ``size``.

    Each text's ids are followed by ``end_id``.  Documents keep their order in
    the input partition, and dynamic programming chooses the window ends: after
    a document, or after a sentence for ``cut_penalty``, so that padding and
    penalties are least.  Where no sentence ends within a window's reach, a
    document is cut anyway.  No token is dropped.  Returns one row per piece of
    a document in a sequence; ``sequence_id`` is unique and ``offset`` is the
    piece's place in its sequence.  Sequences are to be padded to ``size``,
    but those of a power of two can stay as they are: the last tokens of a
    partition are cut into such lengths.

    A null or empty text is one piece with only ``end_id``.  Repeated rows are
    packed each.  Columns other than ``doc_id`` and ``text`` are not used.
    Memory holds one ``stretch`` of tokens and the longest document.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(tokenizer_path)
        enders = [known.tokenizer.token_to_id(mark + tail) for mark in sentence_ends for tail in ("</w>", "")]
        enders = np.array([i for i in enders if i is not None], np.uint32)
        sequence = TaskContext.get().partitionId() << 33
        waiting = _Stretch()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.append(known.of(words_of(text)), np.uint32(end_id))
                waiting.add(doc_id, len(ids), 0, ids)
                if waiting.count >= stretch:
                    cuts = _window_ends(waiting, enders, size, cut_penalty)
                    pieces, waiting = _pieces(waiting, cuts, sequence, with_ids)
                    sequence += len(cuts)
                    yield pieces
        if waiting.count:
            cuts = _window_ends(waiting, enders, size, cut_penalty)
            rest = waiting.count - (cuts[-1] if cuts else 0)
            while rest:
                cuts.append((cuts[-1] if cuts else 0) + (1 << rest.bit_length() - 1))
                rest = waiting.count - cuts[-1]
            yield _pieces(waiting, cuts, sequence, with_ids)[0]

    return documents.select("doc_id", "text").mapInArrow(run, PIECES if with_ids else PIECES.rsplit(",", 1)[0])


def _window_ends(waiting: _Stretch, enders: np.ndarray, size: int, cut_penalty: float) -> list[int]:
    """Ends of all windows but the last, which isn't full yet."""
    doc_ends = np.cumsum([len(x) for x in waiting.ids])
    sentence = np.flatnonzero(np.isin(np.concatenate(waiting.ids), enders)) + 1
    ends = np.union1d(np.r_[0, sentence], doc_ends)
    gaps = np.flatnonzero(np.diff(ends) > size)
    forced = [np.arange(ends[i] + size, ends[i + 1], size) for i in gaps]
    if forced:
        ends = np.union1d(ends, np.concatenate(forced))
    cost, back = choose_cuts(ends, np.where(np.isin(ends, doc_ends), 0.0, cut_penalty), size)
    near = np.flatnonzero(ends > waiting.count - size)
    at = int(near[np.argmin(cost[near] + ends[near])])
    cuts = []
    while at:
        cuts.append(int(ends[at]))
        at = int(back[at])
    return cuts[::-1]


def _pieces(waiting: _Stretch, cuts: list[int], sequence: int, with_ids: bool) -> tuple[pa.RecordBatch, _Stretch]:
    """Rows for the tokens before the last cut, and the rest."""
    rows, rest = [], _Stretch()
    place, window, begun = 0, 0, 0
    for (doc_id, total, start), ids in zip(waiting.docs, waiting.ids):
        at = 0
        while at < len(ids) and window < len(cuts):
            length = min(len(ids) - at, cuts[window] - place)
            part = ids[at : at + length]
            rows.append((doc_id, start + at, length, zlib.crc32(part.astype("<u4").tobytes()), total,
                         sequence + window, place - begun, part if with_ids else None))
            at += length
            place += length
            if place == cuts[window]:
                begun, window = place, window + 1
        if at < len(ids):
            rest.add(doc_id, total, start + at, ids[at:])
    columns = list(zip(*rows)) or [()] * 8
    names = [x.split()[0] for x in PIECES.split(", ")]
    data = {name: pa.array(column, pa.int64()) for name, column in zip(names[:7], columns)}
    if with_ids:
        data["token_ids"] = pa.array([x.astype(np.int32) for x in columns[7]], pa.list_(pa.int32()))
    return pa.record_batch(data), rest
