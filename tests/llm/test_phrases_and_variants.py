"""Phrases, spelling variants and personal data against plain Python, on small invented rows."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newsmarket.llm.personal_data import (FORMATS, KINDS, find_personal_data, labelled_places, spans_text)
from newsmarket.llm.phrase_counts import _leaf_totals, _word_counts, count_phrases, phrase_collocations
from newsmarket.llm.spelling_forms import count_words, spelling_forms, text_words

SCHEMA = "doc_id long, text string, lang string, word string, n long, a long, row string, id string, key string"


def table(spark, rows):
    return spark.createDataFrame([(i, text, lang, "x", 1, 2, "y", "z", "k") for i, (text, lang) in enumerate(rows)], SCHEMA)


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Few words in many orders, so that phrases repeat, with odd texts among them."""
    rng = random.Random(3)
    words = "new york city hall of the Deutsche Bahn é x, y. z; night night night".split()
    texts = [(" ".join(rng.choice(words) for _ in range(rng.randrange(60))), rng.choice(["en", "de", None])) for _ in range(120)]
    texts += [("New York City Hall\tof the\nnew york", "en")] * 30
    texts += [(None, "en"), ("", None), (" ,.;\n", "fr"), ("one", "fr"), ("a b " * 20_000, "fr"), ("es en", "en"), ("en es", "es")]
    return texts


def plain_phrases(rows, least, top):
    counts, totals, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, found in counts.items():
        chosen = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = {q[i : i + size] for q, a in chosen.items() for size in range(2, len(q)) for i in range(len(q) - size + 1)
                  if 100 * a >= 80 * found[q[i : i + size]]}
        ranked = []
        for p in chosen.keys() - inside:
            score, k = min((2_000_000 * found[p] // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -found[p], " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("top", [2000, 7])
def test_phrases_match_plain_counts(spark, rows, top):
    documents = table(spark, rows).repartition(3)
    assert sorted(map(tuple, phrase_collocations(documents, 5, top).collect())) == plain_phrases(rows, 5, top)


def test_phrases_of_small_groups_match_those_of_one_group(spark, rows):
    """With a tiny budget common pairs are dealt to several groups."""
    texts = table(spark, rows).select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = _word_counts(texts).where("word is not null and n >= 5").cache()
    one, many = (set(map(tuple, count_phrases(texts, words, 5, budget).collect())) for budget in (1_000_000, 20))
    assert one == many and one


def test_groups_keep_rare_phrases_only_where_others_may_add_to_them():
    rows = {"w1": [1, 1, 1, 5], "w2": [2, 2, 2, 6], "w3": [3, 3, 0, 7], "w4": [4, 9, 0, 8], "n": [2, 1, 1, 1]}
    suffixes = pa.table({name: pa.array(values, pa.int64()) for name, values in rows.items()})
    whole, shared = (_leaf_totals(2, last_whole=0)((pa.scalar(part),), suffixes).to_pylist() for part in (0, 1))
    frequent = {(1, 2, 0, 0, 4), (1, 2, 3, 0, 3), (1, 2, 3, 4, 2)}
    assert {tuple(r.values()) for r in whole} == frequent
    assert {tuple(r.values()) for r in shared} == frequent | {(5, 6, 0, 0, 1), (5, 6, 7, 0, 1)}


def test_rare_words_are_left_out_before_words_are_named(spark):
    texts = spark.createDataFrame([("en", "a b a."), ("en", "a é é"), ("de", "a"), ("de", None)], "lang string, text string")
    every = {(r["lang"], r["word"], r["n"]): r["key"] for r in _word_counts(texts).collect()}
    assert every.keys() == {("en", "a", 3), ("en", "b", 1), ("en", "é", 2), ("en", None, 6), ("de", "a", 1), ("de", None, 1)}
    assert len(set(every.values())) == 5 and every["en", None, 6] == 0
    frequent = {(r["lang"], r["word"], r["n"]): r["key"] for r in _word_counts(texts, 2).collect()}
    assert frequent == {row: key for row, key in every.items() if row[1] is None or row[2] >= 2}


def test_no_phrases_in_an_empty_table(spark):
    assert phrase_collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def plain_forms(counts):
    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    around = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for word, others in around.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 2 * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(around[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("part_words", [200_000, 7])
def test_spelling_forms_match_all_pairs(spark, part_words):
    rng = random.Random(8)
    words = {"".join(rng.choice("aabé") for _ in range(rng.randrange(1, 8))): rng.choice([3, 3, 6, 12, 40, 90]) for _ in range(250)}
    words |= {"a" * 3000: 5, "a" * 3001: 10, "b" + "a" * 3000: 20, "": 4}
    got = spelling_forms(spark.createDataFrame([(w, n, "x") for w, n in words.items()], "word string, n long, id string"), part_words)
    assert {tuple(r) for r in got.collect()} == plain_forms(words)


def test_words_are_runs_of_letters(spark):
    rows = [("École ECOLE école's x2y straße", "fr"), (None, None), ("", "fr"), ("...", "fr"), ("ecole" * 4000, None)]
    words = text_words(table(spark, rows))
    want = Counter(w for text, _ in rows for w in re.findall("[A-Za-zÀ-ÿ]+", ascii_lower(text)))
    assert Counter(r["word"] for r in words.collect()) == want
    assert {tuple(r) for r in count_words(words, letters=5, least=1).collect()} == {(w, n) for w, n in want.items() if len(w) >= 5}
    empty = count_words(text_words(spark.createDataFrame([], SCHEMA)))
    assert spelling_forms(empty).count() == 0


def plain_formats(text):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    def luhn(number):
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
        return sum(v - 9 if v > 9 else v for v in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(KINDS.index(kind), m.start(), m.end()) for kind, (pattern, good) in rules.items()
            for m in re.finditer(pattern, text or "") if good(m)]


def test_proven_spans_match_plain_patterns(spark):
    """Invented addresses and numbers, whole, broken and side by side."""
    rng = random.Random(4)
    bits = ["a.b@c.de", "a@b.c_d@e.f", "@", "1.2.3.4", "1.2.3.4.5.6.7.8", "256.1.1.1", "0001.002.03.0255", "4111 1111 1111 1111",
            "4111111111111111", "4111-1111-1111-1112", "+49 (030) 123-456", "+1 ", "+", "é", "😀", "x", " ", "\n", "-", "12"]
    rows = [("".join(rng.choice(bits) for _ in range(rng.randrange(12))), "en") for _ in range(150)]
    rows += [(None, None), ("", "en"), ("a" * 30_000 + "@b.de", "en"), ("1" * 20_000, "en"), ("7 " * 20_000, "en"), rows[5], rows[5]]
    found = find_personal_data(table(spark, rows)).collect()
    assert len(found) == len(rows)
    for row in found:
        assert [tuple(s) for s in row["base"]] == plain_formats(rows[row["doc_id"]][0])
        taken = [(s["start"], s["end"]) for s in row["base"]]
        assert all(s["end"] <= a or s["start"] >= b for s in row["added"] for a, b in taken)
    assert find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0


def test_trees_find_what_no_format_proves_and_leave_figures_alone(spark):
    """All values are made up for the test."""
    private = ["pay with 4845168114407320 now", "token = \"9233a8ecf7c5b09fe5949719b6b82bc439e9329b\"", "ring (020) 555-7713 later",
               "write to ann.lee [at] example dot org", "card 1234 5678 9012 3456 was used"]
    public = ["on 2019-05-02 it rose", "the years 2019-2020", "a total of 1 250 000 people", "ISBN 978-3-16-148410-0", "version 3.0",
              "we met at noon. It rained", "a-very-long-compound-name-without-figures", "between 01.02.2019 and 03.04.2019"]
    found = find_personal_data(table(spark, [(t, "en") for t in private + public])).orderBy("doc_id").collect()
    assert [bool(r["added"]) for r in found] == [True] * len(private) + [False] * len(public)


def test_spans_are_written_as_kind_start_end(spark):
    spans = F.expr("array(named_struct('kind', 0, 'start', 3, 'end', 9), named_struct('kind', 4, 'start', 12, 'end', 40))")
    assert spark.range(1).select(spans_text(spans)).first()[0] == "email:3:9,secret:12:40"
    assert list(FORMATS) == ["email", "ip", "card", "phone"] == list(KINDS[:4])


def test_examples_hold_both_labels_for_every_proposal(spark):
    kinds = labelled_places(spark, 1500).groupBy("source").agg(F.count_distinct("label").alias("n")).collect()
    assert {r["source"]: r["n"] for r in kinds} == dict.fromkeys(["run", "local", "number", "secret", "address"], 2)
