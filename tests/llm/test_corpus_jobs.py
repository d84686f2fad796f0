"""Each corpus operator against a plain Python version, on small rows with nulls, repeats and odd texts."""

import os
import random
import re
from collections import Counter
from urllib.parse import urljoin

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newsmarket.llm.components import connected_components
from newsmarket.llm.line_rules import apply_line_rules, good_lines
from newsmarket.llm.packed_sequences import WordIds, pack_documents
from newsmarket.llm.paragraph_prints import combine_prints, print_likeness, text_print, with_next_row
from newsmarket.llm import perplexity_filter, similar_documents as similar
from newsmarket.llm.perplexity_filter import count_grams, gram_probabilities, judge_quality
from newsmarket.llm.repeated_passages import remove_repeated_passages, window_levels
from newsmarket.llm.similar_documents import similar_documents
from newsmarket.llm.slot_shards import (load_slot_map, plan_slot_map, save_slot_map, shard_documents, slot_sizes)
from newsmarket.llm.source_mix import mix_sources, repeat_by_copies
from newsmarket.llm.token_counts import count_tokens
from newsmarket.llm.url_rules import UrlRule, absolute_url, judge_urls, page_redirects

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, hash long, n_words string, component string"


def prose(rng, n):
    return " ".join(rng.choice("ab cde fgh ij klm no pqr stu vw xyz lorem dolor amet sit".split()) + str(rng.randrange(40))
                    for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, shared passages, blank, null and very long ones."""
    rng = random.Random(5)
    base, passage = prose(rng, 120).split(), prose(rng, 60)
    texts = [prose(rng, rng.randrange(1, 200)) for _ in range(30)]
    for i in range(12):
        words = base[:]
        words[i * 9] = f"new{i}"
        texts.append(" ".join(words))
    texts += [prose(rng, 30) + "\n" + passage + "\t" + prose(rng, 40) for _ in range(5)]
    texts += ["", " \n\t ", None, "one", "one", "ONE", prose(rng, 30_000), "é x y z " * 40, "a a a a a a a a"]
    out = [(i * 3, t, "en" if i % 4 else None, f"s{i % 3}" if i % 5 else None, i, "x", "y") for i, t in enumerate(texts)]
    return out + [out[3], out[33], (None, texts[4], "en", "s1", 1, "x", "y"), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_a_path_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (50, 51), (51, 50)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)} | {50: 50, 51: 50}


def test_similar_documents_match_all_pairs(documents, rows, nothing):
    sets = []
    for row in rows:
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), row[1] or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and 100 * len(one & other) >= 80 * len(one | other):
                group = [group[j] if g == group[i] else g for g in group]
    first = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    want = Counter((row[0], len(s), first[g]) for row, s, g in zip(rows, sets, group))
    found = similar_documents(documents).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == want
    assert len({r.first_row for r in found if r.n_shingles}) == len({g for s, g in zip(sets, group) if s})
    assert similar_documents(nothing).count() == 0


def test_pages_of_a_template_link_only_where_alike_enough(spark):
    """Texts around the limit of 80 %, with the parts of their own at different lengths."""
    rng = random.Random(8)
    shared = [f"t{i}" for i in range(200)]
    texts = [" ".join([f"u{i}x{j}" for j in range(rng.choice([5, 18, 22, 26, 40]))] + shared[: rng.choice([170, 200])]) for i in range(60)]
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    group = list(range(60))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if 100 * len(one & other) >= 80 * len(one | other):
                group = [group[j] if g == group[i] else g for g in group]
    found = similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: group.index(g) for i, g in enumerate(group)}


def test_first_partners_meet_once(spark):
    """Each of two sets comes first in some of the many lists that they share."""
    prints = [f"0L as bits{i}" for i in range(similar.PRINT_LONGS)]
    lists = spark.createDataFrame([(-5, 90, [*range(64)]), (8, 90, [*range(64)]), (9, 90, [99])],
                                  "set_id long, n long, rare array<long>").selectExpr("*", *prints)
    assert [tuple(r) for r in similar._first_partners(lists, 80).collect()] == [(-5, 8)]


def test_prints_are_sent_only_to_lists_that_join_groups(spark, monkeypatch):
    """Set 4 shares shingles 10 and 11 with its own group only, and 12 with set 1."""
    sets = [(1, 9, [12, 13]), (4, 9, [12, 10, 11]), (5, 9, [10, 11]), (6, 9, [-14])]
    prints = [f"0L as bits{i}" for i in range(similar.PRINT_LONGS)]
    lists = (spark.createDataFrame(sets, "set_id long, n long, rare array<long>")
             .selectExpr("*", "transform(rare, (x, i) -> cast(i as bigint)) as at", *prints))
    sent = []
    thin = similar._in_lists
    monkeypatch.setattr(similar, "_in_lists", lambda *a: sent.append(thin(*a)) or sent[-1])
    groups = spark.createDataFrame([(4, 4), (5, 4)], "node long, component long")
    assert [tuple(r) for r in similar._partners_apart(lists, groups, 80).collect()] == [(4, 1)]
    assert {r.set_id: (r.rare, r.at) for r in sent[0].collect()} == {1: ([12], [0]), 4: ([12], [0])}


@pytest.mark.parametrize("window", [5, 13, 50])
def test_repeated_passages_match_a_window_table(documents, rows, window):
    starts = {}
    for doc_id, text, *_ in rows:
        words = re.findall(WORD, text or "")
        for i in range(len(words) - window + 1):
            if doc_id is not None:
                key = tuple(words[i : i + window])
                starts[key] = min(starts.get(key, doc_id), doc_id)
    want = Counter()
    for doc_id, text, *_ in rows:
        words, cut = re.findall(WORD, text or ""), set()
        for i in range(len(words) - window + 1):
            if doc_id is not None and starts[tuple(words[i : i + window])] < doc_id:
                cut.update(range(i, i + window))
        want[doc_id, tuple(w for i, w in enumerate(words) if i not in cut), len(words), len(cut)] += 1
    got = remove_repeated_passages(documents, window).collect()
    assert Counter((r.doc_id, tuple(re.findall(WORD, r.text or "")), r.n_words, r.n_removed) for r in got) == want


def test_window_levels_at_most_double():
    for window in (1, 7, 13, 50, 200):
        levels = window_levels(window)
        assert levels[-1] == window and all(a < b <= 2 * a for a, b in zip(levels, levels[1:]))


def test_repeated_passages_of_no_documents(nothing):
    assert remove_repeated_passages(nothing).count() == 0


def test_shards_are_even_and_gapless(documents, rows, nothing, tmp_path):
    got = shard_documents(documents, 4, str(tmp_path / "map")).collect()
    assert len(got) == len(rows)
    places = {}
    for r in got:
        places.setdefault(r.shard, []).append(r.place)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert shard_documents(nothing, 4, str(tmp_path / "empty")).count() == 0
    assert len(shard_documents(documents, 4, str(tmp_path / "empty")).collect()) == len(rows)


def test_documents_keep_their_shard_as_the_table_grows(spark, tmp_path):
    table = spark.range(6000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab "), 50).alias("text"))
    path = str(tmp_path / "map")
    old = {r.doc_id: r.shard for r in shard_documents(table.where("doc_id < 5000"), 4, path).collect()}
    grown = shard_documents(table, 4, path).collect()
    loads = Counter()
    for r in grown:
        loads[r.shard] += r["size"]
    assert sorted(loads) == [0, 1, 2, 3] and max(loads.values()) < 1.02 * min(loads.values())
    assert sum(old.get(r.doc_id, r.shard) != r.shard for r in grown) < 300
    assert load_slot_map(spark, path).first().version == 2


def test_slot_map_edit_moves_few_slots(spark, tmp_path):
    rng = random.Random(1)
    sizes = spark.createDataFrame([(i, rng.randrange(900, 1100), 3) for i in range(256)], "virtual_slot int, bytes long, rows long")
    path = str(tmp_path / "map")
    save_slot_map(plan_slot_map(sizes, 8), path)
    save_slot_map(plan_slot_map(sizes, 9, load_slot_map(spark, path)), path)
    old = {r.virtual_slot: r.shard for r in load_slot_map(spark, path, 1).collect()}
    new = {r.virtual_slot: r.shard for r in load_slot_map(spark, path).collect()}
    weight = {r.virtual_slot: r.bytes for r in sizes.collect()}
    loads = Counter()
    for slot, shard in new.items():
        loads[shard] += weight[slot]
    assert len(loads) == 9 and max(loads.values()) < 1.05 * min(loads.values())
    assert sum(old[s] != new[s] for s in old) < 256 / 9 * 1.5


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


ODD_TEXTS = ["a<|endoftext|>b it's DON'T 1234 ﬁ İstanbul ΣΑΣ é ́x", "x y\u0085z \x1c\x1d q", "😀😀 漢字仮名 <|startoftext|>",
             "aaaaaaaaaaaaaaa !!!!!!!!!", "..." * 2000, "x" * 20_000, "\u0000 a\u0000b"]


def test_words_share_the_ids_of_their_parts(vocabulary):
    """Words are drawn at random, and some hold special tokens, contractions or letters that join with marks."""
    rng = random.Random(4)
    pieces = ["Trade", "trade", "WAR", "x", "'s", "é", "e\u0301", "\u0338", "7", ".", ",", "?!", "#", "&&", "<", "|", "<|endoftext|>", "-", "\u00a0"]
    words = ["".join(rng.choices(pieces, k=rng.randint(1, 4))).encode() for _ in range(2000)]
    known, tokenizer = WordIds(vocabulary), Tokenizer.from_file(vocabulary)
    for word in words:
        assert known.of([word]).tolist() == tokenizer.encode(word.decode(), add_special_tokens=False).ids, word
    known.of([b"Markets."])
    known.tokenizer = known.model = None  # parts that are known need neither
    assert known.of([b"MARKETS", b"markets."]).tolist() == tokenizer.encode("markets markets.", add_special_tokens=False).ids


def test_accented_words_share_the_ids_of_their_parts(vocabulary):
    """The memory holds a few words only, so it is emptied over and over."""
    known, tokenizer = WordIds(vocabulary, limit=5), Tokenizer.from_file(vocabulary)
    words = [f"{a}{chr(c)}{b}" for c in range(0xC0, 0x100) for a in ("", "caf") for b in ("", "T.", "\u0301", "!?")]
    assert known.of([w.encode() for w in words]).tolist() == tokenizer.encode(" ".join(words), add_special_tokens=False).ids
    known = WordIds(vocabulary)
    known.of(["Été.".encode()])
    known.tokenizer = known.model = None  # parts that are known need neither
    assert known.of(["ÉTÉ".encode(), "été.".encode()]).tolist() == tokenizer.encode("été été.", add_special_tokens=False).ids


def test_token_counts_and_packing_match_the_tokenizer(spark, documents, vocabulary, nothing):
    odd = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    texts = documents.where("doc_id is not null").select("doc_id", "text").distinct().union(odd)
    tokenizer = Tokenizer.from_file(vocabulary)
    want = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids for r in texts.collect()}
    assert {r.doc_id: r.n_tokens for r in count_tokens(texts, vocabulary).collect()} == {k: len(v) for k, v in want.items()}
    pieces = pack_documents(texts, vocabulary, stretch=10_000).orderBy("doc_id", "start").collect()
    got, sequences = {}, {}
    for p in pieces:
        assert p.start == len(got.setdefault(p.doc_id, []))
        got[p.doc_id] += p.token_ids
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert got == {k: v + [2] for k, v in want.items()}
    for parts in sequences.values():
        assert [o for o, _ in sorted(parts)] == np.cumsum([0] + [n for _, n in sorted(parts)])[:-1].tolist()
        assert sum(n for _, n in parts) <= 4096
    assert count_tokens(nothing, vocabulary).count() == pack_documents(nothing, vocabulary).count() == 0


def test_fingerprints_add_up_over_paragraphs(spark):
    data = [("a\nb\nc", "c\na\nb", "a\nb", "c"), ("x", "x", "", "x")]
    row = spark.createDataFrame(data[:1], "t string, moved string, part string, rest string")
    prints = row.select(*(text_print(F.col(c)).alias(c) for c in row.columns))
    got = prints.select(print_likeness(F.col("t"), F.col("moved")), combine_prints(F.col("part"), F.col("rest")) == F.col("t"),
                        combine_prints(F.col("t"), F.col("rest"), -1) == F.col("part"), print_likeness(F.col("t"), F.col("part"))).first()
    assert got[0] == 1.0 and got[1] and got[2] and 0 < got[3] < 1


def test_half_edited_texts_stay_alike_at_any_length(spark):
    rng = random.Random(6)
    texts = []
    for lines, sentences in [(1, 12), (2, 8), (40, 1), (400, 1), (1000, 2), (5000, 1)]:
        one, new = ([". ".join(prose(rng, 6) for _ in range(sentences)) for _ in range(lines)] for _ in range(2))
        one, new = "\n".join(one), "\n".join(new)
        texts.append((lines, one, one[: len(one) // 2] + new[: len(one) // 2], new))
    table = spark.createDataFrame(texts, "lines int, one string, edited string, new string")
    prints = table.select("lines", *(text_print(F.col(c)).alias(c) for c in ("one", "edited", "new")))
    got = prints.select("lines", print_likeness(F.col("one"), F.col("edited")), print_likeness(F.col("one"), F.col("new"))).collect()
    assert all(near > 0.08 and near > far and far < 0.08 for _, near, far in got), got


def test_next_row_goes_around(spark):
    ids = [5, 90, 17, 4, 33, 2, 71]
    got = with_next_row(spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string"), "doc_id", ["text"], 3)
    order = sorted(ids, reverse=True)
    assert {r.doc_id: r.next_text for r in got.collect()} == {a: str(b) for a, b in zip(order, order[1:] + order[:1])}


def test_trusted_model_is_a_distribution_and_rejects_noise(spark, documents, nothing, monkeypatch):
    rng = random.Random(2)
    good = [(i, prose(rng, 80), "en") for i in range(40)]
    noise = [(100 + i, "".join(rng.choice("#$%&*ZQX09|") for _ in range(300)), "en") for i in range(5)]
    table = spark.createDataFrame(good + noise + [(200, None, "en"), (201, "", None)], "doc_id long, text string, lang string")
    known = table.where("doc_id < 30")
    counted = count_grams(known.withColumn("fold", F.pmod("doc_id", F.lit(2)).cast("int")))
    after = counted.select((F.shiftright("gram", 8) * 256).alias("start")).distinct().orderBy("start").limit(20)
    every_byte = after.select(F.explode(F.sequence("start", F.col("start") + 255)).alias("gram"))
    counted = counted.unionByName(every_byte.join(counted, "gram", "left_anti").withColumns({"total": F.lit(0), "count_0": F.lit(0), "count_1": F.lit(0)}))
    sums = (gram_probabilities(counted).groupBy(F.shiftright("gram", 8).alias("context"))
            .agg(F.sum(F.exp("p_0")).alias("p_0"), F.sum(F.exp("p_1")).alias("p_1"), F.count("*").alias("n")).where("n = 256").collect())
    assert len(sums) >= 20 and np.allclose([(r.p_0, r.p_1) for r in sums], 1)
    judged = {r.doc_id: r for r in judge_quality(table, known).collect()}
    assert {i for i, r in judged.items() if r.kept} == set(range(40))
    monkeypatch.setattr(perplexity_filter, "FREQUENT", 1)  # so that all grams are joined and none looked up
    joined = {r.doc_id: r.perplexity for r in judge_quality(table, known).collect()}
    assert joined == {i: r.perplexity and pytest.approx(r.perplexity) for i, r in judged.items()}
    assert judge_quality(nothing, nothing).count() == 0
    assert judge_quality(documents, nothing).where("kept").count() == documents.where("text <> ''").count()


def test_trusted_model_takes_one_join_an_order(spark, capsys):
    """Spark's driver holds the code and the task figures of every stage that a join adds."""
    table = spark.createDataFrame([("one text", 0), ("another text", 1)], "text string, fold int")
    gram_probabilities(count_grams(table)).explain()
    assert capsys.readouterr().out.count("Join") == perplexity_filter.ORDER


def test_quality_limit_is_how_unseen_good_texts_score(spark):
    rng = random.Random(4)
    good = [(i, prose(rng, 80), "en") for i in range(400)]
    bad = []
    for i in range(40):  # corrupted on purpose for this test: one word in twenty is made of random letters
        words = prose(rng, 80).split()
        words[::20] = ("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(5)) for _ in words[::20])
        bad.append((1000 + i, " ".join(words), "en"))
    table = spark.createDataFrame(good + bad, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in judge_quality(table, table.where("doc_id < 300")).where("kept").collect()}
    assert len([i for i in kept if i >= 1000]) <= 2
    assert len([i for i in kept if i < 300]) >= 295 and len([i for i in kept if 300 <= i < 1000]) >= 95


def test_line_rules_match_plain_counts(documents, rows, nothing):
    got = {(r.doc_id, r.text): r for r in apply_line_rules(documents).collect()}
    for doc_id, text, *_ in rows:
        words = re.findall(WORD, text or "")
        seen = Counter(zip(words, words[1:], words[2:]))
        covered = {i + j for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
        r = got[doc_id, text]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert apply_line_rules(nothing).count() == 0


@pytest.mark.parametrize("text", [
    # made up for this test: prose without Latin full stops, verse in long lines, an article about a phrase of web pages
    "\n".join(["यह एक लंबी पंक्ति है जिसमें दस से अधिक शब्द हैं और अंत में दंड है।"] * 2),
    "so here the evening walks along the river with its lamps and boats\nand nobody who hears the water asks it where it goes.",
    "The cookie policy of the site was changed last week, which made many of its readers write to the editor.",
    "one\n \n\n\ttwo\n", "\n\n", ""])
def test_good_lines_leave_prose_as_it_is(spark, text):
    table = spark.createDataFrame([(text,)], "text string")
    assert table.select(good_lines(F.col("text"))).first()[0] == text


def test_good_lines_drop_menus_and_notices(spark):
    text = ("Home | News | Sport | Weather\nThe river rose again.\nRead our cookie policy\n\n"
            "buy this now and that now and all of it now and then again now\n\nIt fell at night.")
    table = spark.createDataFrame([(text,)], "text string")
    assert table.select(good_lines(F.col("text"))).first()[0] == "The river rose again.\n\n\nIt fell at night."


def test_mix_meets_its_targets_and_repeats(documents, rows, nothing):
    sized = documents.withColumn("size", F.length(F.coalesce("text", F.lit(""))).cast("long"))
    sized = sized.withColumns({name: F.lit("x") for name in ("more", "unit", "rate", "block", "rows", "part")})
    one, two = (mix_sources(sized, "size", (3, 1, 2), block=8).collect() for _ in range(2))
    assert Counter(map(tuple, one)) == Counter(map(tuple, two)) and len(one) == len(rows)
    assert all(0 <= r.copies <= 2 for r in one)
    targets = {r.source: (r.target, r.source_size) for r in one}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * sum(s for _, s in targets.values()))
    assert repeat_by_copies(mix_sources(sized, "size", (3, 1, 2))).count() > 0
    assert mix_sources(nothing.withColumn("size", F.lit(1).cast("long")), "size", (3, 1)).count() == 0


def test_url_verdicts_follow_redirects(spark):
    page = '<link rel="canonical" href="{}">'.format
    pages = spark.createDataFrame([
        (1, "http://a.bad.net/x", ""), (2, "https://Free.org/p?q", page("http://a.bad.net/x")), (3, "http://www.free.org/p?q#t", None),
        (4, "https://good.net/en/1", page("https://free2.org/")), (5, "https://free2.org/", ""), (6, None, None), (7, "nothing", ""),
        (8, "https://net", "")], "page_id long, url string, html string")
    rules = [UrlRule("net", "/", "block"), UrlRule("good.net", "/en/", "allow")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules, page_redirects(pages)).collect()}
    assert got == {1: ("a.bad.net", "/x", "net/", "block"), 2: ("free.org", "/p", None, "block"),
                   3: ("www.free.org", "/p", None, "block"), 4: ("good.net", "/en/1", "good.net/en/", "allow"),
                   5: ("free2.org", "/", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("net", "", None, "allow")}


def test_redirects_are_computed_once(spark):
    """One redirect comes twice, and one page has no address."""
    computed = spark.sparkContext.accumulator(0)
    target = F.udf(lambda url: computed.add(1) or url)
    rows = [("https://a.org/x", "https://b.net/y"), ("https://a.org/x", "https://b.net/y"), ("https://c.org/", "https://c.org/z")]
    redirects = spark.createDataFrame(rows, "source string, target string").withColumn("target", target("target"))
    pages = spark.createDataFrame([(1, "https://a.org/x"), (2, "https://c.org/"), (3, None)], "page_id long, url string")
    judged = judge_urls(pages, [UrlRule("b.net", "/", "block")], redirects).collect()
    assert {r.page_id: r.verdict for r in judged} == {1: "block", 2: "allow", 3: "allow"}
    assert computed.value == len(rows)


def test_links_are_resolved_like_in_a_browser(spark):
    page = "https://A.net/one/two?x=/3#y/z"
    links = ["", "//b.net/y", "y2", "/top", "?q=1", "../up/./here", "./", "..", "../../../far", "http://c.net/d", "/a/b/..?k"]
    table = spark.createDataFrame([(i, page) for i in links] + [("y", "https://a.net")], "link string, page string")
    got = [r[0] for r in table.select(absolute_url(F.col("link"), F.col("page"))).collect()]
    assert got == ["" if not i else urljoin(page, i) for i in links] + ["https://a.net/y"]


def test_canonical_links_may_be_relative_and_not_in_comments(spark):
    link = '<link rel="canonical" href="{}">'.format
    pages = spark.createDataFrame([(1, "https://a.org/x/1", link("//b.net/y")), (2, "https://c.org/x/1", "<!-- " + link("//b.net/y") + " -->"),
                                   (3, "https://d.org/x/1", "<!-- no end " + link("//b.net/y"))], "page_id long, url string, html string")
    judged = judge_urls(pages, [UrlRule("net", "/", "block")], page_redirects(pages))
    assert {r.page_id: r.verdict for r in judged.collect()} == {1: "block", 2: "allow", 3: "allow"}
    assert judge_urls(pages.limit(0), [UrlRule("net", "/", "block")], page_redirects(pages.limit(0))).count() == 0


def test_pipeline_keeps_every_text_that_is_no_copy(spark):
    import corpus_pipeline

    rng = random.Random(9)
    texts = [prose(rng, 60) for _ in range(6)]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[0] + " end"), (None, texts[2]), (None, texts[2]), (None, texts[3]),
            (3, texts[3]), (4, texts[4]), (None, texts[5]), (5, ""), (6, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, row_id string")
    got = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert got.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter(
        [(1, texts[0]), (1, texts[1]), (None, texts[2]), (3, texts[3]), (4, texts[4]), (None, texts[5]), (5, ""), (6, None)])


def test_pipeline_stages_keep_the_columns(spark):
    import corpus_pipeline

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    for _, step in corpus_pipeline.STAGES[:-1]:
        after = step(spark, docs, root)
        assert after.columns == docs.columns and after.count() > 0
