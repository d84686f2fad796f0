"""Readers, writers, filters, ordering, unions, window features and sequences on small built rows."""

import datetime as dt
import json
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from newsmarket.operators import filters, prices, tables
from newsmarket.sources import files

D = dt.date


def test_csv_read_handles_bom_crlf_and_quoted_newlines(spark, tmp_path):
    path = tmp_path / "news.csv"
    path.write_bytes(("﻿date,Article\r\n2019-05-02,\"line one\r\nline two\"\r\n2019-05-03,plain\r\n").encode("utf-8"))
    rows = files.read_csv_table(spark, str(path)).collect()
    assert [r.asDict() for r in rows] == [
        {"date": "2019-05-02", "Article": "line one\nline two"},
        {"date": "2019-05-03", "Article": "plain"},
    ]


def test_csv_write_with_bom_round_trips(spark, tmp_path):
    df = spark.createDataFrame([("a", 1, "x,\"y\""), ("b", None, "multi\nline")], "k string, v int, t string")
    out = str(tmp_path / "out")
    files.write_csv_table(df, out, bom=True)
    raw = b"".join(open(os.path.join(out, f), "rb").read() for f in sorted(os.listdir(out)) if f.endswith(".csv"))
    assert raw.startswith("﻿".encode("utf-8"))
    back = files.read_csv_table(spark, out, "k string, v int, t string").orderBy("k").collect()
    assert [tuple(r) for r in back] == [("a", 1, "x,\"y\""), ("b", None, "multi\nline")]


def test_scan_directory_takes_csv_in_any_case_and_keeps_file_names(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x\n1\n")
    (tmp_path / "b.CSV").write_text("x\n2\n")
    (tmp_path / "c.txt").write_text("x\n3\n")
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "d.csv").write_text("x\n4\n")
    got = sorted((r.x, r.file_name) for r in files.scan_directory(spark, str(tmp_path)).collect())
    assert got == [("1", "a.csv"), ("2", "b.CSV")]


def test_json_records_skip_missing_and_broken_files(spark, tmp_path):
    good = tmp_path / "good.json"
    good.write_text(json.dumps([{"title": "a", "meta": {"source": "s1"}}, {"title": "b", "meta": {"source": None}}]))
    broken = tmp_path / "broken.json"
    broken.write_text('[{"title": "c", "meta": {"sou')
    schema = "title string, meta struct<source: string>"
    df = files.read_json_records(spark, [str(good), str(broken), str(tmp_path / "absent.json")], schema)
    assert df.columns == ["title", "meta_source"]
    assert sorted(tuple(r) for r in df.collect()) == [("a", "s1"), ("b", None)]
    with pytest.raises(FileNotFoundError):
        files.read_json_records(spark, [str(tmp_path / "absent.json")], schema)
    with pytest.raises(ValueError):
        files.read_json_records(spark, str(broken), schema)


def test_quote_export_takes_ticker_from_second_header_row(spark, tmp_path):
    path = tmp_path / "Stock.csv"
    path.write_text(
        "date,Open,High,Low,Close,Adj Close,Volume\n"
        ",^gspc ,^GSPC,^GSPC,^GSPC,^GSPC,^GSPC\n"
        "2019-05-02,1.5,2.0,1.0,1.75,1.7,3802290000\n"
        "2019-5-3,1.6,bad,1.1,1.8,1.8,12\n"
    )
    got = [tuple(r) for r in files.read_quote_export(spark, str(path)).orderBy("trade_date").collect()]
    assert got == [
        ("^GSPC", D(2019, 5, 2), 1.5, 2.0, 1.0, 1.75, 1.7, 3802290000),
        ("^GSPC", D(2019, 5, 3), 1.6, None, 1.1, 1.8, 1.8, 12),
    ]


def test_json_records_written_under_range_key(spark, tmp_path):
    df = spark.createDataFrame([("t", 0.5)], "title string, score double")
    key = files.write_json_records(df, str(tmp_path / "results"), "2019-05-01", "2019-09-30")
    assert key.endswith("/20190501_20190930")
    assert [tuple(r) for r in spark.read.json(key).select("title", "score").collect()] == [("t", 0.5)]


def test_text_columns_by_profile_and_names(spark):
    df = spark.createDataFrame([], "Date string, Article_title string, Article string, Lsa_summary string, "
                                   "Luhn_summary string, Textrank_summary string, Lexrank_summary string")
    assert filters.text_columns(df, "All_external.csv") == ["Article"]
    assert filters.text_columns(df, "nasdaq_2019.csv") == list(filters.ARCHIVE_TEXT_COLUMNS)
    assert filters.text_columns(spark.createDataFrame([], "id int, body string, x string")) == ["body"]
    assert filters.text_columns(spark.createDataFrame([], "id int")) == ["Article"]


def test_filter_ticker_loose_exact_and_missing(spark):
    df = spark.createDataFrame([(1, " aapl ", None), (2, "MSFT", "AAPL"), (3, None, "aapl")],
                               "id int, ticker string, symbol string")
    assert sorted(r.id for r in filters.filter_ticker(df, "AAPL").collect()) == [1]
    assert sorted(r.id for r in filters.filter_ticker(df, "MSFT", exact=True).collect()) == [2]
    assert filters.filter_ticker(df, "IBM").count() == 0
    with pytest.raises(ValueError):
        filters.filter_ticker(df, "IBM", exact=True)


def test_row_filters(spark):
    df = spark.createDataFrame(
        [(1, "", "https://a"), (2, " ", "ftp://b"), (3, None, "http://c"), (4, "x", None)],
        "id int, summary string, url string")
    assert sorted(r.id for r in filters.filter_nonempty_text(df, "summary").collect()) == [2, 4]
    assert sorted(r.id for r in filters.filter_http_links(df).collect()) == [1, 3]
    assert sorted(r.id for r in filters.drop_incomplete(df, ["summary", "url"]).collect()) == [1, 2]
    days = spark.createDataFrame([(D(2019, 4, 30),), (D(2019, 5, 1),), (D(2019, 9, 30),), (D(2019, 10, 1),)], "day date")
    assert days.transform(lambda d: filters.filter_date_range(d, "2019-05-01", "2019-09-30")).count() == 2


def test_require_history_and_select_features(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("b", 1)], "ticker string, v int")
    assert sorted(tuple(r) for r in filters.require_history(df, "ticker", 3).collect()) == [("a", 1), ("a", 2), ("a", 3)]
    sel = filters.select_features(df, ["v", "missing"], keep=["ticker"], as_array="x")
    assert sel.columns == ["ticker", "v", "x"]
    with pytest.raises(ValueError):
        filters.select_features(df, ["v", "missing"], strict=True)


def test_row_ordinal_matches_a_sort(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"file": rng.choice(["f1", "f2", "f3"], 500), "t": rng.permutation(500)})
    df = spark.createDataFrame(pdf).repartition(7)
    got = tables.row_ordinal(df, ["t"]).toPandas().sort_values("t")
    assert got["original_index"].tolist() == list(range(500))
    per_file = tables.row_ordinal(df, ["t"], by=["file"]).toPandas()
    want = pdf.sort_values(["file", "t"]).assign(original_index=lambda p: p.groupby("file").cumcount())
    merged = per_file.merge(want, on=["file", "t"], suffixes=("", "_want"))
    assert len(merged) == 500 and (merged["original_index"] == merged["original_index_want"]).all()


def test_synthetic_dates_are_daily_from_start(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "k int")
    got = [tuple(r) for r in tables.synthetic_dates(df, ["k"]).orderBy("k").collect()]
    assert got == [(1, D(2020, 1, 1)), (2, D(2020, 1, 2)), (3, D(2020, 1, 3))]


def test_unions_keep_duplicates_and_fill_missing_columns(spark):
    a = spark.createDataFrame([("X", 1.0), ("X", 1.0)], "symbol string, close double")
    b = spark.createDataFrame([(2.0, "Y", 7)], "close double, symbol string, volume int")
    got = sorted(tuple(r) for r in tables.union_prices([a, b]).collect())
    assert got == [("X", 1.0, None), ("X", 1.0, None), ("Y", 2.0, 7)]
    assert tables.merge_archive(a, a).count() == 4
    assert tables.union_reports([a, a, a]).count() == 6


def test_join_coverage_counts_each_left_row_once(spark):
    left = spark.createDataFrame([("A", 1), ("A", 2), ("B", 1), (None, 1)], "t string, d int")
    right = spark.createDataFrame([("A", 1), ("A", 1), ("B", 2)], "t string, d int")
    assert tuple(tables.join_coverage(left, right, ["t", "d"]).first()) == (4, 1, 3)
    assert tables.unmatched_rows(left, right, ["t", "d"]).count() == 3


def test_price_bars_range_is_end_exclusive(spark):
    q = spark.createDataFrame([("A", D(2019, 5, 1), 1.0, 3.0e9), ("A", D(2019, 5, 2), 2.0, 1.0)],
                              "symbol string, trade_date date, close double, volume double")
    q = q.select("*", *[F.col("close").alias(c) for c in ("open", "high", "low", "adj_close")])
    got = prices.price_bars(q, "2019-05-01", "2019-05-02").collect()
    assert [(r.date, r.volume) for r in got] == [(D(2019, 5, 1), 3000000000)]


def test_row_ordinal_numbers_a_null_group(spark):
    df = spark.createDataFrame([(None, 3), ("a", 1), (None, 1), ("a", 2), (None, 2)], "g string, t int")
    got = sorted(((r.g, r.t, r.original_index) for r in tables.row_ordinal(df, ["t"], by=["g"]).collect()),
                 key=lambda r: (r[0] is None, r[0] or "", r[1]))
    assert got == [("a", 1, 0), ("a", 2, 1), (None, 1, 0), (None, 2, 1), (None, 3, 2)]


def test_clip_windows_keeps_only_parts_inside_the_range():
    from newsmarket.operators import news

    windows = [("2019-05-01", "2019-09-30"), ("2020-01-01", "2020-03-31")]
    assert news.clip_windows(windows, "2019-06-15", "2020-01-10") == [(D(2019, 6, 15), D(2019, 9, 30)),
                                                                      (D(2020, 1, 1), D(2020, 1, 10))]
    assert news.clip_windows(windows, "2019-10-01", "2019-12-31") == []


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(11)
    values = np.concatenate([rng.normal(size=700), np.full(300, 0.25), rng.integers(0, 5, 200).astype(float)])
    pdf = pd.DataFrame({"x": values})
    pdf.loc[::97, "x"] = np.nan
    df = spark.createDataFrame(pdf).withColumn("x", F.when(~F.isnan("x"), F.col("x"))).repartition(9)
    probs = (0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0)
    got = {r.q: r.value for r in tables.exact_quantiles(df, "x", probs).collect()}
    clean = pdf["x"].dropna().to_numpy()
    for q in probs:
        assert abs(got[q] - np.quantile(clean, q)) < 1e-12
    empty = tables.exact_quantiles(df.where("x > 1e9"), "x", (0.5,)).collect()
    assert [(r.q, r.value) for r in empty] == [(0.5, None)]


def test_exact_quantiles_agree_with_percentile(spark):
    rng = np.random.default_rng(12)
    df = spark.createDataFrame(pd.DataFrame({"x": np.round(rng.normal(size=2000), 2)})).repartition(5)
    probs = (0.05, 0.25, 0.5, 0.75, 0.95)
    small = {r.q: r.value for r in tables.exact_quantiles(df, "x", probs).collect()}
    spread = dict(zip(probs, df.select(F.percentile("x", F.array(*map(F.lit, probs)))).first()[0]))
    for q in probs:
        assert abs(small[q] - spread[q]) < 1e-12
    empty = tables.exact_quantiles(df.where("x > 1e9"), "x", (0.5,)).collect()
    assert [(r.q, r.value) for r in empty] == [(0.5, None)]
