"""Jobs over landed CSV files against the standard library's CSV reader."""

import csv
import datetime as dt
import io
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from newsmarket.functions.dates import parse_news_time
from newsmarket.operators import landed_files
from newsmarket.plans import landed
from newsmarket.sources.csv_text import csv_records, landed_csv_files, split_records

TEXTS = ["article_title", "article", "lsa_summary", "luhn_summary", "textrank_summary", "lexrank_summary"]


def plain_records(body):
    """(place, {name: cell}) of each record."""
    rows = list(csv.reader(io.StringIO(body.removeprefix("﻿"), newline="")))
    names = [n.strip().lower() for n in rows[0]] if rows else []
    return [(i, {n: c or None for n, c in zip(names, row)}) for i, row in enumerate(rows[1:])]


def plain_ticker(value):
    return (value or "").strip().upper() or None


def rows_of_table(spark, root, name):
    return spark.read.parquet(os.path.join(root, f"{name}.parquet")).collect()


def same_times(spark, values):
    """Archive spellings of a time as the library reads them (tested elsewhere)."""
    rows = spark.createDataFrame([(v,) for v in {v for v in values if v}], "v string").select("v", parse_news_time("v").alias("t"))
    return {r["v"]: r["t"] for r in rows.collect()}


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_archive_records_and_their_tables(spark, root, tmp_path):
    want, counts, unreadable = {}, Counter(), 0
    files = [f for f in rows_of_table(spark, root, "archive_files") if f["file_name"].lower().endswith(".csv")]
    times = same_times(spark, [c.get("date") for f in files for _, c in plain_records(f["body"])])
    for file in files:
        for place, cells in plain_records(file["body"]):
            if "date" in cells and times.get(cells["date"]) is None:
                unreadable += 1
                continue
            name = file["file_name"].lower()
            if "all_external" in name:
                columns = ["article"]
            elif "nasdaq" in name:
                columns = TEXTS
            else:
                columns = ([n for n in cells if re.search("title|article|summary", n)]
                           or [n for n in cells if n in ("text", "content", "body", "description")])
            for column in set(columns) & set(cells):
                want[file["file_id"], place, column] = (times.get(cells.get("date")), plain_ticker(cells.get("stock_symbol")), cells[column])
    out = str(tmp_path / "out")
    rows = landed.archive_csv_ingest(spark, root, out).collect()
    assert {(r["file_id"], r["record"], r["text_column"]): (r["published"], r["ticker"], r["text"]) for r in rows} == want
    assert len(rows) == len(want)
    assert all((r["score"] is None) == (r["text"] is None) == (r["sentiment"] is None) for r in rows)
    assert spark.read.parquet(f"{out}/records").where("status <> 'ok'").count() == unreadable
    names = {f["file_id"]: f["file_name"] for f in files}
    for r in rows:
        counts[names[r["file_id"]], r["text_column"], r["sentiment"] or "none"] += 1
    report = spark.read.parquet(f"{out}/report").collect()
    assert {(r["file_name"], r["text_column"], r["sentiment"]): r["n_texts"] for r in report} == counts


def test_quote_bars_and_their_json_records(spark, root, tmp_path):
    want = {}
    for file in rows_of_table(spark, root, "quote_exports"):
        first, end = re.search(r"_(\S{10})_to_(\S{10})\.csv$", file["file_name"]).groups()
        records = plain_records(file["body"])
        ticker = plain_ticker(next((v for v in records[0][1].values() if v), None)) if records else None
        for place, cells in records[1:]:
            if re.fullmatch(r"\d{4}-\d{2}-\d{2}", cells["date"] or "") and first <= cells["date"] < end:
                prices = [float(cells[c]) if cells.get(c) else None for c in ("open", "high", "low", "close", "adj close")]
                want[file["file_id"], place - 1] = (ticker, dt.date.fromisoformat(cells["date"]), *prices,
                                                    int(float(cells["volume"])) if cells.get("volume") else None)
    out = str(tmp_path / "out")
    rows = landed.quote_export_bars(spark, root, out).collect()
    assert {(r["file_id"], r["line"]): tuple(r)[2:] for r in rows} == want and len(rows) == len(want)
    assert all(re.fullmatch(r"date_range=\S{10}_to_\S{10}|_SUCCESS|\..*", name) for name in os.listdir(f"{out}/bars"))


def test_scores_get_dates(spark, root):
    want = {}
    files = rows_of_table(spark, root, "score_files")
    times = same_times(spark, [c.get("date") for f in files for _, c in plain_records(f["body"])])
    for file in files:
        seen = defaultdict(int)
        for place, cells in plain_records(file["body"]):
            ticker = plain_ticker(cells.get("stock_symbol"))
            score = float(cells["positive"]) - float(cells["negative"]) if cells["positive"] and cells["negative"] else None
            if "date" in cells:
                day = times.get(cells["date"]) and times[cells["date"]].date()
            else:
                day = dt.date(2020, 1, 1) + dt.timedelta(seen[ticker])
                seen[ticker] += 1
            if day:
                want[file["file_id"], place] = (ticker, day, "date" in cells, score)
    rows = landed.undated_score_files(spark, root).collect()
    assert {(r["file_id"], r["record"]): tuple(r)[2:] for r in rows} == want and len(rows) == len(want)


@pytest.mark.parametrize("body, records", [
    ("a,b\n1,2\n", [["a", "b"], ["1", "2"]]),
    ("﻿a\r\n\"x\r\ny\"\r\n", [["a"], ["x\r\ny"]]),
    ('a,b\n"say ""hi"", all",\n,', [["a", "b"], ['say "hi", all', ""], ["", ""]]),
    ('a\n5" pipe\nx\ry', [["a"], ['5" pipe'], ["x\ry"]]),
    ("a", [["a"]]), ("", []), ("\n", [[""]]), ('"' + "x" * 50_000 + '""', [['"' + "x" * 50_000 + '""']]),
])
def test_csv_text_is_split_into_cells(body, records):
    assert list(split_records(body)) == records


def test_records_keep_their_place_and_miss_no_cell(spark, tmp_path):
    (tmp_path / "one.CSV").write_text(" B ,a\n1\n\n2,3,4\n")
    (tmp_path / "two.txt").write_text("a\n1\n")
    rows = csv_records(landed_csv_files(spark, str(tmp_path)), "file_name").collect()
    assert [(r["file_name"], r["record"], r["cells"]) for r in rows] == [
        ("one.CSV", 0, {"b": "1", "a": None}), ("one.CSV", 1, {"b": "2", "a": "3"})]
    nothing = spark.createDataFrame([(1, "x.csv", None), (2, "y.csv", ""), (3, "z.csv", "date,article\n")],
                                    "file_id long, file_name string, body string")
    assert csv_records(nothing, "file_id").count() == 0
    assert landed_files.score_archive_records(landed_files.archive_records(nothing)).count() == 0
    assert landed_files.dated_scores(nothing).count() == landed_files.quote_bars(nothing).count() == 0
