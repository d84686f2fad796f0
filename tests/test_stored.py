"""Tables that jobs keep: what they hold after reruns, late deliveries and broken-off writes."""

import datetime as dt
import json
import os
import shutil
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from newsmarket.operators import backlog, events, prices
from newsmarket.plans import batch, stored
from newsmarket.sources.drops import drop_status, latest_deliveries
from newsmarket.sources.links import link_rows, read_link_files
from newsmarket.sources.requests import validate_requests
from newsmarket.streaming import drops

PULLS = "symbol string, trade_date date, open double, high double, low double, close double, adj_close double, volume long, fetched_at timestamp"


def pull(close, hour, high=9.0, day=2, symbol="abc"):
    return (symbol, dt.date(2019, 5, day), 1.0, high, 1.0, close, close, 5, dt.datetime(2021, 1, 1, hour))


def table(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_late_older_pull_does_not_replace_a_rejected_bar(spark, tmp_path):
    path = str(tmp_path / "bars")

    def merge(*rows):
        prices.upsert_bars(spark, spark.createDataFrame(rows, PULLS), path)
        return {(r["ticker"], r["day"].day): r["close"] for r in prices.read_bar_table(spark, path).collect()}

    first = [pull(5.0, 3), pull(6.0, 3, day=3)]
    assert merge(*first) == {("ABC", 2): 5.0, ("ABC", 3): 6.0}
    whole = table(prices.read_bar_table(spark, path))
    assert merge(*first) == {("ABC", 2): 5.0, ("ABC", 3): 6.0} and table(prices.read_bar_table(spark, path)) == whole
    assert merge(pull(-1.0, 8)) == {("ABC", 3): 6.0}
    assert merge(pull(7.0, 5), pull(8.0, 1, day=3)) == {("ABC", 3): 6.0}
    assert [(r["day"].day, r["reason"]) for r in prices.quarantined_bars(spark, path).collect()] == [(2, "non_positive_close")]
    assert merge(pull(7.5, 9)) == {("ABC", 2): 7.5, ("ABC", 3): 6.0}


def test_a_half_written_version_is_ignored(spark, tmp_path):
    path = str(tmp_path / "bars")
    last = prices.upsert_bars(spark, spark.createDataFrame([pull(5.0, 3)], PULLS), path)
    broken = last.replace("version=0", "version=1")
    shutil.copytree(last, broken, ignore=lambda _, names: [n for n in names if "SUCCESS" in n])
    assert prices.read_bar_table(spark, path).first()["close"] == 5.0
    assert prices.upsert_bars(spark, spark.createDataFrame([pull(6.0, 4)], PULLS), path).endswith("version=2")
    assert prices.read_bar_table(spark, path).first()["close"] == 6.0


def test_bar_table_equals_the_bars_of_all_pulls(spark, sf001):
    assert table(stored.latest_price_bars(spark, sf001)) == table(batch.latest_price_bars(spark, sf001))


def test_redelivered_files_replace_their_results(spark, tmp_path):
    """Article files are made up for the test."""
    out, landing = str(tmp_path / "out"), str(tmp_path / "landing")

    def land(name, *deliveries):
        rows = [(i, key, dt.datetime(2021, 1, 1, hour), body if isinstance(body, str) else json.dumps([{"summary": s} for s in body]))
                for i, key, hour, body in deliveries]
        spark.createDataFrame(rows, drops.DROP_SCHEMA.replace("timestamp_ntz", "timestamp")).withColumn(
            "landed_at", F.col("landed_at").cast("timestamp_ntz")).write.parquet(f"{landing}/{name}")
        drops.start_drop_stream(spark.readStream.schema(drops.DROP_SCHEMA).parquet(f"{landing}/*"), out)  # a restart each time
        return Counter(r["file_key"] for r in drops.current_drop_results(spark, out).collect())

    assert land("1", (1, "a%20b", 3, ["x", "y", ""]), (2, "c", 3, ["x"]), (3, "7", 3, ["z"])) == {"a%20b": 2, "c": 1, "7": 1}
    untouched = os.stat(f"{out}/results/file_key=c").st_mtime_ns
    assert land("2", (4, "a%20b", 5, ["only"])) == {"a%20b": 1, "c": 1, "7": 1}
    assert os.stat(f"{out}/results/file_key=c").st_mtime_ns == untouched
    assert land("3", (5, "a%20b", 4, ["late", "older", "delivery"])) == {"a%20b": 1, "c": 1, "7": 1}
    assert land("4", (6, "c", 6, "[broken"), (7, "7", 6, [])) == {"a%20b": 1}
    held = spark.read.schema(drops.RESULT_SCHEMA).parquet(f"{out}/results").groupBy("file_key").agg(F.count_distinct("drop_id").alias("n"))
    assert {r["n"] for r in held.collect()} == {1}
    status = {r["file_key"]: (r["status"], r["deliveries"]) for r in drops.current_drop_status(spark, out).collect()}
    assert status == {"a%20b": ("ok", 3), "c": ("error", 2), "7": ("ok", 2)}


def test_a_link_leaves_the_backlog_once_its_body_is_stored(spark):
    links = spark.createDataFrame([("u", 1, "ok"), ("u", 2, "ok"), ("bad", 1, "no_match")], "url string, file_id long, status string")
    at = dt.datetime(2021, 1, 1)
    tries = [(1, "u", at, "failed"), (2, "u", at, "no_body"), (3, "u", at - dt.timedelta(1), "ok")]
    fetched = [spark.createDataFrame(tries[:n], "page_id long, url string, fetched_at timestamp, status string") for n in (0, 1, 2, 3)]
    got = [[(r["n_files"], r["attempts"], r["reason"]) for r in backlog.crawl_backlog(links, f).collect()] for f in fetched]
    assert got == [[(2, 0, "never_fetched")], [(2, 1, "failed")], [(2, 2, "no_body")], []]


@pytest.mark.parametrize("announced", [["2019-05-10"], ["2019-05-12", "2019-01-03", "2031-01-01"]])
def test_event_study_matches_pandas(spark, sf001, announced):
    """The second list has a Sunday, a day near the start of the data and one after its end."""
    index = batch.index_daily(spark, sf001).where("close is not null").select("date", "close").toPandas().sort_values("date")
    market = (index["close"] / index["close"].shift(1) - 1).tolist()
    days = index["date"].tolist()
    bars = batch.current_bars(spark, sf001).select("ticker", "day", "close").toPandas().sort_values(["ticker", "day"])
    bars["return"] = bars["close"] / bars.groupby("ticker")["close"].shift(1) - 1
    companies = spark.read.parquet(f"{sf001}/companies.parquet").toPandas()
    sectors = defaultdict(set)
    for symbol, sector in zip(companies["symbol"], companies["gics_sector"]):
        sectors[symbol.strip().upper()].add(sector.strip().lower())
    want = defaultdict(list)
    for a in map(dt.date.fromisoformat, announced):
        first = next((i for i, d in enumerate(days) if d >= a), None)
        for offset in range(-5, 6) if first is not None else ():
            if 0 < first + offset < len(days):
                for r in bars[bars["day"] == days[first + offset]].itertuples():
                    for sector in sectors[r.ticker]:
                        if pd.notna(r[4]):
                            want[a, sector, offset, days[first + offset]].append(r[4] - market[first + offset])
    total = Counter()
    rows = stored.announcement_event_study(spark, sf001, announced).orderBy("announced", "sector", "day_offset").collect()
    assert len(rows) == len(want) > 0
    for r in rows:
        values = want[r["announced"], r["sector"], r["day_offset"], r["day"]]
        total[r["announced"], r["sector"]] += sum(values) / len(values)
        assert r["n_tickers"] == len(values) and r["mean_abnormal"] == pytest.approx(sum(values) / len(values), abs=1e-12)
        assert r["cumulative"] == pytest.approx(total[r["announced"], r["sector"]], abs=1e-12)
    assert events.ANNOUNCEMENTS


def test_json_may_repeat_a_key(spark):
    """Bodies are made up for the test."""
    body = '{"articles": ["http://x/1"], "articles": ["http://x/2", "http://x/3"]}'
    files = spark.createDataFrame([(1, "f", body, dt.datetime(2021, 1, 1))], "file_id long, file_name string, body string, crawled_at timestamp")
    assert [r["url"] for r in link_rows(files).orderBy("pos").collect()] == ["http://x/2", "http://x/3"]
    drop = spark.createDataFrame([(1, "k", dt.datetime(2021, 1, 1), '[{"summary": "a", "summary": "b"}]')],
                                 "drop_id long, file_key string, landed_at timestamp, body string")
    assert drop_status(latest_deliveries(drop)).first()["status"] == "ok"
    request = spark.createDataFrame([(1, "application/json", '{"inputs": [], "inputs": [[1, 2, 3, 4, 5, 6]]}')],
                                    "request_id long, content_type string, body string")
    assert validate_requests(request).first()["status"] == "ok"


def test_a_long_file_that_cannot_be_parsed_says_so(spark, monkeypatch):
    monkeypatch.setattr("newsmarket.sources.links.SURE_TO_FIT", 30)
    rows = [(1, "f", '["http://' + "x" * 40, None), (2, "f", "[1, 2", None), (3, "f", '["http://' + "x" * 40 + '"]', None)]
    files = spark.createDataFrame(rows, "file_id long, file_name string, body string, crawled_at timestamp")
    assert {r["file_id"]: r["read_status"] for r in read_link_files(files).collect()} == {1: "too_large", 2: "invalid_json", 3: "ok"}


@pytest.mark.parametrize("job, tables", [
    ("ingest_news_archive", ["news", "quarantine"]), ("score_news_archive", ["scored", "report"]),
    ("link_file_ingest", ["links", "unreadable"]), ("extract_page_articles", ["records", "bodies", "archive"]),
    ("market_sentiment_panel", ["panel"]), ("topic_training_table", ["training"]), ("topic_scaled_samples", ["samples", "scaler"]),
    ("scaler_statistics", ["scaler"]),
])
def test_jobs_keep_their_tables_and_return_the_same_rows(spark, sf001, tmp_path, job, tables):
    out = str(tmp_path / "out")
    kept = getattr(stored, job)(spark, sf001, out)
    plain = getattr(batch, job)(spark, sf001)
    assert kept.columns == plain.columns
    assert Counter(map(str, kept.collect())) == Counter(map(str, plain.collect()))
    assert all(os.path.exists(f"{out}/{name}/_SUCCESS") for name in tables)
