"""Streams restarted from their checkpoint neither lose nor repeat files, and replayed batches overwrite."""

import os

import pandas as pd
from pyspark.sql import functions as F

from newsmarket.session import scratch_path
from newsmarket.sources.drops import latest_deliveries, score_drop_records
from newsmarket.streaming import drops, links
from newsmarket.sources.links import link_rows


def _is_json(text):
    import json

    try:
        json.loads(text)
        return True
    except ValueError:
        return False


def _land(pdf, folder, name):
    os.makedirs(folder, exist_ok=True)
    pdf.to_parquet(os.path.join(folder, name), index=False)


def _sorted_rows(df, cols):
    return sorted((tuple(r) for r in df.select(cols).collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_drop_stream_restart_matches_batch(spark, sf001, tmp_path):
    all_drops = pd.read_parquet(os.path.join(sf001, "topic_drops.parquet")).sort_values("landed_at")
    first, rest = all_drops.iloc[: len(all_drops) // 2], all_drops.iloc[len(all_drops) // 2:]
    landing = str(tmp_path / "landing")
    out = scratch_path(spark, "drop-restart")
    _land(first, landing, "part-1.parquet")
    drops.start_drop_stream(spark.readStream.schema(drops.DROP_SCHEMA).parquet(landing), out)
    _land(rest, landing, "part-2.parquet")
    drops.start_drop_stream(spark.readStream.schema(drops.DROP_SCHEMA).parquet(landing), out)
    cols = ["file_key", "record", "source", "title", "published", "label", "confidence"]
    got = _sorted_rows(drops.current_drop_results(spark, out), cols)
    whole = spark.read.parquet(os.path.join(sf001, "topic_drops.parquet"))
    want = _sorted_rows(score_drop_records(latest_deliveries(whole)), cols)
    assert got == want
    status = drops.current_drop_status(spark, out)
    assert status.agg(F.sum("deliveries")).first()[0] == len(all_drops)


def test_link_stream_restart_adds_each_file_once(spark, sf001, tmp_path):
    files = pd.read_parquet(os.path.join(sf001, "link_files.parquet")).sort_values("file_id")
    landing = str(tmp_path / "links")
    out = scratch_path(spark, "link-restart")
    _land(files.iloc[:2], landing, "a.parquet")
    links.start_link_stream(spark.readStream.schema(links.LINK_FILE_SCHEMA).parquet(landing), out)
    links.start_link_stream(spark.readStream.schema(links.LINK_FILE_SCHEMA).parquet(landing), out)
    _land(files.iloc[2:], landing, "b.parquet")
    links.start_link_stream(spark.readStream.schema(links.LINK_FILE_SCHEMA).parquet(landing), out)
    cols = ["file_id", "pos", "url", "day", "slug", "title", "status"]
    got = _sorted_rows(links.current_links(spark, out), cols)
    want = _sorted_rows(link_rows(spark.read.parquet(os.path.join(sf001, "link_files.parquet"))), cols)
    assert got == want
    # Each unreadable file is reported once, however often the stream restarts.
    unreadable = [r.file_id for r in spark.read.parquet(f"{out}/unreadable").collect()]
    broken = {f for f, b in zip(files["file_id"], files["body"]) if b.startswith("\ufeff") or not _is_json(b)}
    assert broken <= set(unreadable) and len(unreadable) == len(set(unreadable))


def test_replayed_micro_batch_overwrites_its_output(spark, sf001):
    batch = spark.read.parquet(os.path.join(sf001, "topic_drops.parquet"))
    out = scratch_path(spark, "drop-replay")
    drops.process_drop_batch(batch, 0, out)
    once = drops.current_drop_results(spark, out).count()
    drops.process_drop_batch(batch, 0, out)
    assert drops.current_drop_results(spark, out).count() == once
    assert spark.read.parquet(f"{out}/status").count() == batch.select("file_key").distinct().count()


def test_confidence_stream_late_replies_update_their_day(spark, sf001, tmp_path):
    from newsmarket.operators.sentiment import daily_confidence, reply_top_labels
    from newsmarket.streaming import replies

    all_replies = pd.read_parquet(os.path.join(sf001, "summary_replies.parquet"))
    # Land the replies out of day order, so the second part revisits days already emitted.
    early, late = all_replies.iloc[::2], all_replies.iloc[1::2]
    landing = str(tmp_path / "replies")
    out = scratch_path(spark, "confidence-restart")
    schema = replies.REPLY_SCHEMA
    _land(early, landing, "a.parquet")
    replies.start_daily_confidence(spark.readStream.schema(schema).parquet(landing), out)
    _land(late, landing, "b.parquet")
    replies.start_daily_confidence(spark.readStream.schema(schema).parquet(landing), out)
    got = {r.day: (r.score, r.n_replies) for r in replies.current_daily_confidence(spark, out).collect()}
    whole = spark.read.schema(schema).parquet(os.path.join(sf001, "summary_replies.parquet"))
    want = {r.day: (r.score, r.n_replies) for r in daily_confidence(reply_top_labels(whole)).collect()}
    assert set(got) == set(want)
    for day, (score, n) in want.items():
        assert got[day][1] == n and abs(got[day][0] - score) < 1e-9
