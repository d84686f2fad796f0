"""Jobs without a SQL statement, checked against plain Python over the same tables."""

import json
import math
import os

import numpy as np
import pandas as pd
import pytest

from newsmarket.plans import batch, streams

FOLDERS = ["sf0.01", "odd"]


def _root(data_dir, folder):
    return os.path.join(data_dir, folder)


def _rows(df, cols=None):
    pdf = df.toPandas()
    cols = cols or list(pdf.columns)
    return sorted(
        (tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in r) for r in pdf[cols].itertuples(index=False)),
        key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("folder", FOLDERS)
def test_drop_stream_equals_batch(spark, data_dir, folder):
    root = _root(data_dir, folder)
    cols = ["file_key", "record", "source", "title", "published", "label", "confidence"]
    assert _rows(streams.stream_score_drops(spark, root), cols) == _rows(batch.scored_drops(spark, root).select(cols), cols)


@pytest.mark.parametrize("folder", FOLDERS)
def test_confidence_stream_equals_batch(spark, data_dir, folder):
    root = _root(data_dir, folder)
    got = _rows(streams.stream_topic_daily_confidence(spark, root))
    want = _rows(batch.topic_daily_confidence(spark, root))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[0] == w[0] and g[2] == w[2] and abs(g[1] - w[1]) < 1e-9


@pytest.mark.parametrize("folder", FOLDERS)
def test_link_stream_equals_batch(spark, data_dir, folder):
    root = _root(data_dir, folder)
    cols = ["file_id", "pos", "url", "day", "slug", "title", "status"]
    assert _rows(streams.stream_link_ingest(spark, root), cols) == _rows(batch.link_file_ingest(spark, root).select(cols), cols)


def _records(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if isinstance(doc, list) and all(isinstance(r, dict) for r in doc):
        return doc
    return None


@pytest.mark.parametrize("folder", FOLDERS)
def test_drop_file_status_matches_python(spark, data_dir, folder):
    root = _root(data_dir, folder)
    drops = pd.read_parquet(os.path.join(root, "topic_drops.parquet"))
    scored = batch.scored_drops(spark, root).groupBy("file_key").count().toPandas()
    n_scored = dict(zip(scored["file_key"], scored["count"]))
    want = []
    for key, g in drops.groupby("file_key"):
        last = g.sort_values(["landed_at", "drop_id"]).iloc[-1]
        recs = _records(last["body"])
        want.append((key, len(g), last["landed_at"].to_pydatetime(), "ok" if recs is not None else "error",
                     len(recs) if recs is not None else 0, n_scored.get(key, 0)))
    got = [tuple(r) for r in batch.drop_file_status(spark, root).collect()]
    assert sorted(got) == sorted(want)


def _validate(content_type, body):
    if content_type != "application/json":
        return "content_type", None
    try:
        doc = json.loads(body)
    except ValueError:
        return "invalid_json", None
    if not isinstance(doc, dict) or not isinstance(doc.get("inputs"), list):
        return "no_inputs", None
    rows = doc["inputs"]
    if not rows:
        return "empty", None
    if not all(isinstance(r, list) and len(r) == 6 for r in rows):
        return "shape", None
    if not all(isinstance(v, (int, float)) and not isinstance(v, bool) for r in rows for v in r):
        return "type", None
    return None, [[float(v) for v in r] for r in rows]


@pytest.mark.parametrize("folder", FOLDERS)
def test_request_validation_matches_python(spark, data_dir, folder):
    root = _root(data_dir, folder)
    reqs = pd.read_parquet(os.path.join(root, "serving_requests.parquet"))
    want = {}
    for r in reqs.itertuples(index=False):
        reason, inputs = _validate(r.content_type, r.body)
        want[r.request_id] = ("ok" if reason is None else "rejected", reason,
                              None if inputs is None else len(inputs), inputs)
    got = {r.request_id: (r.status, r.reason, r.n_rows, None if r.inputs is None else [list(x) for x in r.inputs])
           for r in batch.serving_request_validation(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quantiles_within_rank_error(spark, data_dir, folder):
    root = _root(data_dir, folder)
    scores = batch.score_news_archive(spark, root).where("score is not null").select("text_column", "score").toPandas()
    got = batch.approx_score_quantiles(spark, root).toPandas()
    assert set(got["text_column"]) == set(scores["text_column"])
    for r in got.itertuples(index=False):
        col = np.sort(scores.loc[scores["text_column"] == r.text_column, "score"].to_numpy())
        assert r.n == len(col)
        lo = np.searchsorted(col, r.value, "left") + 1
        hi = np.searchsorted(col, r.value, "right")
        target = r.q * len(col)
        assert lo - 0.01 * len(col) - 1 <= target <= hi + 0.01 * len(col) + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_series_eligibility_matches_indicator_rows(spark, data_dir, folder):
    root = _root(data_dir, folder)
    feats = batch.price_indicators(spark, root).toPandas()
    cols = [c for c in feats.columns if c not in ("ticker", "day", "close", "volume")]
    want = {t: (len(g), int(g[cols].notna().all(axis=1).sum())) for t, g in feats.groupby("ticker")}
    got = {r.ticker: r for r in batch.series_eligibility(spark, root).collect()}
    assert set(got) == set(want)
    for t, (n, clean) in want.items():
        assert (got[t].n_rows, got[t].n_clean) == (n, clean)
        assert got[t].eligible == (n >= 20 and clean >= 61)


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_eval_sequences_match_pandas(spark, data_dir, folder):
    root = _root(data_dir, folder)
    feats = ["open", "high", "low", "close", "volume", "sentiment_score"]
    panel = batch.panel(spark, root, *batch.FULL_RANGE, windows=[batch.FULL_RANGE]).toPandas()
    want = {}
    for t, g in panel.dropna(subset=feats).sort_values("day").groupby("ticker"):
        v = g[feats].to_numpy(dtype=float)
        span = v.max(axis=0) - v.min(axis=0)
        scaled = np.where(span == 0, 0.0, (v - v.min(axis=0)) / np.where(span == 0, 1, span))
        days = g["day"].tolist()
        for i in range(len(g) - 90):
            want[(t, days[i + 90])] = (scaled[i:i + 90], scaled[i + 90, 3])
    got = batch.eval_sequences_job(spark, root).toPandas()
    assert len(got) == len(want)
    for r in got.itertuples(index=False):
        x, y = want[(r.ticker, r.target_date)]
        np.testing.assert_allclose(np.stack(list(r.x)), x, atol=1e-12)
        assert abs(r.y - y) < 1e-12


@pytest.mark.parametrize("folder", FOLDERS)
def test_topic_samples_match_pandas(spark, data_dir, folder):
    root = _root(data_dir, folder)
    feats = ["open", "high", "low", "close", "volume", "score"]
    table = batch.topic_training_table(spark, root).toPandas().dropna(subset=feats).sort_values("date")
    v = table[feats].to_numpy(dtype=float)
    std = v.std(axis=0)
    z = np.where(std == 0, 0.0, (v - v.mean(axis=0)) / np.where(std == 0, 1, std))
    dates = table["date"].tolist()
    got = batch.topic_scaled_samples(spark, root).toPandas().sort_values("target_date")
    assert got["target_date"].tolist() == dates[1:]
    for i, r in enumerate(got.itertuples(index=False)):
        np.testing.assert_allclose(np.asarray(r.x), z[i], atol=1e-9)
        assert abs(r.y - z[i + 1, 3]) < 1e-9
