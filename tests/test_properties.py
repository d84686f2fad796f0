"""Properties of the operators and the documented edge cases of parsing, scoring and binning."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from newsmarket.functions.dates import parse_news_time
from newsmarket.functions.scoring import with_scores
from newsmarket.operators import  news

D = dt.date


def _series(spark, closes, ticker="A"):
    days = pd.date_range("2019-01-01", periods=len(closes), freq="B").date
    return spark.createDataFrame(pd.DataFrame({"ticker": ticker, "day": days, "close": closes, "volume": 1}))


def test_time_parsing_keeps_wall_clock_and_accepts_short_dates(spark):
    df = spark.createDataFrame([("2019-05-02 13:45:00 UTC",), ("2019-05-02T13:45:00-04:00",), ("2019-5-2",),
                                ("02/05/2019",), ("2019-02-30",), ("not a date",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_news_time("s")).collect()]
    assert got == [dt.datetime(2019, 5, 2, 13, 45), dt.datetime(2019, 5, 2, 13, 45), dt.datetime(2019, 5, 2),
                   dt.datetime(2019, 5, 2), None, None, None]


def test_null_text_gets_null_scores_and_empty_text_is_neutral(spark):
    df = spark.createDataFrame([(None,), ("",), ("Stocks rally to a record gain",)], "text string")
    rows = with_scores(df).collect()
    assert rows[0].negative is None and rows[0].sentiment is None and rows[0].score is None
    assert rows[1].sentiment == "neutral"
    assert rows[2].positive > rows[2].negative


def test_window_filter_empty_policy(spark):
    df = spark.createDataFrame([(D(2018, 1, 1),), (D(2018, 2, 1),)], "day date")
    assert news.filter_event_windows(df).count() == 0
    assert news.filter_event_windows(df, on_empty="all").count() == 2
    with pytest.raises(ValueError):
        news.filter_event_windows(df, [("2019-09-30", "2019-05-01")])


def _scalar_lstm(params, seq):
    """Step-by-step forward pass written independently of the vectorised layers."""
    def sig(v):
        return 1 / (1 + np.exp(-v))
    h_in = seq
    layer = 0
    while f"weight_ih_l{layer}" in params:
        w_ih, w_hh = params[f"weight_ih_l{layer}"], params[f"weight_hh_l{layer}"]
        b = params[f"bias_ih_l{layer}"] + params[f"bias_hh_l{layer}"]
        hid = w_hh.shape[1]
        h, c, outs = np.zeros(hid), np.zeros(hid), []
        for x in h_in:
            z = w_ih @ x + w_hh @ h + b
            i, f, g, o = sig(z[:hid]), sig(z[hid:2 * hid]), np.tanh(z[2 * hid:3 * hid]), sig(z[3 * hid:])
            c = f * c + i * g
            h = o * np.tanh(c)
            outs.append(h)
        h_in = outs
        layer += 1
    return float((params["fc.weight"] @ h_in[-1] + params["fc.bias"])[0])
