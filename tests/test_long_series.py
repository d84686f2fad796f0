"""Indicators over series cut into blocks against one plain pass over each series."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from newsmarket.operators.long_series import split_by_place


def same(got, want):
    return all((a is None and math.isnan(b)) or (a is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))
               for a, b in zip(got, want))


def test_split_counts_the_rows_that_are_left(spark):
    rows = [("A", i // 10, i) for i in range(0, 95, 3)] + [("B", 0, 4)]
    got = split_by_place(spark.createDataFrame(rows, "ticker string, block long, place long")).orderBy("ticker", "place").collect()
    assert [r["step"] for r in got] == [*range(32), 0]
    assert [r["split"] for r in got] == ["train"] * 25 + ["test"] * 8
