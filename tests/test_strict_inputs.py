"""Inputs that look right at first sight: trailing text, bare angle brackets, similar attribute names."""

import json
import os

from pyspark.sql import functions as F
from newsmarket.functions.json_text import parse_json_text
from newsmarket.operators.tables import row_ordinal
from newsmarket.plans import batch
from newsmarket.sources.drops import parse_records
from newsmarket.sources.files import scan_directory
from newsmarket.sources.requests import validate_requests


def test_text_behind_a_json_value_is_invalid(spark):
    bodies = ['{"a":1}', "[1]", "3", ' {"a":[{}]} ', '{"a":1} junk', "[1] 2", "1,2", '1,"b":2', "", "{", "[]]", None]
    got = spark.createDataFrame([(b,) for b in bodies], "b string").select(parse_json_text(F.col("b")).isNotNull()).collect()
    assert [r[0] for r in got] == [True] * 4 + [False] * 8
    drop = spark.createDataFrame([('[{"summary":"x"}] junk',)], "body string").select(parse_records(F.col("body"))[1])
    assert drop.first()[0] == "error"
    request = spark.createDataFrame([(1, "application/json", '{"inputs":[[1,2,3,4,5,6]]} junk')],
                                    "request_id long, content_type string, body string")
    assert validate_requests(request).first().reason == "invalid_json"


def test_row_ordinal_of_many_wide_rows(spark):
    rows = spark.range(0, 1_000_000, 1, 16).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("k"), F.repeat(F.lit("w"), 100).alias("wide"))
    got = row_ordinal(rows, ["k"], ["g"]).groupBy("g").agg(
        F.count("*").alias("n"), F.count_distinct("original_index").alias("d"), F.min("original_index").alias("a"), F.max("original_index").alias("b"))
    assert all(r.n == r.d == r.b + 1 and r.a == 0 for r in got.collect())


def test_csv_files_with_columns_in_another_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.CSV").write_text("\ufeffy,x\r\n2,1\r\n")
    assert [(r.x, r.y) for r in scan_directory(spark, str(tmp_path)).collect()] == [("1", "2")] * 2


def test_error_bins_hold_every_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    bins = batch.error_size_distribution(spark, root).groupBy("run_id", "measure").agg(F.sum("count").alias("n"), F.max("bin").alias("bins"))
    errors = batch.forecast_residuals(spark, root).groupBy("run_id").agg(F.count("abs_error").alias("absolute"), F.count("pct_error").alias("percentage"))
    want = {(r.run_id, m): r[m] for r in errors.collect() for m in ("absolute", "percentage") if r[m]}
    got = bins.collect()
    assert {(r.run_id, r.measure): r.n for r in got} == want and max(r.bins for r in got) > 1
