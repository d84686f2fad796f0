"""Forecast requests as received by a serving endpoint, validated as a table.

Checks run in order and the first failure names the reason:
``content_type``, ``invalid_json``, ``no_inputs``, ``empty``, ``shape``
(every row must hold exactly six items) and ``type`` (every item must be a
JSON number).  Valid requests become ``array<array<double>>`` batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmarket.functions.json_text import allow_repeated_keys, parse_json_text

N_FEATURES = 6
_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def validate_requests(requests: DataFrame, width: int = N_FEATURES) -> DataFrame:
    requests = allow_repeated_keys(requests)
    doc = parse_json_text(F.col("body"))
    is_object = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))
    inputs_v = F.try_variant_get(doc, "$.inputs", "variant")
    inputs = F.when(F.schema_of_variant(inputs_v).startswith("ARRAY"), F.try_variant_get(inputs_v, "$", "array<variant>"))
    rows = F.transform(inputs, lambda r: F.when(F.schema_of_variant(r).startswith("ARRAY"),
                                                 F.try_variant_get(r, "$", "array<variant>")))
    good_shape = F.forall(rows, lambda r: F.coalesce(F.size(r) == width, F.lit(False)))
    good_type = F.forall(rows, lambda r: F.forall(r, lambda v: F.coalesce(F.schema_of_variant(v).rlike(_NUMERIC), F.lit(False))))
    reason = (
        F.when(F.col("content_type") != "application/json", F.lit("content_type"))
        .when(doc.isNull(), F.lit("invalid_json"))
        .when(~is_object | inputs.isNull(), F.lit("no_inputs"))
        .when(F.size(inputs) == 0, F.lit("empty"))
        .when(~good_shape, F.lit("shape"))
        .when(~good_type, F.lit("type"))
    )
    ok = reason.isNull()
    values = F.transform(rows, lambda r: F.transform(r, lambda v: F.try_variant_get(v, "$", "double")))
    return requests.select(
        "request_id",
        F.when(ok, F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
        F.when(ok, F.size(inputs)).cast("int").alias("n_rows"),
        F.when(ok, values).alias("inputs"),
    )
