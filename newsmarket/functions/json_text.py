"""Strict reading of JSON texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A text of up to this many bytes always fits into a variant; a longer one may not.
SURE_TO_FIT = 16 * 1024 * 1024
#: No variant holds more bytes than this, so longer texts are not even parsed.
NEVER_FITS = 128 * 1024 * 1024


def allow_repeated_keys(df: DataFrame) -> DataFrame:
    """Let the session read JSON objects that repeat a key, which is legal; the last value counts."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def parse_json_text(body: Column) -> Column:
    """The whole text as a variant; null if it is not exactly one JSON value.

    Spark's own parser stops after the first value and ignores what follows.
    A text with something behind its value can't be right both as the only
    entry of a list and as the only field of an object.  A leading byte-order
    mark makes a text invalid; so does a repeated key, unless the session allows
    it (:func:`allow_repeated_keys`).  Texts too large for a variant give null too.
    """
    whole = (F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}"))).isNotNull())
    fits = F.octet_length(body) <= NEVER_FITS
    return F.when(fits & ~body.startswith("\ufeff") & whole, F.try_parse_json(body))
