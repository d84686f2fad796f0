"""String column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expression for outer white space in any script
# (spaces, tabs, newlines, no-break spaces).
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def strip_text(col: Column | str) -> Column:
    """Remove all outer white space; ``trim`` alone keeps tabs and newlines."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _OUTER_SPACE, "")


def canonical_ticker(col: Column | str) -> Column:
    """Strip and upper-case a ticker symbol; null when null or empty."""
    t = F.upper(strip_text(col))
    return F.when(F.length(t) > 0, t)


def slug_to_title(col: Column | str) -> Column:
    """Hyphens become spaces, then every run of letters is capitalised.

    ``initcap`` only capitalises after white space, so ``100f`` would stay
    lower-case; splitting into letter and non-letter runs gives ``100F``.
    """
    c = F.col(col) if isinstance(col, str) else col
    runs = F.regexp_extract_all(F.regexp_replace(c, "-", " "), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"), F.concat(F.upper(r.substr(F.lit(1), F.lit(1))), F.lower(r.substr(F.lit(2), F.length(r))))
        ).otherwise(r),
    )
    return F.when(c.isNotNull(), F.array_join(cased, ""))


def text_preview(col: Column | str, n: int = 200) -> Column:
    """The first ``n`` characters plus ``...``, only when the text is longer."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.length(c) > n, F.concat(F.substring(c, 1, n), F.lit("..."))).otherwise(c)


def safe_name(col: Column | str) -> Column:
    """Replace characters outside ``[a-zA-Z0-9_]`` with ``_`` (file stems, column names)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, "[^a-zA-Z0-9_]", "_")
