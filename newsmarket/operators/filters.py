"""Row filters and column selection shared by the news, price and model stages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmarket.functions.dates import parse_news_time
from newsmarket.functions.text import strip_text

# Text columns of the full archive profile, in the order they are scored.
ARCHIVE_TEXT_COLUMNS = ("Article_title", "Article", "Lsa_summary", "Luhn_summary", "Textrank_summary", "Lexrank_summary")
TICKER_CANDIDATES = ("ticker", "symbol", "stock_symbol")


def text_columns(df: DataFrame, profile: str | None = None) -> list[str]:
    """The columns to score, chosen from the file profile or else from the column names.

    ``all_external`` files score the body only, ``nasdaq`` files the six
    archive text columns.  Otherwise columns whose names contain title,
    article or summary are scored; failing that, text, content, body or
    description; failing that, ``Article``.
    """
    name = (profile or "").lower()
    by_lower = {c.lower(): c for c in df.columns}
    if "all_external" in name:
        return [by_lower.get("article", "Article")]
    if "nasdaq" in name:
        return [by_lower.get(c.lower(), c) for c in ARCHIVE_TEXT_COLUMNS]
    primary = [c for c in df.columns if any(k in c.lower() for k in ("title", "article", "summary"))]
    if primary:
        return primary
    fallback = [c for c in df.columns if c.lower() in ("text", "content", "body", "description")]
    return fallback or [by_lower.get("article", "Article")]


def drop_bad_dates(df: DataFrame, col: str = "date", out: str = "published") -> DataFrame:
    """Parse ``col`` into ``out`` and drop rows whose date cannot be read."""
    return df.withColumn(out, parse_news_time(col)).where(F.col(out).isNotNull())


def filter_date_range(df: DataFrame, start: str, end: str, col: str = "day") -> DataFrame:
    """Rows whose ``col`` lies in ``[start, end]``, both ends included."""
    return df.where(F.col(col).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def filter_ticker(df: DataFrame, ticker: str, exact: bool = False) -> DataFrame:
    """Rows of one ticker, matched on the first candidate column that has a hit.

    The loose match trims and upper-cases both sides.  With ``exact`` the
    value must equal ``ticker`` as written, and an empty result raises.
    """
    candidates = [c for c in TICKER_CANDIDATES if c in df.columns]
    if not candidates:
        raise ValueError(f"no ticker column among {TICKER_CANDIDATES}")

    def match(c: str) -> Column:
        if exact:
            return F.col(c) == F.lit(ticker)
        return F.upper(strip_text(F.col(c))) == F.lit(ticker.strip().upper())

    # One pass counts the hits of every candidate column.
    hits = df.agg(*[F.count_if(match(c)).alias(c) for c in candidates]).first()
    chosen = next((c for c in candidates if hits[c] > 0), None)
    if chosen is None:
        if exact:
            raise ValueError(f"no rows for ticker {ticker!r}")
        return df.where(F.lit(False))
    return df.where(match(chosen))


def filter_nonempty_text(df: DataFrame, col: str) -> DataFrame:
    """Rows with a non-null, non-empty ``col``; whitespace-only text passes."""
    return df.where(F.length(F.col(col)) > 0)


def filter_http_links(df: DataFrame, col: str = "url") -> DataFrame:
    """Rows whose ``col`` is a string starting with ``http``."""
    return df.where(F.col(col).startswith("http"))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows with no null among ``subset`` (all columns when omitted)."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def require_history(df: DataFrame, key: str, n: int) -> DataFrame:
    """Rows of the series (per ``key``) that hold at least ``n`` rows."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= n)
    # The count table has one row per series; adaptive execution picks the join.
    return df.join(counts.select(key), key, "left_semi")


def select_features(df: DataFrame, names: Sequence[str], strict: bool = False,
                    keep: Sequence[str] = (), as_array: str | None = None) -> DataFrame:
    """Project ``keep`` and the ``names`` that exist, in the given order.

    ``strict`` raises when a name is missing.  ``as_array`` also packs the
    features into one array column of that name, in the same order.
    """
    present = [c for c in names if c in df.columns]
    missing = [c for c in names if c not in df.columns]
    if strict and missing:
        raise ValueError(f"missing feature columns: {missing}")
    cols = [F.col(c) for c in keep] + [F.col(c) for c in present]
    if as_array:
        cols.append(F.array(*[F.col(c).cast("double") for c in present]).alias(as_array))
    return df.select(cols)

