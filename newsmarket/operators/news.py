"""News archive normalisation, event windows and topic selection."""

from __future__ import annotations

import datetime as dt
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsmarket.functions.dates import parse_news_time
from newsmarket.functions.text import canonical_ticker

# Raw archive columns that an ingest needs.
ARCHIVE_COLUMNS = (
    "row_id", "date", "stock_symbol", "publisher", "article_title", "article",
    "lsa_summary", "luhn_summary", "textrank_summary", "lexrank_summary",
)
# Text columns scored per article, in report order.
TEXT_COLUMNS = ("article_title", "article", "lsa_summary", "luhn_summary", "textrank_summary", "lexrank_summary")
SUMMARY_COLUMNS = ("lsa_summary", "luhn_summary", "textrank_summary", "lexrank_summary")

# Default event windows (inclusive whole days): the 2019 escalation and early 2020.
EVENT_WINDOWS = (("2019-05-01", "2019-09-30"), ("2020-01-01", "2020-03-31"))

# Trade-policy phrases matched case-insensitively as substrings.
TOPIC_PHRASES = (
    "import tax", "tariff", "trade war", "customs duty", "import duty",
    "export tax", "trade policy", "international trade", "global trade", "trade agreement",
)


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Fail, naming every missing column, before any work is planned."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df


def normalize_columns(df: DataFrame, lower: bool = True) -> DataFrame:
    """Strip column names and optionally lower-case them."""
    names = [c.strip().lower() if lower else c.strip() for c in df.columns]
    return df.toDF(*names)


def canonical_ticker_column(df: DataFrame) -> DataFrame:
    """Rename ``symbol``, else ``stock_symbol``, to ``ticker``."""
    for name in ("symbol", "stock_symbol"):
        if name in df.columns and "ticker" not in df.columns:
            return df.withColumnRenamed(name, "ticker")
    return df


def _parsed(news: DataFrame) -> DataFrame:
    require_columns(news, ARCHIVE_COLUMNS)
    return news.withColumn("published", parse_news_time(F.col("date")))


def ingest_news_archive(news: DataFrame) -> DataFrame:
    """Typed archive rows: parsed wall-clock time, day, canonical ticker, texts unchanged.

    Rows whose date cannot be read are left out; :func:`news_quarantine`
    lists them.  Syndicated copies stay separate rows.
    """
    parsed = _parsed(news).where(F.col("published").isNotNull())
    return parsed.select(
        "row_id",
        "published",
        F.to_date("published").alias("day"),
        canonical_ticker("stock_symbol").alias("ticker"),
        "publisher",
        F.col("article_title").alias("title"),
        "article",
        *SUMMARY_COLUMNS,
    )


def news_quarantine(news: DataFrame) -> DataFrame:
    """Archive rows whose date does not parse, with the raw value."""
    return _parsed(news).where(F.col("published").isNull()).select("row_id", F.col("date").alias("raw_date"))


def write_news_table(ingested: DataFrame, path: str) -> None:
    """Write the normalised archive partitioned by year and month of its day."""
    (ingested.withColumn("year", F.year("day")).withColumn("month", F.month("day"))
     .write.partitionBy("year", "month").parquet(path))


def _check_windows(windows: Sequence[tuple]) -> list[tuple[dt.date, dt.date]]:
    out = []
    for start, end in windows:
        s = start if isinstance(start, dt.date) else dt.date.fromisoformat(str(start))
        e = end if isinstance(end, dt.date) else dt.date.fromisoformat(str(end))
        if s > e:
            raise ValueError(f"window start {s} is after its end {e}")
        out.append((s, e))
    if not out:
        raise ValueError("at least one window is required")
    return out


def clip_windows(windows: Sequence[tuple], start, end) -> list[tuple[dt.date, dt.date]]:
    """The parts of ``windows`` inside ``[start, end]``; windows outside it are dropped."""
    lo, hi = _check_windows([(start, end)])[0]
    out = []
    for s, e in _check_windows(windows):
        s2, e2 = max(s, lo), min(e, hi)
        if s2 <= e2:
            out.append((s2, e2))
    return out


def _date(day: dt.date) -> Column:
    """A date literal, of years before 1000 too."""
    return F.lit(day.isoformat()).cast("date")


def in_windows(day: Column, windows: Sequence[tuple] = EVENT_WINDOWS) -> Column:
    """True when a date lies in any inclusive window (whole days)."""
    cond = None
    for s, e in _check_windows(windows):
        c = day.between(_date(s), _date(e))
        cond = c if cond is None else (cond | c)
    return cond


def windows_frame(spark, windows: Sequence[tuple] = EVENT_WINDOWS) -> DataFrame:
    """The windows as a tiny table (``window_start``, ``window_end``)."""
    rows = _check_windows(windows)
    return spark.createDataFrame(rows, "window_start date, window_end date")


def matching_windows(day: Column, windows: Sequence[tuple] = EVENT_WINDOWS) -> Column:
    """Array of the windows containing ``day``; a day in two windows gets both."""
    ws = F.array(*[F.struct(_date(s).alias("window_start"), _date(e).alias("window_end"))
                   for s, e in _check_windows(windows)])
    return F.filter(ws, lambda w: day.between(w["window_start"], w["window_end"]))


def filter_event_windows(df: DataFrame, windows: Sequence[tuple] = EVENT_WINDOWS, on_empty: str = "empty",
                         day_col: str = "day") -> DataFrame:
    """Rows whose day lies in any window; ``on_empty='all'`` keeps everything when none match.

    The emptiness check is one ``limit(1)`` probe of the filtered rows, and it
    runs only when ``on_empty='all'`` asks for it.
    """
    if on_empty not in ("empty", "all"):
        raise ValueError("on_empty must be 'empty' or 'all'")
    cond = in_windows(F.col(day_col), windows)
    kept = df.where(cond)
    if on_empty == "all" and not kept.limit(1).collect():
        return df
    return kept


def topic_matches(phrases: Sequence[str] = TOPIC_PHRASES,
                  texts: Sequence[str] = ("title", "article", *SUMMARY_COLUMNS)) -> Column:
    """The phrases found, case-insensitively, in any of ``texts``; in list order, each once."""
    lowered = {c: F.lower(F.col(c)) for c in texts}
    phrase_arr = F.array(*[F.lit(p.lower()) for p in phrases])

    def hit(p):
        found = None
        for c in texts:
            h = F.coalesce(lowered[c].contains(p), F.lit(False))
            found = h if found is None else (found | h)
        return found

    return F.filter(phrase_arr, hit)


def topic_articles(ingested: DataFrame, phrases: Sequence[str] = TOPIC_PHRASES) -> DataFrame:
    """Articles whose title, body or a summary contains a topic phrase, with the phrases matched.

    Each text is searched for each phrase; ``matched`` keeps the list's order
    and names each phrase once.
    """
    return ingested.select("row_id", "day", "ticker", topic_matches(phrases).alias("matched")).where(
        F.size("matched") > 0)


def ticker_counts(news: DataFrame) -> DataFrame:
    """Articles per canonical ticker, largest first; null and empty symbols form one group.

    The ranking window runs over the grouped result (one row per ticker),
    not over articles.
    """
    from pyspark.sql import Window

    counts = news.groupBy(canonical_ticker("stock_symbol").alias("ticker")).agg(F.count(F.lit(1)).alias("n_articles"))
    w = Window.orderBy(F.desc("n_articles"), F.asc_nulls_last("ticker"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def monthly_volume(ingested: DataFrame) -> DataFrame:
    """Articles per calendar year and month of the parsed day."""
    return ingested.groupBy(F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.count(F.lit(1)).alias("n_articles")
    )
