"""Typed tables from landed CSV files: article archives, quote exports and score files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsmarket.functions.dates import parse_news_time
from newsmarket.functions.scoring import LexiconScorer, with_scores
from newsmarket.functions.text import canonical_ticker
from newsmarket.operators.news import TEXT_COLUMNS
from newsmarket.session import stage
from newsmarket.sources.csv_text import csv_records

QUOTE_FIELDS = ("open", "high", "low", "close", "adj close")


def is_csv(file_name: Column | str) -> Column:
    """Whether a file name ends in ``.csv``, in any case."""
    return F.lower(file_name).endswith(".csv")


def text_names(file_name: Column, names: Column) -> Column:
    """Which of a file's columns hold texts to score, from its name or else from their names."""
    def named(*parts: str) -> Column:
        return F.filter(names, lambda n: reduce(lambda a, b: a | b, [n.contains(p) for p in parts]))

    known = F.array(*[F.lit(c) for c in TEXT_COLUMNS])
    telling = named("title", "article", "summary")
    plain = F.filter(names, lambda n: n.isin("text", "content", "body", "description"))
    lower = F.lower(file_name)
    return (F.when(lower.contains("all_external"), F.array_intersect(names, F.array(F.lit("article"))))
            .when(lower.contains("nasdaq"), F.array_intersect(names, known))
            .when(F.size(telling) > 0, telling).otherwise(plain))


def archive_records(files: DataFrame) -> DataFrame:
    """Records of landed article archives with parsed time, ticker and the texts to score.

    Takes files with ``file_id``, ``file_name`` and ``body``, those not ending in
    ``.csv`` left out.  ``status`` is ``unreadable_date`` where the file has a date
    column but the record's date cannot be read, else ``ok``.
    """
    records = csv_records(files.where(is_csv("file_name")), "file_id", "file_name")
    names = F.map_keys("cells")
    published = parse_news_time(F.col("cells")["date"])
    return records.select(
        "file_id", "file_name", "record", published.alias("published"),
        canonical_ticker(F.col("cells")["stock_symbol"]).alias("ticker"), F.col("cells")["date"].alias("raw_date"),
        F.transform(text_names(F.col("file_name"), names), lambda n: F.struct(
            n.alias("text_column"), F.col("cells")[n].alias("text"))).alias("texts"),
        F.when(F.array_contains(names, "date") & published.isNull(), "unreadable_date").otherwise("ok").alias("status"))


def score_archive_records(records: DataFrame, scorer: LexiconScorer | None = None) -> DataFrame:
    """One scored row per readable record and text column."""
    texts = records.where("status = 'ok'").select("file_id", "file_name", "record", "published", "ticker", F.inline("texts"))
    return with_scores(texts, "text", scorer).select(
        "file_id", "file_name", "record", "text_column", "published", "ticker", "text", "sentiment", "score")


def label_counts(scored: DataFrame) -> DataFrame:
    """Texts by file, text column and sentiment; texts that could not be scored count as ``none``."""
    return scored.groupBy("file_name", "text_column", F.coalesce("sentiment", F.lit("none")).alias("sentiment")).agg(
        F.count(F.lit(1)).alias("n_texts"))


def quote_bars(files: DataFrame) -> DataFrame:
    """Daily bars of quote exports, each file's end date exclusive.

    The first record of a file has no date and the ticker in its other cells.
    The file name ends in ``_START_to_END.csv``; lines with another or no readable
    date are left out, and ``line`` counts all data lines from zero.  Numbers that
    cannot be read are null.  ``date_range`` is the file's ``START_to_END``.
    """
    records = stage(csv_records(files, "file_id", "file_name"), "quote-records")
    cells = F.col("cells")
    ticker = canonical_ticker(F.get(F.filter(F.map_values("cells"), lambda v: v.isNotNull()), F.lit(0)))
    tickers = records.where("record = 0").select("file_id", ticker.alias("ticker")).dropDuplicates(["file_id"])
    bounds = [F.try_to_date(F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2})_to_(\d{4}-\d{2}-\d{2})\.(?i:csv)$", i), "yyyy-MM-dd")
              for i in (1, 2)]
    day = F.when(F.trim(cells["date"]).rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(F.trim(cells["date"]), "yyyy-MM-dd"))
    bars = records.where("record > 0").select(
        "file_id", (F.col("record") - 1).alias("line"), day.alias("day"), *[b.alias(n) for b, n in zip(bounds, ("first", "end"))],
        *[F.trim(cells[c]).try_cast("double").alias(c.replace(" ", "_")) for c in QUOTE_FIELDS],
        F.coalesce(F.trim(cells["volume"]).try_cast("bigint"), F.trim(cells["volume"]).try_cast("double").try_cast("bigint")).alias("volume"))
    return (bars.where("day >= first and day < end").join(tickers, "file_id")
            .select("file_id", "line", "ticker", "day", "open", "high", "low", "close", "adj_close", "volume",
                    F.concat_ws("_to_", "first", "end").alias("date_range")))


def dated_scores(files: DataFrame, start: str = "2020-01-01") -> DataFrame:
    """The net score of each record of score files, with a date for each.

    Records of a file with a date column keep their date; those without a
    readable one are left out.  In other files the records of each ticker get
    consecutive days from ``start`` on, in file order; records without a ticker
    form a series of their own.
    """
    cells = F.col("cells")
    number = {c: F.trim(cells[c]).try_cast("double") for c in ("positive", "negative")}
    rows = stage(csv_records(files, "file_id").select(
        "file_id", "record", canonical_ticker(cells["stock_symbol"]).alias("ticker"),
        F.array_contains(F.map_keys("cells"), "date").alias("dated"), F.to_date(parse_news_time(cells["date"])).alias("day"),
        (number["positive"] - number["negative"]).alias("score")), "score-records")
    # A series is a part of one file, which one task has parsed whole.
    place = F.row_number().over(Window.partitionBy("file_id", "ticker").orderBy("record"))
    undated = rows.where("not dated").withColumn("day", F.date_add(F.lit(start).cast("date"), place - 1))
    return rows.where("dated and day is not null").unionByName(undated).select("file_id", "record", "ticker", "day", "dated", "score")
