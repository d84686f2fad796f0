"""Jobs that keep tables which other jobs, or later runs, read.

Each takes ``out``, the folder of its tables; without it a fresh folder under
the shared scratch root serves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmarket.operators import backlog, events, joins, news, prices, sentiment
from newsmarket.operators.indicators import INDICATOR_COLUMNS
from newsmarket.operators.long_series import long_series_indicators, split_by_place
from newsmarket.operators.scaling import write_statistics
from newsmarket.operators.sequences import topic_samples
from newsmarket.plans import batch
from newsmarket.session import read_table, scratch_path, stage
from newsmarket.sources import links, pages


def _kept(df: DataFrame, path: str) -> DataFrame:
    """``df`` as written to and read from a new table."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# -- news and links ----------------------------------------------------------------

def ingest_news_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The raw archive as typed rows, kept by year and month; rows with an unreadable date go to ``quarantine``."""
    out = out or scratch_path(spark, "news")
    raw = read_table(spark, root, "news_archive")
    rows = news.ingest_news_archive(raw)
    news.write_news_table(rows, f"{out}/news")
    news.news_quarantine(raw).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/news").select(rows.columns)


def score_news_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Probabilities, label and net score of each text in the event windows.

    Kept as ``scored``, by text column; the ``report`` of labels is counted from
    that table, so every text is scored once.
    """
    out = out or scratch_path(spark, "scored-news")
    rows = batch.scored_news(spark, root)
    sentiment.write_scored(rows, f"{out}/scored")
    scored = spark.read.schema(rows.schema).parquet(f"{out}/scored").select(rows.columns)
    sentiment.sentiment_report(scored).write.parquet(f"{out}/report")
    return scored


def link_file_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every article link of every crawled link file; appended to ``links``, files that can't be read to ``unreadable``."""
    out = out or scratch_path(spark, "links")
    files = read_table(spark, root, "link_files")
    rows = batch.link_file_ingest(spark, root)
    links.append_link_table(rows, f"{out}/links")
    links.unreadable_files(files).write.mode("append").parquet(f"{out}/unreadable")
    return rows


def extract_page_articles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Article records from stored pages; bodies are kept as JSON lines and records in folders by day."""
    out = out or scratch_path(spark, "articles")
    articles = _kept(pages.extract_page_articles(read_table(spark, root, "web_pages")), f"{out}/records")
    pages.write_body_lines(articles, f"{out}/bodies")
    pages.archive_by_day(articles, f"{out}/archive")
    return articles


def monthly_archive_merge(spark: SparkSession, root: str, month: str | None = None, out: str | None = None) -> DataFrame:
    """Merge the articles fetched in one month into the archive of all earlier ones; counts per bucket.

    ``month`` is ``yyyy-MM``, by default the latest in which pages were fetched.
    """
    out = out or scratch_path(spark, "article-archive")
    fetched = read_table(spark, root, "web_pages").withColumn("month", F.date_format("fetched_at", "yyyy-MM"))
    month = month or fetched.agg(F.max("month")).first()[0] or ""
    articles = stage(pages.extract_page_articles(fetched.where(F.col("month") <= month), "month"), "page-articles")
    pages.archive_by_day(articles.where(F.col("month") < month).drop("month"), f"{out}/articles")
    return pages.merge_into_archive(articles.where(F.col("month") == month).drop("month"), out)


def crawl_backlog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Article links that still need fetching, with the reason; also kept as link lists for the next crawl."""
    out = out or scratch_path(spark, "backlog")
    fetches = pages.page_body_text(read_table(spark, root, "web_pages"), "url", "fetched_at").drop("body")
    due = _kept(backlog.crawl_backlog(batch.link_rows(spark, root), fetches), f"{out}/backlog")
    backlog.write_link_lists(due.select("url"), f"{out}/next-crawl")
    return due


# -- prices --------------------------------------------------------------------------

def latest_price_bars(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Vendor pulls merged into the bar table in ``out``: one current, valid bar per ticker and day.

    Run again with newer pulls, it updates the table; rejected bars stay in it with the reason.
    """
    out = out or scratch_path(spark, "bars")
    prices.upsert_bars(spark, read_table(spark, root, "price_history"), out)
    return prices.read_bar_table(spark, out)


def announcement_event_study(spark: SparkSession, root: str, announcements=events.ANNOUNCEMENTS, reach: int = 5) -> DataFrame:
    """How each sector's prices moved against the market around tariff announcements."""
    return events.announcement_event_study(batch.current_bars(spark, root), batch.index_daily(spark, root),
                                           read_table(spark, root, "companies"), announcements, reach)


# -- model inputs ----------------------------------------------------------------------

def market_sentiment_panel(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each ticker's bars in the first event window beside that day's market sentiment, kept in order of ticker and day."""
    out = out or scratch_path(spark, "panel")
    joins.write_sorted(batch.market_sentiment_panel(spark, root), f"{out}/panel")
    return spark.read.parquet(f"{out}/panel")


def scaler_statistics(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Per-ticker scaling statistics of the training split, kept beside the ``model`` they belong to."""
    model = model or scratch_path(spark, "model")
    write_statistics(batch.scaler_statistics(spark, root), model)
    return spark.read.parquet(f"{model}/scaler")


def topic_training_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The index's daily bars with the topic track's daily score, kept for the trainer."""
    return _kept(batch.topic_training_table(spark, root), f"{out or scratch_path(spark, 'topic-table')}/training")


def topic_scaled_samples(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Z-scored features of each day with the next day's scaled close; means and deviations are kept beside them."""
    out = out or scratch_path(spark, "topic-samples")
    samples, stats = topic_samples(batch.topic_training_table(spark, root))
    write_statistics(stats, out)
    return _kept(samples, f"{out}/samples")


def article_grain_training_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Training rows of the general track, one per article: its title's sentiment with that day's bar and indicators.

    Indicators count articles, not trading days.  Writes the ``training`` table
    and ``coverage``, which says how many articles found no bar.
    """
    out = out or scratch_path(spark, "article-training")
    articles, bars = batch.ingested_news(spark, root), batch.current_bars(spark, root)
    joins.price_join_coverage(articles, bars).write.parquet(f"{out}/coverage")
    rows = joins.article_price_join(articles, bars, keep=["published"]).select(
        "row_id", "ticker", "day", "published", "close", "volume", F.col("score").alias("sentiment_score"))
    features = long_series_indicators(rows, ["published", "row_id"])
    complete = features.na.drop(subset=["close", "volume", "sentiment_score", *INDICATOR_COLUMNS])
    lags = [f"close_lag_{i}" for i in range(1, 6)]
    split_by_place(complete).select(
        "row_id", "ticker", "day", "step", "split", "close", "volume", "sentiment_score", *lags, "daily_return", "volatility",
        "ma_10", "trend_macd", "momentum_rsi").write.parquet(f"{out}/training")
    return spark.read.parquet(f"{out}/training")
