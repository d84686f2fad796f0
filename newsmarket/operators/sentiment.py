"""Sentiment scoring over tables and the reports and daily scores built on it."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsmarket.functions.scoring import LexiconScorer, reply_top, with_scores
from newsmarket.operators.news import EVENT_WINDOWS, TEXT_COLUMNS, in_windows

SCORE_FIELDS = ("negative", "neutral", "positive", "sentiment", "score")


def melt_texts(ingested: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """One row per article and text column (``text_column``, ``text``), ids carried along.

    Columns absent from the input are skipped.  ``article_title`` is read
    from the ingested ``title``.
    """
    source = {"article_title": "title"}
    present = [c for c in columns if source.get(c, c) in ingested.columns]
    if not present:
        raise ValueError("no text columns to score")
    stacked = ingested.select(
        "row_id", "day", "ticker", *[F.col(source.get(c, c)).alias(c) for c in present]
    )
    return stacked.unpivot(["row_id", "day", "ticker"], list(present), "text_column", "text")


def add_scores(df: DataFrame, text_col: str = "text", scorer: LexiconScorer | None = None) -> DataFrame:
    """Append probabilities, label and net score of a text column."""
    return with_scores(df, text_col, scorer)


def score_news(ingested: DataFrame, windows: Sequence[tuple] | None = EVENT_WINDOWS,
               scorer: LexiconScorer | None = None, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Score the texts in ``columns`` of every article inside the windows (all days when ``windows`` is None).

    The window filter runs before the texts are stacked, so rows outside the
    windows are never scored.
    """
    rows = ingested if windows is None else ingested.where(in_windows(F.col("day"), windows))
    scored = add_scores(melt_texts(rows, columns), "text", scorer)
    return scored.select("row_id", "text_column", "day", "ticker", *SCORE_FIELDS)


def write_scored(scored: DataFrame, path: str) -> None:
    """Write scored rows partitioned by text column."""
    scored.write.partitionBy("text_column").parquet(path)


def sentiment_report(scored: DataFrame) -> DataFrame:
    """Per text column: total, processed, per-label and error counts, in one pass."""
    return scored.groupBy("text_column").agg(
        F.count(F.lit(1)).alias("total"),
        F.count("score").alias("processed"),
        F.count_if(F.col("sentiment") == "positive").alias("positive"),
        F.count_if(F.col("sentiment") == "negative").alias("negative"),
        F.count_if(F.col("sentiment") == "neutral").alias("neutral"),
        F.count_if(F.col("score").isNull()).alias("errors"),
    )


def daily_sentiment(scored: DataFrame, by: Sequence[str] = ("day",)) -> DataFrame:
    """Unweighted mean net score per day over all texts with a score.

    Null scores are skipped by the aggregates and empty days dropped after
    grouping, rather than filtered before it: a filter on the score would be
    pushed below the scoring projection and evaluate the scorer twice.
    """
    return scored.groupBy(*by).agg(
        F.avg("score").alias("score"), F.count("score").alias("n_texts")
    ).where(F.col("n_texts") > 0)


def quality_profile(scored: DataFrame) -> DataFrame:
    """One-row profile: size, date span, tickers and the distribution of the net score.

    Quartiles are exact (linear interpolation between order statistics) and
    come from :func:`newsmarket.operators.tables.exact_quantiles`, which never
    gathers the scores into one task.  The scored rows are reduced to day,
    ticker and score and staged once, so the texts are scored a single time
    for both the profile and the quantile search.
    """
    from newsmarket.operators.scaling import attach_global
    from newsmarket.operators.tables import exact_quantiles
    from newsmarket.session import stage

    scored = stage(scored.select("day", "ticker", "score"), "score-profile")
    prof = scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_distinct("ticker").alias("n_tickers"),
        F.count("score").alias("n_scores"),
        F.avg("score").alias("mean"),
        F.stddev_samp("score").alias("std"),
        F.min("score").alias("min"),
        F.max("score").alias("max"),
    )
    quarts = exact_quantiles(scored, "score", (0.25, 0.5, 0.75)).agg(
        *[F.max(F.when(F.col("q") == q, F.col("value"))).alias(name)
          for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))])
    return attach_global(prof, quarts).select(
        "n_rows", "first_day", "last_day", "n_tickers", "n_scores", "mean",
        F.when(F.col("n_scores") >= 2, F.col("std")).alias("std"),
        "min", "q25", "q50", "q75", "max",
    )


def approx_quantiles(scored: DataFrame, probs: Sequence[float] = tuple(round(0.1 * i, 1) for i in range(1, 10)),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the net score per text column (Greenwald-Khanna sketches).

    With ``accuracy`` 10000 the rank error is at most n/10000, well inside
    one percent; the sketches merge map-side, so no column is gathered whole.
    """
    arr = F.array(*[F.lit(float(p)) for p in probs])
    agg = scored.groupBy("text_column").agg(
        F.percentile_approx("score", arr, accuracy).alias("values"), F.count("score").alias("n")
    ).where(F.col("n") > 0)
    return agg.select(
        "text_column",
        F.posexplode("values").alias("i", "value"),
        "n",
    ).select("text_column", F.get(arr, F.col("i")).alias("q"), "value", "n")


def sector_daily(scored: DataFrame, companies: DataFrame) -> DataFrame:
    """Daily mean title sentiment per sector.

    A ticker listed under several sectors counts in each; repeated company
    rows with the same sector count once (the company side is made distinct
    on ticker and sector before the join).  Titles are first reduced to one
    sum and count per ticker and day, with map-side partial aggregation, so
    a ticker holding a large share of the archive reaches the join as one
    row per day rather than one per article.
    """
    per_ticker_day = scored.where(
        (F.col("text_column") == "article_title") & F.col("ticker").isNotNull()
    ).groupBy("ticker", "day").agg(F.sum("score").alias("_sum"), F.count("score").alias("_n"))
    sectors = companies.select(
        F.upper(F.trim("symbol")).alias("ticker"), F.lower(F.trim("gics_sector")).alias("sector")
    ).distinct()
    return per_ticker_day.join(sectors, "ticker").groupBy("sector", "day").agg(
        (F.sum("_sum") / F.sum("_n")).alias("score"), F.sum("_n").alias("n_articles")
    ).where(F.col("n_articles") > 0)


def reply_top_labels(replies: DataFrame) -> DataFrame:
    """Top label and confidence of each classifier reply, with ``ok``, ``empty`` or ``missing``."""
    label, conf = reply_top(F.col("inference_result"))
    status = (
        F.when(F.col("inference_result").isNull(), F.lit("missing"))
        .when(F.size("inference_result") == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return replies.select(
        "reply_id", "published",
        F.when(status == "ok", label).alias("label"),
        F.when(status == "ok", conf).alias("confidence"),
        status.alias("status"),
    )


def daily_confidence(top: DataFrame, signed: bool = False) -> DataFrame:
    """Mean top-label confidence per published day (signed by label when asked)."""
    value = F.col("confidence")
    if signed:
        value = (F.when(F.col("label") == "positive", value)
                 .when(F.col("label") == "negative", -value).otherwise(F.lit(0.0)))
    return top.where((F.col("status") == "ok") & F.col("published").isNotNull()).groupBy(
        F.col("published").alias("day")
    ).agg(F.avg(value).alias("score"), F.count(F.lit(1)).alias("n_replies"))


def link_title_daily(link_rows: DataFrame, scorer: LexiconScorer | None = None) -> DataFrame:
    """Daily sentiment of headlines rebuilt from link URLs; each distinct link scored once."""
    links = link_rows.where(F.col("status") == "ok").groupBy("url").agg(
        F.min("day").alias("day"), F.min("title").alias("title")
    )
    scored = add_scores(links, "title", scorer)
    return scored.groupBy("day").agg(
        F.avg("score").alias("score"),
        F.count(F.lit(1)).alias("n_links"),
        F.count_if(F.col("sentiment") == "positive").alias("n_positive"),
        F.count_if(F.col("sentiment") == "negative").alias("n_negative"),
    )
