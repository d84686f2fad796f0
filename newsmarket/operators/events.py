"""Price moves around dated events."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ANNOUNCEMENTS = ("2019-05-10", "2019-08-23", "2020-01-15")  # of new tariffs, or of a deal on them


def daily_returns(bars: DataFrame, keys: Sequence[str] = (), day: str = "day") -> DataFrame:
    """``close / previous close - 1`` for each day of a series; days without a close don't count."""
    series = Window.partitionBy(*keys).orderBy(day)
    change = F.try_divide(F.col("close"), F.lag("close").over(series)) - 1
    return bars.where("close is not null").select(*keys, F.col(day).alias("day"), change.alias("return"))


def announcement_event_study(bars: DataFrame, index: DataFrame, companies: DataFrame,
                             announcements: Sequence[str] = ANNOUNCEMENTS, reach: int = 5) -> DataFrame:
    """How each sector's returns differ from the market's in the market days around each announcement.

    ``index`` has one bar per ``date``.  Day 0 is the first market day on or after
    the announcement.  A ticker counts once in each of its sectors; ``cumulative``
    adds up the mean abnormal returns from the first day on.  An announcement
    after the last market day has no rows.
    """
    # The market's days are bounded by the calendar, so one task can number them.
    market = daily_returns(index, day="date").select(
        "day", F.col("return").alias("market"), F.row_number().over(Window.orderBy("day")).alias("number"))
    dates = bars.sparkSession.createDataFrame([(dt.date.fromisoformat(str(a)),) for a in announcements], "announced date")
    starts = dates.join(market, F.col("day") >= F.col("announced")).groupBy("announced").agg(F.min("number").alias("start"))
    offsets = starts.select("announced", F.explode(F.sequence(F.lit(-reach), F.lit(reach))).alias("day_offset"), "start")
    days = offsets.withColumn("number", F.col("start") + F.col("day_offset")).join(market, "number").drop("number", "start")
    sectors = companies.select(
        F.upper(F.trim("symbol")).alias("ticker"), F.lower(F.trim("gics_sector")).alias("sector")).distinct()
    abnormal = (daily_returns(bars, ["ticker"]).join(days, "day").join(sectors, "ticker")
                .withColumn("abnormal", F.col("return") - F.col("market")).where("abnormal is not null"))
    means = abnormal.groupBy("announced", "sector", "day_offset", "day").agg(
        F.count(F.lit(1)).alias("n_tickers"), F.avg("abnormal").alias("mean_abnormal"))
    so_far = Window.partitionBy("announced", "sector").orderBy("day_offset")
    return means.withColumn("cumulative", F.sum("mean_abnormal").over(so_far))
