"""Price indicators over series too long for one task.

A series with one step for each article grows with the archive, and one ticker
may hold a third of it.  Such a series is cut into blocks.  Each block takes
along the last few steps before it, which is all that lags and rolling figures
need.  Exponential averages reach back to the beginning: a block computes its
own share, the blocks' end states are chained, and every step then adds what
it inherits from earlier blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsmarket.operators.indicators import daily_return, ema, moving_average, price_lags, rolling_volatility
from newsmarket.operators.tables import row_ordinal
from newsmarket.session import ship_package, stage

BLOCK_STEPS = 100_000
_REACH = 9                                                          # steps back that a rolling figure over ten needs
_RATES = {"fast": 2 / 13, "slow": 2 / 27, "up": 1 / 14, "down": 1 / 14}  # of the MACD and RSI averages


def long_series_indicators(rows: DataFrame, order: Sequence[str], key: str = "ticker", block: int = BLOCK_STEPS) -> DataFrame:
    """Add ``place`` and all price indicators, counted over the rows of each series in ``order``.

    The figures are those of :func:`newsmarket.operators.indicators.price_indicators`
    with a row as a step.  ``order`` must be unique within a series.
    """
    if block <= _REACH:
        raise ValueError(f"a block needs more than {_REACH} steps")
    placed = row_ordinal(rows, order, [key], "place").withColumn("block", F.floor(F.col("place") / block))
    before = placed.where(F.col("place") % block >= block - _REACH).withColumn("block", F.col("block") + 1)
    both = placed.withColumn("own", F.lit(True)).unionByName(before.withColumn("own", F.lit(False)))
    at = {"key": [key, "block"], "order": "place"}
    near = rolling_volatility(moving_average(daily_return(price_lags(both, 5, **at), **at), 10, **at), 10, **at)
    shares = stage(_with_shares(near.where("own").drop("own"), key), "block-averages")
    ends = shares.groupBy(key, "block").agg(
        F.count(F.lit(1)).alias("steps"), F.min_by("close", "place").alias("first_close"),
        *[F.max_by(name, "place").alias(name) for name in _RATES])
    # One row a block, so that a series of any length fits in a task.
    states = ends.groupBy(key).applyInPandas(_chain, ends.select(key, "block").schema.simpleString()[7:-1] + "".join(
        f",before_{name}:double" for name in _RATES))
    steps = F.col("place") - F.col("block") * block + 1
    average = {name: F.col(name) + F.col(f"before_{name}") * F.pow(F.lit(1 - rate), steps) for name, rate in _RATES.items()}
    strength = F.when(average["down"] == 0, 100.0).otherwise(100 - 100 / (1 + F.try_divide(average["up"], average["down"])))
    return (shares.join(states, [key, "block"])
            .withColumn("trend_macd", F.when(F.col("place") >= 25, average["fast"] - average["slow"]))
            .withColumn("momentum_rsi", F.when(F.col("place") >= 13, strength))
            .drop(*_RATES, *[f"before_{name}" for name in _RATES]))


def _with_shares(rows: DataFrame, key: str) -> DataFrame:
    """What a block's own steps add to each exponential average."""
    ship_package(rows.sparkSession)
    change = F.coalesce(F.col("close") - F.col("close_lag_1"), F.lit(0.0))
    inputs: dict[str, Column] = {"fast": F.col("close"), "slow": F.col("close"),
                                 "up": F.greatest(change, F.lit(0.0)), "down": F.greatest(-change, F.lit(0.0))}
    rows = rows.withColumns(inputs)

    def share(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        for name, rate in _RATES.items():
            block[name] = ema([0.0, *block[name]], rate)[1:]
        return block

    return rows.groupBy(key, "block").applyInPandas(share, rows.schema)


def _chain(blocks: pd.DataFrame) -> pd.DataFrame:
    """The averages that each block of a series starts from."""
    blocks = blocks.sort_values("block")
    first = blocks["first_close"].iat[0]
    for name, rate in _RATES.items():
        state, states = first if name in ("fast", "slow") else 0.0, []
        for own, steps in zip(blocks[name], blocks["steps"]):
            states.append(state)
            state = own + state * (1 - rate) ** steps
        blocks[f"before_{name}"] = states
    return blocks[[*blocks.columns[:2], *[f"before_{name}" for name in _RATES]]]


def split_by_place(rows: DataFrame, frac: float = 0.8, key: str = "ticker") -> DataFrame:
    """Number the rows of each series anew (``step``) and label the first ``frac`` of them ``train``, the others ``test``.

    Takes rows with ``block`` and ``place``, some of which may have been dropped.
    """
    sizes = rows.groupBy(key, "block").agg(F.count(F.lit(1)).alias("size"))
    series = Window.partitionBy(key)
    offsets = sizes.select(key, "block", F.sum("size").over(series).alias("total"),
                           (F.sum("size").over(series.orderBy("block")) - F.col("size")).alias("offset"))
    within = F.row_number().over(Window.partitionBy(key, "block").orderBy("place"))
    numbered = rows.withColumn("within", within).join(offsets, [key, "block"])
    return (numbered.withColumn("step", (F.col("offset") + F.col("within") - 1).cast("int"))
            .withColumn("split", F.when(F.col("step") < F.floor(F.col("total") * F.lit(frac)), "train").otherwise("test"))
            .drop("within", "offset", "total"))
