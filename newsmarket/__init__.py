"""News sentiment and market forecasting as composable Spark DataFrame jobs.

The package turns crawled link lists, stored web pages and news archives into
article tables, scores texts with a pluggable three-class sentiment scorer,
joins daily scores to price history, derives technical indicators and
look-back sequences, trains and evaluates recurrent forecasters per ticker,
and reports forecast errors.  Every operator is a ``DataFrame -> DataFrame``
function; ``newsmarket.plans`` composes them into named jobs that take a
``SparkSession`` and the folder holding the input tables.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "models"]
