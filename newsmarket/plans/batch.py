"""Batch jobs over the raw input tables.

Each function takes ``(spark, root)`` where ``root`` holds the input tables as
``<name>.parquet`` and returns a lazy DataFrame.  Jobs compose the operators
in :mod:`newsmarket.operators` and :mod:`newsmarket.sources`; derived inputs
(the normalised archive, current price bars, scores) are built from the raw
tables inside the same plan, so each job's work grows with its inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmarket.operators import evaluation, indicators, joins, news, prices, sentiment, tables
from newsmarket.operators.scaling import RAW_FEATURES, fit_statistics
from newsmarket.operators.sequences import eval_sequences
from newsmarket.session import read_table, stage
from newsmarket.sources import drops as drop_src
from newsmarket.sources import links as link_src
from newsmarket.sources import pages as page_src
from newsmarket.sources.requests import validate_requests

FULL_RANGE = ("2019-01-01", "2020-12-31")


# -- shared building blocks ---------------------------------------------------

def ingested_news(spark: SparkSession, root: str) -> DataFrame:
    """The archive normalised into typed rows (parsed time, day, canonical ticker)."""
    return news.ingest_news_archive(read_table(spark, root, "news_archive"))


def scored_news(spark: SparkSession, root: str, windows=news.EVENT_WINDOWS) -> DataFrame:
    """Every text of every archived article inside the windows, scored by the stand-in scorer."""
    return sentiment.score_news(ingested_news(spark, root), windows)


def current_bars(spark: SparkSession, root: str) -> DataFrame:
    """One current, valid daily bar per ticker and day from the vendor pulls."""
    return prices.latest_price_bars(read_table(spark, root, "price_history"))


def general_daily(spark: SparkSession, root: str, windows=news.EVENT_WINDOWS) -> DataFrame:
    """Market-wide daily sentiment: mean net score of all texts scored that day."""
    return sentiment.daily_sentiment(scored_news(spark, root, windows))


def panel(spark: SparkSession, root: str, start="2019-05-01", end="2019-09-30", windows=news.EVENT_WINDOWS):
    """Each ticker's bars in a date range beside the day's market-wide sentiment (0 without news)."""
    # Only days inside the panel's range can join, so only those days are scored.
    clipped = news.clip_windows(windows, start, end)
    daily = (general_daily(spark, root, clipped) if clipped
             else general_daily(spark, root, windows).where(F.lit(False)))
    return joins.market_sentiment_panel(current_bars(spark, root), daily, start, end)


def link_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per link found in the crawled link files, parsed into day, slug and title."""
    return link_src.link_rows(read_table(spark, root, "link_files"))


def top_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each classifier reply reduced to its top label and confidence."""
    return sentiment.reply_top_labels(read_table(spark, root, "summary_replies"))


def topic_confidence(spark: SparkSession, root: str, signed: bool = False) -> DataFrame:
    """The topic track's daily score from the classifier replies."""
    return sentiment.daily_confidence(top_labels(spark, root), signed)


def index_daily(spark: SparkSession, root: str) -> DataFrame:
    """One market-index bar per date, exact repeats collapsed."""
    return prices.index_daily_bars(read_table(spark, root, "index_bars"))


# -- forecast evaluation -------------------------------------------------------

def forecast_residuals(spark, root):
    """Residual, absolute error and percentage error of every forecast."""
    return evaluation.forecast_residuals(read_table(spark, root, "forecast_runs"))


def forecast_error_metrics(spark, root):
    """MSE, RMSE, MAE, R², MAPE and residual profile per forecast run and split."""
    return evaluation.error_metrics(read_table(spark, root, "forecast_runs"))


def residual_extremes(spark, root):
    """Largest and smallest residual of each run with the dates they occurred."""
    return evaluation.residual_extremes(read_table(spark, root, "forecast_runs"))


def residual_trend(spark, root):
    """Least-squares line of residual against time per run, to show drift."""
    return evaluation.residual_trend(read_table(spark, root, "forecast_runs"))


def error_histogram(spark, root):
    """Equal-width residual histogram per run, empty bins included."""
    return evaluation.error_histogram(read_table(spark, root, "forecast_runs"))


def error_size_distribution(spark, root):
    """How large each run's errors are: histogram and density of absolute and of percentage errors."""
    return evaluation.error_size_distribution(read_table(spark, root, "forecast_runs"))


def error_density(spark, root):
    """Gaussian kernel density of residuals per run on a fixed grid."""
    return evaluation.error_density(read_table(spark, root, "forecast_runs"))


def metric_stability(spark, root):
    """Mean and spread of the accuracy metrics across repeated runs of each model."""
    return evaluation.metric_stability(read_table(spark, root, "forecast_runs"))


def compare_cohorts(spark, root):
    """Accuracy per model inside each news event window."""
    return evaluation.compare_cohorts(read_table(spark, root, "forecast_runs"))


# -- links and pages ---------------------------------------------------------

def link_file_ingest(spark, root):
    """Every article link of every crawled link file, dated and titled, with its file."""
    return link_rows(spark, root).select("file_id", "file_name", "pos", "url", "day", "slug", "title", "status")


def link_ingest_counts(spark, root):
    """Links found and accepted per link file, with a grand total row."""
    return link_src.link_counts(read_table(spark, root, "link_files"))


def link_manifest(spark, root):
    """Per crawl file: crawl time, distinct link count and the sorted distinct links."""
    return link_src.link_manifest(read_table(spark, root, "link_files"))


def distinct_links(spark, root):
    """Links deduplicated across all crawl files, with file count and first crawl time."""
    return link_src.distinct_links(link_rows(spark, root))


def approx_distinct_links_per_host(spark, root):
    """Approximate distinct article links per news host, for crawl monitoring."""
    return link_src.links_per_host(link_rows(spark, root))


def link_title_daily_sentiment(spark, root):
    """Daily sentiment of headlines rebuilt from crawled link slugs."""
    return sentiment.link_title_daily(link_rows(spark, root))


def harvest_page_links(spark, root):
    """Article links found in stored pages, made absolute and deduplicated."""
    return page_src.harvest_page_links(read_table(spark, root, "web_pages"))


def search_result_links(spark, root):
    """Headline link of each of the first twenty results of stored search pages."""
    return page_src.search_result_links(read_table(spark, root, "web_pages"))


def page_published_dates(spark, root):
    """Publication date of each article page from its meta tag; undated pages dropped."""
    return page_src.page_published_dates(read_table(spark, root, "web_pages"))


def page_body_text(spark, root):
    """Article body text of each stored page, with a status for missing and failed pages."""
    return page_src.page_body_text(read_table(spark, root, "web_pages"))


def extract_page_articles(spark, root):
    """Article records (source, title, summary, link, content, published) from stored pages."""
    return page_src.extract_page_articles(read_table(spark, root, "web_pages"))


def constituent_table_rows(spark, root):
    """Company rows (symbol, security, sector) from the first table of list pages."""
    return page_src.constituent_table_rows(read_table(spark, root, "web_pages"))


def sector_codes(spark, root):
    """Company sectors encoded as integers 0..k-1 in sorted order, with company counts."""
    from pyspark.sql import Window

    counts = read_table(spark, root, "companies").groupBy("gics_sector").agg(F.count(F.lit(1)).alias("n_companies"))
    # One row per distinct sector: the ranking window runs over that small set.
    return counts.select(
        "gics_sector", (F.row_number().over(Window.orderBy("gics_sector")) - 1).cast("int").alias("code"), "n_companies"
    )


# -- news and sentiment --------------------------------------------------------

def ingest_news_archive(spark, root):
    """The raw archive as typed rows; rows whose date cannot be read are left out."""
    return ingested_news(spark, root)


def score_news_archive(spark, root):
    """Probabilities, label and net score of each text of each article in the event windows."""
    return scored_news(spark, root)


def news_sentiment_report(spark, root):
    """Per text column, texts scored and labels given, as the scoring run's report."""
    return sentiment.sentiment_report(scored_news(spark, root))


def general_daily_sentiment(spark, root):
    """Market-wide daily sentiment: the mean net score of all texts scored each day."""
    return general_daily(spark, root)


def monthly_news_volume(spark, root):
    """Archived articles per calendar year and month of their parsed date."""
    return news.monthly_volume(ingested_news(spark, root))


def news_ticker_counts(spark, root):
    """Articles per ticker, largest first, to see coverage skew."""
    return news.ticker_counts(read_table(spark, root, "news_archive"))


def sentiment_quality_profile(spark, root):
    """One-row profile of the scored texts: size, date span, tickers and score distribution."""
    return sentiment.quality_profile(scored_news(spark, root))


def approx_score_quantiles(spark, root):
    """Approximate deciles of the net score per text column."""
    return sentiment.approx_quantiles(scored_news(spark, root))


def topic_article_filter(spark, root):
    """Articles about trade policy by case-insensitive phrase match, with the phrases matched."""
    return news.topic_articles(ingested_news(spark, root))


def sector_daily_sentiment(spark, root):
    """Daily mean title sentiment per industry sector."""
    titles = sentiment.score_news(ingested_news(spark, root), columns=["article_title"])
    return sentiment.sector_daily(titles, read_table(spark, root, "companies"))


def event_window_article_order(spark, root, windows=news.EVENT_WINDOWS):
    """Per ticker, each event-window article's zero-based place in time order.

    Positions are counted after the window filter, in order of publication
    time and then row id, so they are stable across runs and partitionings.
    """
    rows = news.filter_event_windows(ingested_news(spark, root), windows).select("row_id", "ticker", "published", "day")
    ordered = tables.row_ordinal(rows, ["published", "row_id"], by=["ticker"])
    return ordered.select("row_id", "ticker", "day", "original_index")


def event_window_news(spark, root, windows=news.EVENT_WINDOWS, on_empty="empty"):
    """Archived articles dated inside any event window; ``on_empty='all'`` keeps all when none match."""
    rows = news.filter_event_windows(ingested_news(spark, root), windows, on_empty)
    return rows.select("row_id", "day", "ticker", "title")


# -- prices, indicators and joins ------------------------------------------------

def latest_price_bars(spark, root):
    """Vendor pulls upserted into one current bar per ticker and day, invalid bars quarantined."""
    return current_bars(spark, root)


def vendor_bars_in_range(spark, root, start="2019-05-01", end="2019-10-01"):
    """Vendor pulls in ``[start, end)`` shaped as dated OHLC bars with integer volume, repeats kept."""
    return prices.price_bars(read_table(spark, root, "price_history"), start, end)


def price_pull_audit(spark, root):
    """Per ticker: rows received, exact repeats, revised bars and quarantined bars."""
    return prices.price_pull_audit(read_table(spark, root, "price_history"))


def price_indicators(spark, root):
    """Per ticker and day: lags, return, moving average, volatility, MACD and RSI."""
    return indicators.price_indicators(current_bars(spark, root))


def series_eligibility(spark, root):
    """Which tickers have enough raw and complete rows to build training samples."""
    bars = current_bars(spark, root)
    return indicators.series_eligibility(bars, indicators.price_indicators(bars))


def chronological_split(spark, root):
    """Each ticker's trading days labelled train (first 80%) or test by time order."""
    return prices.chronological_split(current_bars(spark, root)).select("ticker", "day", "pos", "split")


def persistence_forecasts(spark, root):
    """Baseline next-day forecasts: tomorrow's close predicted to equal today's."""
    return prices.persistence_forecasts(current_bars(spark, root))


def market_sentiment_panel(spark, root):
    """Each ticker's bars in the first event window beside that day's market sentiment."""
    return panel(spark, root)


def article_price_join(spark, root):
    """Each article joined to its ticker's same-day bar; articles without a bar dropped."""
    return joins.article_price_join(ingested_news(spark, root), current_bars(spark, root))


def price_join_coverage(spark, root):
    """How many articles found a price bar and how many did not."""
    return joins.price_join_coverage(ingested_news(spark, root), current_bars(spark, root))


def scaler_statistics(spark, root):
    """Per-ticker feature scaling statistics fitted on the training split only."""
    split = prices.chronological_split(current_bars(spark, root))
    return fit_statistics(split, RAW_FEATURES, "ticker", fit_filter=F.col("split") == "train")


def eval_sequences_job(spark, root):
    """Min-max scaled 90-day look-back windows per ticker for the evaluator."""
    return eval_sequences(stage(panel(spark, root, *FULL_RANGE, windows=[FULL_RANGE]), "scored-panel"))


def news_return_response(spark, root):
    """Next-day returns on trade-topic news days, other news days and days without news."""
    return joins.news_return_response(current_bars(spark, root), ingested_news(spark, root))


def sentiment_price_correlation(spark, root):
    """Per ticker, correlation of the day's market sentiment with the next day's return."""
    return joins.sentiment_price_correlation(panel(spark, root))


def sentiment_track_comparison(spark, root):
    """Per event window, topic-track confidence against general-track sentiment on shared days."""
    return joins.sentiment_track_comparison(general_daily(spark, root), topic_confidence(spark, root))


# -- topic track -------------------------------------------------------------------

def reply_top_labels(spark, root):
    """Each classifier reply reduced to its top label and confidence, with a status."""
    return top_labels(spark, root)


def topic_daily_confidence(spark, root):
    """Daily mean top-label confidence of the topic track's classifier replies."""
    return topic_confidence(spark, root)


def topic_training_table(spark, root, start="2019-05-01", end="2019-09-30"):
    """The index's daily bars in a date range with the topic track's daily score."""
    return joins.topic_training_table(index_daily(spark, root), topic_confidence(spark, root), start, end)


def topic_scaled_samples(spark, root):
    """Z-scored topic-table features of each day paired with the next day's scaled close."""
    from newsmarket.operators.sequences import topic_samples

    return topic_samples(topic_training_table(spark, root))[0]


def persistence_backtest(spark, root):
    """Persistence-forecast accuracy of the index over each event window."""
    return evaluation.persistence_backtest(index_daily(spark, root))


# -- drops and serving requests ---------------------------------------------------

def scored_drops(spark, root):
    """Scored non-empty summaries of the latest delivery of every landed article file."""
    return drop_src.score_drop_records(drop_src.latest_deliveries(read_table(spark, root, "topic_drops")))


def drop_file_status(spark, root):
    """Per landed file key: deliveries, latest landing, status and record counts."""
    return drop_src.drop_status(drop_src.latest_deliveries(read_table(spark, root, "topic_drops")))


def drop_result_keys(spark, root):
    """The key each landed object's results are written under."""
    return drop_src.drop_result_keys(read_table(spark, root, "topic_drops"))


def serving_request_validation(spark, root):
    """Forecast requests decoded and validated, with a reason for each rejection."""
    return validate_requests(read_table(spark, root, "serving_requests"))
