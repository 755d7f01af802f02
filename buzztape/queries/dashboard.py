"""Dashboard queries for rankings, rates and time series."""

from pyspark.sql import DataFrame, SparkSession

from buzztape.config import DEFAULT_RULES, Rules
from buzztape.operators import reports
from buzztape.operators.anomalies import anomaly_detection
from buzztape.plans.models import Models
from buzztape.sources.scratch import materialize
from buzztape.sources.warehouse import Warehouse


def top_tickers(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ten most mentioned tickers."""
    return reports.top_tickers(Models.read(spark, folder, rules).ticker_scorecard)


def post_spike_returns(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each ticker's mean returns after mention spikes."""
    return reports.post_spike_returns(Models.read(spark, folder, rules).lag_analysis)


def overall_spike_accuracy(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the share of all spikes followed by a large price move."""
    return reports.overall_spike_accuracy(
        Models.read(spark, folder, rules).lag_analysis
    )


def anomaly_ranking(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ten tickers with the highest anomaly scores."""
    return reports.anomaly_ranking(Models.read(spark, folder, rules).anomaly_detection)


def anomaly_level_counts(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count total and predictive ticker-days per anomaly level."""
    return reports.anomaly_level_counts(
        Models.read(spark, folder, rules).anomaly_detection
    )


def divergence_rate(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the share of ticker-days with each divergence signal."""
    return reports.divergence_rate(Models.read(spark, folder, rules).lag_analysis)


def mention_timeline(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the daily mention time series for watchlist tickers."""
    models = Models.read(spark, folder, rules)
    return reports.mention_timeline(
        models.ticker_mentions, models.table("watchlist"), rules
    )


def warehouse_metrics(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return summary counts across the warehouse layers, from raw tables to marts."""
    models = Models.read(spark, folder, rules)
    mentions = materialize(models.ticker_mentions, "mentions")
    panel = models.panel_of(mentions)
    anomalies = models.per_ticker(anomaly_detection, panel, rules=models.rules)
    return reports.warehouse_metrics(
        models.raw_posts,
        models.raw_prices,
        models.staged_prices,
        mentions,
        panel,
        anomalies,
    )


def attention_rollup(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write and return a rollup of the lag analysis by ticker, year and month for drill-down reporting."""
    rollup = reports.attention_rollup(Models.read(spark, folder, rules).lag_analysis)
    return (
        Warehouse.scratch(spark, "rollup")
        .table("attention_rollup")
        .replace(rollup)
        .read()
    )


def daily_trending_tickers(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each day's five most mentioned tickers with their previous-day ranks."""
    counts = Models.read(spark, folder, rules).ticker_mentions.select(
        "ticker", "post_date", "mention_count"
    )
    return reports.daily_trending_tickers(materialize(counts, "mentions"))


def watchlist_candidates(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the 20 most mentioned listed companies that are not on the watchlist."""
    models = Models.read(spark, folder, rules)
    listings = models.table("listings")
    watchlist = models.table("watchlist")
    return reports.watchlist_candidates(
        models.daily_counts, listings, watchlist, rules=rules
    )
