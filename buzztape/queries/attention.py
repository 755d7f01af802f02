"""Queries that analyze mention timing, authors, title text and ticker co-mentions."""

from pyspark.sql import DataFrame, SparkSession

from buzztape.config import DEFAULT_RULES, Rules
from buzztape.operators import (
    anomalies,
    bursts,
    co_mentions,
    sessions,
    sketches,
    titles,
)
from buzztape.plans.models import Models
from buzztape.sources.scratch import materialize
from buzztape.sources.warehouse import Warehouse


def _materialize_ticker_sets(
    spark: SparkSession, folder: str, rules: Rules
) -> DataFrame:
    return materialize(
        co_mentions.ticker_sets(Models.read(spark, folder, rules).narrow_posts), "sets"
    )


def dynamic_spike_thresholds(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Relabel signal days using each ticker's 90th percentile as the spike threshold."""
    return anomalies.dynamic_spike_thresholds(
        Models.read(spark, folder, rules).signal_days, rules=rules
    )


def trailing_spike_thresholds(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find days above the 90th percentile of the ticker's previous 90 days, avoiding look-ahead bias."""
    return anomalies.trailing_spike_thresholds(
        Models.read(spark, folder, rules).daily_counts
    )


def calendar_anomaly_scores(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score daily mention counts against a baseline of the previous seven calendar days."""
    return anomalies.calendar_anomaly_scores(
        Models.read(spark, folder, rules).daily_counts
    )


def six_hour_velocity(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the peak rolling six-hour mention count for each ticker-day."""
    return bursts.six_hour_velocity(Models.read(spark, folder, rules).narrow_events)


def session_aligned_mentions(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count mentions per trading session, assigning after-hours mentions to the next session."""
    models = Models.read(spark, folder, rules)
    calendar = models.table("trading_days")
    return sessions.session_aligned_mentions(
        models.narrow_events, models.latest_prices, calendar, rules
    )


def spike_episodes(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group runs of spike days into episodes and compute the price change over each episode."""
    models = Models.read(spark, folder, rules)
    return bursts.spike_episodes(models.daily_counts, models.latest_prices, rules=rules)


def spike_author_concentration(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct author count and the top author's contribution for each spike."""
    return bursts.spike_author_concentration(
        Models.read(spark, folder, rules).mention_events, rules
    )


def copied_title_spikes(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the share of each spike that comes from duplicate titles."""
    return bursts.copied_title_spikes(
        Models.read(spark, folder, rules).narrow_posts, rules
    )


def plain_mentions(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count daily mentions of listed companies, including bare symbols and names that cashtag matching misses."""
    models = Models.read(spark, folder, rules)
    return titles.count_company_mentions(models.narrow_posts, models.table("listings"))


def daily_title_tone(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count bullish, bearish and neutral posts per ticker and day using a sentiment lexicon."""
    models = Models.read(spark, folder, rules)
    return titles.aggregate_daily_sentiment(
        models.narrow_posts, models.table("tone_words")
    )


def ticker_co_mentions(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return co-mentioned tickers and the strength of their association."""
    return co_mentions.ticker_co_mentions(
        _materialize_ticker_sets(spark, folder, rules)
    )


def ticker_baskets(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group tickers into connected components of the co-mention graph."""
    return co_mentions.ticker_baskets(_materialize_ticker_sets(spark, folder, rules))


def ticker_centrality(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each ticker's PageRank in the co-mention graph."""
    return co_mentions.ticker_centrality(_materialize_ticker_sets(spark, folder, rules))


def approx_distinct_authors(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate monthly and all-time distinct authors per ticker from stored daily sketches."""
    daily_sketches = sketches.build_daily_author_sketches(
        Models.read(spark, folder, rules).mention_events
    )
    sketch_table = (
        Warehouse.scratch(spark, "audience")
        .table("author_sketches")
        .replace(daily_sketches)
    )
    return sketches.estimate_distinct_authors(sketch_table.read())


def approx_score_quantiles(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the median and upper quantiles of each ticker's post scores."""
    return sketches.score_quantiles(
        Models.read(spark, folder, rules).narrow_events, rules=rules
    )


def approx_heavy_tickers(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find heavy-hitter tickers (at least 1% of a month's mentions) using fixed memory."""
    return sketches.find_heavy_hitter_tickers(
        Models.read(spark, folder, rules).narrow_events
    )
