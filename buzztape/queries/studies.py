"""Analyses of whether the signals predict price moves, and backtests of trading on them."""

from pyspark.sql import DataFrame, SparkSession

from buzztape.config import DEFAULT_RULES, Rules
from buzztape.operators import bursts, evaluation, inference, screens, titles, trades
from buzztape.plans.models import Models


def spike_threshold_sweep(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute precision, recall and lift over a grid of spike thresholds, horizons and move sizes."""
    return evaluation.spike_threshold_sweep(
        Models.read(spark, folder, rules).signal_days
    )


def signal_comparison(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare the ROC AUC of raw mention activity and the anomaly scores."""
    return evaluation.signal_comparison(
        Models.read(spark, folder, rules).signal_days, rules
    )


def small_cap_screen(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Screen for signals on heavily shorted small-cap stocks using point-in-time data."""
    models = Models.read(spark, folder, rules)
    return screens.small_cap_screen(
        models.signal_days, models.table("short_reports"), rules
    )


def spike_returns_by_segment(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize post-spike returns by market cap, short interest and sector."""
    models = Models.read(spark, folder, rules)
    reports = models.table("short_reports")
    listings = models.table("listings")
    return screens.spike_returns_by_segment(
        models.signal_days, reports, listings, rules
    )


def spike_trade_returns(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Backtest buying on every signal and holding for each horizon."""
    return trades.spike_trade_returns(Models.read(spark, folder, rules).signal_days)


def spike_trade_costs(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the returns of buying on every signal net of trading costs, and the break-even cost."""
    return trades.spike_trade_costs(Models.read(spark, folder, rules).signal_days)


def compounded_spike_trades(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the equity curve of trading spikes with one position per ticker at a time."""
    models = Models.read(spark, folder, rules)
    return trades.compounded_spike_trades(
        models.daily_counts, models.latest_prices, rules=rules
    )


def divergence_reversals(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Determine whether and when the price reversed after each divergence day."""
    models = Models.read(spark, folder, rules)
    return evaluation.divergence_reversals(
        models.daily_counts, models.latest_prices, rules=rules
    )


def tone_checked_divergences(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare forward returns of divergences by whether title sentiment confirms their label."""
    models = Models.read(spark, folder, rules)
    sentiment_df = titles.aggregate_daily_sentiment(
        models.narrow_posts, models.table("tone_words")
    )
    return titles.tone_checked_divergences(sentiment_df, models.latest_prices, rules)


def spike_event_study(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute market-adjusted returns from five bars before a spike to ten after."""
    models = Models.read(spark, folder, rules)
    return evaluation.spike_event_study(
        models.daily_counts, models.latest_prices, rules=rules
    )


def lead_lag_correlation(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure whether mentions lead or lag price moves for each ticker."""
    models = Models.read(spark, folder, rules)
    return evaluation.lead_lag_correlation(models.daily_counts, models.latest_prices)


def early_warning_lead_time(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the lead time from a preceding mention spike, if any, to each huge move."""
    models = Models.read(spark, folder, rules)
    calendar = models.table("trading_days")
    return bursts.early_warning_lead_time(
        models.narrow_events, models.latest_prices, calendar, rules=rules
    )


def author_track_record(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure how often a large move followed each author's mentions."""
    models = Models.read(spark, folder, rules)
    return evaluation.author_track_record(
        models.mention_events, models.latest_prices, rules
    )


def spike_return_intervals(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute bootstrap confidence intervals for the mean post-spike return."""
    return inference.spike_return_intervals(
        Models.read(spark, folder, rules).signal_days
    )


def mention_return_regression(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Regress forward move size on mention activity per ticker, controlling for the same-day move."""
    return inference.mention_return_regression(
        Models.read(spark, folder, rules).signal_days
    )
