"""Segment signals by company size and short interest, using point-in-time data to avoid look-ahead bias."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzztape.config import DEFAULT_RULES, Rules
from buzztape.functions.arithmetic import percent
from buzztape.operators.anomalies import ticker_date_window
from buzztape.operators.mentions import TICKER_DAY
from buzztape.operators.signals import NORMAL, has_large_forward_move

REPORT_COLUMNS = ["report_id", "market_cap", "float_shares", "short_shares"]


def join_reports_as_of(ticker_days: DataFrame, reports: DataFrame) -> DataFrame:
    """As-of join each ticker-day to the most recently settled report published by that date, or nulls if none.

    Ticker-days and reports are unioned into one timeline per ticker, and the latest settled report is
    forward-filled. Both sides have at most one row per ticker and date, and each day matches at most one report.
    """
    report = F.struct("settled_on", "published_on", *REPORT_COLUMNS)
    daily_reports = reports.groupBy(
        "ticker", F.col("published_on").alias("post_date")
    ).agg(F.max(report).alias("report"))
    timeline = ticker_days.withColumn("is_day", F.lit(True)).unionByName(
        daily_reports, allowMissingColumns=True
    )
    return (
        timeline.withColumn("report", F.max("report").over(ticker_date_window()))
        .where("is_day")
        .select(*ticker_days.columns, *[f"report.{name}" for name in REPORT_COLUMNS])
    )


def is_shorted_small_cap(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a report shows a small-cap stock with a low float and high short interest."""
    float_shares = F.col("float_shares").cast("decimal(20)")
    short_shares = F.col("short_shares").cast("decimal(20)")
    is_low_float_small_cap = (F.col("market_cap") < rules.small_cap_dollars) & (
        float_shares < rules.small_float_shares
    )
    return (
        is_low_float_small_cap
        & (float_shares > 0)
        & (short_shares * 100 > float_shares * rules.heavy_short_pct)
    )


def small_cap_screen(
    ticker_days: DataFrame, reports: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the mention spikes and anomalies for heavily shorted small-cap stocks."""
    signals = ticker_days.where(
        F.col("is_mention_spike") | (F.col("anomaly_level") != NORMAL)
    )
    signal_metrics = signals.select(
        *TICKER_DAY, "mention_count", "anomaly_level", "return_3d_pct"
    )
    return (
        join_reports_as_of(signal_metrics, reports)
        .where(is_shorted_small_cap(rules))
        .withColumn(
            "short_interest_pct", percent(F.col("short_shares"), F.col("float_shares"))
        )
        .drop("short_shares")
    )


def spike_returns_by_segment(
    ticker_days: DataFrame,
    reports: DataFrame,
    listings: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate post-spike returns by market cap, short interest and sector to test whether large caps are unaffected."""
    segment = (
        F.when(F.isnull("market_cap"), "unknown")
        .when(F.col("market_cap") >= rules.small_cap_dollars, "large_cap")
        .when(is_shorted_small_cap(rules), "shorted_small_cap")
        .otherwise("other_small_cap")
    )
    spikes = ticker_days.where("is_mention_spike").select(*TICKER_DAY, "return_3d_pct")
    return (
        join_reports_as_of(spikes, reports)
        .join(listings, "ticker", "left")
        .groupBy(segment.alias("segment"), "sector")
        .agg(
            F.count("*").alias("spikes"),
            F.count("return_3d_pct").alias("judged_spikes"),
            F.count_if(has_large_forward_move(rules)).alias("predictive_spikes"),
            F.avg("return_3d_pct").alias("avg_return_3d_pct"),
            F.avg(F.abs("return_3d_pct")).alias("avg_abs_return_3d_pct"),
        )
    )
