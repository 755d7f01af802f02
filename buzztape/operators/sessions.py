"""Align prices and mentions with the exchange's trading calendar.

The calendar has one row per session, a few hundred a year, so it is the only table that uses
unpartitioned windows. Larger tables are equi-joined to it by day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzztape.config import DEFAULT_RULES, Rules
from buzztape.functions.dates import utc_date
from buzztape.operators.mentions import TICKER_DAY
from buzztape.operators.prices import ticker_date_window, key_by_post_date
from buzztape.operators.signals import is_spike, with_mention_spike


def _explode_day_range(start_date: Column, end_date: Column) -> Column:
    """Explode an inclusive date range into epoch day numbers."""
    return F.explode(F.sequence(F.unix_date(start_date), F.unix_date(end_date)))


def with_next_session(events: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Add the ``session_date`` of the first close after each event, dropping events with no later close.

    Each interval between consecutive closes is exploded to one row per day it overlaps. This turns
    the as-of join into an equi-join on the day, with about two candidates per event.
    """
    closes = trading_days.groupBy("closes_at").agg(
        F.min("session_date").alias("session_date")
    )
    prev_close = F.col("previous_close")
    closes_at = F.col("closes_at")
    intervals = closes.withColumn(
        "previous_close", F.lag("closes_at").over(Window.orderBy("closes_at"))
    )
    by_day = intervals.withColumn(
        "day_no",
        _explode_day_range(
            utc_date(F.coalesce(prev_close, closes_at)), utc_date(closes_at)
        ),
    )

    first_day = trading_days.agg(utc_date(F.min("closes_at"))).scalar()
    posted_at = F.col("created_utc")
    return (
        events.withColumn("day_no", F.unix_date(F.greatest("post_date", first_day)))
        .join(by_day, "day_no")
        .where(
            (prev_close.isNull() | (prev_close <= posted_at)) & (posted_at < closes_at)
        )
        .select(*events.columns, "session_date")
    )


def session_aligned_mentions(
    events: DataFrame,
    bars: DataFrame,
    trading_days: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate mentions by the next market close and join that session's tradable closing price."""
    session_counts = (
        with_next_session(events, trading_days)
        .groupBy("ticker", "session_date")
        .agg(
            F.count("*").alias("mention_count"),
            F.count_if(F.col("post_date") != F.col("session_date")).alias(
                "carried_mentions"
            ),
        )
    )
    quotes = bars.select(
        "ticker",
        F.col("price_date").alias("session_date"),
        "close",
        "return_1d_pct",
        "return_3d_pct",
    )
    return with_mention_spike(session_counts, rules).join(
        quotes, ["ticker", "session_date"], "left"
    )


def with_session_count(bars: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Add ``sessions_so_far``, the cumulative session count through each bar's date, and an ``on_calendar`` flag."""
    window = Window.orderBy("session_date")
    numbered_sessions = trading_days.select(
        "session_date",
        F.row_number().over(window).cast("long").alias("session_no"),
        F.coalesce(
            F.date_sub(F.lead("session_date").over(window), 1), "session_date"
        ).alias("until"),
    )
    by_day = numbered_sessions.withColumn(
        "day_no", _explode_day_range(F.col("session_date"), F.col("until"))
    )

    stats = trading_days.agg(
        F.struct(F.max("session_date").alias("last"), F.count("*").alias("sessions"))
    ).scalar()
    fallback_count = F.when(
        F.col("price_date") > stats["last"], stats["sessions"]
    ).otherwise(0)
    return bars.join(
        by_day, F.unix_date("price_date") == F.col("day_no"), "left"
    ).select(
        *bars.columns,
        F.coalesce("session_no", fallback_count).alias("sessions_so_far"),
        F.col("session_date").eqNullSafe(F.col("price_date")).alias("on_calendar"),
    )


def price_series_health(bars: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Report missing sessions, reloaded days and invalid bars per ticker. Expects one bar per ticker-day."""
    session_count = F.col("sessions_so_far")
    on_calendar = F.col("on_calendar")
    sessions_before = session_count - on_calendar.cast("int")
    # A gap starts at the last trading-day bar, or at the start of the series. Off-calendar bars do not end it.
    preceding = ticker_date_window().rowsBetween(Window.unboundedPreceding, -1)
    gap_start = F.coalesce(
        F.max(F.when(on_calendar, session_count)).over(preceding),
        F.min(session_count).over(preceding),
    )
    is_invalid = (
        (F.col("high") < F.greatest("low", "open", "close"))
        | (F.col("low") > F.least("open", "close"))
        | (F.col("volume") < 0)
    )
    return (
        with_session_count(bars, trading_days)
        .withColumn("gap", F.coalesce(sessions_before - gap_start, F.lit(0)))
        .groupBy("ticker")
        .agg(
            F.count("*").alias("bars"),
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("last_date"),
            (
                F.max(session_count) - F.min(sessions_before) - F.count_if(on_calendar)
            ).alias("missing_sessions"),
            F.max("gap").alias("longest_gap"),
            F.count_if(~on_calendar).alias("off_calendar_bars"),
            F.count_if(F.col("versions") > 1).alias("repeated_days"),
            F.count_if(is_invalid).alias("impossible_bars"),
        )
    )


def price_coverage(
    mentions: DataFrame,
    staged_prices: DataFrame,
    trading_days: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Summarize same-day price coverage of mentions, grouping unmatched ticker-days by reason."""
    priced_days = key_by_post_date(
        staged_prices, F.lit(True).alias("has_bar")
    ).distinct()
    date_ranges = priced_days.groupBy("ticker").agg(
        F.min("post_date").alias("first"), F.max("post_date").alias("last")
    )
    post_date = F.col("post_date")
    coverage = (
        F.when(F.isnull("ticker") | post_date.isNull(), "unusable")
        .when(F.col("has_bar"), "priced")
        .when(F.isnull("first"), "no_prices")
        .when(~post_date.between(F.col("first"), F.col("last")), "outside_history")
        .when(F.isnull("session_date"), "market_closed")
        .otherwise("missing_bar")
    )
    return (
        mentions.join(priced_days, TICKER_DAY, "left")
        .join(date_ranges, "ticker", "left")
        .join(trading_days, post_date == F.col("session_date"), "left")
        .groupBy(coverage.alias("coverage"))
        .agg(
            F.count("*").alias("ticker_days"),
            F.sum("mention_count").alias("mentions"),
            F.count_if(is_spike(rules)).alias("spikes"),
            F.count_distinct("ticker").alias("tickers"),
        )
    )
