"""Mention spike metrics: velocity, duration, author concentration and early-warning lead time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzztape.config import DEFAULT_RULES, Rules
from buzztape.functions.arithmetic import null_to_false, percent, percent_change
from buzztape.functions.dates import (
    MICROS_PER_HOUR,
    SECONDS_PER_HOUR,
    add_seconds,
    time_bucket,
    utc_date,
)
from buzztape.functions.text import lower_words
from buzztape.operators.mentions import TICKER_DAY, explode_ticker_set
from buzztape.operators.prices import BAR_KEY, key_by_post_date
from buzztape.operators.ranking import get_top_n_per_key
from buzztape.operators.signals import is_spike

# Running counts are partitioned by ticker and time slot. The slot length must divide a day evenly.
_SLOT_SECONDS = 600


def with_run_number(
    rows: DataFrame, keys: Sequence[str], start: Column, end: Column, max_gap: int
) -> DataFrame:
    """Sessionise intervals per key, adding a ``run_no`` that increments after each gap larger than ``max_gap``."""
    window = Window.partitionBy(*keys).orderBy(start)
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = rows.withColumn(
        "opens_run", ~null_to_false(start - max_previous_end <= max_gap)
    )
    return flagged.withColumn("run_no", F.count_if("opens_run").over(window)).drop(
        "opens_run"
    )


def six_hour_velocity(events: DataFrame) -> DataFrame:
    """Compute each ticker-day's peak rolling six-hour mention count and its ratio to the day's average rate.

    Each mention emits a +1 delta when posted and a -1 delta six hours later. The running sum is computed
    within short time slots and then across slot totals, so no window partition holds more than one
    slot of a ticker's individual mentions.
    """
    created_at = F.col("created_utc")
    increment = F.struct(created_at.alias("at"), F.lit(1).alias("step"))
    decrement = F.struct(
        add_seconds(created_at, 6 * SECONDS_PER_HOUR).alias("at"),
        F.lit(-1).alias("step"),
    )
    running_counts = (
        events.select("ticker", F.inline(F.array(increment, decrement)))
        .groupBy("ticker", "at")
        .agg(
            F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("mentions")
        )
        .withColumns(
            {
                "slot": time_bucket(F.col("at"), _SLOT_SECONDS),
                "post_date": utc_date(F.col("at")),
            }
        )
        .withColumn(
            "level",
            F.sum("step").over(Window.partitionBy("ticker", "slot").orderBy("at")),
        )
    )

    def find_earliest_peak(level: Column, ts: Column) -> Column:
        return F.min(
            F.when(
                F.col("mentions") > 0, F.struct((-level).alias("depth"), ts.alias("at"))
            )
        ).alias("peak")

    slot_totals = running_counts.groupBy(*TICKER_DAY, "slot").agg(
        F.sum("step").alias("step"),
        F.sum("mentions").alias("mentions"),
        find_earliest_peak(F.col("level"), F.col("at")),
    )
    slot_offset = F.sum("step").over(
        Window.partitionBy("ticker").orderBy("slot")
    ) - F.col("step")
    peak_count = -F.col("peak.depth")
    return (
        slot_totals.withColumn("level", slot_offset + peak_count)
        .groupBy(TICKER_DAY)
        .agg(
            F.sum("mentions").alias("mention_count"),
            find_earliest_peak(F.col("level"), F.col("peak.at")),
        )
        .where(F.col("mention_count") > 0)
        .select(
            *TICKER_DAY,
            "mention_count",
            peak_count.alias("peak_6h_mentions"),
            F.col("peak.at").alias("peak_at"),
            (peak_count * (24 / 6) / F.col("mention_count")).alias("velocity_ratio"),
        )
    )


def spike_episodes(
    counts: DataFrame,
    bars: DataFrame,
    max_gap_days: int = 3,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Group nearby spike days into episodes, with the last close before each and the first on or after its end."""
    timeline = counts.where(is_spike(rules)).join(
        key_by_post_date(bars, "close"), TICKER_DAY, "full"
    )
    day_no = F.col("day_no")
    ticker_window = Window.partitionBy("ticker")
    lookback = ticker_window.orderBy(day_no).rowsBetween(Window.unboundedPreceding, -1)
    # Sort descending and use an expanding frame, which is linear. An unboundedFollowing frame would be quadratic.
    lookahead = ticker_window.orderBy(day_no.desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    nearest_close = F.last("close", ignorenulls=True)
    return (
        timeline.withColumn("day_no", F.unix_date("post_date"))
        .withColumns(
            {
                "next_close": nearest_close.over(lookahead),
                "last_close": nearest_close.over(lookback),
            }
        )
        .where(F.isnotnull("mention_count"))
        .transform(with_run_number, ["ticker"], day_no, day_no, max_gap_days)
        .groupBy("ticker", "run_no")
        .agg(
            F.min("post_date").alias("start_date"),
            F.max("post_date").alias("end_date"),
            F.count("*").alias("spike_days"),
            F.sum("mention_count").alias("spike_mentions"),
            F.max("mention_count").alias("peak_mentions"),
            F.max_by("post_date", F.struct("mention_count", -day_no)).alias(
                "peak_date"
            ),
            F.min_by("last_close", day_no).alias("close_before"),
            F.max_by("next_close", day_no).alias("close_after"),
        )
        .withColumn(
            "change_pct", percent_change(F.col("close_after"), F.col("close_before"))
        )
        .drop("run_no")
    )


def spike_author_concentration(
    events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure author concentration to separate broad spikes from those driven by a few or unknown authors."""
    has_author = F.isnotnull("known_author")
    post_count = F.col("count")
    top_author = F.min(
        F.when(has_author, F.struct((-post_count).alias("deficit"), "known_author"))
    )
    spikes = (
        events.groupBy(*TICKER_DAY, "known_author")
        .count()
        .groupBy(TICKER_DAY)
        .agg(
            F.sum(post_count).alias("mention_count"),
            F.sum(F.when(has_author, 0).otherwise(post_count)).alias(
                "unknown_mentions"
            ),
            F.count("known_author").alias("authors"),
            top_author["known_author"].alias("top_author"),
            F.max(F.when(has_author, post_count).otherwise(0)).alias(
                "top_author_mentions"
            ),
        )
        .where(is_spike(rules))
    )
    return spikes.withColumns(
        {
            "top_author_pct": percent(
                F.col("top_author_mentions"), F.col("mention_count")
            ),
            "is_broad": F.col("authors") >= rules.spike_mentions,
        }
    )


def copied_title_spikes(posts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinguish spikes of original posts from those driven by duplicate titles, regardless of author.

    Titles are duplicates if their words match case-insensitively. Only the title hash is shuffled.
    """
    title_hash = F.unhex(F.md5(F.array_join(lower_words(F.col("title")), " ")))
    spikes = (
        explode_ticker_set(posts.withColumn("wording", title_hash))
        .groupBy(*TICKER_DAY, "wording")
        .count()
        .groupBy(TICKER_DAY)
        .agg(
            F.sum("count").alias("mention_count"),
            F.count("*").alias("titles"),
            F.max("count").alias("most_copies"),
        )
        .where(is_spike(rules))
    )
    mentions = F.col("mention_count")
    titles = F.col("titles")
    return spikes.withColumns(
        {
            "copied_pct": percent(mentions - titles, mentions),
            "is_original": titles >= rules.spike_mentions,
        }
    )


def early_warning_lead_time(
    events: DataFrame,
    bars: DataFrame,
    trading_days: DataFrame,
    lookback_days: int = 2,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Flag whether a spike in the previous ``lookback_days`` preceded each huge move, and compute the lead time."""
    first_mentions = get_top_n_per_key(
        events.select(*TICKER_DAY, "created_utc"),
        TICKER_DAY,
        ["created_utc"],
        rules.spike_mentions,
    )
    days_ahead = F.col("days_ahead")
    alerts = (
        first_mentions.where(F.col("place") == rules.spike_mentions)
        .withColumn("days_ahead", F.explode(F.lit(list(range(lookback_days + 1)))))
        .groupBy("ticker", F.date_add("post_date", days_ahead).alias("price_date"))
        .agg(
            F.min(F.when(days_ahead > 0, F.col("created_utc"))).alias("first_alert_at"),
            F.bool_or(days_ahead == 0).alias("same_day_alert"),
        )
    )
    huge_moves = bars.where(F.abs("daily_return_pct") >= rules.huge_move_pct)
    return (
        huge_moves.join(alerts, BAR_KEY, "left")
        .join(trading_days, F.col("price_date") == F.col("session_date"), "left")
        .select(
            *BAR_KEY,
            "daily_return_pct",
            F.isnotnull("first_alert_at").alias("was_warned"),
            "first_alert_at",
            (
                (F.unix_micros("closes_at") - F.unix_micros("first_alert_at"))
                / MICROS_PER_HOUR
            ).alias("lead_hours"),
            null_to_false(F.col("same_day_alert")).alias("same_day_alert"),
        )
    )
