"""Evaluate the predictive power of signals: hit rates, ROC AUC, event studies and correlations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzztape.config import DEFAULT_RULES, RETURN_COLUMNS, Rules
from buzztape.functions.arithmetic import percent, percent_change
from buzztape.operators.distributions import with_cumulative_weight
from buzztape.operators.mentions import TICKER_DAY
from buzztape.operators.prices import BAR_KEY, ticker_date_window, key_by_post_date
from buzztape.operators.signals import (
    BULLISH,
    NORMAL,
    is_spike,
    has_large_forward_move,
    with_divergence_signal,
)
from buzztape.operators.skew import join_spread


def _count_thresholds_reached(value: Column, thresholds: Sequence[int]) -> Column:
    """Count the thresholds that a value meets or exceeds. Returns null for a null value."""
    return sum((value >= threshold).cast("int") for threshold in thresholds)


def spike_threshold_sweep(
    ticker_days: DataFrame,
    cutoffs: Sequence[int] = (1, 5, 10, 20, 50),
    move_sizes: Sequence[int] = (2, 5, 10),
) -> DataFrame:
    """Compute precision, recall and lift for every combination of spike cutoff, horizon and move size.

    Days are pre-aggregated per horizon by how many cutoffs and move sizes they reach. The parameter grid
    is joined to that small aggregate, so the input rows do not fan out with the grid size.
    """
    cutoffs, move_sizes = sorted(cutoffs), sorted(move_sizes)
    horizons = [
        F.struct(
            F.lit(horizon).alias("horizon_days"),
            _count_thresholds_reached(F.abs(name), move_sizes).alias("moves_reached"),
        )
        for horizon, name in RETURN_COLUMNS.items()
    ]
    cutoffs_reached = _count_thresholds_reached(F.col("mention_count"), cutoffs).alias(
        "cutoffs_reached"
    )
    binned = ticker_days.select(cutoffs_reached, F.inline(F.array(*horizons))).where(
        F.isnotnull("moves_reached")
    )
    grid = (
        ticker_days.sparkSession.range(1, numPartitions=1)
        .select(F.posexplode(F.lit(cutoffs)).alias("cutoff_no", "min_mentions"))
        .withColumn("horizon_days", F.explode(F.lit(list(RETURN_COLUMNS))))
        .select("*", F.posexplode(F.lit(move_sizes)).alias("move_no", "move_pct"))
    )

    def count_days_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    has_signal = F.col("cutoffs_reached") > F.col("cutoff_no")
    has_move = F.col("moves_reached") > F.col("move_no")
    return (
        grid.join(binned.groupBy(binned.columns).count(), "horizon_days", "left")
        .groupBy("min_mentions", "horizon_days", "move_pct")
        .agg(
            count_days_where(F.lit(True)).alias("judged_days"),
            count_days_where(has_signal).alias("signals"),
            count_days_where(has_move).alias("moves"),
            count_days_where(has_signal & has_move).alias("hits"),
        )
        .withColumns(
            {
                "precision_pct": percent(F.col("hits"), F.col("signals")),
                "recall_pct": percent(F.col("hits"), F.col("moves")),
                "lift": F.try_divide(
                    F.try_divide("hits", "signals"),
                    F.try_divide("moves", "judged_days"),
                ),
            }
        )
    )


def area_under_curve(
    scored: DataFrame, key: str, score_col: str, label_col: str
) -> DataFrame:
    """Compute the exact ROC AUC per key, counting tied scores as half.

    Uses the rank-sum identity (Mann and Whitney, 1947) to avoid cross joining positives and negatives.
    """
    histogram = scored.groupBy(key, score_col).agg(
        F.count_if(label_col).alias("positives"),
        F.count_if(~F.col(label_col)).alias("negatives"),
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    u_statistic = F.sum(
        F.col("positives") * (F.col("weight_below") + F.col("negatives") / 2)
    )
    return (
        with_cumulative_weight(histogram, [key], score_col, "negatives")
        .groupBy(key)
        .agg(
            (positives + negatives).alias("rows"),
            positives.alias("positives"),
            F.try_divide(u_statistic, positives.cast("double") * negatives).alias(
                "auc"
            ),
        )
    )


def signal_comparison(
    ticker_days: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare raw volume and anomaly scores by their AUC for predicting a large forward move."""
    # Scale the two-decimal scores to integers so that all signals share one exact type.
    signals = {
        "mention_count": F.col("mention_count"),
        "total_score": F.col("total_score"),
        "mention_anomaly_score": F.rint(F.col("mention_anomaly_score") * 100).cast(
            "long"
        ),
        "volume_anomaly_score": F.rint(F.col("volume_anomaly_score") * 100).cast(
            "long"
        ),
    }
    signal_values = (
        ticker_days.withColumns({**signals, "moved": has_large_forward_move(rules)})
        .unpivot("moved", list(signals), "signal_name", "reading")
        .dropna()
    )
    names = ticker_days.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(signals))).alias("signal_name")
    )
    return (
        names.join(
            area_under_curve(signal_values, "signal_name", "reading", "moved"),
            "signal_name",
            "left",
        )
        .withColumnsRenamed({"rows": "judged_days", "positives": "move_days"})
        .na.fill(0, ["judged_days", "move_days"])
    )


def divergence_reversals(
    counts: DataFrame,
    bars: DataFrame,
    lookahead_bars: int = 10,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Determine whether each divergence day's price move reversed, and after how many bars."""
    future_closes = F.collect_list("close").over(
        ticker_date_window().rowsBetween(1, lookahead_bars)
    )
    price_paths = key_by_post_date(
        bars.withColumn("path", future_closes),
        "open",
        "close",
        "daily_return_pct",
        "path",
    )
    is_bullish = F.col("divergence_signal") == BULLISH
    day_open = F.col("open")
    day_close = F.col("close")
    reversals = F.transform(
        "path",
        lambda close: F.when(is_bullish, close >= day_open).otherwise(
            close <= day_open
        ),
    )
    return (
        with_divergence_signal(counts.join(price_paths, TICKER_DAY), rules)
        .where(F.col("divergence_signal") != NORMAL)
        .select(
            *TICKER_DAY,
            "divergence_signal",
            F.array_size("path").alias("bars_seen"),
            F.nullif(F.array_position(reversals, True), F.lit(0))
            .cast("int")
            .alias("bars_to_reversal"),
            percent_change(F.array_max("path"), day_close).alias("best_return_pct"),
            percent_change(F.array_min("path"), day_close).alias("worst_return_pct"),
        )
    )


def _with_mention_count(bars: DataFrame, counts: DataFrame) -> DataFrame:
    """Add each bar's same-day ``mention_count``, defaulting to 0 on days without mentions."""
    mention_counts = counts.select(
        "ticker", F.col("post_date").alias("price_date"), "mention_count"
    )
    return bars.join(mention_counts, BAR_KEY, "left").na.fill(0, ["mention_count"])


def _values_at_offsets(value: Column, offsets: range) -> Column:
    """Build an array of structs pairing each offset with the value that many bars later."""
    window = ticker_date_window()
    leads = [
        F.struct(F.lit(n).alias("offset"), F.lead(value, n).over(window).alias("value"))
        for n in offsets
    ]
    return F.array(*leads)


def spike_event_study(
    counts: DataFrame,
    bars: DataFrame,
    offsets: range = range(-5, 11),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute mean excess returns on the bars around spikes, against an equal-weighted average of all tickers."""
    market_returns = bars.groupBy("price_date").agg(
        F.avg("close_return_pct").alias("market_pct")
    )
    by_offset = (
        _with_mention_count(
            bars.join(market_returns, "price_date"), counts.where(is_spike(rules))
        )
        .withColumn("excess", F.col("close_return_pct") - F.col("market_pct"))
        .withColumn("around", _values_at_offsets(F.col("excess"), offsets))
        .where(is_spike(rules))
        .select(F.inline("around"))
        .where(F.isnotnull("value"))
        .groupBy(F.col("offset").alias("bar_offset"))
        .agg(
            F.count("*").alias("event_count"),
            F.avg("value").alias("avg_excess_pct"),
            F.avg(F.abs("value")).alias("avg_abs_excess_pct"),
            F.stddev_samp("value").alias("stddev_excess_pct"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per offset.
    return by_offset.withColumn(
        "cumulative_excess_pct",
        F.sum("avg_excess_pct").over(Window.orderBy("bar_offset")),
    )


def lead_lag_correlation(
    counts: DataFrame, bars: DataFrame, lags: range = range(-5, 6)
) -> DataFrame:
    """Compute the per-ticker correlation between mention count and absolute return at each lead or lag."""
    abs_return = F.col("value")
    mentions = F.when(abs_return.isNotNull(), F.col("mention_count"))
    is_defined = (
        (F.count(abs_return) >= 3)
        & (F.min(mentions) < F.max(mentions))
        & (F.min(abs_return) < F.max(abs_return))
    )
    correlation = F.try_divide(
        F.covar_pop(mentions, abs_return),
        F.stddev_pop(mentions) * F.stddev_pop(abs_return),
    )
    return (
        _with_mention_count(bars, counts)
        .withColumn("move", F.abs("close_return_pct"))
        .withColumn("around", _values_at_offsets(F.col("move"), lags))
        .select("ticker", "mention_count", F.inline("around"))
        .groupBy("ticker", F.col("offset").alias("lag_bars"))
        .agg(
            F.count(abs_return).alias("pair_count"),
            F.when(is_defined, correlation).alias("correlation"),
        )
    )


def author_track_record(
    events: DataFrame, bars: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score authors by how often a large move followed their calls. A call is a distinct (author, ticker, day)."""
    calls = (
        events.where(F.isnotnull("known_author"))
        .select("known_author", *TICKER_DAY)
        .distinct()
    )
    evaluated_calls = F.count("return_3d_pct")
    predictive_calls = F.count_if(has_large_forward_move(rules))
    return (
        join_spread(calls, key_by_post_date(bars, "return_3d_pct"), TICKER_DAY, "left")
        .groupBy("known_author")
        .agg(
            F.count("*").alias("calls"),
            evaluated_calls.alias("judged_calls"),
            F.count_distinct("ticker").alias("tickers"),
            predictive_calls.alias("predictive_calls"),
            percent(predictive_calls, evaluated_calls).alias("accuracy_pct"),
            F.avg("return_3d_pct").alias("avg_return_3d_pct"),
        )
    )
