"""Detect anomalies in mention counts and trading volume against each ticker's rolling baseline."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from buzztape.config import DEFAULT_RULES, Rules
from buzztape.functions.arithmetic import null_to_false, round_half_away
from buzztape.operators import signals
from buzztape.operators.mentions import TICKER_DAY
from buzztape.operators.prices import FORWARD_RETURN_COLUMNS, key_by_post_date
from buzztape.operators.series import with_neighbours

HIGH_ANOMALY = "HIGH_ANOMALY"
MEDIUM_ANOMALY = "MEDIUM_ANOMALY"
BASELINES = ["avg_mentions_7d", "avg_score_7d", "avg_volume_7d"]
ANOMALY_COLUMNS = ["mention_anomaly_score", "volume_anomaly_score", "anomaly_level"]


def ticker_date_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by post date, for tables with one row per ticker and day."""
    return Window.partitionBy("ticker").orderBy("post_date")


def baseline_frame(series: WindowSpec, rules: Rules = DEFAULT_RULES) -> WindowSpec:
    """Return the trailing row-based window frame, including the current row.

    Days without mentions have no row, so the frame may span any length of time.
    """
    return series.rowsBetween(1 - rules.baseline_rows, Window.currentRow)


def ratio_to_mean(column_name: str, frame: WindowSpec) -> Column:
    """Divide a value by its mean over the frame, using a single division so that integer ratios are exact."""
    value = F.col(column_name).cast("double")
    return F.try_divide(value * F.count(value).over(frame), F.sum(value).over(frame))


def baseline_columns(
    series: WindowSpec, rules: Rules = DEFAULT_RULES
) -> dict[str, Column]:
    """Return expressions for the rolling means over mention days and the unrounded ratios to those means."""
    frame = baseline_frame(series, rules)
    return {
        "avg_mentions_7d": F.avg("mention_count").over(frame),
        "avg_score_7d": F.avg("total_score").over(frame),
        "avg_volume_7d": F.avg("volume").over(frame),
        "mention_ratio": ratio_to_mean("mention_count", frame),
        "volume_ratio": ratio_to_mean("volume", frame),
    }


def with_baselines(
    panel: DataFrame, rules: Rules = DEFAULT_RULES, sliced: bool = False
) -> DataFrame:
    """Drop panel rows with a null ticker and add ``baseline_columns``. Null dates sort last."""
    valid_rows = panel.where(F.col("ticker").isNotNull())
    order = [F.asc_nulls_last("post_date"), "position"]
    build_columns = partial(baseline_columns, rules=rules)
    return with_neighbours(
        valid_rows, "ticker", order, build_columns, rules.baseline_rows - 1, sliced
    )


def with_anomaly_scores(days: DataFrame) -> DataFrame:
    """Add the mention and volume ratios rounded to two decimal places for display."""
    return days.withColumns(
        {
            "mention_anomaly_score": round_half_away(F.col("mention_ratio"), 2),
            "volume_anomaly_score": round_half_away(F.col("volume_ratio"), 2),
        }
    )


def with_anomaly_level(days: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``anomaly_level`` from the unrounded ratios. The high level also requires a high volume ratio."""
    mention_ratio = F.col("mention_ratio")
    volume_ratio = F.col("volume_ratio")
    level = (
        F.when(
            (mention_ratio >= rules.high_mention_ratio)
            & (volume_ratio >= rules.high_volume_ratio),
            HIGH_ANOMALY,
        )
        .when(mention_ratio >= rules.medium_mention_ratio, MEDIUM_ANOMALY)
        .otherwise(signals.NORMAL)
    )
    return days.withColumn("anomaly_level", level)


def with_anomaly_outcome(days: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``anomaly_was_predictive``, true when a high mention ratio is followed by a large price move."""
    is_anomalous = F.col("mention_ratio") >= rules.high_mention_ratio
    return days.withColumn(
        "anomaly_was_predictive",
        null_to_false(is_anomalous & signals.has_large_forward_move(rules)),
    )


def anomaly_detection(
    panel: DataFrame, rules: Rules = DEFAULT_RULES, sliced: bool = False
) -> DataFrame:
    """Score each day's mention count and trading volume against the rolling baseline."""
    daily_columns = [
        *TICKER_DAY,
        "mention_count",
        "total_score",
        "volume",
        "daily_return_pct",
        "return_3d_pct",
    ]
    label_columns = ["divergence_signal", "is_mention_spike"]
    return (
        panel.select(*daily_columns, *label_columns, "position")
        .transform(with_baselines, rules, sliced)
        .transform(with_anomaly_scores)
        .transform(with_anomaly_level, rules)
        .transform(with_anomaly_outcome, rules)
        .select(
            *daily_columns,
            *label_columns,
            *BASELINES,
            *ANOMALY_COLUMNS,
            "anomaly_was_predictive",
        )
    )


def signal_days(
    counts: DataFrame, bars: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the research table, with exactly one row of mentions, prices and signals per ticker and day."""
    joined = counts.join(
        key_by_post_date(
            bars, "close", "volume", "daily_return_pct", *FORWARD_RETURN_COLUMNS
        ),
        TICKER_DAY,
        "left",
    )
    return (
        joined.withColumns(baseline_columns(ticker_date_window(), rules))
        .transform(signals.with_mention_spike, rules)
        .transform(signals.with_divergence_signal, rules)
        .transform(with_anomaly_scores)
        .transform(with_anomaly_level, rules)
        .select(
            *joined.columns, "is_mention_spike", "divergence_signal", *ANOMALY_COLUMNS
        )
    )


def calendar_anomaly_scores(counts: DataFrame, days: int = 7) -> DataFrame:
    """Score each day against the preceding calendar days, counting days without mentions as zero.

    The rolling baseline includes the current day, so its score is bounded by the number of rows in the
    frame. This baseline excludes it, so a jump from 2 mentions a day to 200 scores 100.
    """
    window = Window.partitionBy("ticker").orderBy("day_no")
    prior_mentions = F.coalesce(
        F.sum("mention_count").over(window.rangeBetween(-days, -1)), F.lit(0)
    )
    return counts.withColumn("day_no", F.unix_date("post_date")).select(
        *TICKER_DAY,
        "mention_count",
        prior_mentions.alias("prior_mentions"),
        (prior_mentions / days).alias("baseline"),
        F.try_divide("mention_count", prior_mentions / days).alias("anomaly_score"),
        (F.col("day_no") - F.lag("day_no").over(window) - 1).alias("quiet_days"),
    )


def dynamic_spike_thresholds(
    days: DataFrame, percentile: int = 90, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Relabel signal days using a per-ticker percentile instead of the fixed spike threshold.

    The percentile is interpolated in integer hundredths, so rounding error cannot exclude a count equal to it.
    """
    rank_window = Window.partitionBy("ticker").orderBy("mention_count")
    full_frame = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    distance = F.abs(
        (F.row_number().over(rank_window) - 1) * 100
        - (F.count("*").over(full_frame) - 1) * percentile
    )
    weighted_sum = F.sum(F.col("mention_count") * F.col("weight")).over(full_frame)
    return (
        days.withColumn("weight", F.greatest(100 - distance, F.lit(0)))
        .withColumn("spike_threshold", weighted_sum / 100)
        .withColumn(
            "is_dynamic_spike", F.col("mention_count") >= F.col("spike_threshold")
        )
        .select(
            *TICKER_DAY,
            "mention_count",
            "is_mention_spike",
            "spike_threshold",
            "is_dynamic_spike",
            signals.classify_prediction(F.col("is_dynamic_spike"), rules).alias(
                "dynamic_result"
            ),
        )
    )


def trailing_spike_thresholds(
    counts: DataFrame,
    history_days: int = 90,
    min_history_rows: int = 10,
    percentile: int = 90,
) -> DataFrame:
    """Flag days whose mention count exceeds a percentile of the ticker's recent mention days.

    Unlike ``dynamic_spike_thresholds``, this uses only past data, so it can run live and has no look-ahead bias.
    The threshold is an observed count (nearest rank). Below ``min_history_rows`` it is null and nothing is flagged.
    """
    lookback = (
        Window.partitionBy("ticker")
        .orderBy(F.unix_date("post_date"))
        .rangeBetween(-history_days, -1)
    )
    history_rows = F.array_size("history")
    nearest_rank = F.ceil(history_rows * percentile / 100).cast("int")
    threshold = F.when(
        history_rows >= min_history_rows, F.element_at("history", nearest_rank)
    )
    return counts.withColumn(
        "history", F.sort_array(F.collect_list("mention_count").over(lookback))
    ).select(
        *TICKER_DAY,
        "mention_count",
        history_rows.alias("history_rows"),
        threshold.alias("spike_threshold"),
        null_to_false(F.col("mention_count") > threshold).alias("is_trailing_spike"),
    )
