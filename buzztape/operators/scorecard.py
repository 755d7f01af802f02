"""Build a per-ticker summary of the lag analysis from groups of measures."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzztape.config import RETURN_COLUMNS
from buzztape.functions.arithmetic import exact_sum, percent, round_half_away
from buzztape.operators.signals import BEARISH, BULLISH, NOT_PREDICTIVE, PREDICTIVE

Measures = dict[str, Column]


def count_prediction_result(result: str) -> Column:
    """Count the lag analysis rows with the given prediction result."""
    return F.count_if(F.col("spike_prediction_result") == result)


def attention() -> Measures:
    """Return measures of mention volume and spikes."""
    return {
        "total_mentions": F.sum("mention_count"),
        "avg_daily_mentions": F.avg("mention_count"),
        "peak_daily_mentions": F.max("mention_count"),
        "total_spikes": F.count_if("is_mention_spike"),
    }


def engagement() -> Measures:
    """Return engagement measures. The mean score weights every day with mentions equally."""
    return {
        "avg_post_score": F.avg("avg_score"),
        "total_comments": exact_sum("total_comments"),
        "total_high_engagement_posts": F.sum("high_engagement_posts"),
    }


def same_day_moves() -> Measures:
    """Return measures of same-day price movement on days with mentions."""
    return {
        "avg_daily_return_pct": F.avg("daily_return_pct"),
        "best_day_return_pct": F.max("daily_return_pct"),
        "worst_day_return_pct": F.min("daily_return_pct"),
        "total_big_moves": F.count_if("is_big_move"),
        "total_huge_moves": F.count_if("is_huge_move"),
    }


def later_moves() -> Measures:
    """Return the mean forward return per horizon over all days with mentions, including non-spike days."""
    return {
        f"avg_return_{horizon}d_after_mention": F.avg(name)
        for horizon, name in RETURN_COLUMNS.items()
    }


def spike_accuracy() -> Measures:
    """Return measures of how often a large move followed a spike. Spikes with unknown outcomes lower the accuracy."""
    predictive_count = count_prediction_result(PREDICTIVE)
    return {
        "predictive_spikes": predictive_count,
        "non_predictive_spikes": count_prediction_result(NOT_PREDICTIVE),
        "spike_accuracy_pct": round_half_away(
            percent(predictive_count, F.count_if("is_mention_spike")), 2
        ),
    }


def divergences() -> Measures:
    """Return counts of bullish and bearish divergences between mentions and price."""
    signal = F.col("divergence_signal")
    return {
        "bullish_divergences": F.count_if(signal == BULLISH),
        "bearish_divergences": F.count_if(signal == BEARISH),
    }


SECTIONS = (
    attention,
    engagement,
    same_day_moves,
    later_moves,
    spike_accuracy,
    divergences,
)


def ticker_scorecard(
    lag: DataFrame, sections: Sequence[Callable[[], Measures]] = SECTIONS
) -> DataFrame:
    """Return one row per ticker with the measures from ``sections``, computed in a single aggregation."""
    measures = [
        measure.alias(name)
        for section in sections
        for name, measure in section().items()
    ]
    return lag.groupBy("ticker").agg(*measures)
