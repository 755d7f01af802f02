"""Approximate aggregations using fixed-size sketches that are built per task and merged by Spark."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzztape.config import DEFAULT_RULES, Rules
from buzztape.operators.mentions import TICKER_DAY

SCORE_QUANTILES = {"score_p50": 0.5, "score_p90": 0.9, "score_p99": 0.99}


def build_daily_author_sketches(events: DataFrame, precision: int = 13) -> DataFrame:
    """Build a HyperLogLog sketch of known authors per ticker-day (by default at most 8 KB, 1.2% typical error)."""
    return (
        events.where(F.isnotnull("known_author"))
        .groupBy(TICKER_DAY)
        .agg(
            F.count("*").alias("mention_count"),
            F.hll_sketch_agg("known_author", precision).alias("authors"),
        )
    )


def estimate_distinct_authors(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct authors per ticker and month. All-time rows have a null month."""
    return (
        sketches.withColumn("post_month", F.trunc("post_date", "month"))
        .groupingSets([("ticker", "post_month"), ("ticker",)], "ticker", "post_month")
        .agg(
            F.sum("mention_count").alias("mention_count"),
            F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("authors_estimate"),
        )
    )


def score_quantiles(
    events: DataFrame, rank_error: float = 0.0002, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute approximate post score quantiles per ticker and count posts that reach the engagement threshold."""
    quantiles = F.percentile_approx(
        "score", list(SCORE_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        events.where(F.isnotnull("score"))
        .groupBy("ticker")
        .agg(
            F.count("*").alias("scored_posts"),
            F.count_if(F.col("score") >= rules.high_engagement_score).alias(
                "high_engagement_posts"
            ),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(SCORE_QUANTILES)
            ],
        )
    )


def find_heavy_hitter_tickers(
    events: DataFrame, min_share: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Find tickers with at least ``min_share`` of each month's mentions, using a frequent-items sketch.

    Estimates are off by at most ``error`` times the month's mentions. The threshold is set that far below
    ``min_share``, so there are no false negatives.
    """
    threshold = min_share - error
    # The sketch's error is below 3.5 / map size, and its load factor is 0.75.
    max_tracked = math.ceil(3 / error)
    top_k = F.call_function(
        "approx_top_k",
        F.col("ticker"),
        F.lit(math.ceil(1 / (threshold - error))),
        F.lit(max_tracked),
    )
    return (
        events.groupBy(F.trunc("post_date", "month").alias("post_month"))
        .agg(F.count("*").alias("month_mentions"), top_k.alias("leaders"))
        .select(
            "post_month",
            "month_mentions",
            F.inline("leaders").alias("ticker", "mentions_estimate"),
        )
        .where(F.col("mentions_estimate") >= threshold * F.col("month_mentions"))
        .select("post_month", "ticker", "month_mentions", "mentions_estimate")
    )
