"""Extract ticker mentions from posts and aggregate them by day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzztape.config import DEFAULT_RULES, Rules
from buzztape.functions.arithmetic import exact_sum
from buzztape.functions.dates import calendar_columns
from buzztape.functions.text import decode_tickers
from buzztape.operators.posts import (
    filter_dated_posts,
    with_clean_author,
    with_engagement_flag,
    with_post_calendar,
)

TICKER_DAY = ["ticker", "post_date"]
DAILY_TOTALS = [
    "mention_count",
    "total_score",
    "avg_score",
    "total_comments",
    "high_engagement_posts",
]
MENTION_COLUMNS = [
    *TICKER_DAY,
    "post_month",
    "post_year",
    *DAILY_TOTALS,
    "mentions_per_hour",
]


def explode_tickers(posts: DataFrame) -> DataFrame:
    """Explode ``tickers_mentioned`` into one row per element, keeping duplicates and nulls."""
    return posts.withColumn(
        "ticker", F.explode(decode_tickers(F.col("tickers_mentioned")))
    )


def ticker_set() -> Column:
    """Return an array of the distinct non-null tickers in ``tickers_mentioned``."""
    return F.array_except(
        decode_tickers(F.col("tickers_mentioned")), F.array(F.lit(None).cast("string"))
    )


def daily_totals(mentions: DataFrame) -> DataFrame:
    """Aggregate mentions, scores and comments by ticker and date, keeping groups with null keys."""
    return mentions.groupBy(TICKER_DAY).agg(
        F.count("*").alias("mention_count"),
        exact_sum("score").alias("total_score"),
        F.avg("score").alias("avg_score"),
        exact_sum("num_comments").alias("total_comments"),
        F.count_if("is_high_engagement").alias("high_engagement_posts"),
    )


def with_velocity(daily_mentions: DataFrame) -> DataFrame:
    """Add ``mentions_per_hour``, the daily mention count averaged over 24 hours."""
    return daily_mentions.withColumn("mentions_per_hour", F.col("mention_count") / 24)


def with_derived_daily_columns(totals: DataFrame) -> DataFrame:
    """Add calendar columns and mention velocity to the daily totals."""
    with_calendar = totals.withColumns(calendar_columns("post", F.col("post_date")))
    return with_velocity(with_calendar).select(MENTION_COLUMNS)


def explode_mentions(posts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add calendar columns and the engagement flag to each post, then explode its ticker list."""
    return (
        posts.transform(with_post_calendar)
        .transform(with_engagement_flag, rules)
        .transform(explode_tickers)
    )


def ticker_mentions(posts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute daily mention metrics per ticker. Expects one row per post."""
    return with_derived_daily_columns(daily_totals(explode_mentions(posts, rules)))


def explode_ticker_set(posts: DataFrame) -> DataFrame:
    """Return one row per post and distinct ticker, excluding posts without a timestamp."""
    return filter_dated_posts(posts).withColumn("ticker", F.explode(ticker_set()))


def mention_events(posts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the drill-through table for the daily counts, with one row per dated post and ticker."""
    known_author = F.nullif("clean_author", F.lit("")).alias("known_author")
    events = explode_ticker_set(with_clean_author(posts, rules))
    return events.select(
        "post_id",
        "ticker",
        "created_utc",
        "post_date",
        known_author,
        "score",
        "num_comments",
    )


def daily_counts(events: DataFrame) -> DataFrame:
    """Count mention events and sum their scores by ticker and date."""
    return events.groupBy(TICKER_DAY).agg(
        F.count("*").alias("mention_count"), exact_sum("score").alias("total_score")
    )
