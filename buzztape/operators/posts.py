"""Clean and deduplicate raw posts into one row per post."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzztape.config import DEFAULT_RULES, Rules
from buzztape.functions.arithmetic import null_to_false
from buzztape.functions.dates import calendar_columns, utc_date
from buzztape.operators.lookups import build_bloom_predicate
from buzztape.operators.ranking import greatest_per_key
from buzztape.sources.scratch import Materializer

# Keep the most recently ingested version. The other columns break ties so results do not depend on row order.
VERSION_ORDER = (
    "ingested_at",
    "score",
    "num_comments",
    "title",
    "created_utc",
    "tickers_mentioned",
    "author",
    "subreddit",
    "body",
)


def get_version_columns(through: str) -> tuple[str, ...]:
    """Return the ``VERSION_ORDER`` columns up to and including ``through``.

    Later columns only break ties between versions that match on all of these. A job that does not read
    them gets the same result without scanning or shuffling them.
    """
    return VERSION_ORDER[: VERSION_ORDER.index(through) + 1]


def valid_posts(raw_posts: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and title. Empty strings are valid."""
    return raw_posts.where(F.col("post_id").isNotNull() & F.col("title").isNotNull())


def current_posts(raw_posts: DataFrame, through: str = "body") -> DataFrame:
    """Return each post's latest valid version, with the columns from ``get_version_columns(through)``."""
    return greatest_per_key(
        valid_posts(raw_posts), ["post_id"], get_version_columns(through)
    )


def deduplicate_reloaded_posts(
    raw_posts: DataFrame, materialize: Materializer, through: str = "body"
) -> DataFrame:
    """Compute ``current_posts`` with a much smaller shuffle by materializing the duplicate ids.

    A first pass over the ids finds posts loaded more than once. Only those posts and a few Bloom filter
    false positives are shuffled for deduplication; all other rows pass through without a shuffle.
    """
    valid = valid_posts(raw_posts).select("post_id", *get_version_columns(through))
    duplicate_ids = materialize(
        valid.groupBy("post_id").count().where(F.col("count") > 1).select("post_id")
    )
    maybe_duplicate = build_bloom_predicate(duplicate_ids, duplicate_ids.count())(
        "post_id"
    )
    return valid.where(~maybe_duplicate).unionByName(
        current_posts(valid.where(maybe_duplicate), through)
    )


def with_clean_author(posts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``clean_author``, which is null for deleted accounts and the forum's bot."""
    author = F.col("author")
    return posts.withColumn(
        "clean_author", F.when(~author.isin(*rules.placeholder_authors), author)
    )


def with_post_calendar(posts: DataFrame) -> DataFrame:
    """Add the post's date, month and year in UTC."""
    return posts.withColumns(calendar_columns("post", utc_date(F.col("created_utc"))))


def filter_dated_posts(posts: DataFrame) -> DataFrame:
    """Keep posts with a non-null ``created_utc`` and add their calendar columns."""
    return with_post_calendar(posts.where(F.isnotnull("created_utc")))


def with_ticker_flag(posts: DataFrame) -> DataFrame:
    """Add ``has_ticker``, which is false only for ``[]``. Null or malformed lists yield true."""
    return posts.withColumn("has_ticker", ~F.col("tickers_mentioned").eqNullSafe("[]"))


def with_title_length(posts: DataFrame) -> DataFrame:
    """Add ``title_length`` in code points."""
    return posts.withColumn("title_length", F.length("title"))


def with_engagement_flag(posts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``is_high_engagement``, which is false for a post without a score."""
    return posts.withColumn(
        "is_high_engagement",
        null_to_false(F.col("score") >= rules.high_engagement_score),
    )


def stage(latest_posts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build staged posts by enriching the output of ``current_posts`` with author, calendar and engagement columns."""
    content_columns = [
        "subreddit",
        "title",
        "body",
        "author",
        "score",
        "num_comments",
        "created_utc",
    ]
    return (
        latest_posts.select(
            "post_id", *content_columns, "tickers_mentioned", "ingested_at"
        )
        .transform(with_clean_author, rules)
        .transform(with_post_calendar)
        .transform(with_ticker_flag)
        .transform(with_title_length)
        .transform(with_engagement_flag, rules)
    )
