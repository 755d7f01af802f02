"""Parse the string-typed forum export into raw posts, and audit and profile its contents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzztape.config import DEFAULT_FORUM
from buzztape.functions.arithmetic import percent, round_half_away
from buzztape.functions.parsing import parse_epoch, parse_long
from buzztape.functions.projection import evaluate_once
from buzztape.functions.text import cashtags, encode_tickers
from buzztape.operators.ranking import get_top_n
from buzztape.sources.csv_files import MALFORMED_COLUMN, malformed_reason

POST_COLUMNS = [
    "post_id",
    "subreddit",
    "title",
    "body",
    "author",
    "score",
    "num_comments",
    "created_utc",
    "tickers_mentioned",
    "raw_json",
]


def fill_missing(export: DataFrame) -> DataFrame:
    """Replace nulls in the data columns with empty strings. Values such as 'NA' are not treated as missing."""
    return export.na.fill("", export.drop(MALFORMED_COLUMN).columns)


def with_cashtags(export: DataFrame) -> DataFrame:
    """Add ``tickers``, the distinct cashtags in the title."""
    return export.withColumn("tickers", cashtags(F.col("title")))


def with_ticker_json(export: DataFrame) -> DataFrame:
    """Add ``tickers_mentioned``, the ``tickers`` array serialized as JSON."""
    return export.withColumn("tickers_mentioned", encode_tickers(F.col("tickers")))


def with_provenance(export: DataFrame) -> DataFrame:
    """Add ``raw_json``, which preserves the source id, title, score and link."""
    source_fields = F.struct("id", "title", "score", F.col("full_link").alias("link"))
    return export.withColumn("raw_json", F.to_json(source_fields))


def with_posting_time(export: DataFrame) -> DataFrame:
    """Parse ``created_utc`` as a timestamp. Unparseable values become null."""
    return export.withColumn("created_utc", parse_epoch(F.col("created_utc")))


def _validate_posts(export: DataFrame) -> DataFrame:
    """Add parsed ``votes`` and ``comments`` (0 if empty), and a ``reject_reason`` for malformed rows or invalid numbers."""

    def parse_count(column: str) -> Column:
        return F.when(F.col(column) != "", parse_long(F.col(column))).otherwise(0)

    parse_error = F.when(F.isnull("votes"), "bad_score").when(
        F.isnull("comments"), "bad_num_comments"
    )
    parsed = export.select(
        "*",
        evaluate_once(votes=parse_count("score"), comments=parse_count("num_comments")),
    )
    return fill_missing(parsed).withColumn(
        "reject_reason", F.coalesce(malformed_reason(export), parse_error)
    )


def rejected_posts(export: DataFrame) -> DataFrame:
    """Return the rows that fail validation, each with its ``reject_reason``."""
    return (
        _validate_posts(export)
        .where(F.isnotnull("reject_reason"))
        .select(*export.columns, "reject_reason")
    )


def conform_posts_with_rejects(
    export: DataFrame, forum: str = DEFAULT_FORUM, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Conform all rows to the raw posts schema, passing through the ``carry`` columns and adding ``rejected``.

    ``rejected`` is null for accepted rows; otherwise it holds the ``rejected_posts`` row as a struct.
    """
    rejected = F.when(
        F.isnotnull("reject_reason"), F.struct(*export.columns, "reject_reason")
    )
    return _to_raw_posts(
        _validate_posts(export).withColumn("rejected", rejected), forum
    ).select(*POST_COLUMNS, *carry, "rejected")


def conform_posts(export: DataFrame, forum: str = DEFAULT_FORUM) -> DataFrame:
    """Conform the accepted rows to the raw posts schema."""
    return _to_raw_posts(
        _validate_posts(export).where(F.isnull("reject_reason")), forum
    ).select(POST_COLUMNS)


def _to_raw_posts(validated: DataFrame, forum: str) -> DataFrame:
    column_mapping = {
        "post_id": F.col("id"),
        "subreddit": F.lit(forum),
        "body": F.lit(""),
        "score": F.col("votes"),
        "num_comments": F.col("comments"),
    }
    return with_posting_time(
        with_ticker_json(with_cashtags(with_provenance(validated)))
    ).withColumns(column_mapping)


def post_load_audit(export: DataFrame) -> DataFrame:
    """Return a one-row summary of accepted and rejected export rows, with counts by error type."""
    is_accepted = F.isnull("reject_reason")
    return with_posting_time(_validate_posts(export)).agg(
        F.count("*").alias("rows_read"),
        F.count_if(is_accepted).alias("rows_loaded"),
        F.count("reject_reason").alias("rows_failed"),
        F.count_if(F.isnull("votes")).alias("bad_score_rows"),
        F.count_if(F.isnull("comments")).alias("bad_comment_rows"),
        F.count_if(is_accepted & F.isnull("created_utc")).alias("undated_rows"),
        round_half_away(percent(F.count_if(is_accepted), F.count("*")), 1).alias(
            "success_pct"
        ),
    )


def cashtag_profile(export: DataFrame) -> DataFrame:
    """Return a one-row summary of cashtag counts, computed in a single pass over the titles."""
    tags = with_cashtags(export).select(
        F.posexplode_outer("tickers").alias("tag_no", "ticker")
    )
    per_ticker = tags.groupBy("ticker").agg(
        F.count("ticker").alias("mentions"),
        # Count each title once: under its first ticker, or under null if it has none.
        F.count_if(F.coalesce("tag_no", F.lit(0)) == 0).alias("titles"),
    )
    return per_ticker.agg(
        F.sum("titles").alias("rows_read"),
        F.sum("mentions").alias("total_mentions"),
        F.sum(F.when(F.col("ticker").isNotNull(), F.col("titles"))).alias(
            "posts_with_ticker"
        ),
        F.count("ticker").alias("distinct_tickers"),
    ).na.fill(0)


def cashtag_preview(export: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the tickers extracted from the first ``num_rows`` posts by id, as a spot check before a load."""
    preview = get_top_n(
        fill_missing(export.select("id", "title")), ["id", "title"], num_rows, "row_no"
    )
    with_tickers = with_ticker_json(with_cashtags(preview))
    return with_tickers.select(
        "row_no", F.col("id").alias("post_id"), "title", "tickers_mentioned"
    )
