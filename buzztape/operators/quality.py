"""Data quality checks. Each returns its results as rows, so one failure never masks another."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzztape.config import DEFAULT_RULES, Rules

REQUIRED_POST_COLUMNS = ("post_id", "title", "subreddit")
REQUIRED_PRICE_COLUMNS = ("ticker", "price_date", "close")


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with ``total_rows`` and ``null_rows``, computed in a single pass."""
    counts = df.agg(
        F.count("*").alias("total_rows"),
        *[F.count_if(F.isnull(c)).alias(c) for c in columns],
    )
    return counts.unpivot("total_rows", list(columns), "column_name", "null_rows")


def find_duplicate_values(df: DataFrame, column: str, *measures: Column) -> DataFrame:
    """Return duplicated non-null values with their ``row_count`` and any additional measures."""
    value_counts = (
        df.where(F.isnotnull(column))
        .groupBy(column)
        .agg(F.count("*").alias("row_count"), *measures)
    )
    return value_counts.where(F.col("row_count") > 1)


def find_unaccepted_values(
    df: DataFrame, column: str, accepted_values: Sequence[str], *measures: Column
) -> DataFrame:
    """Return non-null values outside ``accepted_values`` with their ``row_count`` and any additional measures."""
    invalid_rows = df.where(F.isnotnull(column) & ~F.col(column).isin(*accepted_values))
    return invalid_rows.groupBy(column).agg(F.count("*").alias("row_count"), *measures)


def is_accepted_forum(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether ``subreddit`` passes the not-null and accepted-values checks. Never null."""
    return F.isnotnull("subreddit") & F.col("subreddit").isin(*rules.accepted_forums)


def build_quality_report(
    staged_posts: DataFrame, staged_prices: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the results of the eight staging model checks, computed in one pass over each model."""
    forum = F.col("subreddit")
    # Staged posts are already partitioned by id, so this aggregation needs no shuffle.
    checks_by_id = staged_posts.groupBy("post_id").agg(
        (F.count("post_id") > 1).cast("long").alias("repeated"),
        *[
            F.count_if(F.isnull(column)).alias(f"null_{column}")
            for column in REQUIRED_POST_COLUMNS
        ],
        F.collect_set(F.when(~forum.isin(*rules.accepted_forums), forum)).alias(
            "strays"
        ),
    )

    def sum_failures(column: str) -> Column:
        """Sum only each id's first row, since exploding its unaccepted forums duplicates the counts."""
        return F.coalesce(
            F.sum(F.when(F.coalesce("place", F.lit(0)) == 0, F.col(column))), F.lit(0)
        )

    def build_result(column: str, check: str, failures: Column) -> Column:
        labels = F.lit(column).alias("column_name"), F.lit(check).alias("check_name")
        return F.struct(
            F.lit("staged_posts").alias("model"), *labels, failures.alias("failures")
        )

    results = F.array(
        *[
            build_result(column, "not_null", sum_failures(f"null_{column}"))
            for column in REQUIRED_POST_COLUMNS
        ],
        build_result("post_id", "unique", sum_failures("repeated")),
        build_result("subreddit", "accepted_values", F.count_distinct("stray")),
    )
    post_checks = checks_by_id.select(
        "*", F.posexplode_outer("strays").alias("place", "stray")
    ).agg(results.alias("outcomes"))
    price_checks = count_nulls(staged_prices, REQUIRED_PRICE_COLUMNS)
    price_checks = price_checks.select(
        F.lit("staged_prices"), "column_name", F.lit("not_null"), "null_rows"
    )
    return (
        post_checks.select(F.inline("outcomes"))
        .union(price_checks)
        .withColumn("passed", F.col("failures") == 0)
    )


def raw_null_checks(raw_posts: DataFrame, raw_prices: DataFrame) -> DataFrame:
    """Run the not-null checks on the raw tables to show what staging filters out."""
    post_checks = count_nulls(raw_posts, REQUIRED_POST_COLUMNS).select(
        F.lit("raw_posts").alias("table_name"), "*"
    )
    price_checks = count_nulls(raw_prices, REQUIRED_PRICE_COLUMNS).select(
        F.lit("raw_prices"), "*"
    )
    checks = post_checks.union(price_checks).select(
        "table_name", "column_name", "total_rows", "null_rows"
    )
    return checks.withColumn("passed", F.col("null_rows") == 0)


def duplicate_post_ids(raw_posts: DataFrame) -> DataFrame:
    """Return duplicate post ids. A ``load_count`` of 1 indicates duplicates within a single load."""
    return find_duplicate_values(
        raw_posts,
        "post_id",
        F.count_distinct("ingested_at").alias("load_count"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def unaccepted_forums(raw_posts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return forum names outside the accepted set, with their row and distinct post counts."""
    post_count = F.count_distinct("post_id").alias("post_count")
    return find_unaccepted_values(
        raw_posts, "subreddit", rules.accepted_forums, post_count
    )
