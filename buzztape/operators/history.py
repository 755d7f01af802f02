"""Derive post version history, count and price restatements, and ticker list repairs from the raw logs."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from buzztape.config import DEFAULT_RULES, Rules
from buzztape.functions.arithmetic import null_to_false, percent_change
from buzztape.functions.dates import utc_date
from buzztape.functions.text import cashtags, decode_tickers, encode_tickers
from buzztape.operators.mentions import TICKER_DAY, explode_ticker_set
from buzztape.operators.posts import valid_posts, get_version_columns, with_ticker_flag
from buzztape.operators.prices import BAR_KEY, BAR_VERSION_ORDER
from buzztape.operators.ranking import greatest_per_key
from buzztape.operators.series import (
    MAX_SERIES_ROWS,
    apply_by_series_length,
    with_neighbours,
    with_row_number,
)

# A change to any of these columns creates a new version of the post.
VERSIONED_COLUMNS = ("title", "author", "score", "num_comments", "tickers_mentioned")


def _deduplicate_per_load(posts: DataFrame, through: str) -> DataFrame:
    return greatest_per_key(
        posts, ["post_id", "ingested_at"], get_version_columns(through)[1:]
    )


def _valid_to_column(series: WindowSpec) -> dict[str, Column]:
    return {"valid_to": F.lead("ingested_at").over(series)}


def _differs_from_previous(series: WindowSpec) -> dict[str, Column]:
    content = F.struct(*VERSIONED_COLUMNS)
    return {"changed": ~content.eqNullSafe(F.lag(content).over(series))}


def _build_versions(posts: DataFrame, sliced: bool) -> DataFrame:
    return (
        _deduplicate_per_load(posts, through="author")
        .transform(
            with_neighbours,
            "post_id",
            ["ingested_at"],
            _differs_from_previous,
            1,
            sliced,
        )
        .where("changed")
        .transform(with_row_number, "post_id", ["ingested_at"], "version_no", sliced)
        .transform(
            with_neighbours, "post_id", ["ingested_at"], _valid_to_column, 1, sliced
        )
    )


def _loads_with_validity(posts: DataFrame, sliced: bool) -> DataFrame:
    loads = _deduplicate_per_load(posts, through="tickers_mentioned")
    return with_neighbours(
        loads, "post_id", ["ingested_at"], _valid_to_column, 1, sliced
    )


def _classify_flag_change(old_flag: Column, new_flag: Column) -> Column:
    return (
        F.when(old_flag == new_flag, "none").when(new_flag, "gained").otherwise("lost")
    )


def post_version_history(
    raw_posts: DataFrame, max_series_rows: int = MAX_SERIES_ROWS
) -> DataFrame:
    """Build the SCD Type 2 history of each post. Loads without changes do not create a version."""
    return apply_by_series_length(
        valid_posts(raw_posts), "post_id", _build_versions, max_series_rows
    ).select(
        "post_id",
        "version_no",
        *VERSIONED_COLUMNS,
        F.col("ingested_at").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def mention_restatements(
    raw_posts: DataFrame,
    report_after_days: int = 2,
    rules: Rules = DEFAULT_RULES,
    max_series_rows: int = MAX_SERIES_ROWS,
) -> DataFrame:
    """Return the daily mention counts that have changed since they were first reported.

    A load contributes to the first count if it was the current version as of the reporting cutoff, so a
    single pass handles every day's cutoff.
    """
    loads = apply_by_series_length(
        valid_posts(raw_posts), "post_id", _loads_with_validity, max_series_rows
    )
    report_date = F.date_add("post_date", report_after_days)
    was_current = (utc_date(F.col("ingested_at")) < report_date) & ~null_to_false(
        utc_date(F.col("valid_to")) < report_date
    )
    was_spike = F.col("first_count") >= rules.spike_mentions
    is_spike = F.col("final_count") >= rules.spike_mentions
    return (
        explode_ticker_set(loads)
        .groupBy(TICKER_DAY)
        .agg(
            F.count_if(was_current).alias("first_count"),
            F.count_if(F.isnull("valid_to")).alias("final_count"),
        )
        .where(F.col("first_count") != F.col("final_count"))
        .withColumn("spike_change", _classify_flag_change(was_spike, is_spike))
    )


def price_restatements(
    staged_prices: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return bars whose close or return was restated by a later load, with any change in big-move status."""
    bar = F.struct(*BAR_VERSION_ORDER, "daily_return_pct").alias("bar")
    # The top-ranked row of the earliest load was the current version until the first reload.
    earliest_load_order = F.struct((-F.unix_micros("ingested_at")).alias("age"), bar)
    first, final = F.col("first"), F.col("final")

    def is_big_move(version: Column) -> Column:
        return null_to_false(F.abs(version["daily_return_pct"]) >= rules.big_move_pct)

    return (
        staged_prices.groupBy(BAR_KEY)
        .agg(
            F.max(earliest_load_order)["bar"].alias("first"), F.max(bar).alias("final")
        )
        .where(
            (first["close"] != final["close"])
            | ~first["daily_return_pct"].eqNullSafe(final["daily_return_pct"])
        )
        .select(
            *BAR_KEY,
            first["close"].alias("first_close"),
            final["close"].alias("final_close"),
            percent_change(final["close"], first["close"]).alias("change_pct"),
            final["ingested_at"].alias("restated_at"),
            _classify_flag_change(is_big_move(first), is_big_move(final)).alias(
                "big_move_change"
            ),
        )
    )


def repair_ticker_lists(posts: DataFrame) -> DataFrame:
    """Replace stored ticker lists that cannot be parsed or do not match the title's cashtags.

    Repaired posts get a ``repair_reason`` and keep their original value in ``replaced_tickers``.
    """
    stored = F.col("tickers_mentioned")
    expected = F.col("expected")
    matches = F.sort_array(decode_tickers(stored)) == expected
    reason = F.when(F.isnull("matches"), "unreadable").when(
        ~F.col("matches"), "different"
    )
    needs_repair = ~null_to_false(F.col("matches"))
    repair_cols = {
        "repair_reason": reason,
        "replaced_tickers": F.when(needs_repair, stored),
        "tickers_mentioned": F.when(needs_repair, encode_tickers(expected)).otherwise(
            stored
        ),
    }
    return (
        posts.withColumn("expected", cashtags(F.col("title")))
        .withColumn("matches", matches)
        .withColumns(repair_cols)
        .drop("expected", "matches")
        .transform(with_ticker_flag)
    )


def list_repairs(repaired: DataFrame) -> DataFrame:
    """Return the posts that ``repair_ticker_lists`` changed, with their old and new ticker lists."""
    return repaired.where(F.isnotnull("repair_reason")).select(
        "post_id",
        F.col("replaced_tickers").alias("stored_tickers"),
        F.col("tickers_mentioned").alias("repaired_tickers"),
        F.col("repair_reason").alias("reason"),
    )
