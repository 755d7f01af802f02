"""Upsert incoming data into the current posts and prices tables so that readers need not deduplicate.

A merge first logs the action for each incoming row, then applies those actions in a single commit.
It writes only the incoming rows, never the whole table.
"""

from dataclasses import replace
from datetime import UTC, date, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzztape.config import DEFAULT_FORUM, DEFAULT_PRICE_PERIOD, DEFAULT_RULES, Rules
from buzztape.operators.lookups import find_existing_rows
from buzztape.operators.post_intake import conform_posts, rejected_posts
from buzztape.operators.posts import current_posts, stage
from buzztape.operators.price_intake import (
    conform_bars,
    filter_rejected_bars,
    parse_watchlist_bars,
)
from buzztape.operators.prices import BAR_KEY, OHLCV_COLUMNS, deduplicate_bars
from buzztape.plans.loads import REJECTED_BARS, REJECTED_POSTS, with_ingested_at
from buzztape.plans.models import Models
from buzztape.sources.partitions import by_id_range, by_month
from buzztape.sources.table import Table
from buzztape.sources.warehouse import Warehouse

# Change detection columns: a stored post is updated only if at least one of these differs.
COMPARED_POST_COLUMNS = ("title", "author", "score", "num_comments", "created_utc")


def get_current_posts_table(warehouse: Warehouse) -> Table:
    """Return the current posts table, with one staged row per post."""
    return warehouse.table(
        "current_posts", keys=["post_id"], partition=by_id_range("post_id")
    )


def get_current_prices_table(warehouse: Warehouse) -> Table:
    """Return the current prices table, with one bar per ticker and day."""
    return warehouse.table(
        "current_prices", keys=BAR_KEY, partition=by_month("price_date")
    )


def seed_current_posts(models: Models, target: Warehouse) -> None:
    """Initialize the current posts table from the raw history."""
    get_current_posts_table(target).replace(models.staged_posts)


def seed_current_prices(models: Models, target: Warehouse) -> None:
    """Initialize the current prices table from the raw history."""
    get_current_prices_table(target).replace(
        models.latest_prices.select(*BAR_KEY, *OHLCV_COLUMNS)
    )


def with_merged_tables(models: Models, warehouse: Warehouse) -> Models:
    """Return models that read the current posts and prices tables instead of the raw history."""
    # Bars are already unique per ticker and day, so the load time is not needed to deduplicate and is not stored.
    raw_only_columns = {
        "adj_close": F.col("close"),
        "ingested_at": F.lit(None).cast("timestamp"),
    }
    bars = get_current_prices_table(warehouse).read().withColumns(raw_only_columns)
    merged = models.replacing(
        raw_posts=get_current_posts_table(warehouse).read(), raw_prices=bars
    )
    return replace(merged, posts_are_current=True)


def merge_posts(
    export: DataFrame,
    target: Warehouse,
    forum: str = DEFAULT_FORUM,
    *,
    rules: Rules = DEFAULT_RULES,
    label: str | None = None,
) -> DataFrame:
    """Upsert an export into the current posts and return the full table with each row's ``merge_action``."""
    label = label or uuid4().hex
    loaded_at = datetime.now(UTC)
    target.table(REJECTED_POSTS).append(
        with_ingested_at(rejected_posts(export), loaded_at), label
    )

    table = get_current_posts_table(target)
    incoming = stage(
        current_posts(with_ingested_at(conform_posts(export, forum), loaded_at)), rules
    )
    incoming_values = F.struct(*COMPARED_POST_COLUMNS)
    action = F.when(F.isnull("stored"), "inserted").when(
        F.col("stored") == incoming_values, "unchanged"
    )
    joined = _join_stored_value(incoming, table, incoming_values.alias("stored"), label)
    actions = joined.withColumn("merge_action", action.otherwise("updated")).drop(
        "stored"
    )

    merge_log = target.table("post_merges").append(actions, label).written(label)
    table.upsert(
        merge_log.where(F.col("merge_action") != "unchanged").drop("merge_action"),
        label,
    )
    return _with_merge_actions(table, merge_log, "merge_action")


def merge_prices(
    feed: DataFrame,
    target: Warehouse,
    watchlist: DataFrame,
    period: tuple[date, date] = DEFAULT_PRICE_PERIOD,
    *,
    label: str | None = None,
) -> DataFrame:
    """Upsert vendor bars into the current prices and return the full table with each row's ``merge_action``."""
    label = label or uuid4().hex
    watchlist_bars = parse_watchlist_bars(feed, watchlist, period)
    target.table(REJECTED_BARS).append(
        with_ingested_at(filter_rejected_bars(watchlist_bars)), label
    )

    table = get_current_prices_table(target)
    valid_bars = conform_bars(watchlist_bars, carry=("fetched_at",)).where(
        F.col("close") > 0
    )
    incoming = deduplicate_bars(
        valid_bars.withColumnRenamed("fetched_at", "ingested_at")
    ).select(*BAR_KEY, *OHLCV_COLUMNS)
    joined = _join_stored_value(
        incoming, table, F.col("close").alias("replaced_close"), label
    )
    actions = joined.withColumn(
        "merge_action",
        F.when(F.isnull("replaced_close"), "inserted").otherwise("replaced"),
    )

    merge_log = target.table("price_merges").append(actions, label).written(label)
    table.upsert(merge_log.select(incoming.columns), label)
    return _with_merge_actions(table, merge_log, "replaced_close", "merge_action")


def _join_stored_value(
    incoming: DataFrame, table: Table, value: Column, label: str
) -> DataFrame:
    """Left join ``value`` from the existing row with the same key."""
    existing = find_existing_rows(table.read(before=label), incoming.select(table.keys))
    return incoming.join(existing.select(*table.keys, value), table.keys, "left")


def _with_merge_actions(table: Table, merge_log: DataFrame, *columns: str) -> DataFrame:
    merged = table.read().join(
        merge_log.select(*table.keys, *columns), table.keys, "left"
    )
    return merged.na.fill({"merge_action": "kept"})
