"""Queries for loading and upserting posts and prices, with related audit and profiling reports."""

from pyspark.sql import DataFrame, SparkSession

from buzztape.config import DEFAULT_RULES, Rules
from buzztape.operators import post_intake, price_intake
from buzztape.plans import loads, merges
from buzztape.plans.models import Models
from buzztape.sources import landing
from buzztape.sources.inputs import read_table
from buzztape.sources.warehouse import Warehouse


def load_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Land the post export as CSV files, load them and return the stored raw posts."""
    target = Warehouse.scratch(spark, "load")
    source = landing.land_post_export(
        read_table(spark, folder, "post_export"), target.path("landed")
    )
    return loads.load_posts(source, target).read().drop("ingested_at")


def load_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Land the vendor price feed as files, load bars for watchlist tickers and return the stored raw prices."""
    target = Warehouse.scratch(spark, "load")
    source = landing.land_price_feed(
        read_table(spark, folder, "price_feed"), target.path("landed")
    )
    return (
        loads.load_prices(source, target, read_table(spark, folder, "watchlist"))
        .read()
        .drop("ingested_at")
    )


def resume_post_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts per export file after stopping, resuming and rerunning a load."""
    target = Warehouse.scratch(spark, "load")
    source = landing.land_export_files(
        read_table(spark, folder, "post_export"), target.path("landed")
    )
    loads.load_new_exports(source, target, files_per_batch=1, max_batches=1)
    loads.load_new_exports(source, target)
    loads.load_new_exports(source, target)
    return loads.count_rows_by_export(target)


def merge_posts(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Upsert the export into the current posts and return each post with its merge action."""
    target = Warehouse.scratch(spark, "merge")
    merges.seed_current_posts(Models.read(spark, folder, rules), target)
    merged = merges.merge_posts(
        read_table(spark, folder, "post_export"), target, rules=rules
    )
    return merged.select(
        "post_id", *merges.COMPARED_POST_COLUMNS, "tickers_mentioned", "merge_action"
    )


def merge_prices(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Upsert new and restated vendor bars into the current prices and return each bar with its merge action."""
    target = Warehouse.scratch(spark, "merge")
    models = Models.read(spark, folder, rules)
    merges.seed_current_prices(models, target)
    return merges.merge_prices(
        models.table("price_feed"), target, models.table("watchlist")
    )


def post_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count accepted and rejected export rows, with rejection reasons."""
    return post_intake.post_load_audit(read_table(spark, folder, "post_export"))


def price_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize loaded bars per watchlist ticker, flagging tickers with errors or no data."""
    watchlist = read_table(spark, folder, "watchlist")
    watchlist_bars = price_intake.parse_watchlist_bars(
        read_table(spark, folder, "price_feed"), watchlist
    )
    return price_intake.price_load_audit(watchlist_bars, watchlist)


def cashtag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return cashtag counts for the post export."""
    return post_intake.cashtag_profile(read_table(spark, folder, "post_export"))


def cashtag_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tickers extracted from the first ten posts in the export."""
    return post_intake.cashtag_preview(read_table(spark, folder, "post_export"))
