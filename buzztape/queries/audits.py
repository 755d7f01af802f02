"""Queries for data quality checks, backfills and raw table change history."""

from dataclasses import replace
from importlib.resources import as_file, files

from pyspark.sql import DataFrame, SparkSession

from buzztape.config import DEFAULT_RULES, Rules
from buzztape.operators import history, quality, sessions
from buzztape.plans.build import write_marts
from buzztape.plans.checks import run_declared_checks
from buzztape.plans.models import Models
from buzztape.sources.inputs import read_table
from buzztape.sources.warehouse import Warehouse


def quality_report(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the results of the eight data quality checks on staged posts and prices."""
    models = Models.read(spark, folder, rules)
    return quality.build_quality_report(
        models.current_posts(through="subreddit"), models.staged_prices, rules
    )


def declared_checks(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the marts and run the checks declared in the rules, falling back to the example rules file."""
    models = Models.read(spark, folder, rules)
    target = Warehouse.scratch(spark, "checks")
    with as_file(files(__package__) / "checks.toml") as example_path:
        checks = models.rules.checks or Rules.from_file(example_path).checks
    write_marts(models, target)
    return run_declared_checks(
        replace(models, rules=replace(models.rules, checks=checks)), target
    )


def raw_null_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run not-null checks on the raw tables, before staging filters are applied."""
    return quality.raw_null_checks(
        read_table(spark, folder, "raw_posts"), read_table(spark, folder, "raw_prices")
    )


def duplicate_post_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate post IDs in the raw posts table."""
    return quality.duplicate_post_ids(read_table(spark, folder, "raw_posts"))


def unaccepted_forums(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find forum names in the raw posts that are not among the accepted values."""
    return quality.unaccepted_forums(read_table(spark, folder, "raw_posts"), rules)


def cashtag_backfill(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write the current posts with repaired ticker lists and return the posts that needed repair."""
    repaired = history.repair_ticker_lists(
        Models.read(spark, folder, rules).staged_posts
    )
    return history.list_repairs(
        Warehouse.scratch(spark, "backfill")
        .table("repaired_posts")
        .replace(repaired)
        .read()
    )


def price_series_health(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report gaps, reloaded days and invalid bars in each price series."""
    models = Models.read(spark, folder, rules)
    return sessions.price_series_health(
        models.latest_prices, models.table("trading_days")
    )


def price_coverage(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize mentions with no same-day price, grouped by cause."""
    models = Models.read(spark, folder, rules)
    return sessions.price_coverage(
        models.ticker_mentions,
        models.staged_prices,
        models.table("trading_days"),
        rules,
    )


def post_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each post's version history with validity intervals."""
    versions = history.post_version_history(read_table(spark, folder, "raw_posts"))
    return (
        Warehouse.scratch(spark, "history")
        .table("post_versions")
        .replace(versions)
        .read()
    )


def mention_restatements(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return daily counts and spikes restated by late-arriving or edited posts."""
    return history.mention_restatements(
        read_table(spark, folder, "raw_posts"), rules=rules
    )


def price_restatements(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return price bars restated by later loads, and the big moves added or removed as a result."""
    return history.price_restatements(
        Models.read(spark, folder, rules).staged_prices, rules
    )
