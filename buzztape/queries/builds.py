"""Warehouse builds (full, quality-gated, file-based and incremental), catalog publishing and maintenance."""

from dataclasses import replace
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buzztape.config import DEFAULT_RULES, Rules
from buzztape.operators.changes import diff_rows
from buzztape.operators.mentions import TICKER_DAY
from buzztape.plans import build, compaction
from buzztape.plans.catalog import publish_models
from buzztape.plans.full_run import run_from_files
from buzztape.plans.models import Models
from buzztape.plans.refresh import refresh_marts
from buzztape.sources import landing
from buzztape.sources.inputs import read_table
from buzztape.sources.warehouse import Warehouse

DEFAULT_REFRESH_START = datetime(2022, 6, 1, tzinfo=UTC)


def warehouse_build(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish the five views, write the three marts and return their row counts."""
    built_models = build.build_warehouse(
        Models.read(spark, folder, rules), Warehouse.scratch(spark, "build")
    )
    return build.summarize_build(built_models)


def gated_build(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return model statuses for a quality-gated build and a retry after quarantining posts from invalid forums."""
    models = Models.read(spark, folder, rules)
    target = Warehouse.scratch(spark, "build")
    first = build.run_checked_build(models, target, "attempt-1").report()
    second = build.run_checked_build(
        build.quarantine_invalid_forum_posts(models, target), target, "attempt-2"
    ).report()
    return first.select(F.lit(1).alias("attempt"), "*").union(
        second.select(F.lit(2), "*")
    )


def files_to_scorecard(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the ticker scorecard from landed files, stopping the run after the loads and then resuming it."""
    target = Warehouse.scratch(spark, "run")
    posts = landing.land_post_export(
        read_table(spark, folder, "post_export"), target.path("landed", "posts")
    )
    prices = landing.land_price_feed(
        read_table(spark, folder, "price_feed"), target.path("landed", "prices")
    )
    watchlist = read_table(spark, folder, "watchlist")
    run_from_files(
        posts, prices, watchlist, target, "initial", loads_only=True, rules=rules
    )
    return run_from_files(
        posts, prices, watchlist, target, "initial", rules=rules
    ).built["ticker_scorecard"]


def incremental_mart_refresh(
    spark: SparkSession,
    folder: str,
    since: datetime = DEFAULT_REFRESH_START,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build marts from loads before ``since``, refresh with all later loads and return the anomaly mart diff."""
    models = Models.read(spark, folder, rules)
    target = Warehouse.scratch(spark, "refresh")
    diff_columns = [
        "mention_count",
        "total_score",
        "volume",
        "return_3d_pct",
        "mention_anomaly_score",
        "anomaly_level",
    ]

    def refresh_and_read(snapshot: Models) -> DataFrame:
        refresh_marts(snapshot, target)
        return (
            target.mart("anomaly_detection").read().select(*TICKER_DAY, *diff_columns)
        )

    is_early = F.col("ingested_at") < since
    initial = models.replacing(
        raw_posts=models.raw_posts.where(is_early),
        raw_prices=models.raw_prices.where(is_early),
    )
    return diff_rows(refresh_and_read(initial), refresh_and_read(models))


def live_catalog(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize the published models from a separate session after a build, a refresh and a rules change."""
    target = Warehouse.scratch(spark, "catalog")
    database = f"buzztape_{uuid4().hex}"
    reader = spark.newSession()
    summaries = Warehouse(reader, target.root).table("readings")

    def load_raw_tables(condition: Column) -> Models:
        target.raw_posts.append(read_table(spark, folder, "raw_posts").where(condition))
        target.raw_prices.append(
            read_table(spark, folder, "raw_prices").where(condition)
        )
        return Models.read(spark, target.root, rules)

    def record_summary(stage: int) -> None:
        summaries.append(
            build.summarize_published_models(reader, database).select(
                F.lit(stage).alias("stage"), "*"
            )
        )

    is_early = F.col("ingested_at") < DEFAULT_REFRESH_START
    publish_models(target, database, rules)
    build.write_marts(load_raw_tables(is_early), target)
    record_summary(stage=1)
    models = load_raw_tables(~is_early)
    refresh_marts(models, target)
    record_summary(stage=2)
    build.write_marts(
        replace(models, rules=replace(models.rules, spike_mentions=5)), target
    )
    record_summary(stage=3)
    return target.table("readings").read()


def compact_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load each raw table in 12 batches, compact the tables and return their monthly inventory."""
    target = Warehouse.scratch(spark, "compaction")
    for name in compaction.RAW_TABLES:
        for batch in landing.split_by_arrival_time(
            read_table(spark, folder, name), "ingested_at", batches=12
        ):
            getattr(target, name).append(batch)
    compaction.compact_tables(target, expire=True)
    return compaction.monthly_inventory(target)
