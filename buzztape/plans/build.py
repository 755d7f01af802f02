"""Build the warehouse: five views and three materialized marts, with optional data quality checks."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzztape.operators.anomalies import anomaly_detection
from buzztape.operators.quality import is_accepted_forum, build_quality_report
from buzztape.operators.scorecard import ticker_scorecard
from buzztape.operators.signals import lag_analysis
from buzztape.plans.catalog import update_catalog
from buzztape.plans.models import Models
from buzztape.sources.scratch import temporary_tables
from buzztape.sources.warehouse import Warehouse


class ModelInfo(NamedTuple):
    """A model's layer, upstream staging dependencies and optional mention count column."""

    layer: str
    rests_on: frozenset[str]
    mention_column: str | None = None


_POSTS = frozenset({"staged_posts"})
_PRICES = frozenset({"staged_prices"})

MODELS = {
    "staged_posts": ModelInfo("staging", _POSTS),
    "staged_prices": ModelInfo("staging", _PRICES),
    "ticker_mentions": ModelInfo("intermediate", _POSTS, "mention_count"),
    "price_movements": ModelInfo("intermediate", _PRICES),
    "mention_price_panel": ModelInfo("intermediate", _POSTS | _PRICES, "mention_count"),
    "lag_analysis": ModelInfo("marts", _POSTS | _PRICES, "mention_count"),
    "anomaly_detection": ModelInfo("marts", _POSTS | _PRICES, "mention_count"),
    "ticker_scorecard": ModelInfo("marts", _POSTS | _PRICES, "total_mentions"),
}
MARTS = tuple(name for name, model in MODELS.items() if model.layer == "marts")
VIEWS = tuple(name for name in MODELS if name not in MARTS)


def write_marts(
    models: Models,
    target: Warehouse,
    names: Collection[str] = MARTS,
    label: str | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the named marts and read them back. The scorecard is built from the stored lag mart."""
    marts = {}

    def write_mart(name: str, df: DataFrame) -> None:
        marts[name] = target.mart(name).replace(df, label).read()

    panel_marts = [
        name for name in ("lag_analysis", "anomaly_detection") if name in names
    ]
    if panel_marts:
        with temporary_tables(target.spark, "build") as materialize:
            panel = models.stored_panel(
                models.sifted_mentions(materialize), materialize
            )
            if "lag_analysis" in names:
                write_mart("lag_analysis", lag_analysis(panel, models.rules))
            if "anomaly_detection" in names:
                write_mart(
                    "anomaly_detection",
                    models.per_ticker(anomaly_detection, panel, rules=models.rules),
                )
    if "ticker_scorecard" in names:
        lag_df = (
            marts["lag_analysis"]
            if "lag_analysis" in marts
            else target.mart("lag_analysis").read()
        )
        write_mart("ticker_scorecard", ticker_scorecard(lag_df))
    update_catalog(target, models.rules)
    return marts


def build_warehouse(
    models: Models,
    target: Warehouse,
    names: Collection[str] = tuple(MODELS),
    label: str | None = None,
) -> dict[str, DataFrame]:
    """Build the named models and register each as a temporary view with the same name."""
    if unknown := sorted(set(names) - set(MODELS)):
        raise ValueError(f"unknown models {unknown}; choose from {list(MODELS)}")
    views = {name: getattr(models, name) for name in VIEWS if name in names}
    return _register_temp_views(views | write_marts(models, target, names, label))


def open_warehouse(models: Models, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register the view models and previously built marts as temporary views."""
    views = {name: getattr(models, name) for name in VIEWS}
    return _register_temp_views(
        views | {name: warehouse.mart(name).read() for name in MARTS}
    )


def _register_temp_views(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return {name: df.sparkSession.table(name) for name, df in tables.items()}


def summarize_build(built_models: dict[str, DataFrame]) -> DataFrame:
    """Return row counts and mention totals for each built model, for reconciliation across layers."""

    def summarize_model(name: str, df: DataFrame) -> DataFrame:
        model = MODELS[name]
        mentions = (
            F.sum(model.mention_column)
            if model.mention_column
            else F.lit(None).cast("long")
        )
        return df.select(
            F.lit(name).alias("model"),
            F.lit(model.layer).alias("layer"),
            F.lit("table" if name in MARTS else "view").alias("materialized"),
            F.count("*").alias("row_count"),
            mentions.alias("mention_total"),
        )

    return reduce(
        DataFrame.union,
        [summarize_model(name, df) for name, df in built_models.items()],
    )


@dataclass(frozen=True)
class CheckedBuildResult:
    """The result of a checked build: the staging models that failed a quality check, and all built models."""

    failed: frozenset[str]
    built: dict[str, DataFrame]

    def status(self, name: str) -> str:
        """Return 'failed', 'built', or 'skipped' if an upstream model failed."""
        if name in self.failed:
            return "failed"
        return "built" if name in self.built else "skipped"

    def report(self) -> DataFrame:
        """Return each model's status and row count. The count is null for skipped models."""
        single_row_df = self.built["staged_posts"].sparkSession.range(
            1, numPartitions=1
        )

        def build_status_row(name: str) -> DataFrame:
            row_count = F.count("*") if name in self.built else F.lit(None).cast("long")
            return self.built.get(name, single_row_df).select(
                F.lit(name), F.lit(self.status(name)), row_count
            )

        return reduce(DataFrame.union, map(build_status_row, MODELS)).toDF(
            "model", "status", "row_count"
        )


def run_checked_build(
    models: Models, target: Warehouse, label: str | None = None
) -> CheckedBuildResult:
    """Run the staging quality checks, save the results, and build all models except those downstream of a failure."""
    label = label or uuid4().hex
    report = build_quality_report(
        models.current_posts(through="subreddit"), models.staged_prices, models.rules
    )
    report_with_metadata = report.withColumns(
        {"build": F.lit(label), "checked_at": F.current_timestamp()}
    )
    results = (
        target.table("check_results").append(report_with_metadata, label).written(label)
    )
    failed = frozenset(check.model for check in results.collect() if not check.passed)
    names_to_build = [
        name
        for name, model in MODELS.items()
        if name in failed or not model.rests_on & failed
    ]
    return CheckedBuildResult(
        failed, build_warehouse(models, target, names_to_build, label)
    )


def quarantine_invalid_forum_posts(models: Models, target: Warehouse) -> Models:
    """Quarantine raw posts with a missing or unaccepted forum, and return models that exclude them."""
    is_accepted = is_accepted_forum(models.rules)
    reason = F.when(F.isnull("subreddit"), "missing_forum").otherwise(
        "unaccepted_forum"
    )
    target.table("quarantined_posts").replace(
        models.raw_posts.where(~is_accepted).withColumn("reject_reason", reason)
    )
    return models.replacing(raw_posts=models.raw_posts.where(is_accepted))


def summarize_published_models(spark: SparkSession, database: str) -> DataFrame:
    """Query each published model for its row count, mention total and spike total."""

    def summarize_model(name: str) -> DataFrame:
        df = spark.sql(f"SELECT * FROM `{database}`.{name}")
        mention_column = MODELS[name].mention_column
        spike_column = next(
            (
                column
                for column in ("is_mention_spike", "total_spikes")
                if column in df.columns
            ),
            None,
        )
        mentions = F.sum(mention_column) if mention_column else F.lit(None)
        spikes = (
            F.coalesce(F.sum(F.col(spike_column).cast("long")), F.lit(0))
            if spike_column
            else F.lit(None)
        )
        return df.select(
            F.lit(name), F.count("*"), mentions.cast("long"), spikes.cast("long")
        )

    return reduce(DataFrame.union, map(summarize_model, MODELS)).toDF(
        "model", "row_count", "mention_total", "spike_total"
    )
