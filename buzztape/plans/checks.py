"""Run the data quality checks declared in a rules file and persist their results and failing rows."""

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzztape.config import Check
from buzztape.operators.skew import join_spread
from buzztape.plans.build import MARTS, MODELS
from buzztape.plans.models import Models
from buzztape.sources.scratch import temporary_tables
from buzztape.sources.table import Table
from buzztape.sources.warehouse import Warehouse

RESULTS_TABLE = "declared_check_results"


def failing_rows(df: DataFrame, check: Check) -> DataFrame:
    """Return the rows that fail a check. All checks except ``not_null`` ignore nulls."""
    columns = list(check.columns)
    if check.kind == "not_null":
        return df.where(F.isnull(columns[0]))
    non_null_df = df.where(
        reduce(lambda left, right: left & right, map(F.isnotnull, columns))
    )
    if check.kind == "accepted_values":
        accepted_values = [
            F.lit(value).try_cast(df.schema[columns[0]].dataType)
            for value in check.values
        ]
        return non_null_df.where(
            ~F.col(columns[0]).isin(accepted_values).eqNullSafe(True)
        )
    duplicate_keys = (
        non_null_df.groupBy(columns).count().where(F.col("count") > 1).select(columns)
    )
    return join_spread(non_null_df, duplicate_keys, columns).select(df.columns)


def get_failures_table(warehouse: Warehouse, check: Check) -> Table:
    """Return the table of failing rows from the check's most recent run."""
    return warehouse.table(f"check_failures/{check.name}")


def run_declared_checks(
    models: Models, warehouse: Warehouse, label: str | None = None
) -> DataFrame:
    """Run every check in ``models.rules``, then persist and return one result row per check.

    Marts are checked as stored, not recomputed. ``failures`` counts failing rows for ``not_null`` checks and
    distinct failing values for all others. An unknown model or column raises ``ValueError`` before any check runs.
    """
    checks, label = models.rules.checks, label or uuid4().hex
    if not checks:
        raise ValueError("the rules declare no checks")
    if unknown := sorted({check.model for check in checks} - set(MODELS)):
        raise ValueError(f"unknown models {unknown}; choose from {list(MODELS)}")
    names = dict.fromkeys(check.model for check in checks)
    model_dfs = {
        name: warehouse.mart(name).read() if name in MARTS else getattr(models, name)
        for name in names
    }
    for check in checks:
        if unknown := [
            column
            for column in check.columns
            if column not in model_dfs[check.model].columns
        ]:
            raise ValueError(f"{check.model} has no columns {unknown}")

    def run_check(check: Check) -> DataFrame:
        failing_df = (
            get_failures_table(warehouse, check)
            .replace(failing_rows(model_dfs[check.model], check), label)
            .read()
        )
        failure_count = (
            F.count("*")
            if check.kind == "not_null"
            else F.count_distinct(*check.columns)
        )
        return failing_df.select(
            F.lit(check.model).alias("model"),
            F.lit(",".join(check.columns)).alias("column_names"),
            F.lit(check.kind).alias("check_name"),
            F.lit(row_counts[check.model]).cast("long").alias("checked_rows"),
            F.count("*").alias("failing_rows"),
            failure_count.alias("failures"),
            (failure_count == 0).alias("passed"),
        )

    with temporary_tables(warehouse.spark, "checks") as materialize:
        # Materialize each view once so that it is not recomputed for every check.
        model_dfs = {
            name: df if name in MARTS else materialize(df)
            for name, df in model_dfs.items()
        }
        row_counts = {name: df.count() for name, df in model_dfs.items()}
        report = reduce(DataFrame.union, map(run_check, checks))
    run_results = report.withColumns(
        {"run": F.lit(label), "checked_at": F.current_timestamp()}
    )
    return (
        warehouse.table(RESULTS_TABLE)
        .append(run_results, label)
        .written(label)
        .select(report.columns)
    )
