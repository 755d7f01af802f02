"""Publish models to a catalog database so dashboards and other sessions can query them by name.

Raw tables and marts are exposed as permanent views over their completed commits, and the other five
models as views over the raw tables. The warehouse records the database, so every subsequent load, build
and refresh updates the views. If a job fails, the views keep pointing to their previous files.
"""

import re

from buzztape.config import DEFAULT_RULES, Rules
from buzztape.plans.model_views import build_model_view_sql
from buzztape.sources import folders
from buzztape.sources.table import DELETED_COLUMN, Table
from buzztape.sources.warehouse import MART_KEYS, Warehouse

_PUBLISHED_DIR = "published"


def publish_models(
    warehouse: Warehouse, database: str, rules: Rules = DEFAULT_RULES
) -> None:
    """Publish a warehouse as a one-time setup step. Each view appears once its source tables are written.

    ``rules`` apply to the five model views until the next build or refresh supplies its own.
    """
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(
            f"a database name may hold only letters, digits and '_', not {database!r}"
        )
    if database not in _list_published_databases(warehouse):
        folders.create(warehouse.spark, warehouse.path(_PUBLISHED_DIR, database))
    update_catalog(warehouse, rules)


def update_catalog(warehouse: Warehouse, rules: Rules | None = None) -> None:
    """Point published views at the current commits, and redefine the five model views if ``rules`` is given."""
    spark = warehouse.spark
    for database in _list_published_databases(warehouse):
        tables = {"raw_posts": warehouse.raw_posts, "raw_prices": warehouse.raw_prices}
        tables |= {name: warehouse.mart(name) for name in MART_KEYS}
        statements = {
            name: _build_snapshot_sql(table)
            for name, table in tables.items()
            if table.commits()
        }
        if rules is not None and {"raw_posts", "raw_prices"} <= statements.keys():
            statements |= build_model_view_sql(database, rules)
        location = (
            warehouse.path(_PUBLISHED_DIR, database)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
        for name, statement in statements.items():
            # Use ALTER for existing views: replacing a view drops it first, so a reader could find it missing.
            command = (
                "ALTER"
                if spark.catalog.tableExists(f"`{database}`.{name}")
                else "CREATE"
            )
            spark.sql(f"{command} VIEW `{database}`.{name} AS {statement}")


def _list_published_databases(warehouse: Warehouse) -> list[str]:
    return folders.list_children(warehouse.spark, warehouse.path(_PUBLISHED_DIR))


def _build_snapshot_sql(table: Table) -> str:
    """Build a SQL query over the table's files that is equivalent to ``Table.read``."""

    def format_source(paths: list[str]) -> str:
        relative_paths = ",".join(path.removeprefix(f"{table.path}/") for path in paths)
        return f"parquet.`{table.path.replace('`', '``')}/{{{relative_paths}}}`"

    layout = table.layout()
    columns = ", ".join(table.schema.names if table.schema else table.read().columns)
    upserts = [commit for commit in layout if commit.mode == "upsert"]
    if not upserts:
        return f"SELECT {columns} FROM {format_source([path for paths in layout.values() for path in paths])}"
    rows_sql = " UNION ALL ".join(
        f"SELECT {columns}, {commit.number} AS _commit FROM {format_source(paths)}"
        + (f" WHERE {DELETED_COLUMN} IS NOT TRUE" if commit in upserts else "")
        for commit, paths in layout.items()
    )
    keys = ", ".join(table.keys)
    upsert_keys_sql = " UNION ALL ".join(
        f"SELECT {keys}, {c.number} AS _commit FROM {format_source(layout[c])}"
        for c in upserts
    )
    join_condition = " AND ".join(
        f"stored.{key} <=> touched.{key}" for key in table.keys
    )
    return f"""
        SELECT {columns} FROM ({rows_sql}) stored
        ANTI JOIN (SELECT {keys}, max(_commit) AS _last FROM ({upsert_keys_sql}) GROUP BY {keys}) touched
        ON {join_condition} AND stored._commit < touched._last
    """
