"""Load source files into the append-only raw tables and quarantine invalid rows.

Loads do not enforce unique keys: loading a file twice appends its rows twice, and deduplication is
left to staging. Pass a ``label`` to make a load idempotent.
"""

from datetime import UTC, date, datetime
from itertools import count
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzztape.config import DEFAULT_FORUM, DEFAULT_PRICE_PERIOD
from buzztape.functions.arithmetic import exact_sum
from buzztape.operators.post_intake import conform_posts_with_rejects
from buzztape.operators.price_intake import (
    conform_bars_with_rejects,
    parse_watchlist_bars,
)
from buzztape.plans.catalog import update_catalog
from buzztape.session import temporary_setting
from buzztape.sources import folders
from buzztape.sources.csv_files import find_unreadable_files
from buzztape.sources.inputs import list_csv_files, read_post_export, read_price_feed
from buzztape.sources.schemas import EXPORT_COLUMNS
from buzztape.sources.table import Table
from buzztape.sources.warehouse import Warehouse

REJECTED_POSTS = "rejected_posts"
REJECTED_BARS = "rejected_bars"

# Limits both the work lost to an interruption and the number of paths handled per batch.
FILES_PER_BATCH = 10_000

_LINEAGE_SCHEMA = "export_file string, source_path string"
_LEDGER_SCHEMA = "source_path string, rows_loaded bigint, rows_rejected bigint, modified_at timestamp, problem string"


def with_ingested_at(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Add the load time (default: now) as ``ingested_at``. It is a literal, so it is stable across retries."""
    return df.withColumn("ingested_at", F.lit(loaded_at or datetime.now(UTC)))


def load_posts(
    source: str | list[str],
    target: Warehouse,
    forum: str = DEFAULT_FORUM,
    *,
    loaded_at: datetime | None = None,
    label: str | None = None,
) -> Table:
    """Append the forum's CSV export to ``raw_posts``, recording each row's source file."""
    df = conform_posts_with_rejects(
        read_post_export(target.spark, source),
        forum,
        carry=("export_file", "source_path"),
    )
    _write_raw_and_quarantine(
        with_ingested_at(df, loaded_at),
        target.raw_posts,
        target.table(REJECTED_POSTS),
        label or uuid4().hex,
    )
    update_catalog(target)
    return target.raw_posts


def load_prices(
    source: str,
    target: Warehouse,
    watchlist: DataFrame,
    period: tuple[date, date] = DEFAULT_PRICE_PERIOD,
    *,
    file_format: str = "parquet",
    loaded_at: datetime | None = None,
    label: str | None = None,
) -> Table:
    """Append the watchlist's price bars to ``raw_prices``, scanning the source once for all tickers."""
    df = conform_bars_with_rejects(
        parse_watchlist_bars(
            read_price_feed(target.spark, source, file_format), watchlist, period
        )
    )
    _write_raw_and_quarantine(
        with_ingested_at(df, loaded_at),
        target.raw_prices,
        target.table(REJECTED_BARS),
        label or uuid4().hex,
    )
    update_catalog(target)
    return target.raw_prices


def load_new_exports(
    folder: str,
    target: Warehouse,
    forum: str = DEFAULT_FORUM,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    max_batches: int | None = None,
) -> int:
    """Load every CSV file under a folder exactly once and return the number of batches processed.

    Each batch claims its files, loads them under its own label and then records them in the ledger.
    After an interruption at any point, the claimed batch is resumed and completed writes are skipped
    by label. An unreadable file is recorded with its error in ``problem`` and does not block other
    files; it is retried once its modification time changes.
    """
    claims = target.table("export_claims")
    ledger = target.table("export_ledger", _LEDGER_SCHEMA)
    for completed_batches in count():
        if completed_batches == max_batches:
            break
        label = f"exports-{len(ledger.commits()) + 1}"
        if not claims.has(label):
            pending_files = _filter_pending_files(
                list_csv_files(target.spark, folder), ledger.read()
            )
            batch = (
                pending_files.orderBy("source_path").limit(files_per_batch).toArrow()
            )
            if not len(batch):
                break
            locations = batch["location"].to_pylist()
            read_errors = find_unreadable_files(target.spark, locations, EXPORT_COLUMNS)
            batch = batch.append_column(
                "problem", pa.array(map(read_errors.get, locations), pa.string())
            )
            claims.append(target.spark.createDataFrame(batch).coalesce(1), label)
        claimed_files = claims.written(label)
        # Add a placeholder row per file, counted as neither loaded nor rejected, so empty files are recorded too.
        outcomes = claimed_files.withColumn("accepted", F.lit(None).cast("boolean"))
        if readable_paths := [
            file.location for file in claimed_files.where(F.isnull("problem")).collect()
        ]:
            load_posts(readable_paths, target, forum, label=label)
            row_outcomes = _union_load_outcomes(
                *[table.written(label) for table in _get_tables_with_lineage(target)]
            )
            outcomes = outcomes.unionByName(row_outcomes, allowMissingColumns=True)
        metadata_aggregates = [
            F.max(name).alias(name) for name in ("modified_at", "problem")
        ]
        ledger.append(
            outcomes.groupBy("source_path").agg(
                *_row_count_aggregates(), *metadata_aggregates
            ),
            label,
        )
    return completed_batches


def count_rows_by_export(warehouse: Warehouse) -> DataFrame:
    """Return load statistics per export file, computed from the raw and quarantine tables."""
    return (
        _union_load_outcomes(
            *[table.read() for table in _get_tables_with_lineage(warehouse)]
        )
        .groupBy("export_file")
        .agg(
            F.count("*").alias("rows_read"),
            *_row_count_aggregates(),
            F.count_distinct("post_id").alias("distinct_posts"),
            exact_sum("coalesce(score, 0)").alias("total_score"),
        )
    )


def _write_raw_and_quarantine(
    df: DataFrame, raw: Table, quarantine: Table, label: str
) -> None:
    """Partition rows by ``accepted`` in one source scan, quarantine the rejects and commit the rest without a rewrite."""
    if raw.has(label):
        return
    spark = df.sparkSession
    draft_dir = raw.new_draft()
    folders.create(spark, draft_dir)
    # One concurrent writer per partition value lets tasks skip the sort before writing.
    with temporary_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "3"):
        df.withColumn("accepted", F.isnull("rejected")).write.partitionBy(
            "accepted"
        ).parquet(draft_dir, mode="append")
    accepted_dir = f"{draft_dir}/accepted=true"
    rejected_dir = f"{draft_dir}/accepted=false"
    rejects = (
        spark.read.schema(df.schema).parquet(rejected_dir)
        if folders.exists(spark, rejected_dir)
        else df.limit(0)
    )
    quarantine.append(rejects.select("rejected.*", "ingested_at"), label)
    if not folders.exists(spark, accepted_dir):
        df.limit(0).write.parquet(accepted_dir)
    raw.commit(accepted_dir, "append", label)
    folders.remove_own(spark, draft_dir)


def _filter_pending_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    is_processed = ledger["problem"].isNull() | (
        ledger["modified_at"] == files["modified_at"]
    )
    return files.join(
        ledger,
        [files["source_path"] == ledger["source_path"], is_processed],
        "left_anti",
    )


def _get_tables_with_lineage(warehouse: Warehouse) -> tuple[Table, Table]:
    """Return the raw and quarantine post tables with schemas that include the lineage columns."""
    raw_posts = warehouse.table(
        "raw_posts", f"{_LINEAGE_SCHEMA}, post_id string, score bigint"
    )
    return raw_posts, warehouse.table(REJECTED_POSTS, _LINEAGE_SCHEMA)


def _union_load_outcomes(loaded_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    flagged_rejects = rejected_df.withColumn("accepted", F.lit(False))
    return loaded_df.withColumn("accepted", F.lit(True)).unionByName(
        flagged_rejects, allowMissingColumns=True
    )


def _row_count_aggregates() -> list[Column]:
    return [
        F.count_if("accepted").alias("rows_loaded"),
        F.count_if(~F.col("accepted")).alias("rows_rejected"),
    ]
