"""Compact the raw tables' small files into monthly files without changing the data."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzztape.functions.dates import utc_date
from buzztape.plans.catalog import update_catalog
from buzztape.sources.table import Table
from buzztape.sources.warehouse import Warehouse

RAW_TABLES = ("raw_posts", "raw_prices")


def compact_tables(
    warehouse: Warehouse, table_names: Sequence[str] = RAW_TABLES, expire: bool = False
) -> list[str]:
    """Compact the months with new rows, in one commit per table, and return the remaining superseded folders.

    ``expire`` deletes the superseded folders written by this process. Use it only when all streams reading
    the tables have caught up, because streams read the original load files, not the compacted ones.
    """
    tables = [_get_raw_table(warehouse, name).compact() for name in table_names]
    update_catalog(warehouse)
    if expire:
        for table in tables:
            table.expire()
    return [folder for table in tables for folder in table.superseded_folders()]


def monthly_inventory(
    warehouse: Warehouse, table_names: Sequence[str] = RAW_TABLES
) -> DataFrame:
    """Return row, key, load and file counts per table and month. Undated rows are grouped under a null month."""
    key_and_date = {
        "raw_posts": ("post_id", utc_date(F.col("created_utc"))),
        "raw_prices": ("ticker", F.col("price_date")),
    }

    def summarize_table(name: str) -> DataFrame:
        df = (
            _get_raw_table(warehouse, name)
            .read()
            .withColumn("file", F.input_file_name())
        )
        key_col, date_col = key_and_date[name]
        return df.groupBy(
            F.lit(name).alias("table_name"),
            F.trunc(date_col, "month").alias("data_month"),
        ).agg(
            F.count("*").alias("row_count"),
            F.count_distinct(key_col).alias("distinct_keys"),
            F.count_distinct("ingested_at").alias("load_count"),
            F.max("ingested_at").alias("last_ingested_at"),
            F.count_distinct("file").alias("file_count"),
        )

    return reduce(DataFrame.union, map(summarize_table, table_names))


def _get_raw_table(warehouse: Warehouse, name: str) -> Table:
    if name not in RAW_TABLES:
        raise ValueError(f"unknown table {name}; choose from {list(RAW_TABLES)}")
    return getattr(warehouse, name)
