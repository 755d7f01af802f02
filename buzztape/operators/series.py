"""Skew-aware window functions for series that may be too large for a single task.

A series with one row per day is bounded by the calendar and needs no skew handling. Raw history is
unbounded: every reload adds rows, so one ticker or post can dominate a table. Such input is
range-partitioned into evenly sized slices, each slice is windowed independently, and only the few
rows near slice boundaries are processed together. The results match those of a regular window.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from buzztape.operators.skew import HOT_KEYS
from buzztape.sources.scratch import materialize, shared_folder

# Maximum series length for a regular window, equivalent to four centuries of daily bars.
MAX_SERIES_ROWS = 100_000

Order = Sequence[Column | str]


def find_skewed_keys(
    rows: DataFrame, key: str, max_rows: int = MAX_SERIES_ROWS
) -> list:
    """Return the non-null keys with more than ``max_rows`` rows, using a single count by key.

    Only the largest ``HOT_KEYS`` keys are returned; the rest are too small a share of the table to cause stragglers.
    """
    # Slices are materialized in the shared folder. Fail fast if it is unavailable, even before the data is skewed.
    shared_folder(rows.sparkSession)
    key_counts = (
        rows.where(F.isnotnull(key))
        .groupBy(key)
        .count()
        .where(F.col("count") > max_rows)
    )
    return [
        row[key]
        for row in key_counts.orderBy(F.desc("count"), key).limit(HOT_KEYS).collect()
    ]


def apply_with_skew_split(
    func: Callable[..., DataFrame], key: str, skewed_keys: Sequence, *dfs: DataFrame
) -> DataFrame:
    """Apply ``func(*dfs, sliced=...)``, slicing only ``skewed_keys``. Other keys use the regular plan."""
    if not skewed_keys:
        return func(*dfs, sliced=False)
    is_skewed = F.isnotnull(key) & F.col(key).isin(skewed_keys)
    unskewed_result = func(*[df.where(~is_skewed) for df in dfs], sliced=False)
    return unskewed_result.unionByName(
        func(*[df.where(is_skewed) for df in dfs], sliced=True)
    )


def apply_by_series_length(
    rows: DataFrame,
    key: str,
    func: Callable[..., DataFrame],
    max_rows: int = MAX_SERIES_ROWS,
) -> DataFrame:
    """Detect skewed keys in one DataFrame and apply ``func`` through ``apply_with_skew_split``."""
    return apply_with_skew_split(func, key, find_skewed_keys(rows, key, max_rows), rows)


def with_neighbours(
    rows: DataFrame,
    key: str,
    order: Order,
    columns: Callable[[WindowSpec], dict[str, Column]],
    reach: int,
    sliced: bool = False,
) -> DataFrame:
    """Add window columns that read at most ``reach`` preceding or following rows per key.

    Also adds ``position``, which increases within a series, so downstream steps can reproduce the
    ordering even when rows tie.
    """
    if not sliced:
        window = Window.partitionBy(key).orderBy(*order)
        return rows.withColumns(
            {**columns(window), "position": F.row_number().over(window).cast("long")}
        )

    slices = _range_partition(rows, key, order)
    bounds = slices.groupBy("_slice").agg(
        F.min("position").alias("_first"), F.max("position").alias("_last")
    )
    with_bounds = slices.join(bounds, "_slice")
    distance = F.least(
        F.col("position") - F.col("_first"), F.col("_last") - F.col("position")
    )
    interior = with_bounds.withColumns(
        columns(Window.partitionBy(key, "_slice").orderBy("position"))
    )
    # Rows within `reach` of a slice boundary have all their neighbours within `2 * reach` of a boundary.
    boundary = with_bounds.where(distance < 2 * reach).withColumns(
        columns(Window.partitionBy(key).orderBy("position"))
    )
    combined = interior.where(distance >= reach).unionByName(
        boundary.where(distance < reach)
    )
    return combined.drop("_slice", "_first", "_last")


def with_row_number(
    rows: DataFrame, key: str, order: Order, name: str, sliced: bool = False
) -> DataFrame:
    """Add a 1-based row number within each key."""
    if not sliced:
        return rows.withColumn(
            name, F.row_number().over(Window.partitionBy(key).orderBy(*order))
        )

    slices = _range_partition(rows, key, order)
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        slices.groupBy(key, "_slice")
        .count()
        .select(
            F.struct(key, "_slice").alias("_piece"),
            F.sum("count").over(preceding_window).alias("_offset"),
        )
        .where(F.col("_offset").isNotNull())
    )
    slice_row_number = F.row_number().over(
        Window.partitionBy(key, "_slice").orderBy("position")
    )
    return (
        slices.join(offsets, F.struct(key, "_slice") == F.col("_piece"), "left")
        .withColumn(
            name, (F.coalesce("_offset", F.lit(0)) + slice_row_number).cast("int")
        )
        .select(*rows.columns, name)
    )


def _range_partition(rows: DataFrame, key: str, order: Order) -> DataFrame:
    """Range-partition rows into sorted, similarly sized slices, materialized to keep boundaries stable on retry."""
    # The source partition ID breaks ties, so duplicate rows can be split across slices.
    partitioned = rows.withColumn("_slice", F.spark_partition_id()).repartitionByRange(
        key, *order, "_slice"
    )
    indexed = partitioned.sortWithinPartitions(key, *order).withColumns(
        {"_slice": F.spark_partition_id(), "position": F.monotonically_increasing_id()}
    )
    return materialize(indexed, "series")
