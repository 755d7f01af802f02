"""Skew-resistant joins and rankings that stay distributed when one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzztape.sources.scratch import materialize

HOT_KEYS = 10_000
NUM_SALT_BUCKETS = 1024
MAX_BROADCAST_ROWS = 500_000


def look_up(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], weight: str
) -> DataFrame:
    """Left-join possibly skewed ``rows`` to a narrow lookup table with one row per key. The join is null-safe.

    The table's ``weight`` column must grow with the key's frequency in ``rows``. Entries with more than
    ``1 / HOT_KEYS`` of the total weight are broadcast; there are always fewer than ``HOT_KEYS`` of them.
    Rows that match a hot key are spread across partitions in the shuffle join that handles the other keys.
    """
    value_columns = [name for name in table.columns if name not in keys]
    entries = table.select(
        F.struct(*keys).alias("_key"), F.struct(*value_columns).alias("_entry")
    )
    hot_threshold = table.agg(F.sum(weight) / HOT_KEYS).scalar()
    hot_entries = entries.where(F.col("_entry")[weight] > hot_threshold).toDF(
        "_hot_key", "_hot_entry"
    )
    join_key = F.struct(*keys)
    shuffle_key = F.when(F.col("_hot_entry").isNull(), F.hash(join_key)).otherwise(
        F.hash(*rows.columns)
    )
    # Put the shuffle key first, because Spark sorts much faster by a number than by a struct.
    condition = [shuffle_key == F.hash("_key"), join_key == F.col("_key")]
    joined = rows.join(
        F.broadcast(hot_entries), join_key == F.col("_hot_key"), "left"
    ).join(entries, condition, "left")
    entry = F.coalesce("_hot_entry", "_entry")
    return joined.select(
        *rows.columns, *[entry[name].alias(name) for name in value_columns]
    )


def join_spread(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a salted inner or left join to a table with few rows per key, spreading hot keys across tasks.

    Nothing is broadcast. Each table row is replicated only for the salt values that occur for its key in ``rows``.
    """
    salted = rows.withColumn(
        "_salt", F.pmod(F.hash(*rows.columns), F.lit(NUM_SALT_BUCKETS))
    )
    replicated = salted.select(*keys, "_salt").distinct().join(table, list(keys))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def prepare_join_side(narrow_df: DataFrame, purpose: str) -> DataFrame:
    """Materialize and count a DataFrame of a few fixed-size columns before joining it to a wide one.

    Up to ``MAX_BROADCAST_ROWS`` rows, it is broadcast to avoid shuffling the wide side. Above that,
    both sides are shuffled. The join result is the same either way.
    """
    materialized = materialize(narrow_df, purpose)
    return (
        F.broadcast(materialized)
        if materialized.count() <= MAX_BROADCAST_ROWS
        else materialized
    )


def with_global_row_number(
    rows: DataFrame, order: Sequence[Column], name: str
) -> DataFrame:
    """Add a 1-based global row number in the given order. Only per-partition counts go through a single task."""
    slices = materialize(
        rows.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id()),
        "ranks",
    )
    offset = F.sum("count").over(Window.orderBy("_slice")) - F.col("count")
    offsets = (
        slices.groupBy("_slice").count().select("_slice", offset.alias("_earlier"))
    )
    ranked = slices.withColumn(
        name, F.row_number().over(Window.partitionBy("_slice").orderBy(*order))
    )
    return (
        ranked.join(offsets, "_slice")
        .withColumn(name, F.col(name) + F.col("_earlier"))
        .drop("_slice", "_earlier")
    )
