"""Greatest-per-key and top-N operators that reduce data map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: Column
) -> DataFrame:
    """Return the ``order`` columns of each key's greatest row, plus any extra aggregates. Nulls sort lowest.

    Partial aggregation emits one candidate per key from each task, so heavily duplicated keys do not
    skew the shuffle.
    """
    extra_aggs = [measure.alias(name) for name, measure in measures.items()]
    aggregated = rows.groupBy(*keys).agg(
        F.max(F.struct(*order)).alias("winner"), *extra_aggs
    )
    return aggregated.select(*keys, "winner.*", *measures)


def get_top_n(
    rows: DataFrame, order: Sequence[Column | str], n: int, rank_column: str = "place"
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. The limit is applied first, so the window sees only those rows."""
    return (
        rows.orderBy(*order)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*order)).alias(rank_column), "*")
    )


def get_top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key with their rank in ``place``. Spark also pushes the limit down to each task."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", rank).where(F.col("place") <= n)
