"""Replay archived rows in their original source format, for backfills and dry runs."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzztape.sources.csv_files import CSV_OPTIONS


def land_post_export(export_df: DataFrame, folder: str) -> str:
    """Write export rows as CSV files with headers, one per task, and return the output directory."""
    export_df.write.options(**CSV_OPTIONS).csv(folder, quoteAll=True)
    return folder


def land_export_files(export_df: DataFrame, folder: str) -> str:
    """Write one CSV file per ``export_file`` and return the output directory.

    An export too large for one task is written in several parts. Partition directories are named by hash,
    because an export name may not be a valid file name.
    """
    rebalanced_df = export_df.withColumn("export", F.sha2("export_file", 256)).hint(
        "rebalance", "export"
    )
    rebalanced_df.write.options(**CSV_OPTIONS).partitionBy("export").csv(
        folder, quoteAll=True
    )
    return folder


def land_price_feed(feed_df: DataFrame, folder: str) -> str:
    """Write vendor bars as Parquet files and return the output directory."""
    feed_df.write.parquet(folder)
    return folder


def split_by_arrival_time(
    df: DataFrame, arrival_column: str, batches: int
) -> Iterator[DataFrame]:
    """Split rows by arrival time into consecutive batches of similar size. Equal timestamps share a batch."""
    quantiles = [i / batches for i in range(1, batches + 1)]
    bounds = (
        df.agg(
            F.percentile_approx(F.unix_micros(arrival_column), quantiles, 100)
        ).first()[0]
        or [0] * batches
    )
    remaining_df = df
    for upper_bound in bounds[:-1]:
        has_arrived = F.col(arrival_column) <= F.timestamp_micros(F.lit(upper_bound))
        yield remaining_df.where(has_arrived)
        remaining_df = df.where(~has_arrived)
    yield remaining_df
