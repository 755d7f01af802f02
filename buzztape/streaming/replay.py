"""Replay a stored table as a stream, to backfill a job or test it on historical data."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from buzztape.sources.landing import split_by_arrival_time
from buzztape.sources.scratch import new_scratch_path
from buzztape.sources.table import Table


def replay(
    rows: DataFrame, arrival_column: str, num_batches: int = 3
) -> Iterator[DataFrame]:
    """Replay all rows in arrival order, yielding the stream each time a new batch is available.

    A job that calls ``catch_up`` at every step stops and resumes from its checkpoint between batches.
    """
    spark = rows.sparkSession
    replay_table = Table(spark, new_scratch_path(spark, "replay"), rows.schema)
    for batch in split_by_arrival_time(rows, arrival_column, num_batches):
        yield replay_table.append(batch).stream()
