"""DataFrame helpers shared by the text operators."""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzztape.llm.columns import document_key
from buzztape.operators.skew import prepare_join_side
from buzztape.session import temporary_setting
from buzztape.sources.scratch import Materializer, temporary_tables

Value = TypeVar("Value")


@contextmanager
def working_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that materializes intermediate results in shared storage until the context exits.

    Losing an executor forces at most the current step to be recomputed. Shuffle files are cleaned up once
    a step is materialized, so peak shuffle disk usage is that of the largest step, not the sum of all steps.
    """
    with (
        temporary_setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
        temporary_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "8m"),
        temporary_tables(spark, purpose) as materialize_temp,
    ):
        yield materialize_temp


def share(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast a bounded-size value with its class definition, and return a loader to call once per task."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(broadcast.value)


def with_whole_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns plus the full input row, nested in a ``row`` struct to avoid name collisions."""
    return docs.select(*columns, F.struct("*").alias("row"))


def filter_by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter documents with a ``left_semi`` or ``left_anti`` join against a single-column ``document_key`` DataFrame."""
    join_keys = prepare_join_side(keys.toDF("key"), "document-keys")
    return docs.join(join_keys, document_key() == join_keys["key"], how)
