"""Base classes for streaming jobs, with warehouse checkpoints and exactly-once micro-batch writes."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from buzztape.config import DEFAULT_RULES, Rules
from buzztape.session import temporary_setting
from buzztape.sources import folders
from buzztape.sources.scratch import cached
from buzztape.sources.table import Table
from buzztape.sources.warehouse import Warehouse


class StreamJob(ABC):
    """A streaming query with a ``foreachBatch`` sink that writes each micro-batch to warehouse tables.

    Spark retries an interrupted batch. ``store`` therefore reads the table snapshots preceding the
    batch's label and writes under that label, which makes retries idempotent.

    With ``expire``, each batch first deletes the superseded files written by the running job, which
    bounds table size and listing cost. Readers then have one trigger interval to finish.
    """

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(
        self, warehouse: Warehouse, rules: Rules = DEFAULT_RULES, expire: bool = False
    ):
        self.warehouse = warehouse
        self.rules = rules
        self.expire = expire

    def tables(self) -> list[Table]:
        """Return the tables that the job upserts into."""
        return []

    def has_run(self) -> bool:
        """Return whether any batch has been written."""
        return bool(self.result().inputFiles())

    @abstractmethod
    def plan(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's transformations to the input streams, including any stateful operators."""

    @abstractmethod
    def store(self, batch: DataFrame, label: str) -> None:
        """Write one micro-batch of the plan's output to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output from storage."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query, using the trigger interval ``every`` (e.g. '1 minute') or ``availableNow``."""
        spark = self.warehouse.spark
        checkpoint = self.warehouse.path("checkpoints", self.name)
        # A new checkpoint would restart batch IDs at 0, and the tables would skip those batches as retries.
        if not folders.exists(spark, checkpoint) and self.has_run():
            raise RuntimeError(
                f"{self.name} has stored results but no checkpoint at {checkpoint}"
            )
        writer = (
            self.plan(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(self._store_batch)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        # No job waits for a watermark to emit output, so no-data micro-batches would be pure overhead.
        with temporary_setting(
            spark, "spark.sql.streaming.noDataMicroBatches.enabled", "false"
        ):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(*streams).awaitTermination()

    def _store_batch(self, batch: DataFrame, batch_id: int) -> None:
        # When one of several streams is idle, the batch reports a sort order on columns that it lacks,
        # which Spark's cache rejects. Adding a column forces a projection, which drops that ordering.
        with cached(batch.withColumn("_batch", F.lit(batch_id))) as cached_batch:
            # Counting reads every partition, which Spark requires before it commits a batch's state.
            if cached_batch.count():
                for table in self.tables() if self.expire else ():
                    table.expire()
                self.store(cached_batch.drop("_batch"), f"batch-{batch_id}")


class Follower(StreamJob):
    """A downstream job that streams from the warehouse's append-only tables, ``live_posts`` by default."""

    def sources(self) -> list[Table]:
        """Return the tables passed to ``plan`` as streams."""
        return [self.warehouse.live_posts]

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on the given streams, defaulting to the ``sources`` tables."""
        return super().start(
            *(streams or [table.stream() for table in self.sources()]), every=every
        )
