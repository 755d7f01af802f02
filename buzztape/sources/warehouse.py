"""The warehouse: a root directory for tables, trained models and streaming checkpoints."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from buzztape.sources import schemas
from buzztape.sources.partitions import SINGLE_PARTITION, by_month, by_utc_month
from buzztape.sources.scratch import new_scratch_path
from buzztape.sources.table import Table

# The reporting tables and the upsert keys used to refresh them.
MART_KEYS = {
    "lag_analysis": ("ticker", "post_date"),
    "anomaly_detection": ("ticker", "post_date"),
    "ticker_scorecard": ("ticker",),
}


@dataclass(frozen=True)
class Warehouse:
    """Resolves paths and tables under ``root``. Creating an instance performs no I/O."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Self:
        """Return an empty warehouse in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, purpose))

    def path(self, *segments: str) -> str:
        """Join path segments onto the warehouse root."""
        return "/".join([self.root.rstrip("/"), *segments])

    def table(
        self,
        name: str,
        schema: StructType | str | None = None,
        keys: Sequence[str] = (),
        partition: str = SINGLE_PARTITION,
    ) -> Table:
        """Return the named table, which need not exist yet."""
        return Table(self.spark, self.path(name), schema, keys, partition)

    def mart(self, name: str) -> Table:
        """Return the named reporting table."""
        keys = MART_KEYS[name]
        return self.table(
            name,
            keys=keys,
            partition=(
                by_month("post_date") if "post_date" in keys else SINGLE_PARTITION
            ),
        )

    @property
    def raw_posts(self) -> Table:
        """The append-only log of every post load."""
        return self.table(
            "raw_posts", schemas.RAW_POSTS_SCHEMA, partition=by_utc_month("created_utc")
        )

    @property
    def raw_prices(self) -> Table:
        """The append-only log of every price load."""
        return self.table(
            "raw_prices", schemas.RAW_PRICES_SCHEMA, partition=by_month("price_date")
        )

    @property
    def live_posts(self) -> Table:
        """The validated, deduplicated posts from the live feed."""
        return self.table("live_posts", schemas.LIVE_POSTS_SCHEMA)
