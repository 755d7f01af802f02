"""Incrementally update daily mentions and forward returns from the raw tables, with no limit on lateness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzztape.config import HORIZONS
from buzztape.operators import changes
from buzztape.operators.lookups import null_safe_semi_join
from buzztape.operators.mentions import TICKER_DAY
from buzztape.operators.prices import (
    BAR_KEY,
    FORWARD_RETURN_COLUMNS,
    ticker_date_window,
    later_closes,
    valid_prices,
    with_forward_returns,
)
from buzztape.operators.ranking import greatest_per_key, get_top_n_per_key
from buzztape.sources.partitions import by_hash, by_id_range, by_month
from buzztape.sources.scratch import temporary_tables
from buzztape.sources.table import Table
from buzztape.streaming.job import Follower


class MentionTotals(Follower):
    """Maintain daily mention totals, retracting a post's previous contribution when it is edited or reloaded."""

    name = "live_mention_totals"

    @property
    def totals(self) -> Table:
        """The running totals of every ticker-day that has mentions."""
        return self.warehouse.table(
            self.name, changes.RUNNING_TOTALS_SCHEMA, TICKER_DAY, by_month("post_date")
        )

    @property
    def versions(self) -> Table:
        """The version of each post currently included in the totals."""
        schema = (
            "post_id string, ingested_at timestamp, score bigint, num_comments bigint, title string, "
            "created_utc timestamp, tickers_mentioned string"
        )
        return self.warehouse.table(
            "counted_posts", schema, ["post_id"], by_id_range("post_id")
        )

    def tables(self) -> list[Table]:
        return [self.versions, self.totals]

    def sources(self) -> list[Table]:
        return [self.warehouse.raw_posts]

    def plan(self, raw_posts: DataFrame) -> DataFrame:
        return raw_posts.select("post_id", *changes.COUNTED_COLUMNS)

    def store(self, batch: DataFrame, label: str) -> None:
        existing = null_safe_semi_join(
            self.versions.read(before=label, near=batch),
            batch.select("post_id").distinct(),
        )
        with temporary_tables(batch.sparkSession, self.name) as materialize:
            version_deltas = materialize(
                changes.compute_version_deltas(existing, batch)
            )
            daily_deltas = materialize(
                changes.aggregate_deltas(version_deltas, self.rules)
            )
            self.versions.upsert(
                version_deltas.where(F.col("weight") > 0).drop("weight"), label
            )
            updated_totals = changes.apply_deltas(
                self.totals.read(before=label, near=daily_deltas), daily_deltas
            )
            self.totals.upsert(
                updated_totals, label, delete_where=F.col("mention_count") == 0
            )

    def result(self) -> DataFrame:
        return changes.finalise_totals(self.totals.read())


class ForwardReturns(Follower):
    """Populate forward returns as subsequent bars arrive, and correct them for late or restated bars.

    Each batch recomputes a ticker from its earliest date in the batch onward, plus the preceding bars
    whose return horizons reach that date.
    """

    name = "live_forward_returns"

    @property
    def returns(self) -> Table:
        """The latest close of every ticker-day, with its ingestion time and the forward returns known so far."""
        return_ddl = ", ".join(f"{name} double" for name in FORWARD_RETURN_COLUMNS)
        schema = f"ticker string, price_date date, ingested_at timestamp, close double, {return_ddl}, is_complete boolean"
        return self.warehouse.table(self.name, schema, BAR_KEY, by_hash("ticker"))

    def tables(self) -> list[Table]:
        return [self.returns]

    def sources(self) -> list[Table]:
        return [self.warehouse.raw_prices]

    def plan(self, raw_prices: DataFrame) -> DataFrame:
        return valid_prices(raw_prices).select(*BAR_KEY, "ingested_at", "close")

    def store(self, batch: DataFrame, label: str) -> None:
        first_changed_dates = batch.groupBy("ticker").agg(
            F.min("price_date").alias("changed_from")
        )
        existing = self.returns.read(before=label, near=batch).join(
            first_changed_dates, "ticker"
        )
        is_earlier = F.col("price_date") < F.col("changed_from")
        lookback = get_top_n_per_key(
            existing.where(is_earlier),
            ["ticker"],
            [F.desc("price_date")],
            max(HORIZONS),
        )
        versions = (
            lookback.select(batch.columns)
            .union(existing.where(~is_earlier).select(batch.columns))
            .union(batch)
        )
        bars = (
            greatest_per_key(versions, BAR_KEY, ["ingested_at", "close"])
            .withColumns(later_closes(ticker_date_window()))
            .transform(with_forward_returns)
            .withColumn("is_complete", F.isnotnull(FORWARD_RETURN_COLUMNS[-1]))
        )
        self.returns.upsert(bars.select(self.returns.schema.names), label)

    def result(self) -> DataFrame:
        return self.returns.read().drop("ingested_at")
