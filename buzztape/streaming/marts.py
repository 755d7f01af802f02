"""Stream feed posts and price bars into the raw tables and update the marts incrementally."""

from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzztape.config import DEFAULT_FORUM, DEFAULT_RULES, Rules
from buzztape.plans import refresh
from buzztape.plans.build import MARTS
from buzztape.plans.models import Models
from buzztape.sources.table import Table
from buzztape.sources.warehouse import Warehouse
from buzztape.streaming.feed import FeedIngest
from buzztape.streaming.job import StreamJob


class LiveMarts(StreamJob):
    """Append live posts and bars to the raw tables, and recompute the affected days in the marts.

    The marts are refreshed first if another writer has modified these tables or the rules have changed.
    """

    name = "live_marts"

    def tables(self) -> list[Table]:
        return [
            refresh.get_totals_table(self.warehouse),
            *map(self.warehouse.mart, MARTS),
        ]

    def plan(self, live_posts: DataFrame, bars: DataFrame) -> DataFrame:
        count_defaults = dict.fromkeys(("score", "num_comments"), F.lit(0).cast("long"))
        text_defaults = {"body": F.lit(""), "raw_json": F.lit(None).cast("string")}
        metadata = {
            "subreddit": F.lit(DEFAULT_FORUM),
            "ingested_at": F.col("received_at"),
        }
        posts = live_posts.withColumns(
            count_defaults | text_defaults | metadata
        ).select(self.warehouse.raw_posts.schema.names)
        return posts.unionByName(
            bars.select(self.warehouse.raw_prices.schema.names),
            allowMissingColumns=True,
        )

    def store(self, batch: DataFrame, label: str) -> None:
        raw_posts = self.warehouse.raw_posts
        raw_prices = self.warehouse.raw_prices
        rules_digest = sha256(repr(self.rules).encode()).hexdigest()[:12]
        raw_label = f"{self.name}-{label}"
        mart_label = f"{self.name}-{label}-{rules_digest}"
        history = Models.over(
            raw_posts.read(before=raw_label),
            raw_prices.read(before=raw_label),
            self.rules,
        )

        raw_in_sync = all(
            table.last_label().startswith(self.name)
            for table in (raw_posts, raw_prices)
        )
        marts_in_sync = all(
            table.last_label().endswith(rules_digest) for table in self.tables()
        )
        if not (raw_in_sync and marts_in_sync) and not refresh.get_totals_table(
            self.warehouse
        ).has(mart_label):
            refresh.refresh_marts(history, self.warehouse)

        is_post = F.isnotnull("post_id")
        raw_posts.append(batch.where(is_post).select(raw_posts.schema.names), raw_label)
        raw_prices.append(
            batch.where(~is_post).select(raw_prices.schema.names), raw_label
        )
        refresh.apply_increment(
            history,
            raw_posts.written(raw_label),
            raw_prices.written(raw_label),
            self.warehouse,
            mart_label,
        )

    def has_run(self) -> bool:
        return any(
            commit.label.startswith(self.name)
            for commit in self.warehouse.raw_posts.commits()
        )

    def result(self) -> DataFrame:
        return self.warehouse.mart("anomaly_detection").read()


def run_live(
    deliveries: DataFrame,
    bars: DataFrame,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
    expire: bool = False,
) -> None:
    """Stream feed deliveries and raw price bars into the marts, resuming from the last checkpoints.

    With a trigger interval such as '1 minute', run until either job fails. Otherwise, process available data and stop.
    """
    ingest_job = FeedIngest(warehouse, rules)
    marts_job = LiveMarts(warehouse, rules, expire)
    if every is None:
        ingest_job.catch_up(deliveries)
        marts_job.catch_up(warehouse.live_posts.stream(), bars)
        return
    queries = [ingest_job.start(deliveries, every=every)]
    try:
        queries.append(
            marts_job.start(warehouse.live_posts.stream(), bars, every=every)
        )
        while not any(query.awaitTermination(timeout=5) for query in queries):
            continue
    finally:
        for query in queries:
            query.stop()
