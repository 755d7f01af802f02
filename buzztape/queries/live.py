"""Queries that replay historical data through the streaming jobs, restarting the jobs between batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzztape import streaming
from buzztape.config import DEFAULT_RULES, Rules
from buzztape.plans.models import Models
from buzztape.plans.refresh import refresh_marts
from buzztape.queries.builds import DEFAULT_REFRESH_START
from buzztape.sources.inputs import read_table
from buzztape.sources.warehouse import Warehouse
from buzztape.streaming.replay import replay


def _run_replay(
    job_type: type[streaming.StreamJob],
    rows: DataFrame,
    arrival_column: str,
    rules: Rules,
) -> DataFrame:
    job = job_type(Warehouse.scratch(rows.sparkSession, job_type.name), rules)
    for stream in replay(rows, arrival_column):
        job.catch_up(stream)
    return job.result()


def _run_after_ingest(
    job_type: type[streaming.StreamJob], spark: SparkSession, folder: str, rules: Rules
) -> DataFrame:
    warehouse = Warehouse.scratch(spark, job_type.name)
    ingest_job = streaming.FeedIngest(warehouse, rules)
    job = job_type(warehouse, rules)
    for feed_stream in replay(read_table(spark, folder, "live_feed"), "received_at"):
        ingest_job.catch_up(feed_stream)
        job.catch_up()
    return job.result()


def stream_feed_ingest(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Ingest the live feed, dropping invalid, late and duplicate posts."""
    return _run_replay(
        streaming.FeedIngest,
        read_table(spark, folder, "live_feed"),
        "received_at",
        rules,
    )


def stream_spike_alerts(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the alerts emitted when a ticker reaches ten mentions in a day."""
    return _run_after_ingest(streaming.SpikeAlerts, spark, folder, rules)


def stream_mention_velocity(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count streamed mentions in six-hour windows that slide every hour."""
    return _run_after_ingest(streaming.MentionVelocity, spark, folder, rules)


def stream_burst_sessions(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect mention bursts using session windows with a 30-minute inactivity gap."""
    return _run_after_ingest(streaming.BurstSessions, spark, folder, rules)


def stream_anomaly_alerts(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the days when streamed mentions are at least twice the ticker's baseline."""
    return _run_after_ingest(streaming.AnomalyAlerts, spark, folder, rules)


def stream_divergence_alerts(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the days when streamed mentions and price bars diverge."""
    warehouse = Warehouse.scratch(spark, "divergence_alerts")
    ingest_job = streaming.FeedIngest(warehouse, rules)
    job = streaming.DivergenceAlerts(warehouse, rules)
    feed = replay(read_table(spark, folder, "live_feed"), "received_at")
    prices = replay(read_table(spark, folder, "raw_prices"), "ingested_at")
    for feed_stream, price_stream in zip(feed, prices, strict=True):
        ingest_job.catch_up(feed_stream)
        job.catch_up(warehouse.live_posts.stream(), price_stream)
    return job.result()


def stream_ticker_mentions(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the daily mention table, updated incrementally from a stream of post loads."""
    return _run_replay(
        streaming.MentionTotals,
        read_table(spark, folder, "raw_posts"),
        "ingested_at",
        rules,
    )


def stream_forward_returns(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute forward returns incrementally from a stream of price loads."""
    return _run_replay(
        streaming.ForwardReturns,
        read_table(spark, folder, "raw_prices"),
        "ingested_at",
        rules,
    )


def stream_feed_to_marts(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Seed a warehouse with historical data, stream in the feed and later price bars, and return the anomaly mart."""
    warehouse = Warehouse.scratch(spark, "live")
    raw_prices = read_table(spark, folder, "raw_prices")
    is_early = F.col("ingested_at") < DEFAULT_REFRESH_START
    warehouse.raw_posts.append(read_table(spark, folder, "raw_posts"))
    warehouse.raw_prices.append(raw_prices.where(is_early))
    refresh_marts(Models.read(spark, warehouse.root, rules), warehouse)
    feed = replay(read_table(spark, folder, "live_feed"), "received_at")
    for feed_stream, price_stream in zip(
        feed, replay(raw_prices.where(~is_early), "ingested_at"), strict=True
    ):
        streaming.run_live(feed_stream, price_stream, warehouse, rules)
    return warehouse.mart("anomaly_detection").read()
