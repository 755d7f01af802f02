"""Streaming metrics of mention activity per ticker."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzztape.functions.dates import add_seconds, time_bucket
from buzztape.operators.bursts import with_run_number
from buzztape.operators.signals import with_mention_spike
from buzztape.sources.partitions import by_hash, by_utc_month
from buzztape.sources.table import Table
from buzztape.streaming.feed import explode_live_mentions, with_watermark
from buzztape.streaming.job import Follower


class MentionVelocity(Follower):
    """Count mentions per ticker in six-hour windows that slide hourly, including windows that are still open."""

    name = "mention_velocity"
    output_mode = "update"
    period_hours = 6

    @property
    def counts(self) -> Table:
        """Mention counts, with one row per ticker and window."""
        schema = (
            "ticker string, window_start timestamp, window_end timestamp, mention_count bigint, "
            "mentions_per_hour double"
        )
        return self.warehouse.table(
            self.name, schema, ["ticker", "window_start"], by_utc_month("window_start")
        )

    def tables(self) -> list[Table]:
        return [self.counts]

    def plan(self, posts: DataFrame) -> DataFrame:
        sliding_window = F.window("created_utc", f"{self.period_hours} hours", "1 hour")
        return (
            explode_live_mentions(with_watermark(posts))
            .groupBy("ticker", sliding_window)
            .count()
            .select(
                "ticker",
                F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"),
                F.col("count").alias("mention_count"),
                (F.col("count") / self.period_hours).alias("mentions_per_hour"),
            )
        )

    def store(self, batch: DataFrame, label: str) -> None:
        self.counts.upsert(batch, label)

    def result(self) -> DataFrame:
        return self.counts.read()


class BurstSessions(Follower):
    """Sessionize each ticker's mentions into bursts, which may span day boundaries.

    Spark's session windows emit a session only after it has closed, which here would be a day late.
    Instead, each batch is aggregated into one partial session per ticker and half hour, and these are
    merged with the stored sessions that fall within the session gap.
    """

    name = "burst_sessions"
    max_pause_seconds = 30 * 60
    min_mentions = 5

    @property
    def runs(self) -> Table:
        """All sessions, including those that still have too few mentions to count as a burst."""
        schema = "ticker string, burst_start timestamp, burst_end timestamp, mention_count bigint"
        return self.warehouse.table(
            self.name, schema, ["ticker", "burst_start"], by_hash("ticker")
        )

    def tables(self) -> list[Table]:
        return [self.runs]

    def plan(self, posts: DataFrame) -> DataFrame:
        event_time = F.col("created_utc")
        return explode_live_mentions(posts).select(
            "ticker",
            event_time.alias("burst_start"),
            event_time.alias("burst_end"),
            F.lit(1).alias("mention_count"),
        )

    def store(self, batch: DataFrame, label: str) -> None:
        start = F.col("burst_start")
        end = F.col("burst_end")
        gap_seconds = self.max_pause_seconds
        partial_sessions = _merge_partial_sessions(
            batch.withColumn("run_no", time_bucket(start, gap_seconds))
        )
        merge_cutoffs = batch.groupBy("ticker").agg(
            add_seconds(F.min(start), -gap_seconds).alias("reach")
        )
        existing_sessions = self.runs.read(before=label, near=batch)
        reopened_sessions = (
            existing_sessions.join(merge_cutoffs, "ticker")
            .where(end >= F.col("reach"))
            .drop("reach")
        )
        sessions = partial_sessions.unionByName(reopened_sessions)
        numbered = with_run_number(
            sessions,
            ["ticker"],
            F.unix_seconds(start),
            F.unix_seconds(end),
            gap_seconds,
        )
        self.runs.replace_keys(
            reopened_sessions, _merge_partial_sessions(numbered), label
        )

    def result(self) -> DataFrame:
        return with_mention_spike(
            self.runs.read().where(F.col("mention_count") >= self.min_mentions),
            self.rules,
        )


def _merge_partial_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge partial sessions that share a ticker and ``run_no``."""
    sessions = partial_sessions.groupBy("ticker", "run_no").agg(
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("mention_count").alias("mention_count"),
    )
    return sessions.drop("run_no")
