"""Streaming alerts on spikes, anomalies and divergences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzztape.functions.dates import utc_date
from buzztape.operators.anomalies import (
    baseline_frame,
    ticker_date_window,
    ratio_to_mean,
)
from buzztape.operators.lookups import null_safe_semi_join
from buzztape.operators.mentions import TICKER_DAY
from buzztape.operators.prices import (
    BAR_VERSION_ORDER,
    key_by_post_date,
    valid_prices,
    with_daily_return,
)
from buzztape.operators.ranking import get_top_n_per_key
from buzztape.operators.signals import NORMAL, with_divergence_signal
from buzztape.sources.partitions import by_month
from buzztape.sources.table import Table
from buzztape.streaming.feed import ARRIVAL_ORDER, explode_live_mentions, with_watermark
from buzztape.streaming.job import Follower


class SpikeAlerts(Follower):
    """Append one alert per ticker and day, in the batch where the mention count reaches the spike threshold.

    Only mentions up to the threshold are stored, and each task drops the rest before the shuffle,
    so a heavily skewed ticker costs no more than a modest spike.
    """

    name = "spike_alerts"

    @property
    def alerts(self) -> Table:
        """The append-only table of alerts raised so far."""
        schema = "ticker string, post_date date, trigger_post_id string, alert_at timestamp, first_seen_at timestamp"
        return self.warehouse.table(self.name, schema)

    @property
    def first_mentions(self) -> Table:
        """The mentions of each ticker-day in arrival order, up to the spike threshold."""
        schema = "ticker string, post_date date, post_id string, received_at timestamp, place bigint"
        return self.warehouse.table("first_mentions", schema)

    def plan(self, posts: DataFrame) -> DataFrame:
        post_date = utc_date(F.col("created_utc")).alias("post_date")
        return explode_live_mentions(posts).select(
            "ticker", post_date, "post_id", *ARRIVAL_ORDER
        )

    def store(self, batch: DataFrame, label: str) -> None:
        threshold = self.rules.spike_mentions
        min_date, max_date = batch.agg(F.min("post_date"), F.max("post_date")).first()
        prior_counts = (
            self.first_mentions.read(before=label, since=min_date)
            .groupBy(TICKER_DAY)
            .agg(F.max("place").alias("seen"), F.min("received_at").alias("seen_at"))
        )
        ranked_mentions = (
            get_top_n_per_key(batch, TICKER_DAY, ARRIVAL_ORDER, threshold)
            .join(prior_counts, TICKER_DAY, "left")
            .withColumn("place", F.col("place") + F.coalesce("seen", F.lit(0)))
            .where(F.col("place") <= threshold)
        )
        trigger_post = F.max(
            F.when(F.col("place") == threshold, F.struct("post_id", "received_at"))
        )
        candidate_alerts = ranked_mentions.groupBy(TICKER_DAY).agg(
            trigger_post["post_id"].alias("trigger_post_id"),
            trigger_post["received_at"].alias("alert_at"),
            F.min(F.least("seen_at", "received_at")).alias("first_seen_at"),
        )
        self.alerts.append(candidate_alerts.where(F.isnotnull("alert_at")), label)
        self.first_mentions.append(
            ranked_mentions.select(self.first_mentions.schema.names),
            label,
            newest_day=max_date,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class AnomalyAlerts(Follower):
    """Alert on days when a ticker's mention count is well above its rolling baseline.

    A late post changes its own day's count and the next day's baseline, so both are rescored and any
    alert that no longer applies is deleted.
    """

    name = "anomaly_alerts"
    output_mode = "update"

    @property
    def alerts(self) -> Table:
        """The currently active alerts."""
        schema = "ticker string, post_date date, mention_count bigint, avg_mentions_7d double, mention_ratio double"
        return self.warehouse.table(
            self.name, schema, TICKER_DAY, by_month("post_date")
        )

    @property
    def recent_days(self) -> Table:
        """Each ticker's latest daily mention counts: the two days that can still change, plus their baselines."""
        return self.warehouse.table(
            "recent_days",
            "ticker string, post_date date, mention_count bigint",
            ["ticker"],
        )

    def tables(self) -> list[Table]:
        return [self.alerts, self.recent_days]

    def plan(self, posts: DataFrame) -> DataFrame:
        counts = (
            explode_live_mentions(with_watermark(posts))
            .groupBy("ticker", F.window("created_utc", "1 day"))
            .count()
        )
        post_date = utc_date(F.col("window.start")).alias("post_date")
        return counts.select("ticker", post_date, F.col("count").alias("mention_count"))

    def store(self, batch: DataFrame, label: str) -> None:
        prior_counts = self.recent_days.read(before=label).join(
            batch, "ticker", "left_semi"
        )
        daily_counts = (
            prior_counts.withColumn("changed", F.lit(False))
            .unionByName(batch.withColumn("changed", F.lit(True)))
            .groupBy(TICKER_DAY)
            .agg(
                F.max("mention_count").alias("mention_count"),
                F.bool_or("changed").alias("changed"),
            )
        )
        baseline_window = baseline_frame(ticker_date_window(), self.rules)
        scored = daily_counts.withColumns(
            {
                "avg_mentions_7d": F.avg("mention_count").over(baseline_window),
                "mention_ratio": ratio_to_mean("mention_count", baseline_window),
                "changed": F.bool_or("changed").over(baseline_window),
            }
        )
        is_below_threshold = F.col("mention_ratio") < self.rules.medium_mention_ratio
        self.alerts.upsert(
            scored.where("changed").drop("changed"),
            label,
            delete_where=is_below_threshold,
        )
        recent_counts = get_top_n_per_key(
            daily_counts,
            ["ticker"],
            [F.desc("post_date")],
            self.rules.baseline_rows + 1,
        )
        self.recent_days.upsert(recent_counts.select(batch.columns), label)

    def result(self) -> DataFrame:
        return self.alerts.read()


class DivergenceAlerts(Follower):
    """Alert on days when a ticker's live mention count diverges from its price move.

    Posts and bars are merged into one row per ticker and day, so either can arrive first. A bar may be
    restated at any time, so these rows can never be evicted. They are stored in monthly partitions rather than
    the state store: executors keep no state between batches, and a batch reads only the months it affects.
    """

    name = "divergence_alerts"

    @property
    def alerts(self) -> Table:
        """The currently active alerts."""
        schema = (
            "ticker string, post_date date, mention_count bigint, daily_return_pct double, "
            "divergence_signal string"
        )
        return self.warehouse.table(
            self.name, schema, TICKER_DAY, by_month("post_date")
        )

    @property
    def days(self) -> Table:
        """The running mention count and latest price bar of every ticker-day that has either."""
        schema = (
            "ticker string, post_date date, mention_count bigint, "
            "bar struct<ingested_at timestamp, close double, open double, high double, low double, volume bigint>"
        )
        return self.warehouse.table(
            "divergence_days", schema, TICKER_DAY, by_month("post_date")
        )

    def tables(self) -> list[Table]:
        return [self.alerts, self.days]

    def sources(self) -> list[Table]:
        return [self.warehouse.live_posts, self.warehouse.raw_prices]

    def plan(self, posts: DataFrame, raw_prices: DataFrame) -> DataFrame:
        mentions = explode_live_mentions(posts).select(
            "ticker", utc_date(F.col("created_utc")).alias("post_date")
        )
        bars = key_by_post_date(
            valid_prices(raw_prices), F.struct(*BAR_VERSION_ORDER).alias("bar")
        )
        events = mentions.unionByName(bars, allowMissingColumns=True)
        return events.withColumn("mention_count", F.isnull("bar").cast("long"))

    def store(self, batch: DataFrame, label: str) -> None:
        existing = null_safe_semi_join(
            self.days.read(before=label, near=batch),
            batch.select(TICKER_DAY).distinct(),
        )
        aggregations = F.sum("mention_count").alias("mention_count"), F.max(
            "bar"
        ).alias("bar")
        self.days.upsert(
            existing.unionByName(batch).groupBy(TICKER_DAY).agg(*aggregations), label
        )
        signals = (
            self.days.written(label)
            .where((F.col("mention_count") > 0) & F.isnotnull("bar"))
            .select(*TICKER_DAY, "mention_count", "bar.open", "bar.close")
            .transform(with_daily_return)
            .transform(with_divergence_signal, self.rules)
        )
        self.alerts.upsert(
            signals.drop("open", "close"),
            label,
            delete_where=F.col("divergence_signal") == NORMAL,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
