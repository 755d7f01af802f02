"""Ingest the live message feed into a table of validated, deduplicated posts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzztape.functions.arithmetic import null_to_false
from buzztape.functions.dates import MICROS_PER_HOUR, utc_date
from buzztape.functions.parsing import parse_json
from buzztape.functions.text import cashtags, decode_tickers, encode_tickers
from buzztape.sources.schemas import LIVE_FEED_SCHEMA
from buzztape.sources.table import Table
from buzztape.streaming.job import StreamJob

# Allowed lateness: a delivery received more than this long after its post was created is rejected.
MAX_DELAY_HOURS = 24

ARRIVAL_ORDER = ["received_at", "delivery_id"]

_MESSAGE_SCHEMA = (
    "struct<id: variant, title: variant, author: variant, created_utc: variant>"
)
_POST_KEY = ["post_id", "created_utc"]


def _get_typed_field(name: str, data_type: str) -> Column:
    """Return a message field if its JSON type matches ``data_type``, otherwise null."""
    value = F.col("message")[name]
    return F.when(F.schema_of_variant(value) == data_type, value.try_cast(data_type))


def validate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Add the parsed post fields and a ``reject_reason``, which is null for valid, on-time deliveries."""
    created_micros = F.try_multiply("epoch", F.lit(1_000_000))
    received_micros = F.unix_micros("received_at")
    reject_reason = (
        F.when(~F.col("is_object"), "unreadable")
        .when(~null_to_false(F.col("post_id") != ""), "bad_id")
        .when(F.isnull("title"), "bad_title")
        .when(F.isnull("epoch"), "bad_time")
        .when(F.col("epoch") > F.unix_seconds("received_at"), "from_the_future")
        .when(
            ~null_to_false(
                created_micros >= received_micros - MAX_DELAY_HOURS * MICROS_PER_HOUR
            ),
            "too_late",
        )
    )
    return (
        deliveries.withColumn("message", parse_json(F.col("payload"), _MESSAGE_SCHEMA))
        .select(
            *deliveries.columns,
            F.isnotnull("message").alias("is_object"),
            _get_typed_field("id", "STRING").alias("post_id"),
            _get_typed_field("title", "STRING").alias("title"),
            _get_typed_field("author", "STRING").alias("author"),
            _get_typed_field("created_utc", "BIGINT").alias("epoch"),
        )
        .withColumn("reject_reason", reject_reason)
        .withColumn(
            "created_utc",
            F.when(F.isnull("reject_reason"), F.timestamp_micros(created_micros)),
        )
        .drop("is_object", "epoch")
    )


def explode_live_mentions(posts: DataFrame) -> DataFrame:
    """Explode live posts into one row per post and mentioned ticker."""
    return posts.withColumn(
        "ticker", F.explode(decode_tickers(F.col("tickers_mentioned")))
    )


def with_watermark(posts: DataFrame) -> DataFrame:
    """Add a watermark to evict closed windows. It exceeds the allowed lateness, so no accepted post is dropped."""
    return posts.withWatermark("created_utc", f"{MAX_DELAY_HOURS + 1} hours")


class FeedIngest(StreamJob):
    """Parse, validate and deduplicate deliveries, and quarantine the rejected ones.

    Spark's built-in streaming deduplication keeps an arbitrary row within a batch, but an edited redelivery
    must never replace the original. Each batch therefore selects the earliest delivery of each post and
    anti-joins against the posts stored for the same days.

    An out-of-order feed file can contain posts that were received on time, but now trail the latest stored post
    by more than the allowed lateness. Downstream jobs have closed those windows, so these posts are rejected too.
    """

    name = "feed_ingest"

    @property
    def rejected(self) -> Table:
        """The invalid and late deliveries, with their rejection reasons."""
        return self.warehouse.table(
            "rejected_deliveries", f"{LIVE_FEED_SCHEMA}, reject_reason string"
        )

    def plan(self, deliveries: DataFrame) -> DataFrame:
        return validate_deliveries(deliveries)

    def store(self, batch: DataFrame, label: str) -> None:
        min_date, max_date = batch.agg(
            utc_date(F.min("created_utc")), utc_date(F.max("created_utc"))
        ).first()
        recent_posts = self.warehouse.live_posts.read(
            before=label, since=min_date or date.max
        )
        max_created_micros = recent_posts.agg(
            F.unix_micros(F.max("created_utc"))
        ).first()[0]
        is_out_of_order = F.unix_micros(
            "created_utc"
        ) + MAX_DELAY_HOURS * MICROS_PER_HOUR < F.lit(max_created_micros)
        batch = batch.withColumn(
            "reject_reason",
            F.coalesce("reject_reason", F.when(is_out_of_order, "out_of_order")),
        )
        is_rejected = F.isnotnull("reject_reason")
        self.rejected.append(
            batch.where(is_rejected).select(self.rejected.schema.names), label
        )

        first_delivery = F.min(F.struct(*ARRIVAL_ORDER, "title", "author")).alias(
            "first"
        )
        new_posts = (
            batch.where(~is_rejected)
            .groupBy(_POST_KEY)
            .agg(first_delivery)
            .join(recent_posts, _POST_KEY, "left_anti")
            .select(*_POST_KEY, "first.*")
            .withColumn("tickers_mentioned", encode_tickers(cashtags(F.col("title"))))
        )
        self.warehouse.live_posts.append(new_posts, label, newest_day=max_date)

    def result(self) -> DataFrame:
        return self.warehouse.live_posts.read()
