"""Tests for streaming job output between micro-batches and recovery from mid-batch failures."""

from pathlib import Path
from uuid import uuid4

import pytest

from buzztape import Models, streaming
from buzztape.plans.build import MARTS
from buzztape.sources.schemas import (
    LIVE_FEED_SCHEMA,
    LIVE_POSTS_SCHEMA,
    RAW_PRICES_SCHEMA,
)
from buzztape.streaming.replay import replay
from tests.builders import (
    at,
    make_bar,
    bars,
    day,
    make_delivery,
    make_df,
    make_post,
    values,
)
from tests.comparison import assert_same_rows
from tests.outages import stopped_at


@pytest.fixture
def talk(spark, warehouse):
    """Return a function that appends live posts for ticker A from event times or (event, arrival) time pairs."""

    def append_posts(*timestamps) -> None:
        time_pairs = [ts if isinstance(ts, tuple) else (ts, ts) for ts in timestamps]
        rows = [
            (n, uuid4().hex, "$A", None, posted_at, received_at, '["A"]')
            for n, (posted_at, received_at) in enumerate(time_pairs)
        ]
        warehouse.live_posts.append(make_df(spark, LIVE_POSTS_SCHEMA, rows))

    return append_posts


def catch_up_and_collect(job, *columns) -> list:
    job.catch_up()
    return values(job.result(), *columns)


def test_replay_emits_all_rows_in_arrival_order(spark):
    feed_df = make_df(
        spark, "live_feed", [make_delivery(n, at(0, n)) for n in range(9)]
    )
    batches = []
    for stream in replay(feed_df, "received_at"):
        writer = stream.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(values(batch_df, "delivery_id"))
        )
        writer.trigger(availableNow=True).start().awaitTermination()
    assert batches == [list(range(3)), list(range(6)), list(range(9))]


@pytest.mark.parametrize("write_number", [1, 2])
def test_ingest_writes_first_deliveries_exactly_once_after_failure(
    spark, warehouse, write_number
):
    inbox = warehouse.table("inbox", LIVE_FEED_SCHEMA)
    ingest = streaming.FeedIngest(warehouse)
    first_batch = [
        make_delivery(1, at(0, 23), "edited", 5, id="a"),
        make_delivery(2, at(0, 23), "original", 4, id="a"),
    ]
    ingest.catch_up(inbox.append(make_df(spark, "live_feed", first_batch)).stream())

    # These invalid deliveries are synthetic test data.
    invalid_deliveries = [
        make_delivery(5, at(1)) | {"payload": "<busy>"},
        make_delivery(6, at(1), id=6),
        make_delivery(7, at(1), None),
        make_delivery(8, at(1), created_utc="noon"),
        make_delivery(9, at(1), delay=-0.5),
        make_delivery(10, at(0), delay=86_400.5),
    ]
    second_batch = [
        make_delivery(3, at(0, 23), "resent", 86_400, id="a"),
        make_delivery(4, at(1), "reused id", id="a"),
        *invalid_deliveries,
    ]
    inbox.append(make_df(spark, "live_feed", second_batch))
    with stopped_at(write_number):
        ingest.catch_up(inbox.stream())
    ingest.catch_up(inbox.stream())
    assert values(ingest.result(), "delivery_id", "title") == [
        (2, "original"),
        (4, "reused id"),
    ]
    reasons = values(ingest.rejected.read(), "reject_reason", by="delivery_id")
    assert reasons == [
        "unreadable",
        "bad_id",
        "bad_title",
        "bad_time",
        "from_the_future",
        "too_late",
    ]


def test_spike_alert_fires_once_on_tenth_mention(warehouse, talk):
    job = streaming.SpikeAlerts(warehouse)
    talk(*[at(0, hour) for hour in range(9)])
    assert catch_up_and_collect(job, "alert_at") == []
    talk(at(0, 11), (at(0, 1), at(0, 10)))
    with stopped_at(2):
        job.catch_up()
    assert catch_up_and_collect(job, "first_seen_at", "alert_at") == [
        (at(0, 0), at(0, 10))
    ]
    talk(*[at(0, 12)] * 10)
    assert catch_up_and_collect(job, "alert_at") == [at(0, 10)]


def test_post_one_day_late_is_counted_in_its_windows(warehouse, talk):
    job = streaming.MentionVelocity(warehouse)
    talk(at(0, 12, -1), at(1, 12, -1))
    assert catch_up_and_collect(job, "mention_count") == [1] * 12
    talk((at(0, 12, -1), at(1, 12, -1)))
    with stopped_at(1):
        job.catch_up()
    assert catch_up_and_collect(job, "mention_count") == [1] * 6 + [2] * 6


def test_late_mention_merges_two_burst_sessions(warehouse, talk):
    job = streaming.BurstSessions(warehouse)
    talk(*[at(0, 23.5)] * 4, *[at(1, 0.5)] * 5, at(1, 1, 1))
    assert catch_up_and_collect(job, "burst_start", "mention_count") == [
        (at(1, 0.5), 5)
    ]
    talk((at(1, 0), at(1, 5)))
    assert catch_up_and_collect(
        job, "burst_start", "burst_end", "is_mention_spike"
    ) == [(at(0, 23.5), at(1, 0.5), True)]


def test_late_posts_can_retract_next_day_anomaly(warehouse, talk):
    job = streaming.AnomalyAlerts(warehouse)
    talk(*[at(day_offset) for day_offset in range(0, 100, 10)], *[at(91, 1)] * 3)
    assert catch_up_and_collect(job, "post_date", "avg_mentions_7d") == [
        (day(91), 9 / 7)
    ]
    talk(*[(at(90, 23), at(91, 2))] * 2)
    with stopped_at(2):
        job.catch_up()
    assert catch_up_and_collect(job, "post_date", "avg_mentions_7d") == [
        (day(90), 9 / 7)
    ]


def test_either_stream_can_be_idle_and_restated_bar_retracts_divergence(
    spark, warehouse, talk
):
    job = streaming.DivergenceAlerts(warehouse)
    warehouse.raw_prices.append(
        make_df(spark, "raw_prices", [make_bar("A", 0, 110.0, open=100.0)])
    )
    assert catch_up_and_collect(job, "divergence_signal") == []
    talk(at(0))
    assert catch_up_and_collect(job, "divergence_signal") == ["BEARISH_DIVERGENCE"]
    warehouse.raw_prices.append(
        make_df(spark, "raw_prices", [make_bar("A", 0, ingested_at=at(300))])
    )
    assert catch_up_and_collect(job, "divergence_signal") == []


def test_divergence_batch_prunes_month_partitions_and_retries_idempotently(
    spark, warehouse, talk
):
    job = streaming.DivergenceAlerts(warehouse)
    warehouse.raw_prices.append(
        make_df(
            spark,
            "raw_prices",
            [make_bar("A", day_offset, 110.0, open=100.0) for day_offset in (0, 40)],
        )
    )
    talk(at(40))
    job.catch_up()
    # Corrupt the earlier month's partition so that any attempt to read it fails.
    old_partition_files = list(
        Path(job.days.path).glob(f"*/part={day(0):%Y-%m}/*.parquet")
    )
    assert old_partition_files
    for file in old_partition_files:
        file.write_bytes(bytes(file.stat().st_size))
    talk(at(40))
    with stopped_at(2):
        job.catch_up()
    assert catch_up_and_collect(job, "post_date", "mention_count") == [(day(40), 2)]


def test_batch_written_but_not_checkpointed_is_counted_once(warehouse, talk):
    class FailAfterWriteJob(streaming.MentionVelocity):
        def store(self, batch_df, label):
            super().store(batch_df, label)
            raise OSError("power cut")

    talk(at(0))
    with pytest.raises(Exception, match="power cut"):
        FailAfterWriteJob(warehouse).catch_up()
    talk(at(0))
    assert (
        catch_up_and_collect(streaming.MentionVelocity(warehouse), "mention_count")
        == [2] * 6
    )


def test_job_fails_when_output_exists_without_checkpoint(spark, warehouse):
    job = streaming.ForwardReturns(warehouse)
    job.store(job.plan(make_df(spark, "raw_prices", bars("A", [1.0]))), "batch-0")
    with pytest.raises(RuntimeError, match="no checkpoint"):
        job.catch_up()


def test_edited_post_retracts_previous_version_from_totals(spark, warehouse):
    job = streaming.MentionTotals(warehouse)
    warehouse.raw_posts.append(
        make_df(
            spark,
            "raw_posts",
            [make_post("a", "A", "B", score=5), make_post("b", "A", score=None)],
        )
    )
    assert catch_up_and_collect(job, "ticker", "mention_count", "total_score") == [
        ("A", 2, 5),
        ("B", 1, 5),
    ]
    edits = [
        make_post("a", "C", ingested_at=at(9)),
        make_post("b", "OUTDATED", ingested_at=at(0)),
    ]
    warehouse.raw_posts.append(make_df(spark, "raw_posts", edits))
    with stopped_at(2):
        job.catch_up()
    assert catch_up_and_collect(job, "ticker", "mention_count", "total_score") == [
        ("A", 1, None),
        ("C", 1, 1),
    ]


def test_late_bar_recomputes_returns_only_ten_bars_back(spark, warehouse):
    job = streaming.ForwardReturns(warehouse)
    warehouse.raw_prices.append(
        make_df(
            spark, "raw_prices", [*bars("A", [100.0] * 15), make_bar("A", 16, 120.0)]
        )
    )
    assert catch_up_and_collect(job, "price_date", "return_10d_pct")[4:7] == [
        (day(4), 0.0),
        (day(5), 20.0),
        (day(6), None),
    ]
    warehouse.raw_prices.append(
        make_df(spark, "raw_prices", [make_bar("A", 15, 110.0, ingested_at=at(30))])
    )
    assert catch_up_and_collect(job, "price_date", "return_10d_pct")[4:7] == [
        (day(4), 0.0),
        (day(5), 10.0),
        (day(6), 20.0),
    ]
    assert min(values(job.returns.written("batch-1"), "price_date")) == day(5)


def test_ingest_and_downstream_job_run_concurrently(spark, warehouse):
    inbox = warehouse.table("inbox", LIVE_FEED_SCHEMA)
    job = streaming.SpikeAlerts(warehouse)
    queries = [
        streaming.FeedIngest(warehouse).start(inbox.stream(), every="1 second"),
        job.start(every="1 second"),
    ]
    try:
        inbox.append(
            make_df(spark, "live_feed", [make_delivery(n, at(0, n)) for n in range(10)])
        )
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert values(job.result(), "trigger_post_id") == ["p9"]


def test_late_feed_file_rows_are_counted_or_rejected(spark, warehouse):
    inbox = warehouse.table("inbox", LIVE_FEED_SCHEMA)
    ingest = streaming.FeedIngest(warehouse)
    velocity = streaming.MentionVelocity(warehouse)
    for deliveries in [make_delivery(3, at(5))], [
        make_delivery(1, at(0)),
        make_delivery(2, at(4)),
    ]:
        ingest.catch_up(inbox.append(make_df(spark, "live_feed", deliveries)).stream())
        velocity.catch_up()
    assert values(ingest.result(), "delivery_id") == [2, 3]
    assert values(ingest.rejected.read(), "delivery_id", "reject_reason") == [
        (1, "out_of_order")
    ]
    assert sum(values(velocity.result(), "mention_count")) == 2 * 6


def test_live_marts_match_full_rebuild_after_failure_and_external_load(
    spark, warehouse
):
    feed = warehouse.table("feed", LIVE_FEED_SCHEMA)
    quotes = warehouse.table("quotes", RAW_PRICES_SCHEMA)

    def run_pipeline() -> None:
        streaming.run_live(feed.stream(), quotes.stream(), warehouse, expire=True)

    warehouse.raw_posts.append(
        make_df(
            spark,
            "raw_posts",
            [make_post("p1", "OLD"), make_post("b", "AAA", ingested_at=at(9))],
        )
    )
    feed.append(
        make_df(spark, "live_feed", [make_delivery(1, at(2)), make_delivery(2, at(2))])
    )
    with stopped_at(11):
        run_pipeline()
    run_pipeline()
    warehouse.raw_prices.append(make_df(spark, "raw_prices", bars("AAA", [100.0] * 3)))
    quotes.append(make_df(spark, "raw_prices", [make_bar("AAA", 3, 110.0)]))
    run_pipeline()
    anomalies_df = warehouse.mart("anomaly_detection").read()
    assert values(anomalies_df, "ticker", "mention_count", "return_3d_pct") == [
        ("AAA", 1, 10.0),
        ("AAA", 2, None),
    ]
    assert warehouse.raw_posts.read().count() == 4
    for name in MARTS:
        assert_same_rows(
            warehouse.mart(name).read(),
            getattr(Models.read(spark, warehouse.root), name),
        )
