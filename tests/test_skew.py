"""Tests that skew-aware joins and rankings return the same rows as their standard equivalents."""

import pytest
from pyspark.sql import functions as F

from buzztape.operators import skew
from tests.builders import values
from tests.comparison import assert_same_rows, explain_plan


@pytest.fixture(scope="module")
def fixed_tasks(spark):
    """Return a session with adaptive query execution and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize(
    ("join", "argument"), [(skew.look_up, "count"), (skew.join_spread, "left")]
)
def test_skewed_join_key_is_distributed_across_tasks(
    fixed_tasks, monkeypatch, join, argument
):
    monkeypatch.setattr(skew, "HOT_KEYS", 2)
    skewed_df = fixed_tasks.range(8000).selectExpr(
        "if(id % 2 = 0, -1, id % 1000) AS key", "id"
    )
    lookup_df = skewed_df.groupBy("key").count().where("key < 900")
    joined = join(skewed_df, lookup_df, ["key"], argument)
    assert_same_rows(joined, skewed_df.join(lookup_df, "key", "left"))
    partition_counts = joined.groupBy(F.spark_partition_id()).agg(
        F.count("count").alias("found")
    )
    assert max(values(partition_counts, "found")) < 1500


def test_join_side_is_broadcast_only_within_row_limit(fixed_tasks, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 5)
    joins = [
        fixed_tasks.range(9).join(
            skew.prepare_join_side(fixed_tasks.range(size), "ids"), "id"
        )
        for size in (5, 6)
    ]
    assert [
        ("Broadcast" in explain_plan(joined), joined.count()) for joined in joins
    ] == [(True, 5), (False, 6)]


def test_global_row_numbers_are_consecutive_across_partitions(fixed_tasks):
    ranked = skew.with_global_row_number(
        fixed_tasks.range(1000), [F.desc("id")], "rank"
    )
    assert values(ranked, "rank", by="id") == list(range(1000, 0, -1))
