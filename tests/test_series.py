"""Tests that slicing a skewed series across partitions changes the plan but not the result."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from buzztape import Models
from buzztape.operators import history, series
from buzztape.operators.distributions import with_cumulative_weight
from buzztape.queries.definitions import build_query_sql
from tests.builders import make_bar, make_df, make_post, values
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def many_slices(spark):
    """Return a session with AQE partition coalescing disabled to simulate cluster-sized partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def neighbours(window):
    return {
        "ahead": F.lead("n", 3).over(window),
        "recent": F.sum("n").over(window.rowsBetween(-3, 0)),
    }


@pytest.mark.parametrize(
    "rows", [11, 60, 500], ids=["shorter_than_reach", "all_seams", "long_slices"]
)
def test_sliced_windows_match_unsliced_windows(many_slices, rows):
    df = make_df(
        many_slices,
        "key string, n int",
        [([None, "cold", "hot", "hot", "hot"][n % 5], n) for n in range(rows)],
    )
    unsliced, sliced = (
        series.with_neighbours(df, "key", ["n"], neighbours, 3, is_sliced)
        for is_sliced in (False, True)
    )
    assert_same_rows(sliced.drop("position"), unsliced.drop("position"))
    assert_same_rows(
        *(
            series.with_row_number(df, "key", ["n"], "no", is_sliced)
            for is_sliced in (True, False)
        )
    )


def test_identical_rows_are_distributed_across_slices(many_slices):
    duplicates = many_slices.range(8000, numPartitions=16).select(
        F.lit("hot").alias("key"), F.lit(1).alias("n")
    )

    def count_window_rows(window):
        return {"rows": F.count("*").over(window)}

    counted = series.with_neighbours(
        duplicates, "key", ["n"], count_window_rows, 1, sliced=True
    )
    total, max_window_rows = counted.agg(F.count("*"), F.max("rows")).first()
    assert total == 8000
    assert max_window_rows <= 2000


def test_only_skewed_price_series_are_sliced(spark, models_of):
    prices = [
        *[make_bar(None, 0), make_bar("INVALID", 0, 0.0), make_bar("HOT", 0)] * 9,
        make_bar("COLD", 0),
    ]
    assert models_of([], prices).long_tickers == []
    models = Models(models_of([], prices).table, max_series_rows=5)
    assert models.long_tickers == ["HOT"]
    assert values(models.price_movements, "ticker") == ["COLD", *["HOT"] * 9]
    assert set(
        values(spark.read.parquet(*models.price_movements.inputFiles()), "ticker")
    ) == {"HOT"}


def test_cluster_requires_checkpoint_dir_regardless_of_data_size():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        series.find_skewed_keys(SimpleNamespace(sparkSession=cluster_session), "ticker")


@pytest.mark.parametrize(
    "name", ["price_movements", "mention_price_panel", "anomaly_detection"]
)
def test_sliced_models_match_reference_sql(many_slices, unruly_folder, name):
    models = Models(Models.read(many_slices, unruly_folder).table, max_series_rows=50)
    assert_same_rows(
        getattr(models, name), run_sql(unruly_folder, build_query_sql(name))
    )


@pytest.mark.parametrize(
    "job", [history.post_version_history, history.mention_restatements]
)
def test_sliced_post_histories_match_reference_sql(many_slices, unruly_folder, job):
    raw_posts = Models.read(many_slices, unruly_folder).raw_posts
    assert_same_rows(
        job(raw_posts, max_series_rows=10),
        run_sql(unruly_folder, build_query_sql(job.__name__)),
    )


def test_cumulative_weights_are_correct_across_value_buckets(spark):
    boundary_values = [
        -(2**63),
        -1000,
        -999,
        -1,
        0,
        1,
        1000,
        1001,
        2**53,
        2**53 + 1,
        2**63 - 1,
    ]
    histogram = make_df(
        spark,
        "key string, value bigint, weight int",
        [("a", value, 2) for value in boundary_values],
    )
    actual = values(
        with_cumulative_weight(histogram, ["key"], "value", "weight"),
        "weight_below",
        "total_weight",
        by="value",
    )
    assert actual == [(2 * index, 22) for index in range(len(boundary_values))]


def test_join_on_heavily_reloaded_day_is_distributed_across_tasks(many_slices):
    session = many_slices.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    reloads = make_df(session, "raw_prices", [make_bar("A", 0)]).withColumn(
        "volume", F.explode(F.expr("sequence(1L, 90000)"))
    )
    tables = {
        "raw_posts": make_df(session, "raw_posts", [make_post("a", "A")]),
        "raw_prices": reloads,
    }
    panel = Models(tables.get, max_series_rows=1000).mention_price_panel
    partition_counts = values(panel.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(partition_counts) == 90_000
    assert max(partition_counts) < 30_000
