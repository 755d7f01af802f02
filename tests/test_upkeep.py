"""Tests for catalog publishing, data quality checks and compaction."""

from dataclasses import replace
from pathlib import Path

import pytest

from buzztape import Models, Rules
from buzztape.config import Check
from buzztape.plans import build, checks, compaction
from buzztape.plans.catalog import publish_models
from buzztape.plans.refresh import refresh_marts
from buzztape.queries.builds import compact_raw_tables
from tests.builders import (
    at,
    make_bar,
    bars,
    make_mention_posts,
    make_df,
    make_post,
    values,
)
from tests.comparison import assert_same_rows, run_sql
from tests.outages import stopped_at


def assert_published(database, models) -> None:
    reader_session = models.raw_posts.sparkSession.newSession()
    for name in build.MODELS:
        assert_same_rows(
            reader_session.sql(f"SELECT * FROM {database}.{name}"),
            getattr(models, name),
        )


def test_published_views_match_models_with_custom_rules(
    spark, warehouse, unruly_folder
):
    rules = Rules(
        placeholder_authors=("u1", "it's \\"),
        high_engagement_score=5,
        spike_mentions=3,
        big_move_pct=2,
    )
    models = Models.read(spark, unruly_folder, rules)
    warehouse.raw_posts.append(models.raw_posts)
    warehouse.raw_prices.append(models.raw_prices)
    publish_models(warehouse, "unruly")
    build.write_marts(models, warehouse)
    compaction.compact_tables(warehouse, expire=True)
    assert_published("unruly", models)


def test_published_views_reflect_refreshes_and_survive_failed_build(spark, warehouse):
    warehouse.raw_posts.append(
        make_df(
            spark,
            "raw_posts",
            [*make_mention_posts("A", [10]), make_post("moved", "GONE")],
        )
    )
    warehouse.raw_prices.append(make_df(spark, "raw_prices", bars("A", [100.0])))
    publish_models(warehouse, "followed")
    refresh_marts(Models.read(spark, warehouse.root), warehouse)
    warehouse.raw_posts.append(
        make_df(spark, "raw_posts", [make_post("moved", "NEW", ingested_at=at(9))])
    )
    models = Models.read(spark, warehouse.root)
    refresh_marts(models, warehouse)
    with stopped_at(2):
        build.write_marts(replace(models, rules=Rules(spike_mentions=1)), warehouse)
    assert_published("followed", models)


def test_checks_read_stored_marts_and_persist_failing_rows(warehouse, models_of):
    build.write_marts(
        models_of([make_post("a", "A"), make_post("b", "B")], [make_bar("A", 0)] * 3),
        warehouse,
        ["lag_analysis"],
    )
    declared_checks = Check("lag_analysis", "unique", ("ticker", "post_date")), Check(
        "lag_analysis", "not_null", ("close",)
    )
    results_df = checks.run_declared_checks(
        Models(models_of().table, Rules(checks=declared_checks)), warehouse
    )
    assert values(
        results_df, "check_name", "checked_rows", "failing_rows", "failures", "passed"
    ) == [
        ("not_null", 4, 1, 1, False),
        ("unique", 4, 3, 1, False),
    ]
    failing_tickers = [
        values(checks.get_failures_table(warehouse, check).read(), "ticker")
        for check in declared_checks
    ]
    assert failing_tickers == [["A"] * 3, ["B"]]


@pytest.mark.parametrize(
    ("declaration", "complaint"),
    [
        (("posts", "unique", ("post_id",)), "unknown models"),
        (("staged_posts", "unique", ("id",)), "no columns"),
        (("staged_posts", "positive", ("score",)), "unknown kind"),
        (("staged_posts", "accepted_values", ("score",)), "do not fit"),
    ],
)
def test_rejects_invalid_check_declarations(
    warehouse, models_of, declaration, complaint
):
    with pytest.raises(ValueError, match=complaint):
        checks.run_declared_checks(
            Models(models_of().table, Rules(checks=(Check(*declaration),))), warehouse
        )
    assert not Path(warehouse.root).exists()


def test_compaction_preserves_data_and_rewrites_only_partitions_with_new_rows(
    spark, warehouse
):
    def get_partition_files() -> dict[str, str]:
        return {
            Path(file).parent.name: file
            for file in warehouse.raw_posts.read().inputFiles()
        }

    initial_df = make_df(
        spark,
        "raw_posts",
        [
            make_post("a"),
            make_post("a"),
            make_post("b", on=40),
            make_post(None, created_utc=None),
        ],
    )
    warehouse.raw_posts.append(initial_df).append(
        initial_df.selectExpr("*", "'week.csv' AS export_file"), "monday"
    )
    with stopped_at(1):
        compaction.compact_tables(warehouse)
    assert len(compaction.compact_tables(warehouse)) == 2
    files_before = get_partition_files()
    assert sorted(files_before) == ["part=2021-03", "part=2021-04", "part=undated"]

    incremental_df = make_df(
        spark, "raw_posts", [make_post("c", created_utc=at(31, 0))]
    )
    warehouse.raw_posts.append(incremental_df)
    assert compaction.compact_tables(warehouse, expire=True) == []
    assert {
        month
        for month, file in get_partition_files().items()
        if file == files_before[month]
    } == {"part=2021-03", "part=undated"}
    assert_same_rows(
        warehouse.raw_posts.append(initial_df, "monday").read(),
        initial_df.union(initial_df).union(incremental_df),
    )
    assert (
        warehouse.table("raw_posts", "export_file string").read().dropna().count() == 4
    )


def test_compacts_twelve_loads_into_one_file_per_month(spark, unruly_folder):
    expected_sql = """
        SELECT
            table_name, date_trunc('month', day)::DATE AS data_month, count(*) AS row_count,
            count(DISTINCT key) AS distinct_keys, count(DISTINCT ingested_at) AS load_count,
            max(ingested_at) AS last_ingested_at, 1::BIGINT AS file_count
        FROM (
            SELECT 'raw_posts' AS table_name, created_utc::DATE AS day, post_id AS key, ingested_at FROM raw_posts
            UNION ALL SELECT 'raw_prices', price_date, ticker, ingested_at FROM raw_prices
        )
        GROUP BY ALL
    """
    assert_same_rows(
        compact_raw_tables(spark, unruly_folder), run_sql(unruly_folder, expected_sql)
    )
