"""Tests for the physical plan properties that determine whether jobs scale on a cluster."""

import re

import pytest

from buzztape import Models
from buzztape.operators import posts
from buzztape.operators.lookups import find_existing_rows
from buzztape.plans.build import write_marts
from buzztape.plans.refresh import refresh_marts
from buzztape.queries import attention, audits, dashboard, studies
from buzztape.queries.catalog import QUERIES
from buzztape.sources.scratch import materialize
from tests.builders import at, make_post, values
from tests.comparison import assert_same_rows, explain_plan

ANALYSES = [
    name
    for name, query in QUERIES.items()
    if query.__module__ in {m.__name__ for m in (attention, audits, dashboard, studies)}
]


def count_nodes(plan: str, node: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node}\b", plan, re.MULTILINE))


@pytest.fixture(scope="module")
def nothing_is_small(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def models(nothing_is_small, unruly_folder):
    return Models.read(nothing_is_small, unruly_folder)


@pytest.fixture(scope="module")
def plans(side_by_side, nothing_is_small, unruly_folder):
    return side_by_side(
        lambda name: explain_plan(QUERIES[name](nothing_is_small, unruly_folder))
    )


@pytest.mark.parametrize("name", ANALYSES)
def test_plan_has_no_python_udfs_broadcasts_or_cross_joins(plans, name):
    assert not re.findall(
        "Python|Pandas|Broadcast|Cartesian|NestedLoop", plans[name].result()
    )


def test_posts_are_shuffled_once_with_unused_columns_pruned(models):
    plan = explain_plan(models.ticker_scorecard)
    assert plan.count("hashpartitioning(post_id") == 1
    assert "partial_max(struct(ingested_at" in plan
    assert not re.findall("body|author|subreddit|raw_json", plan)
    assert count_nodes(plan, "Exchange") == 5


def test_stored_panel_shuffles_bars_once(models):
    captured_plans = []

    def materialize_spy(df):
        captured_plans.append(explain_plan(df))
        return materialize(df, "panel")

    panel = models.stored_panel(
        materialize(models.ticker_mentions, "days"), materialize_spy
    )
    assert [count_nodes(plan, "Exchange") for plan in captured_plans] == [2]
    assert_same_rows(panel.drop("position"), models.mention_price_panel)


@pytest.mark.parametrize("job", [write_marts, refresh_marts])
def test_build_shuffles_only_posts_with_multiple_versions(
    warehouse, models_of, monkeypatch, job
):
    shuffled_ids = []
    original_greatest_per_key = posts.greatest_per_key

    def greatest_per_key_spy(df, *args):
        shuffled_ids.extend(values(df, "post_id"))
        return original_greatest_per_key(df, *args)

    monkeypatch.setattr(posts, "greatest_per_key", greatest_per_key_spy)
    job(
        models_of(
            [
                make_post("once", "A"),
                make_post("twice", "A"),
                make_post("twice", "B", ingested_at=at(9)),
            ]
        ),
        warehouse,
    )
    assert shuffled_ids == ["twice", "twice"]
    assert values(
        warehouse.mart("ticker_scorecard").read(), "ticker", "total_mentions"
    ) == [("A", 1), ("B", 1)]


def test_quality_report_shuffles_posts_once_and_prunes_body(
    nothing_is_small, unruly_folder
):
    plan = explain_plan(audits.quality_report(nothing_is_small, unruly_folder))
    assert plan.count("hashpartitioning(post_id") == 1
    assert "body" not in plan


@pytest.mark.parametrize("name", ["title_stance_model", "high_engagement_model"])
def test_classifier_reuses_deduplicated_posts_for_scoring(plans, name):
    assert not re.findall("Exchange|raw_posts|body", plans[name].result())


def test_validity_filters_are_pushed_down(models):
    pushed_filters = " ".join(
        re.findall("PushedFilters: .*", explain_plan(models.lag_analysis))
    )
    assert "IsNotNull(title)" in pushed_filters
    assert "GreaterThan(close,0.0)" in pushed_filters


def test_staging_prices_needs_no_shuffle(models):
    assert count_nodes(explain_plan(models.staged_prices), "Exchange") == 0


def test_horizons_and_baselines_use_one_window_operator_each(models):
    assert count_nodes(explain_plan(models.price_movements), "Window") == 1
    assert count_nodes(explain_plan(models.anomaly_detection), "Window") == 2


@pytest.mark.parametrize("name", ["early_warning_lead_time", "daily_trending_tickers"])
def test_partial_top_n_is_applied_before_shuffle(plans, name):
    assert re.search(r"row_number\(\), \d+, Partial", plans[name].result())


@pytest.mark.parametrize(
    "name",
    ["conform_posts", "conform_price_bars", "mention_price_panel", "signal_days"],
)
def test_codegen_methods_stay_under_jit_size_limit(spark, unruly_folder, name):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        explain_plan(QUERIES[name](session, unruly_folder), "codegen"),
    )
    assert max(map(int, sizes)) < 8000


def test_lookup_of_few_keys_does_not_shuffle_large_table(spark, sample_folder):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    raw_posts = Models.read(session, sample_folder).raw_posts
    matched = find_existing_rows(
        raw_posts, raw_posts.where("score > 10000").select("post_id")
    )
    assert count_nodes(explain_plan(matched), "Exchange") == 0
    assert not matched.isEmpty()
