"""Tests for full, quality-checked and incremental builds."""

import pytest

from buzztape import Models, Rules
from buzztape.operators.quality import build_quality_report
from buzztape.plans import build
from buzztape.plans.full_run import run_from_files
from buzztape.plans.refresh import refresh_marts
from buzztape.sources.inputs import create_watchlist
from buzztape.sources.landing import land_post_export, land_price_feed
from tests.builders import (
    at,
    make_bar,
    bars,
    make_mention_posts,
    day,
    make_export_row,
    make_df,
    make_post,
    values,
    make_vendor_bar,
)
from tests.comparison import assert_same_rows
from tests.outages import stop_after_every_write, stopped_at

POSTS = [
    *make_mention_posts("A", [10, 1]),
    *make_mention_posts("STILL", [2]),
    make_post("moved", "GONE"),
    make_post("odd", tickers_mentioned="[null]"),
]
BARS = bars("A", [100.0, 100.0, 100.0])
LATER_POSTS = [
    make_post("moved", "NEW", on=1, ingested_at=at(20)),
    make_post("odd", tickers_mentioned="[null,null]", ingested_at=at(20)),
]
LATER_BARS = [make_bar("A", 3, 120.0, ingested_at=at(20))]


def assert_marts_match(warehouse, models) -> None:
    for name in build.MARTS:
        assert_same_rows(warehouse.mart(name).read(), getattr(models, name))


def test_every_quality_check_detects_violations(spark):
    posts = [
        make_post(None),
        make_post("a", title=None),
        make_post("a", subreddit=None),
        make_post("b", subreddit="pics"),
        make_post("c", subreddit="pics"),
    ]
    prices = [make_bar(None, 0), make_bar("A", 0, None, price_date=None)]
    report = build_quality_report(
        make_df(spark, "raw_posts", posts), make_df(spark, "raw_prices", prices)
    )
    assert values(report, "failures", "passed") == [(1, False)] * 8


def test_rebuild_overwrites_marts_and_exposes_every_model_to_sql(
    spark, warehouse, models_of
):
    build.build_warehouse(models_of(POSTS, BARS), warehouse)
    build.build_warehouse(
        models_of(make_mention_posts("B", [3]), bars("B", [1.0])), warehouse
    )
    assert [spark.sql(f"SELECT * FROM {name}").count() for name in build.MODELS] == [
        3,
        1,
        1,
        1,
        1,
        1,
        1,
        1,
    ]


def test_scorecard_only_build_reads_materialized_lag_mart(warehouse, models_of):
    build.build_warehouse(
        models_of(make_mention_posts("A", [3])), warehouse, ["lag_analysis"]
    )
    built_models = build.build_warehouse(models_of(), warehouse, ["ticker_scorecard"])
    assert values(built_models["ticker_scorecard"], "total_mentions") == [3]
    assert not warehouse.mart("anomaly_detection").commits()


def test_rejects_unknown_models(warehouse, models_of):
    with pytest.raises(ValueError, match="scorecards"):
        build.build_warehouse(models_of(), warehouse, ["scorecards"])


def test_failed_check_blocks_mart_updates_until_invalid_posts_are_quarantined(
    warehouse, models_of
):
    build.write_marts(models_of(make_mention_posts("OLD", [1])), warehouse)
    models = models_of([make_post("a", "A"), make_post("b", "B", subreddit="pics")])
    build_result = build.run_checked_build(models, warehouse, "first")
    statuses = [build_result.status(name) for name in build.MODELS]
    assert statuses == ["failed", "built", "skipped", "built", *["skipped"] * 4]
    assert values(warehouse.mart("ticker_scorecard").read(), "ticker") == ["OLD"]

    assert not build.run_checked_build(
        build.quarantine_invalid_forum_posts(models, warehouse), warehouse, "second"
    ).failed
    assert values(warehouse.mart("ticker_scorecard").read(), "ticker") == ["A"]
    assert values(
        warehouse.table("quarantined_posts").read(), "post_id", "reject_reason"
    ) == [("b", "unaccepted_forum")]
    results = warehouse.table("check_results").read().groupBy("build", "passed").count()
    assert values(results, *results.columns) == [
        ("first", False, 1),
        ("first", True, 7),
        ("second", True, 8),
    ]


def test_interrupted_run_resumes_without_duplicate_loads(spark, warehouse, tmp_path):
    export = make_df(
        spark, "post_export", [make_export_row("a"), make_export_row("b", score="bad")]
    )
    feed = make_df(
        spark, "price_feed", [make_vendor_bar("AAA", str(day(0)), close="11")]
    )
    sources = land_post_export(export, str(tmp_path / "posts")), land_price_feed(
        feed, str(tmp_path / "bars")
    )
    args = (*sources, create_watchlist(spark, ["AAA"]), warehouse, "nightly")
    assert stop_after_every_write(lambda: run_from_files(*args)) == 9
    scorecard = warehouse.mart("ticker_scorecard").read()
    assert values(scorecard, "ticker", "total_mentions", "best_day_return_pct") == [
        ("AAA", 1, 10.0)
    ]
    [loaded_at] = values(warehouse.raw_posts.read(), "ingested_at")
    assert values(warehouse.raw_prices.read(), "ingested_at") == [loaded_at]
    assert warehouse.table("rejected_posts").read().count() == 1


def test_refresh_rewrites_only_affected_tickers(warehouse, models_of):
    assert refresh_marts(models_of(POSTS, BARS), warehouse)
    models = models_of(POSTS + LATER_POSTS, BARS + LATER_BARS)
    assert refresh_marts(models, warehouse)
    assert not refresh_marts(models, warehouse)
    assert_marts_match(warehouse, models)
    assert values(
        warehouse.mart("ticker_scorecard").written("refresh-2"), "ticker"
    ) == [None, "A", "NEW"]


def test_interrupted_refresh_completes_after_new_rows_arrive(warehouse, models_of):
    refresh_marts(models_of(POSTS, BARS), warehouse)
    with stopped_at(2):
        refresh_marts(models_of(POSTS + LATER_POSTS, BARS), warehouse)
    models = models_of(
        [*POSTS, *LATER_POSTS, make_post("moved", "A", ingested_at=at(30))],
        BARS + LATER_BARS,
    )
    assert stop_after_every_write(lambda: refresh_marts(models, warehouse)) == 9
    assert_marts_match(warehouse, models)


def test_backdated_rows_deletes_and_rule_changes_trigger_full_refresh(
    warehouse, models_of
):
    def refresh_and_read_scorecard(models) -> list:
        assert refresh_marts(models, warehouse)
        return values(
            warehouse.mart("ticker_scorecard").read(), "total_mentions", "total_spikes"
        )

    assert refresh_and_read_scorecard(models_of([make_post("a", "A")])) == [(1, 0)]
    backdated = models_of([make_post("a", "A"), make_post("b", "A", ingested_at=at(0))])
    assert refresh_and_read_scorecard(backdated) == [(2, 0)]
    assert refresh_and_read_scorecard(
        Models(backdated.table, Rules(spike_mentions=2))
    ) == [(2, 1)]
    latest_deleted = models_of([make_post("b", "A", ingested_at=at(0))])
    assert refresh_and_read_scorecard(
        Models(latest_deleted.table, Rules(spike_mentions=2))
    ) == [(1, 0)]


def test_refresh_after_build_with_different_rules_matches_full_rebuild(
    warehouse, models_of
):
    posts = [*make_mention_posts("A", [3]), *make_mention_posts("B", [3])]
    refresh_marts(models_of(posts), warehouse)
    build.write_marts(
        Models(models_of(posts).table, Rules(spike_mentions=2)), warehouse
    )
    models = models_of([*posts, make_post("later", "A", on=5)])
    assert refresh_marts(models, warehouse)
    assert_marts_match(warehouse, models)


def test_new_bar_rewrites_only_days_whose_horizons_include_it(warehouse, models_of):
    posts = [
        *make_mention_posts("A", [1] * 30),
        make_post("undated", "A", created_utc=None),
    ]
    closes = [100.0 + n for n in range(31)]
    refresh_marts(models_of(posts, bars("A", closes[:-1])), warehouse)
    models = models_of(posts, bars("A", closes))
    refresh_marts(models, warehouse)
    assert_marts_match(warehouse, models)
    rewritten_dates = values(
        warehouse.mart("lag_analysis").written("refresh-2"), "post_date"
    )
    assert rewritten_dates == [None, *map(day, range(20, 30))]


@pytest.mark.parametrize(("posted_at", "first_priced"), [(at(28), 22), (None, 24)])
def test_refresh_for_new_post_reads_prices_only_from_baseline_window_onward(
    warehouse, models_of, monkeypatch, posted_at, first_priced
):
    posts = make_mention_posts("A", [1, 2, 3] * 10)
    price_history = bars("A", [100.0 + n for n in range(30)])
    refresh_marts(models_of(posts, price_history), warehouse)
    price_dates = []
    original_panel_of = Models.panel_of

    def spy_panel_of(affected_models, days):
        price_dates.extend(values(affected_models.raw_prices, "price_date"))
        return original_panel_of(affected_models, days)

    models = models_of(
        [*posts, make_post("new", "A", created_utc=posted_at, ingested_at=at(99))],
        price_history,
    )
    with monkeypatch.context() as patcher:
        patcher.setattr(Models, "panel_of", spy_panel_of)
        refresh_marts(models, warehouse)
    assert price_dates == list(map(day, range(first_priced, 30)))
    assert_marts_match(warehouse, models)


def test_overflow_nulls_only_the_affected_total(warehouse, models_of):
    models = models_of(
        [
            *make_mention_posts("A", [2], score=2**63 - 1),
            *make_mention_posts("B", [1, 1], num_comments=2**63 - 1),
        ]
    )
    assert values(models.ticker_mentions, "ticker", "total_score") == [
        ("A", None),
        ("B", 1),
        ("B", 1),
    ]
    assert values(models.ticker_scorecard, "ticker", "total_comments") == [
        ("A", 0),
        ("B", None),
    ]
    refresh_marts(models, warehouse)
    assert_marts_match(warehouse, models)
