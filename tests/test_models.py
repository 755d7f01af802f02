"""Tests for thresholds and null handling in the warehouse models, using hand-calculated expected values."""

import math

import pytest

from buzztape import Models, Rules
from tests.builders import (
    at,
    make_bar,
    bars,
    make_mention_posts,
    day,
    make_post,
    values,
)
from tests.comparison import assert_same_rows


def test_invalid_posts_are_filtered_before_deduplication(models_of):
    posts = [
        make_post("a", score=1),
        make_post("a", score=2, title=None, ingested_at=at(5)),
        make_post(None),
        make_post("", title=""),
    ]
    assert values(models_of(posts).staged_posts, "post_id", "score") == [
        ("", 1),
        ("a", 1),
    ]


def test_deduplication_keeps_latest_version_and_breaks_ties_by_greatest_value(
    models_of,
):
    posts = [
        make_post("a", score=9),
        make_post("a", score=None, ingested_at=at(5)),
        make_post("a", score=-1, ingested_at=at(5)),
    ]
    assert values(models_of(posts).staged_posts, "score") == [-1]


def test_reload_without_tickers_removes_mention(models_of):
    assert models_of(
        [make_post("a", "AAA"), make_post("a", ingested_at=at(5))]
    ).ticker_mentions.isEmpty()


def test_placeholder_authors_are_nulled_only_on_exact_match(models_of):
    authors = ["[deleted]", "AutoModerator", "automoderator", "", None]
    staged = models_of(
        [make_post(str(n), author=name) for n, name in enumerate(authors)]
    ).staged_posts
    assert values(staged, "clean_author", by="post_id") == [
        None,
        None,
        "automoderator",
        "",
        None,
    ]


def test_engagement_flag_and_title_length(models_of):
    staged = models_of(
        [
            make_post("a", score=999, title="🚀é"),
            make_post("b", score=1000),
            make_post("c", score=None),
        ]
    ).staged_posts
    assert values(staged, "is_high_engagement", "title_length", by="post_id") == [
        (False, 2),
        (True, 5),
        (False, 5),
    ]


def test_unparseable_ticker_lists_set_has_ticker_but_yield_no_mentions(models_of):
    ticker_lists = ["[]", None, "oops", '["A","A",null]']
    models = models_of(
        [
            make_post(str(n), tickers_mentioned=text)
            for n, text in enumerate(ticker_lists)
        ]
    )
    assert values(models.staged_posts, "has_ticker", by="post_id") == [
        False,
        True,
        True,
        True,
    ]
    assert values(models.ticker_mentions, "ticker", "mention_count") == [
        (None, 1),
        ("A", 2),
    ]
    assert values(models.mention_events, "ticker") == ["A"]


def test_daily_aggregates_ignore_null_scores(models_of):
    mentions = models_of(
        [*make_mention_posts("A", [5], score=None), make_post("x", "A", score=4)]
    ).ticker_mentions
    assert values(mentions, "total_score", "avg_score", "mentions_per_hour") == [
        (4, 4.0, 0.25)
    ]


def test_staged_prices_require_positive_finite_close(models_of):
    prices = [
        *bars("A", [0.0, -1.0, None, math.nan, math.inf, 5.0]),
        make_bar(None, 0),
        make_bar("A", 0, price_date=None),
    ]
    assert values(models_of(raw_prices=prices).staged_prices, "close") == [5.0]


def test_same_day_returns_and_move_flags(models_of):
    prices = [
        make_bar("A", 0, 105.0, open=100.0),
        make_bar("A", 1, 90.0, open=100.0),
        make_bar("A", 2, 5.0, open=0.0),
    ]
    actual = values(
        models_of([], prices).price_movements,
        "daily_return_pct",
        "is_big_move",
        "is_huge_move",
        by="price_date",
    )
    assert actual == [(5.0, True, False), (-10.0, True, True), (None, False, False)]


def test_forward_returns_count_bars_not_days(models_of):
    prices = [
        make_bar("A", offset, close)
        for offset, close in {3: 100.0, 4: 110.0, 7: 99.0, 8: 120.0}.items()
    ]
    actual = values(
        models_of([], prices).price_movements,
        "return_1d_pct",
        "return_3d_pct",
        by="price_date",
    )
    assert actual == [(10.0, 20.0), (-10.0, None), (21.2121, None), (None, None)]


def test_reloaded_bar_is_deduplicated_in_latest_prices_but_not_price_movements(
    models_of,
):
    models = models_of(
        [], [*bars("A", [100.0, 110.0]), make_bar("A", 0, 50.0, ingested_at=at(9))]
    )
    assert values(models.price_movements, "close", "return_1d_pct") == [
        (50.0, 120.0),
        (100.0, -50.0),
        (110.0, None),
    ]
    assert values(models.latest_prices, "close", "versions", "return_1d_pct") == [
        (50.0, 2, 120.0),
        (110.0, 1, None),
    ]


def test_spike_without_matching_bar_is_retained(models_of):
    [saturday] = models_of(
        make_mention_posts("A", {5: 12}), bars("A", [100.0] * 5)
    ).lag_analysis.collect()
    assert (saturday.close, saturday.is_big_move, saturday.is_mention_spike) == (
        None,
        None,
        True,
    )
    labels = (
        saturday.divergence_signal,
        saturday.strongest_return_horizon,
        saturday.spike_prediction_result,
    )
    assert labels == ("NORMAL", "10 days", "NO_SPIKE")


def test_divergence_thresholds_are_strict(models_of):
    cases = [
        (10, 97.9999),
        (10, 98.0),
        (9, 97.0),
        (4, 105.0001),
        (4, 105.0),
        (5, 106.0),
    ]
    prices = [
        make_bar("A", offset, close, open=100.0)
        for offset, (_, close) in enumerate(cases)
    ]
    panel = models_of(
        make_mention_posts("A", [count for count, _ in cases]), prices
    ).mention_price_panel
    expected = [
        "BULLISH_DIVERGENCE",
        "NORMAL",
        "NORMAL",
        "BEARISH_DIVERGENCE",
        "NORMAL",
        "NORMAL",
    ]
    assert values(panel, "divergence_signal", by="post_date") == expected


def test_strongest_horizon_requires_all_four_returns(models_of):
    price_paths = {
        "A": {1: 5, 3: -5, 5: 1, 10: 2},
        "B": {1: 1, 3: -9, 5: 3, 10: 4},
        "C": {1: 9, 3: 1, 5: 1},
    }
    prices = [
        make_bar(ticker, offset, 100.0 + path.get(offset, 0))
        for ticker, path in price_paths.items()
        for offset in range(max(path) + 1)
    ]
    lag = models_of([make_post("p", *price_paths)], prices).lag_analysis
    assert values(lag, "strongest_return_horizon", by="ticker") == [
        "1 day",
        "3 days",
        "10 days",
    ]


def test_accuracy_denominator_includes_spikes_without_outcome(models_of):
    posts = [*make_mention_posts("A", [10, 10, 10]), *make_mention_posts("B", [1])]
    models = models_of(posts, bars("A", [100.0, 100.0, 100.0, 95.0, 104.9999]))
    outcomes = values(
        models.lag_analysis.where("ticker = 'A'"),
        "spike_prediction_result",
        by="post_date",
    )
    assert outcomes == ["PREDICTIVE", "NOT_PREDICTIVE", "NO_SPIKE"]
    assert values(models.ticker_scorecard, "spike_accuracy_pct", by="ticker") == [
        33.33,
        None,
    ]


def test_scorecard_weights_days_equally_and_handles_missing_prices(models_of):
    [scorecard] = models_of(
        [
            *make_mention_posts("A", [1], score=10),
            *make_mention_posts("A", {1: 3}, score=100),
        ]
    ).ticker_scorecard.collect()
    assert (
        scorecard.avg_post_score,
        scorecard.best_day_return_pct,
        scorecard.total_big_moves,
    ) == (55.0, None, 0)


def test_baseline_window_spans_seven_rows_regardless_of_date_gaps(models_of):
    counts = {-50: 99, 0: 2, 3: 2, 9: 2, 20: 2, 21: 2, 40: 2, 90: 200}
    scores = values(
        models_of(make_mention_posts("A", counts)).anomaly_detection,
        "mention_anomaly_score",
        by="post_date",
    )
    assert (scores[0], scores[-1]) == (1.0, 6.6)


def test_null_volumes_stay_in_window_but_are_excluded_from_average(models_of):
    prices = [
        make_bar("A", offset, volume=volume)
        for offset, volume in enumerate([100, None, 300])
    ]
    anomalies = models_of(make_mention_posts("A", [1, 1, 1]), prices).anomaly_detection
    actual = values(anomalies, "avg_volume_7d", "volume_anomaly_score", by="post_date")
    assert actual == [(100.0, 1.0), (100.0, None), (200.0, 1.5)]


@pytest.mark.parametrize(
    ("last_volume", "level"),
    [(300, "HIGH_ANOMALY"), (299, "MEDIUM_ANOMALY"), (None, "MEDIUM_ANOMALY")],
)
def test_high_anomaly_requires_both_mention_and_volume_ratios(
    models_of, last_volume, level
):
    prices = [*bars("A", [100.0] * 3), make_bar("A", 3, volume=last_volume)]
    anomalies = models_of(
        make_mention_posts("A", [1, 1, 1, 9]), prices
    ).anomaly_detection
    assert values(anomalies, "anomaly_level", by="post_date")[-1] == level


def test_anomaly_level_uses_unrounded_ratio(models_of):
    anomalies = models_of(make_mention_posts("A", [100, 100, 399])).anomaly_detection
    assert values(anomalies, "mention_anomaly_score", "anomaly_level", by="post_date")[
        -1
    ] == (2.0, "NORMAL")


def test_baseline_window_sorts_null_dates_last(models_of):
    anomalies = models_of(
        [*make_mention_posts("A", [3]), make_post("x", "A", created_utc=None)]
    ).anomaly_detection
    assert values(anomalies, "post_date", "avg_mentions_7d") == [
        (None, 2.0),
        (day(0), 3.0),
    ]


def test_config_file_overrides_default_rules(models_of, tmp_path):
    (tmp_path / "rules.toml").write_text(
        'spike_mentions = 2\nplaceholder_authors = ["bot"]\n'
    )
    rules = Rules.from_file(str(tmp_path / "rules.toml"))
    assert rules == Rules(spike_mentions=2, placeholder_authors=("bot",))
    models = Models(models_of(make_mention_posts("A", [1, 2])).table, rules)
    assert values(models.ticker_scorecard, "total_spikes") == [1]


@pytest.mark.parametrize("name", ["ticker_scorecard", "anomaly_detection"])
def test_marts_are_unaffected_by_duplicate_posts_and_partitioning(
    spark, unruly_folder, name
):
    models = Models.read(spark, unruly_folder)
    reloaded = Models.over(
        models.raw_posts.union(models.raw_posts).repartition(7),
        models.raw_prices.repartition(5),
    )
    assert_same_rows(getattr(reloaded, name), getattr(models, name))
