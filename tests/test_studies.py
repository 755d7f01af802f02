"""Tests for reports and studies against hand-calculated results. All titles and names are synthetic."""

import math

import pytest

from buzztape.operators import (
    anomalies,
    bursts,
    evaluation,
    history,
    inference,
    reports,
    screens,
    titles,
    trades,
)
from buzztape.operators.sessions import price_series_health, session_aligned_mentions
from tests.builders import (
    at,
    make_bar,
    bars,
    make_mention_posts,
    day,
    make_df,
    make_post,
    make_trading_days,
    values,
)


def test_jump_from_2_to_200_mentions_has_anomaly_score_100(models_of):
    scores_df = anomalies.calendar_anomaly_scores(
        models_of(
            make_mention_posts("A", {**dict.fromkeys(range(7), 2), 7: 200, 30: 1})
        ).daily_counts
    )
    assert values(scores_df, "anomaly_score", "quiet_days", by="post_date")[-2:] == [
        (100.0, 0),
        (None, 22),
    ]


def test_dynamic_thresholds_interpolate_exactly(models_of):
    posts = [
        *make_mention_posts("FLAT", [3, 3, 3, 3]),
        *make_mention_posts("RAMP", range(1, 12)),
        *make_mention_posts("TWO", [1, 4]),
    ]
    spikes_df = anomalies.dynamic_spike_thresholds(models_of(posts).signal_days).where(
        "is_dynamic_spike"
    )
    actual = values(
        spikes_df.groupBy("ticker", "spike_threshold").count(),
        "ticker",
        "spike_threshold",
        "count",
    )
    assert actual == [("FLAT", 3.0, 4), ("RAMP", 10.0, 2), ("TWO", 3.7, 1)]


def test_six_hour_window_spans_midnight_and_excludes_lower_bound(models_of):
    timestamps = [at(0, 20), at(0, 20, 0.000001), at(1, 2), at(1, 2), at(1, 8)]
    posts = [make_post(str(n), "A", created_utc=ts) for n, ts in enumerate(timestamps)]
    actual = values(
        bursts.six_hour_velocity(models_of(posts).narrow_events),
        "peak_6h_mentions",
        "peak_at",
        by="post_date",
    )
    assert actual == [(2, timestamps[1]), (3, at(1, 2))]


def test_mentions_at_or_after_close_align_to_next_session(models_of):
    timestamps = [at(-400), at(4, 21, -1), at(4, 21), at(6), at(7, 21)]
    models = models_of(
        [make_post(str(n), "A", created_utc=ts) for n, ts in enumerate(timestamps)],
        trading_days=make_trading_days([4, 7]),
    )
    aligned_df = session_aligned_mentions(
        models.narrow_events, models.latest_prices, models.table("trading_days")
    )
    assert values(aligned_df, "session_date", "mention_count", "carried_mentions") == [
        (day(4), 2, 1),
        (day(7), 2, 2),
    ]


def test_weekend_bar_does_not_split_trading_session_gap(models_of):
    models = models_of(
        [],
        [make_bar("A", day_offset) for day_offset in (2, 5, 9)],
        trading_days=make_trading_days([0, 1, 2, 3, 4, 7, 8, 9, 10]),
    )
    health_df = price_series_health(models.latest_prices, models.table("trading_days"))
    assert values(
        health_df, "missing_sessions", "longest_gap", "off_calendar_bars"
    ) == [(4, 4, 1)]


def test_spike_episodes_span_weekends_but_split_on_longer_gaps(models_of):
    models = models_of(
        make_mention_posts("A", {4: 12, 7: 12, 8: 9, 11: 10}),
        [make_bar("A", 0, 50.0), make_bar("A", 4, 60.0), make_bar("A", 9, 75.0)],
    )
    episodes_df = bursts.spike_episodes(models.daily_counts, models.latest_prices)
    actual = values(
        episodes_df, "start_date", "end_date", "peak_date", "close_before", "change_pct"
    )
    assert actual == [
        (day(4), day(7), day(4), 50.0, 50.0),
        (day(11), day(11), day(11), 75.0, None),
    ]


def test_skipped_trade_does_not_block_later_entries(models_of):
    closes = [100.0, 1.0, 1.0, 150.0, 100.0, 1.0, 1.0, 50.0, 1.0, 1.0, 1.0]
    models = models_of(
        make_mention_posts("A", dict.fromkeys([0, 2, 3, 4, 7], 10)), bars("A", closes)
    )
    equity_curve_df = trades.compounded_spike_trades(
        models.daily_counts, models.latest_prices
    )
    assert values(equity_curve_df, "entry_date", "equity", "share_of_peak") == [
        (day(0), 1.5, 1.0),
        (day(4), 0.75, 0.5),
    ]


def test_as_of_join_selects_published_report_with_latest_settlement(models_of):
    short_reports = [
        (1, "A", day(0), day(1), 1, 1, 1),
        (2, "A", day(-9), day(2), 1, 1, 1),
        (3, "A", day(0), day(3), None, 1, 1),
    ]
    models = models_of(
        make_mention_posts("A", [1, 1, 1, 1]), short_reports=short_reports
    )
    joined_df = screens.join_reports_as_of(
        models.daily_counts, models.table("short_reports")
    )
    assert values(joined_df, "report_id", "market_cap", by="post_date") == [
        (None, None),
        (1, 1),
        (1, 1),
        (3, None),
    ]


def test_previous_day_rank_can_fall_outside_top_n(models_of):
    posts = [
        *make_mention_posts("A", [2]),
        *make_mention_posts("B", [1]),
        *make_mention_posts("C", [1, 3]),
        *make_mention_posts("D", {1: 1, 3: 1}),
    ]
    trending_df = reports.daily_trending_tickers(
        models_of(posts).ticker_mentions, count=1
    )
    actual = values(
        trending_df, "ticker", "share_pct", "previous_place", by="post_date"
    )
    assert actual == [("A", 50.0, None), ("C", 75.0, 3), ("D", 100.0, None)]


def test_company_matching_prefers_cashtag_then_symbol_then_name(models_of):
    texts = [
        "$AB AB one two",
        "AB: one two",
        "ab ONE-two three four five",
        "one and two",
        "word " * 5000 + "One Two",
    ]
    listings = [
        ("AB", "One Two", None),
        ("LONG", "one two three four five", None),
        ("MUTE", "!", None),
    ]
    models = models_of(
        [make_post(str(n), title=text) for n, text in enumerate(texts)],
        listings=listings,
    )
    mentions_df = titles.count_company_mentions(
        models.narrow_posts, models.table("listings")
    )
    assert values(
        mentions_df, "ticker", "cashtag_posts", "symbol_posts", "name_posts"
    ) == [
        ("AB", 1, 1, 2),
        ("LONG", 0, 0, 1),
    ]


def test_negation_inverts_sentiment_of_next_word_only(models_of):
    texts = ["GOOD good", "not... good", "not very good", "🚀"]
    models = models_of(
        [make_post(str(n), "A", on=n, title=text) for n, text in enumerate(texts)],
        tone_words=[("good", 2)],
    )
    sentiment_df = titles.aggregate_daily_sentiment(
        models.narrow_posts, models.table("tone_words")
    )
    assert values(sentiment_df, "avg_tone", by="post_date") == [4.0, -2.0, 2.0, 0.0]


def test_reverting_to_earlier_values_creates_new_version(models_of):
    posts = [
        make_post("a", score=score, ingested_at=at(n))
        for n, score in enumerate([None, None, 2, None])
    ]
    versions_df = history.post_version_history(models_of(posts).raw_posts)
    actual = values(versions_df, "version_no", "score", "valid_from", "valid_to")
    assert actual == [
        (1, None, at(0), at(2)),
        (2, 2, at(2), at(3)),
        (3, None, at(3), None),
    ]


def test_load_at_cutoff_counts_as_restatement(models_of):
    posts = [
        *make_mention_posts("A", [10]),
        *make_mention_posts("B", [9]),
        make_post("A-0-0", "B", ingested_at=at(2, 0)),
    ]
    actual = values(
        history.mention_restatements(models_of(posts).raw_posts),
        "ticker",
        "first_count",
        "spike_change",
    )
    assert actual == [("A", 10, "lost"), ("B", 9, "gained")]


def test_auc_matches_pairwise_calculation(spark):
    rows = [("k", n * n % 23 - 7, n % 3 == 0) for n in range(90)]
    pair_scores = [
        (a > b) + (a == b) / 2
        for _, a, hit in rows
        if hit
        for _, b, other_hit in rows
        if not other_hit
    ]
    auc_df = evaluation.area_under_curve(
        make_df(spark, "key string, score int, hit boolean", rows),
        "key",
        "score",
        "hit",
    )
    assert values(auc_df, "auc") == [pytest.approx(sum(pair_scores) / len(pair_scores))]


def test_regression_recovers_coefficients_and_returns_null_for_degenerate_fits(spark):
    points = [(count, float(count * 7 % 5)) for count in range(1, 13)]
    rows = [
        *[
            ("exact", count, -move, 1 + 2 * math.log(count) + 3 * move)
            for count, move in points
        ],
        *[("flat_talk", 3, move, move * move) for _, move in points],
        *[("flat_target", count, move, 4.0) for count, move in points],
        *[
            ("in_line", 1 + count % 2, 0.1 + 0.7 * (count % 2), move)
            for count, move in points
        ],
        *[("short", count, move, move) for count, move in points[:9]],
    ]
    daily_df = make_df(
        spark,
        "ticker string, mention_count bigint, daily_return_pct double, return_3d_pct double",
        rows,
    )
    fits = values(
        inference.mention_return_regression(daily_df),
        "intercept",
        "mention_coef",
        "move_coef",
        "r_squared",
        by="ticker",
    )
    assert fits == [
        pytest.approx((1, 2, 3, 1)),
        (None,) * 4,
        pytest.approx((4, 0, 0, None)),
        (None,) * 4,
    ]


def test_trailing_threshold_requires_history_and_has_no_lookahead(models_of):
    counts_df = models_of(make_mention_posts("A", [*range(1, 11), 10, 50])).daily_counts
    actual = values(
        anomalies.trailing_spike_thresholds(counts_df),
        "spike_threshold",
        "is_trailing_spike",
        by="post_date",
    )
    assert actual[9:] == [(None, False), (9, True), (10, True)]


def test_spike_of_duplicate_titles_is_not_original(models_of):
    copied_posts = [
        make_post(str(n), "A", title="BUY $A now" + "!" * n) for n in range(8)
    ]
    posts = [
        *copied_posts,
        make_post("x", "A", title="buy $a, now"),
        make_post("y", "A", title="buy $A later"),
    ]
    spikes_df = bursts.copied_title_spikes(models_of(posts).narrow_posts)
    assert values(spikes_df, "titles", "most_copies", "copied_pct", "is_original") == [
        (2, 9, 80.0, False)
    ]


def test_net_return_is_zero_at_break_even_cost(models_of):
    signal_days_df = models_of(
        make_mention_posts("A", [10]), bars("A", [100.0, 150.0])
    ).signal_days
    actual = values(
        trades.spike_trade_costs(signal_days_df, [0, 2000]),
        "avg_net_return_pct",
        "break_even_bps",
        by="cost_bps",
    )
    assert actual == [pytest.approx((50, 2000)), pytest.approx((0, 2000))]
