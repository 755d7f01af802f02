"""Tests for reports and studies on one week of synthetic data, against hand-calculated results.

Ticker A reaches ten mentions on a day it falls exactly 10%, then closes exactly 5% higher three bars later.
B rises sharply on a day with few mentions and is missing a bar. C ties with A on mentions but has no price data.
"""

import math
from datetime import date

import pytest

from buzztape.queries.catalog import QUERIES
from tests.builders import (
    at,
    make_bar,
    make_mention_posts,
    day,
    make_export_row,
    make_post,
    make_trading_days,
    make_vendor_bar,
    write_data_folder,
)

TABLES = {
    "raw_posts": [
        *make_mention_posts("A", {-2: 1, -1: 1}, author=None),
        make_post("joint", "A", subreddit="pics", ingested_at=at(0)),
        make_post("joint", "B", "A", title="not weak: $A $B", author="ann"),
        *[
            make_post(f"loud{n}", "A", on=1, title="strong $A", author=author)
            for n, author in enumerate(["bob", "bob", "ann", "ann", *["[deleted]"] * 6])
        ],
        make_post("gap", "B", on=2, author="ann"),
        make_post("undated", "B", created_utc=None),
        *make_mention_posts("C", [1, 1, 1, 10], author=""),
        make_post(None, "A", subreddit=None),
        make_post("cut", title="$Z", tickers_mentioned="["),
        make_post("stale", title="$Y $X"),
    ],
    "raw_prices": [
        *[
            make_bar("A", 0),
            make_bar("A", 1, 90.0, open=100.0),
            make_bar("A", 2, open=80.0),
            make_bar("A", 3),
            make_bar("A", 4, 94.5),
        ],
        *[
            make_bar("B", 0, 125.0, open=100.0),
            make_bar("B", 1),
            make_bar("B", 3),
            make_bar("B", 4, 125.0),
        ],
        *[
            make_bar("R", 0),
            make_bar("R", 0, 105.0, open=100.0, ingested_at=at(9)),
            make_bar(None, 0),
        ],
    ],
    "post_export": [
        make_export_row("b", title="$A $A $BCDEFG"),
        make_export_row(None, title=None),
        make_export_row("b", title="$A", score="many", num_comments="few"),
        make_export_row("a", title="$lower", score="", created_utc="soon"),
    ],
    "price_feed": [
        make_vendor_bar("A", price_date)
        for price_date in ("2020-01-01", "2020-01-01", "2022-12-31", None)
    ],
    "watchlist": [("A",), ("Q",)],
    "listings": [("A", "Alpha", "retail"), ("B", None, None), ("C", "Gamma", None)],
    "short_reports": [
        (1, "A", day(-9), day(1), 10**9, 1000, 151),
        (2, "A", day(0), day(2), 5 * 10**9, 1000, 0),
        (3, "C", day(0), day(0), 10**9, 1000, 150),
    ],
    "tone_words": [("strong", 3), ("weak", -2)],
    "trading_days": make_trading_days(range(5)),
}

FEBRUARY = date(2021, 2, 1)
MARCH = date(2021, 3, 1)
BULLISH = "BULLISH_DIVERGENCE"
BEARISH = "BEARISH_DIVERGENCE"
TICKER_TOTALS = {
    "A": (4, 1, 13, 1, 1, 1, 2.5),
    "B": (2, 1, 2, 0, 0, 1, 0.0),
    "C": (4, 1, 13, 1, 0, 0, None),
}

EXPECTED = {
    "anomaly_predictive": [
        ("A", day(0), 1.0, 0.0, False),
        ("A", day(1), 40 / 13, 5.0, True),
        ("B", day(0), 1.0, 0.0, False),
        ("C", day(3), 40 / 13, None, False),
    ],
    "cashtag_profile": [(4, 3, 2, 2)],
    "post_load_audit": [(4, 3, 1, 1, 1, 1, 75.0)],
    "price_load_audit": [
        ("A", 2, 1, 1, date(2020, 1, 1), date(2020, 1, 1), "error", 2),
        ("Q", 0, 0, 0, None, None, "no_data", 2),
    ],
    "cashtag_preview": [
        (1, "", "", "[]"),
        (2, "a", "$lower", "[]"),
        (3, "b", "$A", '["A"]'),
        (4, "b", "$A $A $BCDEFG", '["A","BCDEF"]'),
    ],
    "raw_null_checks": [
        ("raw_posts", "post_id", 32, 1, False),
        ("raw_posts", "subreddit", 32, 1, False),
        ("raw_posts", "title", 32, 0, True),
        ("raw_prices", "close", 12, 0, True),
        ("raw_prices", "price_date", 12, 0, True),
        ("raw_prices", "ticker", 12, 1, False),
    ],
    "duplicate_post_ids": [("joint", 2, 2, at(0), at(1, 2))],
    "unaccepted_forums": [("pics", 1, 1)],
    "post_spike_returns": [
        ("A", 1, 1, 11.1111, 5.0, None, None),
        ("C", 1, 0, None, None, None, None),
    ],
    "overall_spike_accuracy": [(2, 1, 0, 1, 50.0, 100.0)],
    "anomaly_ranking": [
        (1, "A", 3.08, 1.52, 4),
        (2, "C", 3.08, 1.52, 4),
        (3, "B", 1.0, 1.0, 3),
    ],
    "anomaly_level_counts": [
        ("MEDIUM_ANOMALY", 2, 2, 1, 50.0),
        ("NORMAL", 9, 3, 0, 0.0),
    ],
    "divergence_rate": [
        (BEARISH, 1, 100 / 11),
        (BULLISH, 1, 100 / 11),
        ("NORMAL", 9, 900 / 11),
    ],
    "mention_timeline": [
        ("A", day(-2), 1, 1, 0, False, 1),
        ("A", day(-1), 1, 1, 0, False, 2),
        ("A", day(0), 1, 1, 0, False, 3),
        ("A", day(1), 10, 10, 0, True, 13),
    ],
    "warehouse_metrics": [
        ("posts_loaded", 32),
        ("invalid_posts", 1),
        ("duplicates_removed", 1),
        ("total_mentions", 29),
        ("price_rows", 12),
        ("tickers_tracked", 3),
        ("mention_spikes", 2),
        ("high_anomaly_days", 0),
    ],
    "attention_rollup": [
        ("ticker_month", "A", 2021, FEBRUARY, 2, 1, 2, 0, 0, 0, None),
        ("ticker_month", "A", 2021, MARCH, 2, 1, 11, 1, 1, 1, 2.5),
        *[
            ("ticker_month", ticker, 2021, MARCH, *TICKER_TOTALS[ticker])
            for ticker in "BC"
        ],
        *[
            ("ticker_year", ticker, 2021, None, *totals)
            for ticker, totals in TICKER_TOTALS.items()
        ],
        *[
            ("ticker", ticker, None, None, *totals)
            for ticker, totals in TICKER_TOTALS.items()
        ],
        ("month", None, 2021, FEBRUARY, 2, 1, 2, 0, 0, 0, None),
        ("month", None, 2021, MARCH, 8, 3, 26, 2, 1, 2, 5 / 3),
        ("year", None, 2021, None, 10, 3, 28, 2, 1, 2, 5 / 3),
        ("all", None, None, None, 10, 3, 28, 2, 1, 2, 5 / 3),
    ],
    "watchlist_candidates": [
        (1, "C", "Gamma", 13, 1, day(3)),
        (2, "B", None, 2, 0, day(2)),
    ],
    "spike_author_concentration": [
        ("A", day(1), 10, 6, 2, "ann", 2, 20.0, False),
        ("C", day(3), 10, 10, 0, None, 0, 0.0, False),
    ],
    "early_warning_lead_time": [
        ("A", day(1), -10.0, False, None, None, True),
        ("A", day(2), 25.0, True, at(1), 33.0, False),
        ("B", day(0), 25.0, False, None, None, False),
    ],
    "spike_threshold_sweep": [
        (1, 1, 10, 3, 3, 3, 3, 100.0, 100.0, 1.0),
        (1, 5, 2, 0, 0, 0, 0, None, None, None),
        (10, 3, 5, 3, 1, 1, 1, 100.0, 100.0, 3.0),
        (20, 3, 2, 3, 0, 1, 0, None, 0.0, None),
    ],
    "signal_comparison": [
        ("mention_count", 3, 1, 1.0),
        ("total_score", 3, 1, 1.0),
        ("mention_anomaly_score", 3, 1, 1.0),
        ("volume_anomaly_score", 3, 1, 0.5),
    ],
    "small_cap_screen": [
        ("A", day(1), 10, "MEDIUM_ANOMALY", 5.0, 1, 10**9, 1000, 15.1)
    ],
    "spike_returns_by_segment": [
        ("other_small_cap", None, 1, 0, 0, None, None),
        ("shorted_small_cap", "retail", 1, 1, 1, 5.0, 5.0),
    ],
    "spike_trade_returns": [
        ("every_spike", 1, 2021, 1, 1, 0, 11.1111, 11.1111, 11.1111, 11.1111),
        ("every_spike", 3, 2021, 1, 1, 0, 5.0, 5.0, 5.0, 5.0),
    ],
    "divergence_reversals": [
        ("A", day(1), BULLISH, 3, 1, 100 / 9, 5.0),
        ("B", day(0), BEARISH, 3, 1, 0.0, -20.0),
    ],
    "spike_event_study": [
        (0, 1, 5.0, 5.0, None, 5.0),
        (1, 1, 0.0, 0.0, None, 5.0),
        (2, 1, 0.0, 0.0, None, 5.0),
        (3, 1, -15.25, 15.25, None, -10.25),
    ],
    "lead_lag_correlation": [
        ("B", 0, 3, None),
        ("B", 1, 3, 5 / math.sqrt(700 / 3)),
        ("B", 2, 2, None),
    ],
    "author_track_record": [
        ("ann", 4, 3, 2, 1, 100 / 3, 5 / 3),
        ("bob", 1, 1, 1, 1, 100.0, 5.0),
    ],
    "tone_checked_divergences": [
        (BEARISH, "contradicted", 1, 100.0, 0.0, None),
        (BULLISH, "confirmed", 1, 100.0, 5.0, None),
    ],
    "price_coverage": [
        ("unusable", 1, 1, 0, 1),
        ("priced", 3, 12, 1, 2),
        ("no_prices", 4, 13, 1, 1),
        ("outside_history", 2, 2, 0, 1),
        ("missing_bar", 1, 1, 0, 1),
    ],
    "price_restatements": [("R", day(0), 100.0, 105.0, 5.0, at(9), "gained")],
    "cashtag_backfill": [
        ("cut", "[", '["Z"]', "unreadable"),
        ("stale", "[]", '["X","Y"]', "different"),
    ],
    "ticker_co_mentions": [("A", "B", 1, 13, 2, 1 / 14)],
}

# Filter the larger result sets to the rows with hand-calculated expected values.
RESULT_FILTERS = {
    "anomaly_predictive": "mention_ratio > 1 OR return_3d_pct IS NOT NULL",
    "spike_threshold_sweep": "concat_ws('/', min_mentions, horizon_days, move_pct) "
    "IN ('1/1/10', '1/5/2', '10/3/5', '20/3/2')",
    "lead_lag_correlation": "ticker = 'B' AND lag_bars BETWEEN 0 AND 2",
}


def sort_rows(rows) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [str(value) for value in row if not isinstance(value, float)],
    )


@pytest.fixture(scope="module")
def results(side_by_side, spark, tmp_path_factory):
    data_dir = write_data_folder(tmp_path_factory.mktemp("week"), **TABLES)
    return side_by_side(
        lambda name: QUERIES[name](spark, data_dir)
        .where(RESULT_FILTERS.get(name, "true"))
        .toArrow()
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    actual = sort_rows(
        tuple(row.values()) for row in results[name].result().to_pylist()
    )
    assert actual == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in sort_rows(EXPECTED[name])
    ]
