"""Tests that sketch and bootstrap estimates stay within their stated error bounds."""

import numpy as np
import pandas as pd
import pytest

from buzztape.operators import sketches
from buzztape.operators.inference import spike_return_intervals
from buzztape.queries import attention, studies
from buzztape.queries.definitions import build_query_sql
from tests.builders import day, make_df, make_post, values, write_data_folder
from tests.comparison import run_sql


@pytest.fixture(scope="module")
def crowded_folder(tmp_path_factory) -> str:
    """Write a dataset with far more distinct authors, scores and tickers than the sketches can track exactly."""
    rng = np.random.default_rng(0)
    num_rows = 90_000
    skewed_tickers = rng.zipf(1.6, num_rows)
    tickers = np.where(
        rng.random(num_rows) < 0.4, rng.integers(100, 40_000, num_rows), skewed_tickers
    )
    posts = [
        make_post(
            str(n), f"T{ticker}", on=n % 45, author=f"u{author}", score=int(score)
        )
        for n, (ticker, author, score) in enumerate(
            zip(
                tickers,
                rng.integers(0, 30_000, num_rows),
                rng.lognormal(7, 2, num_rows) - 50,
                strict=True,
            )
        )
    ]
    return write_data_folder(tmp_path_factory.mktemp("crowded"), raw_posts=posts)


@pytest.fixture(scope="module", params=["crowded_folder", "unruly_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def events(folder) -> pd.DataFrame:
    monthly_sql = f"SELECT *, date_trunc('month', post_date)::DATE AS post_month FROM ({build_query_sql('mention_events')})"
    return run_sql(folder, monthly_sql).to_pandas()


def test_distinct_author_estimates_are_within_error_bounds(spark, folder, events):
    authored_events = events.dropna(subset="known_author")
    groups = pd.concat(
        [authored_events, authored_events.assign(post_month=None)]
    ).astype({"post_month": str})
    exact = groups.groupby(["ticker", "post_month"]).known_author.agg(
        ["size", "nunique"]
    )
    estimates = (
        attention.approx_distinct_authors(spark, folder)
        .toArrow()
        .to_pandas()
        .astype({"post_month": str})
    )
    estimates = estimates.set_index(["ticker", "post_month"]).sort_index()
    assert estimates.mention_count.to_dict() == exact["size"].to_dict()
    assert (
        (estimates.authors_estimate - exact["nunique"]).abs()
        <= np.maximum(0.05 * exact["nunique"], 1)
    ).all()


def test_daily_sketches_have_bounded_size(spark):
    high_cardinality_df = spark.range(200_000).selectExpr(
        "'A' AS ticker", "DATE '2021-03-01' AS post_date", "string(id) AS known_author"
    )
    assert (
        len(sketches.build_daily_author_sketches(high_cardinality_df).first().authors)
        < 9000
    )


def test_score_quantiles_are_within_error_bounds(spark, folder, events):
    scores = {
        ticker: group.to_numpy()
        for ticker, group in events.dropna(subset="score").groupby("ticker").score
    }
    estimates = attention.approx_score_quantiles(spark, folder).toArrow().to_pylist()
    assert sorted(row["ticker"] for row in estimates) == sorted(scores)
    for row in estimates:
        ticker_scores = scores[row["ticker"]]
        assert (row["scored_posts"], row["high_engagement_posts"]) == (
            len(ticker_scores),
            (ticker_scores >= 1000).sum(),
        )
        for name, quantile in sketches.SCORE_QUANTILES.items():
            assert row[name] in ticker_scores
            assert (ticker_scores < row[name]).mean() <= quantile + 0.002
            assert (ticker_scores <= row[name]).mean() >= quantile - 0.002


def test_heavy_hitter_estimates_are_within_error_bounds(spark, folder, events):
    exact = events.groupby(["post_month", "ticker"]).size()
    totals = events.groupby("post_month").size()
    shares = exact / totals
    estimates = {
        (row.post_month, row.ticker): row
        for row in attention.approx_heavy_tickers(spark, folder).collect()
    }
    assert (
        set(shares[shares >= 0.01].index)
        <= set(estimates)
        <= set(shares[shares >= 0.008].index)
    )
    for key, row in estimates.items():
        assert row.month_mentions == totals[row.post_month]
        assert abs(row.mentions_estimate - exact[key]) <= 0.002 * row.month_mentions


def test_confidence_intervals_match_percentile_bootstrap(spark, sample_folder):
    signal_days = run_sql(
        sample_folder,
        f"SELECT *, year(post_date) AS year FROM ({build_query_sql('signal_days')})",
    ).to_pandas()
    spikes = signal_days[signal_days.is_mention_spike].dropna(subset="return_3d_pct")
    groups = {
        None: spikes.return_3d_pct,
        **dict(list(spikes.groupby("year").return_3d_pct)),
    }
    intervals = {
        row.post_year: row
        for row in studies.spike_return_intervals(spark, sample_folder).collect()
    }
    assert set(intervals) == set(groups)
    assert intervals[None].spikes >= 30
    for year, returns in groups.items():
        row = intervals[year]
        assert (row.spikes, row.avg_return_3d_pct) == (
            len(returns),
            pytest.approx(returns.mean()),
        )
        bounds = np.percentile(
            np.random.default_rng(0)
            .choice(returns, (50_000, len(returns)))
            .mean(axis=1),
            [2.5, 97.5],
        )
        expected = (
            pytest.approx(tuple(bounds), abs=0.5 * returns.sem())
            if len(returns) >= 30
            else (None, None)
        )
        assert (row.lower_pct, row.upper_pct) == expected


def test_confidence_intervals_require_thirty_spikes_and_are_independent_of_partitioning(
    spark,
):
    rows = [
        ("A", day(offset), True, offset % 7 * 1.0001)
        for offset in [*range(30), *range(400, 429)]
    ]
    excluded_rows = [("A", day(429), True, None), ("A", day(430), False, 50.0)]
    signal_days = make_df(
        spark,
        "ticker string, post_date date, is_mention_spike boolean, return_3d_pct double",
        rows + excluded_rows,
    )
    single_partition, multi_partition = (
        values(
            spike_return_intervals(signal_days.repartition(n)),
            "post_year",
            "spikes",
            "lower_pct",
        )
        for n in (1, 5)
    )
    assert single_partition == multi_partition
    assert [
        (year, spikes, lower is None) for year, spikes, lower in single_partition
    ] == [
        (None, 59, False),
        (2021, 30, False),
        (2022, 29, True),
    ]
