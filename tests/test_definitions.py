"""Tests that every query with an exact result matches its reference SQL on realistic, dirty and empty data."""

from concurrent.futures import Future

import pyarrow as pa
import pytest

from buzztape.queries import definitions
from buzztape.queries.catalog import QUERIES
from tests.builders import write_data_folder
from tests.comparison import assert_same_rows, run_sql

STATEMENTS = {
    name: definitions.build_query_sql(name)
    for name in QUERIES
    if name in definitions.DEFINED_NAMES
} | {
    "files_to_scorecard": definitions.FILES_TO_SCORECARD_SQL,
    "gated_build": definitions.GATED_BUILD_SQL,
    "incremental_mart_refresh": definitions.INCREMENTAL_MART_REFRESH_SQL,
    "live_catalog": definitions.LIVE_CATALOG_SQL,
    "stream_feed_to_marts": definitions.STREAM_FEED_TO_MARTS_SQL,
}


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(
    scope="module", params=["sample_folder", "unruly_folder", "empty_folder"]
)
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(side_by_side, spark, folder) -> dict[str, Future]:
    return side_by_side(
        lambda name: QUERIES[name](spark.newSession(), folder).toArrow()
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(results, folder, name):
    assert_same_rows(results[name].result(), run_sql(folder, STATEMENTS[name]))


def test_only_estimates_ml_models_and_file_counts_lack_reference_sql():
    assert set(QUERIES) - set(STATEMENTS) == {
        "approx_distinct_authors",
        "approx_heavy_tickers",
        "approx_score_quantiles",
        "big_move_model",
        "compact_raw_tables",
        "high_engagement_model",
        "spike_return_intervals",
        "ticker_centrality",
        "ticker_segments",
        "title_stance_model",
    }


@pytest.mark.parametrize(
    "other",
    [
        {"a": [1.0, 2.001]},
        {"a": [1.0, None]},
        {"a": [1.0]},
        {"a": [1, 2]},
        {"b": [1.0, 2.0]},
    ],
)
def test_assert_same_rows_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"a": [1.0, 2.0]}), pa.table(other))
