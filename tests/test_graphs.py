"""Tests that compare the iterative graph algorithms with exact solutions."""

from itertools import pairwise
from random import Random

import numpy as np
import pytest

from buzztape.operators.graphs import connected_components, page_rank
from buzztape.queries.attention import ticker_baskets, ticker_centrality
from buzztape.queries.definitions import build_query_sql
from tests.builders import make_df, make_post, values, write_data_folder
from tests.comparison import run_sql


def solve_pagerank(edges) -> dict:
    """Return each node's degree, strength and PageRank, solving the linear system directly."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[nodes.index(a), nodes.index(b)] = weights[
            nodes.index(b), nodes.index(a)
        ] = weight
    strength = weights.sum(axis=0)
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * weights / strength,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return {
        n: ((weights[i] > 0).sum(), strength[i], pytest.approx(ranks[i], rel=1e-4))
        for i, n in enumerate(nodes)
    }


def edges_to_groups(spark, edges):
    members = [
        (group_id, weight, node)
        for group_id, (*endpoints, weight) in enumerate(edges)
        for node in endpoints
    ]
    return make_df(spark, "group int, weight bigint, node int", members)


def test_long_shuffled_chain_forms_one_component(spark):
    chain = Random(1).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        (500, 501),
        (501, 500),
        (502, 500),
        (501, 502),
        (600, 600),
    ]
    actual = values(
        connected_components(make_df(spark, "source int, target int", edges)),
        "node",
        "component",
    )
    assert actual == [*((node, 0) for node in range(1, 300)), (501, 500), (502, 500)]


def test_intermediate_scratch_data_is_cleaned_up(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "buzztape.sources.scratch.shared_folder", lambda _: str(tmp_path)
    )
    components = connected_components(
        make_df(spark, "source int, target int", [(1, 2)])
    )
    ranks = page_rank(edges_to_groups(spark, [(1, 2, 1)]))
    assert sorted(path.name.split("-")[0] for path in tmp_path.glob("buzztape/*")) == [
        "components",
        "ranks",
    ]
    assert values(components, "node", "component") == [(2, 1)]
    assert values(ranks, "rank") == pytest.approx([0.5, 0.5])


def test_page_rank_converges_where_power_iteration_oscillates(spark, monkeypatch):
    monkeypatch.setattr("buzztape.operators.graphs._GROUPS_PER_PIECE", 50)
    edges = [
        *((0, leaf, 1 + leaf % 3 * 5000) for leaf in range(1, 200)),
        *((n, n + 1, n) for n in range(300, 330)),
    ]
    ranks = page_rank(edges_to_groups(spark, edges))
    assert {node: tuple(metrics) for node, *metrics in ranks.collect()} == {
        node: expected[1:] for node, expected in solve_pagerank(edges).items()
    }


def test_page_rank_handles_large_group_without_enumerating_pairs(spark):
    ranks = page_rank(
        spark.range(100_000).selectExpr("0 AS group", "1 AS weight", "id AS node")
    )
    assert ranks.selectExpr(
        "count(*)", "min(rank)", "max(rank)"
    ).first() == pytest.approx((100_000, 1e-5, 1e-5))


def test_page_rank_raises_if_not_converged(spark):
    star = edges_to_groups(spark, [(0, leaf, 1) for leaf in range(1, 50)])
    with pytest.raises(RuntimeError, match="steps"):
        page_rank(star, max_steps=1)


def test_centrality_matches_exact_solution_for_co_mention_graph(spark, unruly_folder):
    pairs = run_sql(unruly_folder, build_query_sql("ticker_co_mentions")).to_pylist()
    actual = {
        ticker: tuple(metrics)
        for ticker, *metrics in ticker_centrality(spark, unruly_folder).collect()
    }
    assert actual == solve_pagerank(
        [(pair["ticker_a"], pair["ticker_b"], pair["posts_together"]) for pair in pairs]
    )
    assert sum(rank for *_, rank in actual.values()) == pytest.approx(1, abs=1e-9)


def test_centrality_is_empty_without_co_mentions(spark, tmp_path):
    assert ticker_centrality(spark, write_data_folder(tmp_path)).isEmpty()


def test_baskets_skip_pair_generation_for_infrequent_tickers(spark, tmp_path):
    """Pairing the spam post's 40,000 synthetic tickers would generate 800 million pairs."""
    spam = make_post("spam", "A", *(f"X{n}" for n in range(40_000)))
    folder = write_data_folder(
        tmp_path, raw_posts=[spam, *(make_post(str(n), "A", "B") for n in range(3))]
    )
    basket_stats = (
        ticker_baskets(spark, folder)
        .groupBy("basket_size", "basket_posts", "links")
        .count()
    )
    assert values(basket_stats, *basket_stats.columns) == [
        (1, 1, 0, 40_000),
        (2, 4, 1, 2),
    ]
