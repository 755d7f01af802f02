import math

import numpy as np
import pytest

from buzztape.llm.mtree import BestFirstSearch, build_pages
from buzztape.llm.vector_search import build_index, quantise, top_k
from tests.llm.samples import table, with_conflicting_columns


def brute_force_knn(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        query = vectors[query_id]
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return rows


def make_embeddings(spark, rows):
    return with_conflicting_columns(
        table(spark, "vec_id long, embedding array<double>", rows), "vector", "shard"
    )


def search_tree(vectors, query_ids):
    search = BestFirstSearch(
        build_pages(np.arange(len(vectors)), vectors, 8),
        query_ids,
        vectors[query_ids],
        5,
    )
    search.run()
    indices = np.ndindex(search.ids.shape)
    actual = [
        (query_ids[row], col + 1, search.ids[row, col], search.scores[row, col])
        for row, col in indices
    ]
    assert actual == brute_force_knn(
        dict(enumerate(vectors.tolist())), query_ids.tolist(), 5
    )
    return search


@pytest.mark.parametrize("spread", [0, 1, 100, 2**29])
def test_tree_search_is_exact_with_ties_duplicates_and_large_values(spread):
    rng = np.random.default_rng(spread)
    search_tree(
        rng.integers(-spread, spread + 1, (600, 4)) // rng.integers(1, 9, (600, 1)),
        np.arange(40),
    )


def test_pruning_skips_most_distance_computations_on_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(30, 16))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = (np.tile(centroids, (100, 1)) + rng.normal(0, 10, (3000, 16))).astype(
        np.int64
    )
    assert search_tree(vectors, np.arange(30)).computed < 0.2 * 30 * 3000


def test_sharded_search_with_query_blocks_matches_brute_force(spark):
    values = np.random.default_rng(0).normal(0, 0.02, (300, 3)).tolist()
    duplicates = [(vec_id, [0.1, 0.0, -0.1]) for vec_id in range(300, 450)]
    valid_rows = [*enumerate(values), *duplicates, (450, []), (460, [0.3] * 5)]
    invalid_rows = [
        (500, None),
        (510, [0.5, None]),
        (520, [math.nan]),
        (530, [-math.inf]),
        (540, [1e30]),
        (None, [9.0]),
    ]
    vectors = quantise(
        make_embeddings(spark, [*valid_rows, valid_rows[0], *invalid_rows])
    )
    actual = top_k(
        build_index(vectors, 100, 8),
        vectors.where("vec_id % 10 = 0"),
        5,
        queries_per_block=20,
    ).collect()
    quantised = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in valid_rows
    }
    assert sorted(actual) == brute_force_knn(quantised, range(0, 461, 10), 5)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(0, [1.0]), (1, [-0.001])], [(0, 1, 1, -256)])]
)
def test_fewer_rows_than_k(spark, rows, expected):
    vectors = quantise(make_embeddings(spark, rows))
    assert (
        top_k(build_index(vectors), vectors.where("vec_id = 0"), 5).collect()
        == expected
    )
