from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from buzztape.llm import minhash, near_duplicates
from buzztape.llm.minhash import SimilarityConfig
from buzztape.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.samples import (
    make_documents,
    generate_text,
    perturb_text,
    spaced_words,
    with_conflicting_columns,
)


def brute_force_deduplicate(texts, width):
    tokenized_texts = [spaced_words(text) for text in texts]
    shingles = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized_texts
    ]
    groups = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            pair = groups[left], groups[right]
            groups = [min(pair) if group in pair else group for group in groups]
    return [
        (doc_id, len(shingles[doc_id]), group, group == doc_id)
        for doc_id, group in enumerate(groups)
    ]


def make_similar_pairs(num_shared, num_unique, num_pairs):
    """Build pairs of unigram shingle sets with Jaccard similarity num_shared / (num_shared + 2 * num_unique)."""
    spans = [
        (pair, range(start, start + num_shared + num_unique))
        for pair in range(num_pairs)
        for start in (0, num_unique)
    ]
    return minhash.shingle_sets(
        pa.array([" ".join(f"{pair}-{word}" for word in span) for pair, span in spans]),
        1,
    )


def test_banding_and_pruning_keep_pairs_at_threshold_and_drop_dissimilar_pairs():
    similarity = SimilarityConfig()
    left = np.arange(0, 4000, 2)
    num_bands, hashes_per_band = similarity.banding
    assert (1 - 0.8**hashes_per_band) ** num_bands <= similarity.miss_probability

    keys = minhash.band_keys(make_similar_pairs(80, 10, 2000), similarity)
    assert (keys[left] == keys[left + 1]).any(axis=1).all()
    assert (keys[left] == keys[left + 1]).mean() == pytest.approx(
        0.8**hashes_per_band, rel=0.05
    )
    for shingles, expected_count in [
        (make_similar_pairs(80, 10, 2000), 2000),
        (make_similar_pairs(50, 25, 2000), 0),
    ]:
        assert (
            len(
                minhash.prune_candidates(
                    left, left + 1, minhash.pruning_signatures(shingles), similarity
                )
            )
            == expected_count
        )


def test_posterior_matches_beta_distribution_tail():
    grid = np.linspace(0, 1, 200_001)
    density = grid**22 * (1 - grid) ** 10
    assert SimilarityConfig().posterior(22, 32) == pytest.approx(
        density[grid >= 0.8].sum() / density.sum(), rel=1e-3
    )


@pytest.mark.parametrize(("width", "block_size"), [(2, 8), (5, 256)])
def test_groups_match_brute_force(spark, width, block_size):
    chain = [generate_text(1, 200)]
    for step in range(25):
        chain.append(perturb_text(chain[-1], step, 16 // width))
    variants = [
        perturb_text(generate_text(2, 75 * width), seed, 1 + seed % 9)
        for seed in range(150)
    ]
    boundary_cases = [
        " ".join(map(str, range(size + width - 1))) for size in (80, 100, 126)
    ]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "Hi",
        "hi",
        "hi there",
        "É",
        "é",
        "a a a a a a",
        "a " * 50,
    ]
    texts = [
        *chain[::-1],
        *variants,
        *boundary_cases,
        *edge_cases,
        *[generate_text(3, 40)] * 60,
        generate_text(4, 50_000),
        generate_text(4, 49_000),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, enumerate(texts)), "node", "kept", "component_id"
    )
    actual = (
        find_near_duplicates(docs, SimilarityConfig(width), block_size)
        .drop("key")
        .collect()
    )
    assert sorted(actual) == brute_force_deduplicate(texts, width)


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    text = generate_text(1, 300)
    other_text = generate_text(2, 300)
    rows = [
        (3, text),
        (3, text),
        (5, perturb_text(text, 0, 1)),
        (None, text),
        (7, None),
        (8, None),
        (9, other_text),
        (9, "x"),
    ]
    deduplicated = (
        drop_near_duplicates(
            with_conflicting_columns(make_documents(spark, rows), "kept")
        )
        .select("doc_id", "text", "kept")
        .collect()
    )
    assert sorted(map(tuple, deduplicated), key=str) == sorted(
        ((*row, "mine") for row in [rows[0], *rows[3:]]), key=str
    )


@pytest.mark.parametrize("changes", [0, 1], ids=["repeats", "versions"])
def test_tile_size_stays_bounded_with_duplicate_ids(spark, monkeypatch, changes):
    compare_tile = near_duplicates._compare_tile

    def compare_with_size_limit(tile, similarity):
        if len(tile) > (40 if changes else 2):
            raise ValueError(f"a tile of {len(tile)} rows")
        return compare_tile(tile, similarity)

    monkeypatch.setattr(near_duplicates, "_compare_tile", compare_with_size_limit)
    text = generate_text(1, 300)
    rows = [
        (1, text),
        *((2, perturb_text(text, seed * changes, 1)) for seed in range(200)),
        *[(3, generate_text(2, 50))] * 200,
    ]
    counts_df = (
        find_near_duplicates(make_documents(spark, rows), block_size=8)
        .groupBy("doc_id", "component_id", "kept")
        .count()
    )
    assert sorted(counts_df.collect()) == [
        (1, 1, True, 1),
        (2, 1, False, 200),
        (3, 3, True, 200),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []
