from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from buzztape.llm import tokens
from buzztape.llm.columns import merge_spans, running_totals
from tests.llm.samples import alphanumeric_words, spaced_words, table

TEXTS = st.lists(
    st.none() | st.text("aAbÉé😀\x00\x1c\xa0 \t\n\x0b.-_0", max_size=40), max_size=8
)


@pytest.mark.parametrize(
    ("alphabet", "split"),
    [(tokens.NON_SPACE, spaced_words), (tokens.ALPHANUMERIC, alphanumeric_words)],
    ids=["s", "a"],
)
@settings(deadline=None)
@given(texts=TEXTS)
def test_hashes_match_iff_words_are_equal(alphabet, split, texts):
    hashed = tokens.hash_words(pa.array(texts, pa.string()), alphabet)
    words = [word for text in texts for word in split(text)]
    assert hashed.sizes.tolist() == [len(split(text)) for text in texts]
    assert (
        len(set(words))
        == len(set(hashed.values))
        == len(set(zip(words, hashed.values, strict=True)))
    )


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    words = ["x" * i + "y" + "x" * (40 - i) for i in range(41)] + [
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
    ]
    assert len(set(tokens.hash_words(pa.array(words), tokens.NON_SPACE).values)) == len(
        words
    )


def test_slices_cover_batch_in_order():
    texts = pa.array(["a" * size if size else None for size in [3, 0, 50, 2, 2, 9, 0]])
    assert [
        row
        for row_slice in tokens.slice_by_bytes(texts, 10)
        for row in range(7)[row_slice]
    ] == list(range(7))
    assert list(tokens.slice_by_bytes(texts[:0])) == []


def test_distinct_matches_numpy_unique():
    values = np.random.default_rng(1).integers(-5, 5, 100)
    for actual, expected in zip(
        tokens.distinct(values), np.unique(values, return_inverse=True), strict=True
    ):
        assert actual.tolist() == expected.tolist()


def test_running_totals_carry_across_block_boundaries(spark):
    arrays = [list(range(size)) for size in (0, 1, 255, 256, 257, 1000)]
    rows = (
        table(spark, "numbers array<int>", zip(arrays))
        .select(running_totals(F.col("numbers")))
        .collect()
    )
    assert [row[0] for row in rows] == [
        list(accumulate(numbers, initial=0)) for numbers in arrays
    ]


def test_merges_overlapping_nested_and_adjacent_spans(spark):
    spans = [([(20, 21), (0, 9), (2, 3), (9, 12), (13, 15), (13, 15)],), ([],)]
    rows = (
        table(spark, "spans array<struct<start int, end int>>", spans)
        .select(merge_spans(F.col("spans")))
        .collect()
    )
    assert [row[0] for row in rows] == [[(0, 12), (13, 15), (20, 21)], []]
