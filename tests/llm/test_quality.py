"""Tests for the quality classifier. The low-quality texts are deliberately corrupted."""

import math

import pytest
from pyspark.sql import functions as F

from buzztape.llm.columns import hash_to_uniform
from buzztape.llm.quality import classify_quality, drop_low_quality
from tests.llm.samples import (
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def make_document_text(doc_id):
    words = generate_text(doc_id, 20 + doc_id % 7 * 30).split()
    corrupted_texts = [
        "### ".join(words),
        "!! ".join(words).upper(),
        f"{words[0]} " * 60,
    ]
    return corrupted_texts[doc_id % 3] if is_low_quality(doc_id) else " ".join(words)


def is_low_quality(doc_id):
    return doc_id % 5 == 0


def make_labels(spark, rows):
    return table(spark, "doc_id long, quality int", rows)


@pytest.fixture
def docs(spark):
    return make_documents(
        spark, [(doc_id, make_document_text(doc_id)) for doc_id in range(400)]
    )


@pytest.fixture
def labels(spark):
    return make_labels(
        spark, [(doc_id, int(not is_low_quality(doc_id))) for doc_id in range(150)]
    )


def test_classifier_generalizes_to_held_out_documents(docs, labels):
    predictions = classify_quality(docs, labels, max_labels=100).collect()
    assert [
        row.doc_id for row in predictions if row.kept == is_low_quality(row.doc_id)
    ] == []


def test_selects_top_k_gumbel_keys_regardless_of_partitioning(docs, labels):
    rows = sorted(
        classify_quality(docs, labels, k=50).collect(), key=lambda row: -row.gumbel_key
    )
    assert [row.kept for row in rows] == [True] * 50 + [False] * 350
    assert {
        row.doc_id
        for row in drop_low_quality(docs.repartition(5), labels, 50).collect()
    } == {row.doc_id for row in rows[:50]}


def test_gumbel_sampling_is_proportional_to_weights(spark):
    high_weight_key, low_weight_key = (
        math.log(weight) - F.log(-F.log(hash_to_uniform(F.col("id"), F.lit(weight))))
        for weight in (3, 1)
    )
    assert spark.range(20_000).where(
        high_weight_key > low_weight_key
    ).count() == pytest.approx(15_000, abs=300)


def test_handles_edge_case_documents_and_labels(spark, docs, labels):
    edge_case_rows = [
        (500, None),
        (501, " "),
        (None, generate_text(1, 50)),
        *[(502, generate_text(2, 50))] * 2,
        (503, generate_text(3, 100_000)),
    ]
    edge_case_labels = labels.union(
        make_labels(spark, [(1, None), (None, 1), (5, 1), (2, 1), (999, 0), (500, 1)])
    )
    conflicting_df = with_conflicting_columns(
        docs.union(make_documents(spark, edge_case_rows)), "kept", "good", "log_weight"
    )
    actual = (
        drop_low_quality(conflicting_df, edge_case_labels)
        .where("doc_id IS NULL OR doc_id >= 500")
        .collect()
    )
    assert sorted((row.doc_id or 0, row.kept) for row in actual) == [
        (doc_id, "mine") for doc_id in (0, 502, 502, 503)
    ]


def test_handles_empty_documents_or_labels(spark, docs, labels):
    assert classify_quality(make_documents(spark, []), labels).collect() == []
    assert drop_low_quality(docs, make_labels(spark, [])).count() == 400
