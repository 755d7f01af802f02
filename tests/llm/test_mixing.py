from collections import Counter, defaultdict

import pytest

from buzztape.llm.mixing import apply_mix, cyclic_weights, fixed_weights, plan_mix
from tests.llm.samples import table, with_conflicting_columns


def make_corpus(spark, rows):
    records = [
        (doc_id, source, None if n_words is None else "word " * n_words)
        for doc_id, source, n_words in rows
    ]
    return with_conflicting_columns(
        table(spark, "doc_id long, source string, text string", records),
        "size",
        "unit",
        "copies",
    )


def test_targets_are_capped_and_excess_is_redistributed(spark):
    sizes = {"Z": 1000, "a": 90, "é": 10, None: 100}
    docs = make_corpus(
        spark,
        [(doc_id, source, size) for doc_id, (source, size) in enumerate(sizes.items())],
    )
    plan = plan_mix(docs, cyclic_weights([1, 2, 3])).collect()
    assert {row.source: (row.source_size, row.target) for row in plan} == {
        "Z": (1000, 600.0),
        "a": (90, 270.0),
        "é": (10, 30.0),
        None: (100, 300.0),
    }
    assert [row.copies for row in plan if row.source != "Z"] == [3, 3, 3]


def test_sampling_is_within_one_document_of_source_target_without_length_bias(spark):
    rows = [
        (doc_id, "hot" if doc_id % 3 else "cold", 200 if doc_id % 2 else 3)
        for doc_id in range(6000)
    ]
    docs = make_corpus(spark, rows)
    weights = fixed_weights({"hot": 1, "cold": 4})
    plan = plan_mix(docs, weights, fan_in=32).collect()
    assert sorted(plan) == sorted(
        plan_mix(docs.repartition(7), weights, fan_in=32).collect()
    )
    for source, rate in [("hot", 0.3), ("cold", 2.4)]:
        source_rows, copies_by_size = [
            row for row in plan if row.source == source
        ], defaultdict(list)
        assert (
            abs(
                sum(row.size * row.copies for row in source_rows)
                - source_rows[0].target
            )
            < 200
        )
        for row in source_rows:
            copies_by_size[row.size].append(row.copies)
        for copy_counts in copies_by_size.values():
            assert set(copy_counts) == {int(rate), int(rate) + 1}
            assert sum(copy_counts) / len(copy_counts) == pytest.approx(rate, abs=0.05)


def test_edge_case_rows_are_resampled_as_planned(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, None, 10),
        (2, "a", None),
        (3, "empty", 0),
        (4, "unwanted", 20),
    ]
    docs = make_corpus(spark, rows)
    plan = plan_mix(docs, fixed_weights({"a": 1, None: 1, "empty": 1}))
    assert plan.count() == len(rows)
    mixed = apply_mix(docs, plan).select("doc_id", "copy_number", "copies").collect()
    assert Counter(mixed) == {
        (1, 1, "mine"): 2,
        (1, 2, "mine"): 2,
        (None, 1, "mine"): 1,
        (None, 2, "mine"): 1,
    }


def test_empty_input_returns_empty_mix(spark):
    docs = make_corpus(spark, [])
    assert apply_mix(docs, plan_mix(docs, cyclic_weights([1]))).collect() == []
