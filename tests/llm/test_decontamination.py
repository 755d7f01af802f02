import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from buzztape.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_shared_passages,
    winnow,
)
from buzztape.llm.tokens import ALPHANUMERIC, hash_words
from tests.llm.samples import (
    alphanumeric_words,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def make_benchmark(spark, items):
    return table(spark, "item_id long, text string", items)


def brute_force_overlap(text, items, window):
    words = alphanumeric_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = alphanumeric_words(item_text)
        width = min(window, len(item_words))
        windows = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
            if width
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in windows:
                matched_positions.update(range(start, start + width))
                matched_item_ids.add("" if item_id is None else str(item_id))
    return (
        len(words),
        sorted(matched_positions),
        len(matched_positions),
        sorted(matched_item_ids),
    )


def test_winnowing_covers_every_window_and_drops_most_ngrams():
    positions, _ = winnow(
        hash_words(pa.array([generate_text(0, 5000)]), ALPHANUMERIC), 6, 10
    )
    assert (
        positions[0] <= 4
        and positions[-1] >= 4990
        and max(positions[1:] - positions[:-1]) <= 5
    )
    assert len(positions) < 0.4 * 5000


@pytest.mark.parametrize(("window", "gram"), [(10, 6), (7, 2)])
def test_contamination_matches_brute_force(spark, window, gram):
    rng = random.Random(window)

    def make_text(n_words):
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", ", ", "\n"])
            for _ in range(n_words)
        )

    items = [
        *enumerate(
            make_text(n_words) for n_words in (5, 7, 9, 10, 11, 12, 14, 15, 16, 20, 30)
        ),
        (2, make_text(12)),
    ]
    items += [
        (None, make_text(11)),
        (20, None),
        (21, "..."),
        (22, "Solo"),
        (23, "a " * 40),
        (23, "a " * 40),
    ]
    rows = [
        *enumerate(make_text(rng.randrange(60)) for _ in range(200)),
        (200, None),
        (201, "solo"),
        (201, "solo"),
    ]
    rows += [
        (None, make_text(80)),
        (5, make_text(80)),
        (202, "a " * 3000 + generate_text(1, 20_000) + " " + items[9][1]),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "spans", "items", "prints"
    )
    actual = [
        (
            row.doc_id,
            row.n_words,
            [pos for span in row.spans for pos in range(*span)],
            row.n_hit,
            row["items"],
        )
        for row in find_contamination(
            docs, make_benchmark(spark, items), window, gram
        ).collect()
    ]
    expected = [
        (doc_id, *brute_force_overlap(text, items, window)) for doc_id, text in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_nine_word_overlap_is_below_contamination_threshold(spark):
    item_words = generate_text(1, 30).split()
    rows = [
        (1, " ".join(item_words[3:12])),
        (2, "x " + "-".join(item_words[3:13]).upper()),
        (2, "other"),
        (3, None),
    ]
    clean_df = drop_contaminated(
        with_conflicting_columns(make_documents(spark, rows)),
        make_benchmark(spark, [(1, " ".join(item_words))]),
    )
    assert sorted(clean_df.select("doc_id", "text", "key").collect()) == [
        (*rows[i], "mine") for i in (0, 2, 3)
    ]


def test_skewed_fingerprint_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    fingerprint_exprs = (
        "7L AS fingerprint",
        "3 AS window",
        "array(1L) AS before",
        "array(2L, 3L) AS onward",
    )
    corpus_df = (
        session.range(4000)
        .selectExpr("id AS key", "5L AS place", *fingerprint_exprs)
        .persist()
    )
    benchmark_df = (
        session.range(2).selectExpr("string(id) AS item", *fingerprint_exprs).persist()
    )
    partition_counts = (
        find_shared_passages(corpus_df, benchmark_df)
        .groupBy(F.spark_partition_id(), "start", "end")
        .count()
        .collect()
    )
    assert {(row.start, row.end) for row in partition_counts} == {(4, 7)}
    assert (
        sum(row["count"] for row in partition_counts) == 8000
        and max(row["count"] for row in partition_counts) < 2000
    )
    session.catalog.clearCache()


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, [(1, "a b")])
        ).collect()
        == []
    )
    (row,) = find_contamination(
        make_documents(spark, [(1, "a b")]), make_benchmark(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row["items"]) == (2, 0, [])
