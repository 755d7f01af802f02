import html
import math
import re
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from buzztape.llm import definitions, queries
from tests.llm.samples import spaced_words
from tests.llm.test_near_duplicates import brute_force_deduplicate as all_pairs_groups


def read_parquet_rows(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def small_folder(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.secret_findings, definitions.SECRET_COUNTS),
        (queries.benchmark_overlap, definitions.BENCHMARK_OVERLAP),
        (queries.license_findings, definitions.LICENSE_PHRASES),
        (queries.best_inner_products, definitions.BEST_INNER_PRODUCTS),
    ],
    ids=["secrets", "benchmark", "licenses", "vectors"],
)
def test_query_matches_reference_sql(spark, sample_folder, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_folder}/{name}.parquet'"
            )
        expected = connection.sql(statement)
        assert sorted(
            query(spark, sample_folder).select(expected.columns).collect()
        ) == sorted(expected.fetchall())


@pytest.mark.parametrize("query", [queries.secret_findings, queries.license_findings])
def test_scan_plans_have_no_python_udfs_or_hash_shuffles(
    spark, small_folder, capsys, query
):
    query(spark, small_folder).explain()
    assert not re.search("Python|Pandas|Arrow|Exchange hash", capsys.readouterr().out)


def test_unigram_baseline_is_exact_and_model_outperforms_it_on_held_out_text(
    spark, sample_folder
):
    tokens = {
        doc["doc_id"]: [*spaced_words(doc["text"]), None]
        for doc in read_parquet_rows(sample_folder, "documents")
    }
    held_out = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    total = counts.total()
    scores = queries.language_model_scores(spark, sample_folder).collect()
    assert len(scores) == len(tokens)
    for row in scores:
        frequencies = [counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            row.doc_id in held_out,
            len(frequencies),
            sum(map(bool, frequencies)),
            total,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 1) / (total + len(counts) + 1)) for n in frequencies)
        )
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0


def test_near_duplicate_groups_match_brute_force(spark, small_folder):
    texts = [
        doc["text"]
        for doc in sorted(
            read_parquet_rows(small_folder, "documents"), key=lambda doc: doc["doc_id"]
        )
    ]
    assert sorted(
        queries.near_duplicate_groups(spark, small_folder).collect()
    ) == all_pairs_groups(texts, 2)


def test_page_texts_match_sample_article_blocks(spark, sample_folder):
    actual = {
        row.page_id: (row.text, row.n_chars)
        for row in queries.page_texts(spark, sample_folder).collect()
    }
    for page in read_parquet_rows(sample_folder, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in article.split("<p>")
        )
        text = "\n\n".join(filter(None, blocks))
        assert actual[page["page_id"]] == (text, len(text))


def test_quality_selection_agrees_with_labels(spark, sample_folder):
    predictions = {
        row.doc_id: row.kept
        for row in queries.quality_selection(spark, sample_folder).collect()
    }
    matches = [
        predictions[label["doc_id"]] == label["quality"]
        for label in read_parquet_rows(sample_folder, "labels")
    ]
    assert sum(matches) >= 0.99 * len(matches)


def test_source_mix_allocates_full_word_budget(spark, small_folder):
    rows = queries.source_mix(spark, small_folder).collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert all(row.taken <= 3 * row.size for row in rows)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) < max(
            row.size for row in source_rows
        )
