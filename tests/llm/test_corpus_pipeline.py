"""Tests for the corpus pipeline. All texts and credentials are synthetic."""

import pytest

import corpus_pipeline
from buzztape.sources.scratch import materialize
from tests.llm.samples import (
    generate_text,
    perturb_text,
    table,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_DOCS = {doc_id: generate_text(doc_id, 150) for doc_id in range(60)}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 60).replace(" ", "$$$ ") for doc_id in range(100, 110)
} | {110: None, 111: ""}
DUPLICATE_DOCS = {200: CLEAN_DOCS[0], 201: perturb_text(CLEAN_DOCS[1], 0, 1)}
CONTAMINATED_DOCS = {300: f"{generate_text(300, 80)} {generate_text(999, 12)}"}
DOCS_WITH_SECRETS = {400: f"{generate_text(400, 150)} password=made-up-value-0001"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    texts = [
        *(
            CLEAN_DOCS
            | LOW_QUALITY_DOCS
            | DUPLICATE_DOCS
            | CONTAMINATED_DOCS
            | DOCS_WITH_SECRETS
        ).items(),
        (5, CLEAN_DOCS[5]),
        (None, generate_text(500, 20_000)),
    ]
    docs = [
        (doc_id, text, None, [None, "a", "b"][index % 3], None)
        for index, (doc_id, text) in enumerate(texts)
    ]
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in [*range(40), *range(100, 105)]
    ]
    table(spark, DOCUMENTS_SCHEMA, docs).write.parquet(f"{path}/documents.parquet")
    table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    table(
        spark, "item_id long, text string", [(1, generate_text(999, 30))]
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_affects_only_its_target_documents(spark, folder):
    docs = with_conflicting_columns(
        spark.read.parquet(f"{folder}/documents.parquet"), "kept", "secrets", "size"
    )
    input_columns, outputs = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder), name)
        assert docs.drop("copy_number").columns == input_columns
        outputs.append(docs.collect())
    texts_by_stage = [{row.doc_id: row.text for row in rows} for rows in outputs]
    selected, deduplicated, decontaminated, redacted, mixed = texts_by_stage

    assert selected.keys() == {
        None,
        *CLEAN_DOCS,
        *DUPLICATE_DOCS,
        *CONTAMINATED_DOCS,
        *DOCS_WITH_SECRETS,
    }
    assert deduplicated.keys() == selected.keys() - DUPLICATE_DOCS.keys() and len(
        outputs[1]
    ) == len(deduplicated)
    assert decontaminated.keys() == deduplicated.keys() - CONTAMINATED_DOCS.keys()
    assert redacted == decontaminated | {400: f"{generate_text(400, 150)} [REDACTED]"}
    assert mixed and mixed.items() <= redacted.items()
    assert all(
        row.n_chars == len(row.text) and row.copy_number <= 3 and row.kept == "mine"
        for row in outputs[-1]
    )


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "labels": "doc_id long, quality int",
        "benchmark": "item_id long, text string",
    }
    for name, schema in schemas.items():
        table(spark, schema, []).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
