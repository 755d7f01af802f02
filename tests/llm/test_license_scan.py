import random

import pytest

from buzztape.llm.license_scan import rare_word_postings, scan_licenses
from buzztape.llm.license_templates import BASIC_TEMPLATES, TEMPLATES, LicenseTemplate
from tests.llm.samples import (
    alphanumeric_words,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

MIT_TEMPLATE = next(
    template
    for template in TEMPLATES
    if template.text.startswith("[Permission is hereby")
)


def collect_notices(spark, texts):
    rows = scan_licenses(make_documents(spark, enumerate(texts))).collect()
    return [row.notices for row in sorted(rows)]


def test_finds_every_occurrence_of_basic_phrases(spark):
    rng = random.Random(0)
    fragments = [
        "cc",
        "CC BY",
        "by",
        "all",
        "All rights",
        "reserved",
        "general public",
        "LICENSE",
        "é",
        "licenseé",
    ]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice(" -\n") for _ in range(rng.randrange(20))
        )
        for _ in range(500)
    ]
    rows = [
        *enumerate(texts),
        (None, None),
        (1, "cc by"),
        (1, "cc by"),
        (2, (generate_text(1, 30) + " cc by ") * 3000),
    ]
    results = scan_licenses(
        with_conflicting_columns(make_documents(spark, rows), "words", "notices")
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        words = [word.decode() for word in alphanumeric_words(row.text)]
        expected = [
            (start, template_id, label, 1.0)
            for template_id, (label, phrase) in enumerate(
                (template.label, template.words) for template in BASIC_TEMPLATES
            )
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        assert (row.n_words, row.notices, row.words) == (
            len(words),
            sorted(expected),
            "mine",
        )


def test_each_template_matches_its_own_text_once(spark):
    notices_by_doc = collect_notices(
        spark,
        [
            f"{generate_text(0, 20)} {template.text} {generate_text(1, 20)}"
            for template in TEMPLATES
        ],
    )
    for template_id, (template, notices) in enumerate(
        zip(TEMPLATES, notices_by_doc, strict=True)
    ):
        assert [notice for notice in notices if notice.template == template_id] == [
            (20, template_id, template.label, 1.0)
        ]


def test_rewording_lowers_score_and_missing_key_phrase_prevents_match(spark):
    reworded, restricted, scattered, unrelated = collect_notices(
        spark,
        [
            MIT_TEMPLATE.text.replace("any person obtaining", "anyone at all who gets"),
            MIT_TEMPLATE.text.replace("without restriction", "with one restriction"),
            MIT_TEMPLATE.text.replace("a copy", generate_text(0, 80)),
            "Er kam mit dem Zug. A license for the general public.",
        ],
    )
    assert [notice.label for notice in reworded] == ["mit"] and 0.6 < reworded[
        0
    ].score < 1
    assert restricted == scattered == unrelated == []


def test_common_words_are_not_indexed():
    assert {"the", "of", "and", "is"}.isdisjoint(rare_word_postings(TEMPLATES))


def test_template_requires_key_phrase():
    with pytest.raises(ValueError, match="key phrases"):
        LicenseTemplate("none", "no brackets")


def test_empty_input_returns_no_notices(spark):
    assert collect_notices(spark, []) == []
