"""Recognise licence notices through a positional index of their rare words, with built-in functions only.

The index maps the highest-IDF words of each template to their places in it. Each such word in a file
votes for the place where its template would have to start. Where two words agree, the template's key
phrases are verified. The index is a literal of the plan, so a scan is one pass without a shuffle.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from json import dumps
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzztape.llm.columns import bind
from buzztape.llm.frames import with_whole_row
from buzztape.llm.license_templates import TEMPLATES, WORD_PATTERN, LicenseTemplate

_ANCHORS_PER_PHRASE = 2
_POSTINGS_SCHEMA = "map<string, array<struct<template int, place int>>>"
_DETAILS_SCHEMA = """array<struct<
    label string, length int, slack int, votes int, phrases array<string>,
    shares array<struct<word string, share double>>
>>"""


def inverse_document_frequencies(
    templates: Sequence[LicenseTemplate],
) -> dict[str, float]:
    """The IDF of each word among the templates."""
    holders = Counter(word for template in templates for word in set(template.words))
    return {
        word: math.log(1 + len(templates) / count) for word, count in holders.items()
    }


def rare_word_postings(
    templates: Sequence[LicenseTemplate],
) -> dict[str, list[dict[str, int]]]:
    """The highest-IDF words of each key phrase, with every ``template`` and ``place`` that they stand for.

    Every key phrase must stand in a match, so no match lacks these words. Among equals the longer wins.
    """
    idf = inverse_document_frequencies(templates)
    postings = defaultdict(list)
    for number, template in enumerate(templates):
        by_rarity = [
            sorted(phrase, key=lambda word: (-idf[word], -len(word)))
            for phrase in template.key_phrases
        ]
        anchors = {
            word for phrase in by_rarity for word in phrase[:_ANCHORS_PER_PHRASE]
        }
        for place, word in enumerate(template.words):
            if word in anchors:
                postings[word].append({"template": number, "place": place})
    return dict(postings)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.6,
) -> DataFrame:
    """Add ``n_words`` and ``notices`` to each row, from its whole ``text``. Case in A-Z and punctuation are ignored.

    A notice has the word at which it would ``start`` (from 0), the number of its ``template``, its
    ``label``, and a ``score``: the IDF-weighted share of the template's words that stand there.
    Notices are ordered by start, then template. A template without optional words is reported at each
    place where its words stand in a row.

    A null or empty text has no words and no notices. Every row gives one row, whatever its other values
    and however often it is repeated. Other columns stay, except those named like the two new ones.
    """
    if not templates:
        raise ValueError("a scan needs at least one template")
    lowered = F.translate(
        F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase
    )
    rows = with_whole_row(docs, "text").select(
        "row", F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0).alias("words")
    )
    words = F.col("words")
    details = _template_details(templates)

    alignments = bind(
        _alignment_votes(words, rare_word_postings(templates)),
        lambda votes: _find_candidate_alignments(votes, details),
    )
    verified = F.transform(
        alignments,
        lambda alignment: _verify_alignment(
            words, alignment, details[alignment.template]
        ),
    )
    notices = bind(
        F.filter(verified, lambda notice: notice.score >= min_score),
        lambda found: _deduplicate_notices(found, details),
    )
    row = (
        F.col("row")
        .withField("n_words", F.size(words).cast("long"))
        .withField("notices", F.sort_array(notices))
    )
    return rows.select(row.alias("row")).select("row.*")


def _nested_literal(value: object, schema: str) -> Column:
    """A nested constant. The optimiser parses it once."""
    return F.from_json(F.lit(dumps(value)), schema)


def _template_details(templates: Sequence[LicenseTemplate]) -> Column:
    idf = inverse_document_frequencies(templates)

    def describe(template: LicenseTemplate) -> dict:
        distinct = sorted(set(template.words))
        total = sum(idf[word] for word in distinct)
        return {
            "label": template.label,
            "length": len(template.words),
            "slack": template.slack,
            "votes": min(_ANCHORS_PER_PHRASE, max(map(len, template.key_phrases))),
            "phrases": [f" {' '.join(phrase)} " for phrase in template.key_phrases],
            "shares": [
                {"word": f" {word} ", "share": idf[word] / total} for word in distinct
            ],
        }

    return _nested_literal(
        [describe(template) for template in templates], _DETAILS_SCHEMA
    )


def _alignment_votes(
    words: Column, postings: dict[str, list[dict[str, int]]]
) -> Column:
    """For each rare word of the file and each of its postings, a ``template`` and the ``start`` that it implies."""
    index = _nested_literal(postings, _POSTINGS_SCHEMA)
    hits = F.array_compact(
        F.transform(words, lambda word, at: F.when(word.isin(list(postings)), at))
    )

    def votes_of(at: Column) -> Column:
        return F.transform(
            index[words[at]],
            lambda entry: F.struct(
                entry.template.alias("template"), (at - entry.place).alias("start")
            ),
        )

    return F.sort_array(F.flatten(F.transform(hits, votes_of)))


def _find_candidate_alignments(votes: Column, details: Column) -> Column:
    """Intersect the postings: the first of each run of equal votes that is long enough for its template."""

    def opens_run(vote: Column, at: Column) -> Column:
        last = at + details[vote.template].votes - 1
        return ~vote.eqNullSafe(F.get(votes, at - 1)) & vote.eqNullSafe(
            F.get(votes, last)
        )

    return F.filter(votes, opens_run)


def _verify_alignment(words: Column, alignment: Column, template: Column) -> Column:
    """The notice at an alignment, or null if a key phrase is missing there."""
    first = F.greatest(alignment.start - template.slack, F.lit(0))
    passage = F.slice(
        words, first + 1, alignment.start + template.length + template.slack - first
    )

    def judge(text: Column) -> Column:
        present = F.filter(template.shares, lambda entry: text.contains(entry.word))
        score = F.round(
            F.aggregate(present, F.lit(0.0), lambda total, entry: total + entry.share),
            6,
        )
        notice = F.struct(
            F.greatest(alignment.start, F.lit(0)).alias("start"),
            alignment.template.alias("template"),
            template.label.alias("label"),
            score.alias("score"),
        )
        return F.when(
            F.forall(template.phrases, lambda phrase: text.contains(phrase)), notice
        )

    return bind(F.concat(F.lit(" "), F.array_join(passage, " "), F.lit(" ")), judge)


def _deduplicate_notices(notices: Column, details: Column) -> Column:
    """A reworded notice aligns at several neighbouring starts; keep the first."""

    def is_new(notice: Column, at: Column) -> Column:
        before = F.get(notices, at - 1)
        echo = (before.template == notice.template) & (
            notice.start - before.start <= details[notice.template].slack
        )
        return ~F.coalesce(echo, F.lit(False))

    return F.filter(notices, is_new)
