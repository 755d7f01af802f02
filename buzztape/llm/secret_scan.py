"""Find and redact credentials through a trigram inverted index, with built-in functions only.

Each rule's pattern gives a Boolean query over trigrams. The postings of those trigrams name the
documents that could match, and the pattern runs on these alone. A rule without mandatory trigrams
runs on every document.
"""

import operator
import re
from codecs import BOM_UTF32_BE
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzztape.llm.columns import bind, merge_spans, running_totals
from buzztape.llm.frames import with_whole_row
from buzztape.llm.trigram_queries import MATCH_ALL, TrigramQuery, trigram_query
from buzztape.operators.skew import prepare_join_side


@dataclass(frozen=True)
class SecretRule:
    """One kind of secret. The pattern must mean the same in Python and Java, and never match empty text.

    Its leftmost matches that do not overlap are taken, and then those are dropped whose capture
    ``group`` is shorter than ``min_length``.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to telling names, cloud access key ids and long hexadecimal strings.
BASIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Credentials whose published formats give them away.
RULES = (
    *BASIC_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s\\]*+(?:-----END [A-Z ]{0,40}-----)?",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]*"),
    SecretRule("bearer", r"(?i)bearer [\w.~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)


def trigram_postings(docs: DataFrame, only: Collection[str] | None = None) -> DataFrame:
    """The inverted index: one row per lower-case ``trigram`` and ``document`` that holds it.

    A full index can be stored, sorted by trigram, and serves any later rules. A single scan needs
    ``only`` the postings of the trigrams that its rules ask about.
    """
    wanted = r"[\x00-\x7F]{3}" if only is None else _build_trie_pattern(sorted(only))
    found = F.array_distinct(
        F.regexp_extract_all("text", F.lit(f"(?i)(?=({wanted}))"), 1)
    )
    trigrams = F.array_distinct(F.transform(found, lambda trigram: F.lower(trigram)))
    return docs.select(_document_hash().alias("document"), "text").select(
        F.explode(trigrams).alias("trigram"), "document"
    )


def find_candidate_documents(
    postings: DataFrame, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Each ``document`` whose postings satisfy an indexed rule, with one flag per rule in ``candidate_for``.

    Postings are intersected by document, so the list of a common trigram is never gathered.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    asked = postings.where(F.col("trigram").isin(sorted(_collect_trigrams(rules))))
    held = asked.groupBy("document").agg(F.collect_set("trigram").alias("trigrams"))
    flags = [
        F.lit(False) if query == MATCH_ALL else _matches_query(query, F.col("trigrams"))
        for query in queries
    ]
    return held.select("document", F.array(flags).alias("candidate_for")).where(
        F.array_contains("candidate_for", True)
    )


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Add ``secrets`` to each row: every ``kind``, ``start`` and exclusive ``end`` found in its whole ``text``.

    Places count code points from 0. Secrets are ordered by start, then as the rules are, and those of
    different kinds may overlap. ``postings`` is a stored index of these documents, if there is one.

    A null or empty text has no secrets. Rows with null or repeated ids are scanned like any other, each
    giving one row, and an empty table gives none. Other columns stay; one named ``secrets`` is replaced.
    """
    if not rules:
        raise ValueError("a scan needs at least one rule")
    if postings is None:
        postings = trigram_postings(docs, _collect_trigrams(rules))
    candidates = prepare_join_side(
        find_candidate_documents(postings, rules), "secret-candidates"
    )
    rows = with_whole_row(docs, "doc_id", "text").join(
        candidates, _document_hash() == F.col("document"), "left"
    )
    verified = []
    for number, rule in enumerate(rules):
        possible = (
            F.lit(True)
            if trigram_query(rule.pattern) == MATCH_ALL
            else F.col("candidate_for")[number]
        )
        verified.append(
            F.when(possible, _find_match_spans(F.col("text"), rule, number))
        )
    kinds = F.lit([rule.kind for rule in rules])
    secrets = F.transform(
        F.sort_array(F.flatten(F.array_compact(F.array(verified)))),
        lambda span: F.struct(
            kinds[span.rule].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    return rows.select(F.col("row").withField("secrets", secrets).alias("row")).select(
        "row.*"
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "[REDACTED]"
) -> DataFrame:
    """The same rows and columns, with each stretch of secrets in ``text`` replaced by the mask. Null stays null."""
    scanned = scan_secrets(with_whole_row(docs, "doc_id", "text"), rules)

    def masked(parts: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), parts["spans"]["end"])
        ends = F.concat(parts["spans"]["start"], F.array(F.length("text")))
        between = F.zip_with(
            starts,
            ends,
            lambda start, end: parts["fixed"].substr(4 * start + 1, 4 * (end - start)),
        )
        # Decoding swallows a leading byte order mark, so each piece is given one to spare.
        pieces = F.transform(
            between,
            lambda piece: F.decode(F.concat(F.lit(BOM_UTF32_BE), piece), "UTF-32"),
        )
        return F.array_join(pieces, mask)

    # With four bytes to each code point, cutting out a piece does not walk through the text before it.
    parts = F.struct(
        F.encode("text", "UTF-32").alias("fixed"),
        merge_spans(F.col("secrets")).alias("spans"),
    )
    text = F.when(F.size("secrets") > 0, bind(parts, masked)).otherwise(F.col("text"))
    return scanned.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _document_hash() -> Column:
    """Names a document in the index. Two that share a name only become candidates together."""
    return F.xxhash64("doc_id", "text")


def _collect_trigrams(rules: Sequence[SecretRule]) -> set[str]:
    return {
        trigram for rule in rules for trigram in trigram_query(rule.pattern).trigrams()
    }


def _build_trie_pattern(texts: Sequence[str]) -> str:
    """A pattern for sorted texts of one length, which tests a shared beginning once."""
    if texts == [""]:
        return ""
    groups = groupby(texts, key=operator.itemgetter(0))
    branches = [
        re.escape(first) + _build_trie_pattern([text[1:] for text in group])
        for first, group in groups
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches) or '(?!)'})"


def _matches_query(query: TrigramQuery | str, trigrams: Column) -> Column:
    if isinstance(query, str):
        return F.array_contains(trigrams, query)
    combine = operator.and_ if query.operator == "all" else operator.or_
    return reduce(combine, [_matches_query(term, trigrams) for term in query.terms])


def _find_match_spans(text: Column, rule: SecretRule, number: int) -> Column:
    """The rule's matches, or null without any. Their places follow from the lengths of matches and gaps."""
    pattern = F.lit(rule.pattern)

    def locate(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        steps = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = F.slice(running_totals(steps), 2, F.size(matches))
        spans = F.zip_with(
            matches,
            ends,
            lambda match, end: F.struct(
                (end - F.length(match)).alias("start"),
                F.lit(number).alias("rule"),
                end.alias("end"),
            ),
        )
        values = (
            F.regexp_extract_all(text, pattern, rule.group) if rule.group else matches
        )
        return F.array_compact(
            F.zip_with(
                spans,
                values,
                lambda span, value: F.when(F.length(value) >= rule.min_length, span),
            )
        )

    return bind(
        F.regexp_extract_all(text, pattern, 0),
        lambda matches: F.when(F.size(matches) > 0, locate(matches)),
    )
