"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Documents and benchmark items are fingerprinted with the minimum k-gram hash of each sliding word window,
so a shared window yields the same fingerprint on both sides. After joining on fingerprint, each match is
extended in both directions. Every shared window is found, and matches shorter than a window are dropped.

A fixed-size Bloom filter of the benchmark fingerprints prunes nearly all of the corpus before the join.
A larger benchmark raises the false positive rate but does not affect correctness. The join is salted to
handle skew, so matches for a widely quoted passage are spread across many tasks.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzztape.llm.columns import document_key, merge_spans
from buzztape.llm.frames import filter_by_key, working_tables
from buzztape.llm.tokens import ALPHANUMERIC, Sequences, hash_rows, hash_words, pieces
from buzztape.operators.skew import join_spread
from buzztape.sources.scratch import materialize

_BLOOM_FILTER_WORDS = 2**20
# ``window`` is the minimum match length. ``before`` holds the preceding words in reverse; ``onward`` starts at the k-gram.
_FINGERPRINTS_SCHEMA = "prints array<struct<fingerprint long, window int, place long, before array<long>, onward array<long>>>"


def winnow(
    words: Sequences, gram_words: int, window_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the k-grams with a window's minimum hash, taking the rightmost on ties."""
    gram_hashes = hash_rows(words.ahead(gram_words))
    num_windows = max(len(gram_hashes) - window_words + 1, 0)
    min_hashes = gram_hashes[:num_windows]
    offsets = np.zeros(num_windows, np.int64)
    for offset in range(1, window_words - gram_words + 1):
        candidates = gram_hashes[offset : offset + num_windows]
        offsets = np.maximum(offsets, (candidates <= min_hashes) * offset)
        min_hashes = np.minimum(min_hashes, candidates)
    is_selected = np.zeros(len(gram_hashes), bool)
    is_selected[
        (np.arange(num_windows) + offsets)[words.room()[:num_windows] >= window_words]
    ] = True
    positions = np.flatnonzero(is_selected)
    return positions, gram_hashes[positions].view(np.int64)


def find_shared_passages(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    """Join document and benchmark item fingerprints, then extend each match in both directions.

    Returns the document ``key``, ``item``, ``start`` and exclusive ``end`` of matches at least one window long.
    """

    def count_matching_words(context_col: str) -> Column:
        is_equal = F.zip_with(
            context_col,
            f"item_{context_col}",
            lambda doc_word, item_word: doc_word.eqNullSafe(item_word),
        )
        return F.array_position(F.array_append(is_equal, False), False) - 1

    item_fingerprints = item_fingerprints.withColumnsRenamed(
        {"before": "item_before", "onward": "item_onward"}
    )
    start = F.col("place") - count_matching_words("before")
    end = F.col("place") + count_matching_words("onward")
    matches = join_spread(
        doc_fingerprints, item_fingerprints, ["fingerprint", "window"]
    ).withColumns({"start": start, "end": end})
    return matches.where(F.col("end") - F.col("start") >= F.col("window")).select(
        "key", "item", "start", "end"
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 6
) -> DataFrame:
    """Find overlaps between each document's full ``text`` and the benchmark items (``item_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters; only A-Z is lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. Returns each row's
    ``doc_id``, ``key``, ``n_words``, the word ``spans`` covered by matching windows (zero-based, ``end``
    exclusive), their total length ``n_hit``, and the matching item IDs as sorted strings in ``items``.

    Null and empty texts have no words, in either input. Items with the same ID count as one, and a null
    item ID becomes an empty string. There is one output row per document row, even for null or duplicate
    IDs. An empty benchmark produces no matches. Other columns are ignored.
    """
    if not 0 < gram_words <= window_words:
        raise ValueError("gram_words must be between 1 and window_words")
    spark = docs.sparkSession
    with working_tables(spark, "decontamination") as materialize_temp:
        items = benchmark.select(
            F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text"
        )
        items = items.mapInArrow(
            partial(_fingerprint_items, gram_words, window_words),
            f"item string, {_FINGERPRINTS_SCHEMA}",
        )
        item_fingerprints = materialize_temp(
            items.select("item", F.inline("prints")).drop("place").distinct()
        )
        window_sizes = [
            row.window
            for row in item_fingerprints.select("window").distinct().collect()
        ] or [window_words]

        texts = docs.select(document_key().alias("key"), "text")
        fingerprint_fn = partial(
            _fingerprint_documents,
            gram_words,
            window_sizes,
            spark.sparkContext.broadcast(_build_bloom_filter(item_fingerprints)),
        )
        schema = f"key {texts.schema['key'].dataType.simpleString()}, n_words long, {_FINGERPRINTS_SCHEMA}"
        fingerprinted_docs = materialize(
            texts.mapInArrow(fingerprint_fn, schema), "fingerprints"
        )
        passages = find_shared_passages(
            fingerprinted_docs.select("key", F.inline("prints")), item_fingerprints
        )
        overlaps = materialize(_merge_passages(passages), "overlaps")

    spans = F.coalesce("spans", F.array())
    return fingerprinted_docs.join(overlaps, "key", "left").select(
        "key.doc_id",
        "key",
        "n_words",
        spans.alias("spans"),
        F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda total, span: total + span.end - span.start,
        ).alias("n_hit"),
        F.coalesce("items", F.array()).alias("items"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 6
) -> DataFrame:
    """Drop documents in which ``find_contamination`` finds a match, preserving all columns."""
    contaminated = find_contamination(docs, benchmark, window_words, gram_words).where(
        F.col("n_hit") > 0
    )
    return filter_by_key(docs, contaminated.select("key"), "left_anti")


def _build_bloom_filter(fingerprints: DataFrame) -> np.ndarray:
    """Build an 8 MB Bloom filter with one bit set per fingerprint."""
    slot = (
        F.shiftright("fingerprint", 6).bitwiseAND(_BLOOM_FILTER_WORDS - 1).alias("slot")
    )
    slot_bits = (
        fingerprints.groupBy(slot)
        .agg(F.expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(_BLOOM_FILTER_WORDS, np.int64)
    bloom_filter[slot_bits["slot"].to_numpy()] = slot_bits["bits"].to_numpy()
    return bloom_filter


def _merge_passages(passages: DataFrame) -> DataFrame:
    """Aggregate passages into merged ``spans`` and sorted ``items`` per document."""
    return (
        passages.groupBy("key")
        .agg(
            F.collect_set(F.struct("start", "end")).alias("spans"),
            F.sort_array(F.collect_set("item")).alias("items"),
        )
        .withColumn("spans", merge_spans(F.col("spans")))
    )


def _fingerprint_items(
    gram_words: int, window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        words = hash_words(batch["text"], ALPHANUMERIC)
        window_size_by_word = np.repeat(
            np.minimum(words.sizes, window_words), words.sizes
        )
        selections = []
        for window_size in {window_words, *np.unique(window_size_by_word).tolist()}:
            positions, hashes = winnow(words, min(gram_words, window_size), window_size)
            selections.append(
                _select_fingerprints(
                    positions,
                    hashes,
                    window_size,
                    window_size_by_word[positions] == window_size,
                )
            )
        yield pa.record_batch(
            {"item": batch["item"], "prints": _with_context_words(words, selections)}
        )


def _fingerprint_documents(
    gram_words: int,
    windows: Sequence[int],
    sieve: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        words = hash_words(batch["text"], ALPHANUMERIC)
        selections = []
        for window_size in windows:
            positions, hashes = winnow(words, min(gram_words, window_size), window_size)
            in_bloom_filter = (
                sieve.value[(hashes >> 6) & (_BLOOM_FILTER_WORDS - 1)] >> (hashes & 63)
            ) & 1 == 1
            selections.append(
                _select_fingerprints(positions, hashes, window_size, in_bloom_filter)
            )
        fingerprints = _with_context_words(words, selections)
        yield pa.record_batch(
            {"key": batch["key"], "n_words": words.sizes, "prints": fingerprints}
        )


def _select_fingerprints(
    positions: np.ndarray, hashes: np.ndarray, window_size: int, mask: np.ndarray
) -> np.ndarray:
    return np.stack([positions[mask], hashes[mask], np.full(mask.sum(), window_size)])


def _with_context_words(words: Sequences, selections: list[np.ndarray]) -> pa.Array:
    """Group fingerprints by text, adding enough context on both sides to cover any window that contains them."""
    selected = np.concatenate(selections, axis=1)
    positions, hashes, window_sizes = selected[
        :, np.argsort(selected[0], kind="stable")
    ]
    text_indices = np.searchsorted(words.bounds, positions, "right") - 1
    words_before = positions - words.bounds[text_indices]
    words_remaining = words.bounds[text_indices + 1] - positions

    def gather_words(
        starts: np.ndarray, counts: np.ndarray, direction: int
    ) -> pa.Array:
        offsets = np.append(0, np.cumsum(counts))
        steps = np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)
        word_hashes = words.values[np.repeat(starts, counts) + direction * steps]
        return pa.ListArray.from_arrays(offsets, word_hashes.view(np.int64))

    fields = {
        "fingerprint": hashes,
        "window": window_sizes.astype(np.int32),
        "place": words_before,
        "before": gather_words(
            positions - 1, np.minimum(words_before, window_sizes - 1), -1
        ),
        "onward": gather_words(positions, np.minimum(words_remaining, window_sizes), 1),
    }
    return pa.ListArray.from_arrays(
        np.searchsorted(positions, words.bounds),
        pa.record_batch(fields).to_struct_array(),
    )
