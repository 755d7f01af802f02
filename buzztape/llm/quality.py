"""Select documents by importance resampling (Xie et al., "Data Selection for Language Models", 2023).

Two generative models are fitted on hashed unigram and bigram counts: one from the documents labelled as
good, one from all documents. Their likelihood ratio is a document's importance weight. Adding Gumbel
noise to its logarithm and taking the top k draws a weighted sample without replacement.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzztape.llm.columns import hash_to_uniform
from buzztape.llm.frames import with_whole_row, working_tables
from buzztape.llm.tokens import (
    WORDS_AND_SYMBOLS,
    Sequences,
    hash_rows,
    hash_words,
    pieces,
    slice_by_bytes,
)
from buzztape.operators.skew import with_global_row_number

# Weights are normalised to a passage of this many tokens to avoid length bias.
PASSAGE_TOKENS = 128
# Shorter texts are treated as padded with neutral tokens, since a few words are weak evidence.
_MIN_TOKENS = 32
# Pseudo-counts that smooth the target model towards the raw model where labelled data is sparse.
_PRIOR_COUNT = 8
_REPEAT_HASH = np.uint64(0x5BD1E9955BD1E995)


def fit_log_ratios(
    docs: DataFrame, is_target: Column, buckets: int = 2**16
) -> np.ndarray:
    """Estimate each n-gram bucket's log probability ratio of the target rows to all rows."""
    flagged = docs.select(
        "text", F.coalesce(is_target, F.lit(False)).alias("is_target")
    )
    partial_counts = flagged.mapInArrow(
        partial(_count_features, buckets), "bucket long, raw long, target long"
    )
    counts = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    raw = counts["raw"].to_numpy()
    target = counts["target"].to_numpy()
    expected = raw * (target.sum() / max(raw.sum(), 1))
    log_ratios = np.zeros(buckets)
    log_ratios[counts["bucket"].to_numpy()] = np.log(
        (target + _PRIOR_COUNT) / (expected + _PRIOR_COUNT)
    )
    return log_ratios


def log_importance(text: Column, log_ratios: np.ndarray) -> Column:
    """Return the log importance weight of the full text per ``PASSAGE_TOKENS`` tokens, or null if it has no tokens."""

    @F.arrow_udf("double")
    def compute_log_weights(texts: pa.Array) -> pa.Array:
        totals = np.zeros(len(texts))
        token_counts = np.zeros(len(texts))
        for rows in slice_by_bytes(texts):
            tokens, features = _extract_features(texts[rows], len(log_ratios))
            token_counts[rows] = tokens.sizes
            totals[rows] = np.bincount(
                tokens.owners(), log_ratios[features].sum(axis=0), len(tokens.sizes)
            )
        return pa.array(
            PASSAGE_TOKENS * totals / np.maximum(token_counts, _MIN_TOKENS),
            mask=token_counts == 0,
        )

    return compute_log_weights(text)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    max_labels: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Add ``log_weight``, ``gumbel_key`` and ``kept`` to each row. Rows with the top ``k`` keys are kept.

    ``labels`` gives the ``quality`` (1 or 0) of some ``doc_id`` values. At most ``max_labels`` of them,
    sampled by hash, define the target; the raw model is fitted on every document. ``k`` defaults to the
    number of documents above the weight threshold that best separates good labels from bad ones.

    Text that is null or has no tokens gets a null weight and is never kept. If there are no good labels or
    no bad labels, all other texts are kept. Null labels are ignored, and conflicting labels resolve to bad.
    Duplicate rows share a key and are kept together, even if that exceeds ``k``. A null id is never
    labelled. Empty input returns no rows. Other columns are preserved unless a new column has the same name.
    """
    with working_tables(docs.sparkSession, "quality") as store:
        doc_labels = labels.select("doc_id", "quality").dropna().groupBy("doc_id")
        doc_labels = doc_labels.agg((F.min("quality") == 1).alias("good"))
        sampled_labels = store(
            doc_labels.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(
                max_labels
            )
        )
        labelled = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id", "left"
        )

        log_weight = log_importance(
            F.col("text"), fit_log_ratios(labelled, F.col("good"))
        )
        gumbel_key = F.col("log_weight") - F.log(
            -F.log(hash_to_uniform(F.lit(seed), F.col("doc_id"), F.col("text")))
        )

        def add_weights(df: DataFrame) -> DataFrame:
            return df.withColumn("log_weight", log_weight).withColumn(
                "gumbel_key", gumbel_key
            )

        weights = store(
            add_weights(labelled).select("log_weight", "gumbel_key", "good")
        ).dropna(subset="log_weight")
        cutoff = _top_k_threshold(
            weights.select("gumbel_key"), _sample_size(weights) if k is None else k
        )
    # Recomputing the weights is cheaper than shuffling the texts to join them with the stored weights.
    return add_weights(docs).withColumn(
        "kept", F.coalesce(F.col("gumbel_key") >= cutoff, F.lit(False))
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, k: int | None = None
) -> DataFrame:
    """Return the rows that ``classify_quality`` keeps, with all their original columns."""
    return (
        classify_quality(with_whole_row(docs, "doc_id", "text"), labels, k)
        .where("kept")
        .select("row.*")
    )


def _extract_features(texts: pa.Array, buckets: int) -> tuple[Sequences, np.ndarray]:
    """Return the tokens and the unigram and bigram hash buckets at each position.

    Tokens are case-sensitive words and runs of symbols. A token equal to the next one is replaced with a
    sentinel, so that repetition yields the same feature regardless of which word is repeated.
    """
    words = hash_words(texts, WORDS_AND_SYMBOLS, keep_case=True)
    current, following = words.ahead(2)
    tokens = Sequences(
        np.where(current == following, _REPEAT_HASH, current), words.bounds
    )
    return tokens, (
        np.stack([tokens.values, hash_rows(tokens.ahead(2))]) % np.uint64(buckets)
    ).view(np.int64)


def _count_features(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 * buckets, np.int64)
    for batch in pieces(batches):
        tokens, features = _extract_features(batch["text"], buckets)
        in_target = np.repeat(
            batch["is_target"].to_numpy(zero_copy_only=False), tokens.sizes
        )
        counts += np.bincount(
            (features + buckets * in_target).ravel(), minlength=len(counts)
        )
    non_target, target = counts.reshape(2, buckets)
    nonempty = np.flatnonzero(non_target + target)
    yield pa.record_batch(
        {
            "bucket": nonempty,
            "raw": (non_target + target)[nonempty],
            "target": target[nonempty],
        }
    )


def _sample_size(weights: DataFrame) -> int:
    """Count the documents above the weight threshold that misclassifies the fewest labelled documents.

    A log ratio cannot exceed the log of the corpus size, so at most a few thousand integer bins are collected.
    """
    is_good = F.col("good")
    bins = (
        weights.groupBy(F.floor("log_weight"))
        .agg(F.count("*"), F.count_if(is_good), F.count_if(~is_good))
        .collect()
    )
    bin_edges, doc_counts, good_counts, bad_counts = (
        np.array(sorted(bins), np.int64).reshape(-1, 4).T
    )
    if not good_counts.any() or not bad_counts.any():
        return int(doc_counts.sum())
    errors = np.cumsum(good_counts) - good_counts + np.cumsum(bad_counts[::-1])[::-1]
    best_bins = np.flatnonzero(errors == errors.min())
    threshold = (bin_edges[max(best_bins[0] - 1, 0)] + bin_edges[best_bins[-1]]) / 2
    return int(doc_counts[bin_edges >= threshold].sum())


def _top_k_threshold(keys: DataFrame, k: int) -> float:
    ranked = with_global_row_number(keys, [F.desc("gumbel_key")], "rank")
    min_key = ranked.where(F.col("rank") <= k).agg(F.min("gumbel_key")).first()[0]
    return math.inf if min_key is None else min_key
