"""Task-local steps of near-duplicate detection: shingling, MinHash signatures, pruning and verification.

The pruning follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing" (2012).
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from buzztape.llm.tokens import NON_SPACE, Sequences, hash_rows, hash_words, mix64

BATCH_HASHES = 32
BATCHES = 8
_MAX_BANDS = 50
_MAX_BAND_HASHES = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Texts match if their word shingle sets have a Jaccard similarity of at least ``percent``.

    ``miss_probability`` bounds both the probability that LSH banding misses a pair exactly at the threshold
    and the posterior probability that a pruned pair meets the threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-5

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent < 100
            or not 0 < self.miss_probability < 1
        ):
            raise ValueError(f"{self} is out of range")
        if self._bands_needed(1) > _MAX_BANDS:
            raise ValueError(f"{self} would need more than {_MAX_BANDS} bands")

    def _bands_needed(self, hashes_per_band: int) -> int:
        return math.ceil(
            math.log(self.miss_probability)
            / math.log1p(-((self.percent / 100) ** hashes_per_band))
        )

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The most selective (bands, hashes per band) pair that satisfies ``miss_probability``."""
        hashes_per_band = max(
            count
            for count in range(1, _MAX_BAND_HASHES + 1)
            if self._bands_needed(count) <= _MAX_BANDS
        )
        return self._bands_needed(hashes_per_band), hashes_per_band

    def posterior(self, n_matches: int, n_compared: int) -> float:
        """Return the probability that a pair meets the threshold, given its hash match count and a uniform prior."""
        threshold = self.percent / 100
        trials = n_compared + 1
        # The upper tail of the beta posterior equals the lower tail of this binomial distribution.
        terms = (
            math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
            for k in range(n_matches + 1)
        )
        return sum(terms)

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum cumulative hash matches to keep a pair after each batch. The miss probability is split across batches."""
        batch_miss_prob = self.miss_probability / BATCHES
        return [
            next(
                n_matches
                for n_matches in range(n_compared + 1)
                if self.posterior(n_matches, n_compared) >= batch_miss_prob
            )
            for n_compared in range(
                BATCH_HASHES, BATCHES * BATCH_HASHES + 1, BATCH_HASHES
            )
        ]


def shingle_sets(texts: pa.Array, shingle_words: int) -> Sequences:
    """Return each text's sorted, distinct shingle hashes. A non-empty text shorter than a shingle yields one hash."""
    words = hash_words(texts, NON_SPACE)
    is_shingle_start = words.room() >= shingle_words
    is_shingle_start[words.bounds[:-1][words.sizes > 0]] = True
    shingles = Sequences(hash_rows(words.ahead(shingle_words)), words.bounds).where(
        is_shingle_start
    )
    for start, end in pairwise(shingles.bounds.tolist()):
        shingles.values[start:end].sort()
    return shingles.where(np.not_equal(*shingles.ahead(2)))


def set_digests(sets: Sequences) -> pa.Array:
    """Return a 16-byte digest of each set. Equal sets have equal digests."""
    zero = np.zeros(1, np.uint64)
    sums = [
        np.diff(np.append(zero, np.cumsum(values))[sets.bounds])
        for values in (sets.values, mix64(sets.values))
    ]
    return pa.array([row.tobytes() for row in np.stack(sums, axis=1)], pa.binary())


def min_hashes(sets: Sequences, seeds: range) -> np.ndarray:
    """Compute MinHash signatures, with one row per hash function seed and one column per set. Empty sets get 0."""
    non_empty = np.flatnonzero(sets.sizes)
    starts = sets.bounds[non_empty]
    elements = (sets.values >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    multipliers = mix64(np.array(seeds, np.int64) + 1).astype(np.uint32) | np.uint32(1)
    signatures = np.zeros((len(seeds), len(sets.sizes)), np.uint64)
    permuted = np.empty_like(elements)
    for row, multiplier in zip(signatures, multipliers, strict=True):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(elements, multiplier, out=permuted), starts
        )
    return signatures


def band_keys(sets: Sequences, config: SimilarityConfig) -> np.ndarray:
    """Return each set's LSH bucket key for each band. The lowest six bits of a key hold the band index."""
    n_bands, hashes_per_band = config.banding
    signatures = min_hashes(sets, range(n_bands * hashes_per_band)).reshape(
        hashes_per_band, n_bands, -1
    )
    return hash_rows(list(signatures)).view(np.int64).T << 6 | np.arange(n_bands)


def pruning_signatures(sets: Sequences) -> np.ndarray:
    """Return signatures for pruning, one byte per hash. The hash functions differ from those used in banding to avoid bias."""
    first_seed = _MAX_BANDS * _MAX_BAND_HASHES
    return (
        mix64(min_hashes(sets, range(first_seed, first_seed + BATCHES * BATCH_HASHES)))
        .astype(np.uint8)
        .T
    )


def prune_candidates(
    left: np.ndarray,
    right: np.ndarray,
    signatures: np.ndarray,
    config: SimilarityConfig,
) -> np.ndarray:
    """Return the indices of candidate pairs that pass every batch of hash comparisons. Most are pruned by the first."""
    remaining = np.arange(len(left))
    matches = np.zeros(len(left), np.int64)
    for batch, min_matches in zip(
        np.hsplit(signatures, BATCHES), config.least_matches, strict=True
    ):
        matches = matches + np.count_nonzero(
            batch[left[remaining]] == batch[right[remaining]], axis=1
        )
        remaining = remaining[matches >= min_matches]
        matches = matches[matches >= min_matches]
    return remaining


def merge_linked(
    left: np.ndarray,
    right: np.ndarray,
    sets: Sequences,
    labels: np.ndarray,
    config: SimilarityConfig,
) -> np.ndarray:
    """Verify pairs by exact Jaccard similarity and assign each connected component its minimum label.

    Pairs already connected by their labels or by earlier pairs skip verification.
    """
    labels, sizes = labels.copy(), sets.sizes
    if not len(left):
        return labels
    distinct_shingles, shingle_ids = np.unique(sets.values, return_inverse=True)
    shingles_by_set = np.split(shingle_ids, sets.bounds[1:-1])
    in_left_set = np.zeros(len(distinct_shingles), np.int32)
    left_indices, group_starts = np.unique(left, return_index=True)
    for left_index, candidates in zip(
        left_indices, np.split(right, group_starts[1:]), strict=True
    ):
        candidates = candidates[labels[candidates] != labels[left_index]]
        if len(candidates):
            in_left_set[shingles_by_set[left_index]] = 1
            hits = in_left_set[
                np.concatenate([shingles_by_set[candidate] for candidate in candidates])
            ]
            in_left_set[shingles_by_set[left_index]] = 0
            intersection_sizes = np.add.reduceat(
                hits, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
            )
            matches = candidates[
                100 * intersection_sizes
                >= config.percent
                * (sizes[left_index] + sizes[candidates] - intersection_sizes)
            ]
            labels_to_merge = labels[np.append(matches, left_index)]
            labels[(labels[:, None] == labels_to_merge).any(axis=1)] = (
                labels_to_merge.min()
            )
    return labels
