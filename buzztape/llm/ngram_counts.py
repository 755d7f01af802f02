"""N-gram counts for one shard of a language model, persisted between training steps."""

from collections.abc import Sequence
from io import BytesIO
from typing import NamedTuple, Self
from uuid import uuid4

import numpy as np
from pyarrow.fs import FileSystem

from buzztape.llm.ngram_trie import Level, Trie
from buzztape.llm.succinct import PackedInts, decode_varints, encode_varints
from buzztape.llm.tokens import distinct, distinct_by_sort


class NgramCounts(NamedTuple):
    """A prefix tree with one level of sorted ``edges`` and their ``counts`` per n-gram length.

    An edge is encoded as its context's index in the previous level * vocabulary size + its last word's index.
    """

    vocabulary: np.ndarray
    edges: list[np.ndarray]
    counts: list[np.ndarray]

    @classmethod
    def of(cls, paths: np.ndarray, weights: np.ndarray) -> Self:
        """Count the prefixes of ``paths``, which has one zero-padded column of word ids per path."""
        vocabulary, local_ids = distinct(np.append(paths, 0))
        tree = cls(vocabulary, [], [])
        nodes = np.zeros(len(weights), np.int64)
        for words in local_ids[:-1].reshape(paths.shape):
            has_word = words != 0
            edges, nodes[has_word] = distinct_by_sort(
                (nodes * len(vocabulary) + words)[has_word]
            )
            tree.edges.append(edges)
            tree.counts.append(
                np.bincount(nodes[has_word], weights[has_word]).astype(np.int64)
            )
        return tree

    def contexts(self, length: int) -> np.ndarray:
        """Return, for each n-gram of this length, the index of its context in the previous level."""
        return self.edges[length - 1] // len(self.vocabulary)

    def suffixes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct suffixes of n-grams of this length as columns of word ids, and each n-gram's column."""
        vocab_size, columns, nodes = len(self.vocabulary), [], slice(None)
        for level in reversed(self.edges[1:length]):
            edges = level[nodes]
            nodes = edges // vocab_size
            columns.insert(0, edges - nodes * vocab_size)
        suffixes, suffix_indices = [], 0
        for words in columns:
            edges, suffix_indices = distinct_by_sort(
                suffix_indices * vocab_size + words
            )
            nodes = edges // vocab_size
            suffixes = [
                *(previous[nodes] for previous in suffixes),
                self.vocabulary[edges - nodes * vocab_size],
            ]
        return np.stack(suffixes), suffix_indices

    def find(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the indices of same-length n-grams in their level. All of them must be present in this tree."""
        nodes = 0
        for edges, words in zip(self.edges, ngrams, strict=False):
            nodes = np.searchsorted(
                edges,
                nodes * len(self.vocabulary) + np.searchsorted(self.vocabulary, words),
            )
        return nodes

    def as_trie(
        self, gains: Sequence[np.ndarray], backoffs: Sequence[np.ndarray], above: float
    ) -> Trie:
        """Build a trie of all unigrams and the longer n-grams whose count exceeds ``above``.

        ``gains`` and ``backoffs`` hold the node values for each level.
        """
        nodes = self.edges[0]
        level_size = len(self.vocabulary)
        retained = slice(None)
        unigram_values = np.zeros((2, level_size), np.int64)
        unigram_values[:, nodes] = self.counts[0], gains[0]
        trie = Trie(self.vocabulary, *map(PackedInts.of, unigram_values), [])
        for level in range(1, len(self.edges)):
            # A hot context needs its backoff even in a shard that holds none of its successors.
            parent_backoffs = np.zeros(level_size, np.int64)
            parent_backoffs[nodes[retained]] = backoffs[level - 1][retained]
            retained = self.counts[level] > above
            contexts, words = np.divmod(
                self.edges[level][retained], len(self.vocabulary)
            )
            trie.levels.append(
                Level.of(
                    nodes[contexts], words, gains[level][retained], parent_backoffs
                )
            )
            nodes = np.cumsum(retained) - 1
            level_size = len(words)
        return trie

    def save(self, uri: str) -> None:
        """Write the tree, delta-encoding its sorted sequences."""
        deltas = [
            np.diff(values, prepend=0) for values in [self.vocabulary, *self.edges]
        ]
        save_arrays(
            uri, [encode_varints(values)[0] for values in [*deltas, *self.counts]]
        )

    @classmethod
    def load(cls, uri: str, max_length: int) -> Self:
        """Load the levels of a saved tree for n-grams up to ``max_length``."""
        vocabulary, *levels = load_arrays(uri)
        sequences = [
            np.cumsum(decode_varints(deltas))
            for deltas in [vocabulary, *levels[:max_length]]
        ]
        return cls(
            sequences[0],
            sequences[1:],
            list(map(decode_varints, levels[len(levels) // 2 :][:max_length])),
        )


def save_arrays(uri: str, arrays: Sequence[np.ndarray]) -> None:
    """Write arrays to a compressed temporary file and rename it, so that task retries are safe."""
    np.savez(buffer := BytesIO(), *arrays)
    file_system, path = FileSystem.from_uri(uri)
    temp_path = f"{path}.{uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression="zstd") as file:
        file.write(buffer.getvalue())
    file_system.move(temp_path, path)


def load_arrays(uri: str) -> list[np.ndarray]:
    """Load the arrays written by ``save_arrays``."""
    file_system, path = FileSystem.from_uri(uri)
    with file_system.open_input_stream(path, compression="zstd") as file:
        return list(np.load(BytesIO(file.read())).values())
