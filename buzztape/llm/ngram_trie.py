"""One shard of a language model: an Elias-Fano trie (Pibiri and Venturini, 2017) in a memory-mapped file.

The first level lists the shard's words. Each subsequent level holds the n-grams of one order, sorted by
context and then by last word. ``pointers`` holds the start offset of each context's successors. In ``words``,
every successor is offset by the last value before its context's range. This makes the whole level
monotonically increasing, so a single successor search finds a word within a context.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

from buzztape.llm.succinct import EliasFano, PackedInts
from buzztape.llm.tokens import distinct, distinct_by_sort


class Level(NamedTuple):
    """A trie level: the n-grams of one order above unigrams, with pointers from the previous level."""

    pointers: EliasFano
    backoffs: PackedInts
    words: EliasFano
    gains: PackedInts

    @classmethod
    def of(
        cls,
        parents: np.ndarray,
        words: np.ndarray,
        gains: np.ndarray,
        backoffs: np.ndarray,
    ) -> Self:
        """Encode n-grams sorted by parent and word. ``backoffs`` has one entry per node of the previous level."""
        pointers = np.searchsorted(parents, np.arange(len(backoffs) + 1))
        widths = np.where(
            np.diff(pointers) > 0, np.append(0, words + 1)[pointers[1:]], 0
        )
        offset_words = (np.cumsum(widths) - widths)[parents] + words + 1
        # The leading 0 is the base offset of the first range.
        sequence = EliasFano.of(np.append(0, offset_words))
        return cls(
            EliasFano.of(pointers),
            PackedInts.of(backoffs),
            sequence,
            PackedInts.of(gains),
        )

    def step(
        self, parents: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the child node and gain for each (parent, word) pair, or -1 and the parent's backoff if absent."""
        contexts, context_indices = distinct_by_sort(parents)
        starts = self.pointers.at(contexts)
        ends = self.pointers.at(contexts + 1)
        targets = self.words.at(starts)[context_indices] + words + 1
        candidates = np.flatnonzero(
            (words >= 0) & (targets <= self.words.at(ends)[context_indices])
        )
        unique_targets, target_indices = distinct_by_sort(targets[candidates])
        positions, is_match = self.words.successors(unique_targets)
        nodes = np.full(len(parents), -1)
        nodes[candidates] = np.where(is_match, positions - 1, -1)[target_indices]
        values = self.backoffs.at(contexts)[context_indices]
        found = np.flatnonzero(nodes >= 0)
        values[found] = self.gains.at(nodes[found])
        return nodes, values


class Trie(NamedTuple):
    """An n-gram trie: unigrams with exact counts and quantised log probabilities, plus the higher-order levels."""

    vocabulary: np.ndarray
    counts: PackedInts
    gains: PackedInts
    levels: list[Level]

    @classmethod
    def of(
        cls,
        ngrams: np.ndarray,
        counts: np.ndarray,
        gains: np.ndarray,
        backoffs: np.ndarray,
    ) -> Self:
        """Build a trie from one zero-padded column of word ids per n-gram. Every n-gram prefix must be included.

        The values of duplicate n-grams are summed.
        """
        vocabulary, local_ids = distinct(np.append(ngrams, 0))
        local_ids = local_ids[:-1].reshape(ngrams.shape)
        orders = np.count_nonzero(ngrams, axis=0)
        nodes, level_size = local_ids[0].copy(), len(vocabulary)

        def sum_by_node(values: np.ndarray, order: int) -> np.ndarray:
            totals = np.zeros(level_size, np.int64)
            np.add.at(totals, nodes[orders == order], values[orders == order])
            return totals

        trie = cls(
            vocabulary,
            PackedInts.of(sum_by_node(counts, 1)),
            PackedInts.of(sum_by_node(gains, 1)),
            [],
        )
        for order in range(2, len(ngrams) + 1):
            parent_backoffs = sum_by_node(backoffs, order - 1)
            has_word = orders >= order
            edges, nodes[has_word] = distinct(
                nodes[has_word] * len(vocabulary) + local_ids[order - 1, has_word]
            )
            level_size = len(edges)
            trie.levels.append(
                Level.of(
                    *np.divmod(edges, len(vocabulary)),
                    sum_by_node(gains, order),
                    parent_backoffs,
                )
            )
        return trie

    def walk(
        self, paths: Sequence[np.ndarray], unknown_gain: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each zero-padded path of word ids, its first word's count and the sum of the values along it."""
        unique_words, word_indices = distinct(paths[0])
        local_ids = self._local(unique_words)
        counts = self.counts.at(np.maximum(local_ids, 0))
        totals = np.where(
            counts > 0, self.gains.at(np.maximum(local_ids, 0)), unknown_gain
        )[word_indices]
        nodes = local_ids[word_indices]
        active_paths = np.arange(len(word_indices))
        for level, next_words in zip(self.levels, paths[1:], strict=True):
            still_active = np.flatnonzero(
                (nodes >= 0) & (next_words[active_paths] != 0)
            )
            active_paths = active_paths[still_active]
            unique_words, next_word_indices = distinct(next_words[active_paths])
            nodes, values = level.step(
                nodes[still_active], self._local(unique_words)[next_word_indices]
            )
            totals[active_paths] += values
        return counts[word_indices], totals

    def _local(self, words: np.ndarray) -> np.ndarray:
        """Return each word's index in the vocabulary, or -1 if absent."""
        indices = np.searchsorted(self.vocabulary, words, "right") - 1
        return np.where(self.vocabulary[indices] == words, indices, -1)

    def save(self, uri: str) -> int:
        """Write to a temporary file and rename it, so that task retries are safe. Returns the size in bytes."""
        arrays = list(_flatten_arrays(self))
        header = np.array([len(self.levels), len(arrays), *map(len, arrays)], "<i8")
        file_system, path = FileSystem.from_uri(uri)
        temp_path = f"{path}.{uuid4().hex}"
        with file_system.open_output_stream(temp_path, compression=None) as file:
            size = sum(file.write(array.tobytes()) for array in [header, *arrays])
        file_system.move(temp_path, path)
        return size

    @classmethod
    def open(cls, uri: str) -> Self:
        """Memory-map a trie from a mounted file system, or fetch it from remote storage. Nothing is decoded."""
        file_system, path = FileSystem.from_uri(uri)
        is_local = isinstance(file_system, LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        ) as file:
            data = np.frombuffer(file.read_buffer(), "<i8")
        n_levels, n_arrays = data[:2]
        arrays = iter(np.split(data[2 + n_arrays :], np.cumsum(data[2 : 2 + n_arrays])))
        unigrams = next(arrays), PackedInts.read(arrays), PackedInts.read(arrays)
        field_types = EliasFano, PackedInts, EliasFano, PackedInts
        return cls(
            *unigrams,
            [
                Level(*[field_type.read(arrays) for field_type in field_types])
                for _ in range(n_levels)
            ],
        )


def _flatten_arrays(nested: np.ndarray | Sequence) -> Iterator[np.ndarray]:
    if isinstance(nested, np.ndarray):
        yield nested
    else:
        for part in nested:
            yield from _flatten_arrays(part)
