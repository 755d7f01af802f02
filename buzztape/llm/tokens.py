"""Tokenise batches of texts and hash the words without allocating a Python object per word.

Words and n-grams are compared by 64-bit hashes, so any given pair collides with a probability of
about 1 in 10^19.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# An alphabet maps each byte to a character class. A word is a run of bytes of the same non-zero class.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
WORDS_AND_SYMBOLS = bytes(
    non_space + alnum for non_space, alnum in zip(NON_SPACE, ALPHANUMERIC, strict=True)
)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Sequences(NamedTuple):
    """A ragged array with one sequence per text: text ``i`` maps to ``values[bounds[i] : bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def room(self) -> np.ndarray:
        """Return the number of values remaining in the text at each position, including the current one."""
        return np.repeat(self.bounds[1:], self.sizes) - np.arange(len(self.values))

    def ahead(self, width: int) -> list[np.ndarray]:
        """Return the window of ``width`` values starting at each position as columns, zero-padded past a text's end."""
        remaining = self.room()
        return [
            self.values,
            *(
                np.roll(self.values, -offset) * (remaining > offset)
                for offset in range(1, width)
            ),
        ]

    def where(self, mask: np.ndarray) -> "Sequences":
        """Filter the values by a Boolean mask."""
        indices = np.flatnonzero(mask)
        return Sequences(self.values[indices], np.searchsorted(indices, self.bounds))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = values.view(np.uint64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Hash each row of equally shaped 64-bit columns. The hash depends on column order."""
    combined = columns[0].view(np.uint64)
    for column in columns[1:]:
        combined = combined * _GOLDEN_RATIO + column.view(np.uint64)
    return mix64(combined)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the inverse indices, deduplicating before sorting."""
    codes, uniques = pd.factorize(values)
    order = np.argsort(uniques)
    ranks = np.empty(len(uniques), np.int64)
    ranks[order] = np.arange(len(uniques))
    return uniques[order], ranks[codes]


def distinct_by_sort(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``distinct`` by sorting, for non-negative values with few duplicates.

    Packs each value and its index into one sort key, falling back to ``distinct`` if they do not fit.
    """
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        return distinct(values)
    sort_keys = values << index_bits
    sort_keys |= np.arange(len(values))
    sort_keys.sort()
    order = sort_keys & (2**index_bits - 1)
    sort_keys >>= index_bits
    is_run_start = np.ones(len(values), bool)
    inverse = np.empty(len(values), np.int64)
    is_run_start[1:] = sort_keys[1:] != sort_keys[:-1]
    inverse[order] = np.cumsum(is_run_start) - 1
    return sort_keys.compress(is_run_start), inverse


def slice_by_bytes(texts: pa.Array, max_bytes: int = 2**19) -> Iterator[slice]:
    """Split a batch into slices of about ``max_bytes`` to bound memory use. Individual texts are never split."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    return (
        slice(start, end)
        for start, end in pairwise(run_bounds(ends // max_bytes).tolist())
    )


def pieces(
    batches: Iterator[pa.RecordBatch], max_bytes: int = 2**19
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into chunks with about ``max_bytes`` in the ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], max_bytes)
    )


def hash_words(texts: pa.Array, alphabet: bytes, keep_case: bool = False) -> Sequences:
    """Hash the words of each text, lower-casing A-Z unless ``keep_case`` is set. A null text has no words."""
    encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    data = b" ".join([b"", *encoded, b" " * 8])
    classes = np.frombuffer(data.translate(alphabet), np.uint8)
    bounds = run_bounds(classes)
    word_runs = np.flatnonzero(classes[bounds[:-1]] != 0)
    starts = bounds[word_runs]
    hashes = _hash_spans(
        data if keep_case else data.lower(), starts, bounds[word_runs + 1] - starts
    )
    return Sequences(
        hashes,
        np.searchsorted(starts, np.cumsum([1, *(len(text) + 1 for text in encoded)])),
    )


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte spans in eight-byte blocks. Most words need only one read."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(blocks[starts] & _LOW_BYTES[np.minimum(lengths, 8)])
    long_words = np.flatnonzero(lengths > 8)
    extra_reads = (lengths[long_words] - 1) // 8
    read_starts = np.cumsum(extra_reads) - extra_reads
    word_indices = np.repeat(long_words, extra_reads)
    offsets = 8 * (
        np.arange(len(word_indices)) - np.repeat(read_starts, extra_reads) + 1
    )
    tail_blocks = (
        blocks[starts[word_indices] + offsets]
        & _LOW_BYTES[np.minimum(lengths[word_indices] - offsets, 8)]
    )
    hashes[long_words] += np.add.reduceat(
        hash_rows([offsets, tail_blocks]), read_starts
    )
    return hash_rows([lengths, hashes])
