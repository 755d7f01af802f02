"""Succinct integer sequences that support vectorised lookups without decompression."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

_ONE = np.uint64(1)
# Lookup table for the position of the n-th set bit in each byte value.
_SELECT_IN_BYTE = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
).astype(np.uint8)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, zero-padded so that reading just past the end is safe."""
    packed = np.packbits(bits, bitorder="little")
    return np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).view("<u8")


class PackedInts(NamedTuple):
    """Integers bit-packed at the smallest width for their range. ``header`` holds the width and minimum value."""

    header: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Self:
        """Pack signed values."""
        min_value, max_value = (
            (int(values.min()), int(values.max())) if len(values) else (0, 0)
        )
        width = (max_value - min_value).bit_length()
        octets = (values - min_value).astype("<i8").view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(octets[:, : (width + 7) // 8], axis=1, bitorder="little")[
            :, :width
        ]
        return cls(np.array([width, min_value]), _pack_bits(bits))

    @classmethod
    def read(cls, arrays: Iterator[np.ndarray]) -> Self:
        """Wrap stored arrays without copying them."""
        return cls(next(arrays), next(arrays).view("<u8"))

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        width, min_value = self.header.tolist()
        bit_offset = indices * width
        word_index = bit_offset >> 6
        shift = (bit_offset & 63).view(np.uint64)
        bits = (self.words[word_index] >> shift) | (
            self.words[word_index + 1] << _ONE << (np.uint64(63) - shift)
        )
        return (bits & np.uint64(2**width - 1)).view(np.int64) + min_value


class EliasFano(NamedTuple):
    """Elias-Fano encoding of n non-decreasing values below u, using about 3 + log2(u / n) bits per value.

    The low bits of the values are packed contiguously. Value i sets bit ``high part + i`` of ``high``,
    so zeros separate values with different high parts. ``ones`` counts the set bits before each word.
    ``header`` holds the length, the number of low bits and the last value.
    """

    header: np.ndarray
    high: np.ndarray
    ones: PackedInts
    low: PackedInts

    @classmethod
    def of(cls, values: np.ndarray) -> Self:
        """Encode non-negative, non-decreasing values."""
        size = len(values)
        max_value = int(values[-1]) if len(values) else 0
        low_bits = max((max_value // max(size, 1)).bit_length() - 1, 0)
        bits = np.zeros((max_value >> low_bits) + size + 1, bool)
        bits[(values >> low_bits) + np.arange(size)] = True
        high = _pack_bits(bits)
        low = values & (2**low_bits - 1)
        ones = np.cumsum(np.bitwise_count(high), dtype=np.int64) - np.bitwise_count(
            high
        )
        return cls(
            np.array([size, low_bits, max_value]),
            high,
            PackedInts.of(ones),
            PackedInts.of(low),
        )

    @classmethod
    def read(cls, arrays: Iterator[np.ndarray]) -> Self:
        """Wrap stored arrays without copying them."""
        return cls(
            next(arrays),
            next(arrays).view("<u8"),
            PackedInts.read(arrays),
            PackedInts.read(arrays),
        )

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        return (self._select(indices, bit=1) - indices) << self.header[1] | self.low.at(
            indices
        )

    def successors(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether that value is an exact match."""
        size, low_bits, max_value = self.header.tolist()
        clamped = np.minimum(targets, max_value)
        high_parts = clamped >> low_bits
        low_parts = clamped & (2**low_bits - 1)
        starts = np.where(
            high_parts > 0,
            self._select(np.maximum(high_parts - 1, 0), bit=0) - high_parts + 1,
            0,
        )
        bucket_ends = self._select(high_parts, bit=0) - high_parts
        ends = bucket_ends.copy()
        active = np.flatnonzero(starts < ends)
        while len(active):
            middle = (starts[active] + ends[active]) // 2
            below_target = self.low.at(middle) < low_parts[active]
            starts[active[below_target]] = middle[below_target] + 1
            ends[active[~below_target]] = middle[~below_target]
            active = active[starts[active] < ends[active]]
        is_match = (targets <= max_value) & (starts < bucket_ends)
        is_match[is_match] = self.low.at(starts[is_match]) == low_parts[is_match]
        return np.where(targets <= max_value, starts, size), is_match

    def _select(self, ranks: np.ndarray, bit: int) -> np.ndarray:
        """Return the position in ``high`` of the occurrence of ``bit`` with each zero-based rank."""
        word_indices = np.arange(len(self.high))
        prefix_counts = (
            self.ones.at(word_indices)
            if bit
            else 64 * word_indices - self.ones.at(word_indices)
        )
        target_word = np.searchsorted(prefix_counts, ranks, "right") - 1
        bits = self.high[target_word] if bit else ~self.high[target_word]
        remaining_rank = (ranks - prefix_counts[target_word]).astype(np.uint8)
        position = 64 * target_word
        for width in (32, 16, 8):
            lower_count = np.bitwise_count(bits & np.uint64(2**width - 1))
            in_upper_half = remaining_rank >= lower_count
            remaining_rank -= lower_count * in_upper_half
            shift = in_upper_half * np.uint8(width)
            bits, position = bits >> shift, position + shift
        return position + _SELECT_IN_BYTE[bits.astype(np.uint8), remaining_rank]


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative integers as base-128 varints.

    Returns the encoded bytes and an array of each value's start offset, followed by the total length.
    """
    lengths = np.uint8(1) + (values >= 2**7) + (values >= 2**14)
    large_indices = np.flatnonzero(values >= 2**21)
    lengths[large_indices] += np.searchsorted(
        128 ** np.arange(3, 9), values[large_indices], "right"
    ).astype(np.uint8)
    bounds = np.append(0, np.cumsum(lengths, dtype=np.int64))
    encoded = np.empty(bounds[-1], np.uint8)
    offsets = bounds[:-1]
    while len(values):
        has_more = values > 127
        encoded[offsets] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        values = values[pending] >> 7
        offsets = offsets[pending] + 1
    return encoded, bounds


def decode_varints(encoded: np.ndarray) -> np.ndarray:
    """Decode the bytes produced by ``encode_varints``."""
    offsets = np.append(0, np.flatnonzero(encoded < 128) + 1)[:-1]
    octets = encoded[offsets]
    values = (octets & 127).astype(np.int64)
    pending = np.flatnonzero(octets > 127)
    offsets, shift = offsets[pending] + 1, 7
    while len(pending):
        octets = encoded[offsets]
        values[pending] |= (octets & 127).astype(np.int64) << shift
        continued = np.flatnonzero(octets > 127)
        pending = pending[continued]
        offsets = offsets[continued] + 1
        shift = shift + 7
    return values
