"""Compressed integer sequences that support vectorised lookups without decompression.

Each sequence is stored as arrays of 64-bit words, which may be slices of a memory-mapped file.
"""

from __future__ import annotations

import numpy as np

from arealis.llm.kernels.arrays import sizes_to_bounds, run_bounds

_EACH_BYTE, _BYTE_TOPS = np.array([0x0101010101010101, 0x8080808080808080], np.uint64)
_BITS_OF_BYTES = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_NTH_ONE_OF_BYTE = np.argsort(1 - _BITS_OF_BYTES, axis=1, kind="stable").ravel()


class BitPackedArray:
    """Integers packed at the bit width their range requires. A two-word header stores the width and minimum value."""

    def __init__(self, words: np.ndarray):
        self.width, self._least = words[:2].view(np.int64).tolist()
        self._words = words[2:]

    @staticmethod
    def encode(values: np.ndarray, width: int | None = None) -> np.ndarray:
        min_value = int(values.min()) if width is None and len(values) else 0
        width = (
            (int(values.max(initial=min_value)) - min_value).bit_length()
            if width is None
            else width
        )
        packed = _pack_bits(
            (values - min_value).astype(np.uint64),
            np.arange(len(values)) * width,
            len(values) * width,
        )
        return np.concatenate(
            [np.array([width, min_value], np.int64).view(np.uint64), packed]
        )

    def at(self, index: np.ndarray) -> np.ndarray:
        bit_offset = index * self.width
        word_idx = bit_offset >> 6
        shift = (bit_offset & 63).view(np.uint64)
        raw_bits = self._words.take(word_idx) >> shift | self._words[1:].take(
            word_idx
        ) << 1 << (63 - shift)
        return (raw_bits.view(np.int64) & (1 << self.width) - 1) + self._least


class EliasFano:
    """A non-decreasing sequence encoded in about ``2 + log2(max / length)`` bits per value (Elias 1974, Fano 1971).

    The low bits of each value are bit-packed. The high bits are unary-coded: each bucket of values with the same high
    bits is written as a 0, followed by a 1 for each value in the bucket.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self._low, self._high = BitPackedArray(low), high
        self._ones_before = sizes_to_bounds(np.bitwise_count(high))
        self._zeros_before = 64 * np.arange(len(high) + 1) - self._ones_before

    @staticmethod
    def encode(values: np.ndarray) -> list[np.ndarray]:
        max_value = int(values.max(initial=0))
        width = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
        one_positions = (values >> width) + np.arange(1, len(values) + 1)
        high = _pack_bits(
            np.ones(len(values), np.uint64),
            one_positions,
            (max_value >> width) + len(values) + 1,
        )
        return [BitPackedArray.encode(values & (1 << width) - 1, width), high]

    def at(self, index: np.ndarray) -> np.ndarray:
        return (
            self._select(index, True) - index - 1
        ) << self._low.width | self._low.at(index)

    def successor(self, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value (its lower bound), and whether it is an exact match."""
        bucket = np.minimum(value >> self._low.width, self._zeros_before[-1] - 2)
        start, end = (
            self._select(zero_rank, False) - zero_rank
            for zero_rank in (bucket, bucket + 1)
        )
        low_bits = value & (1 << self._low.width) - 1
        found = np.zeros(len(value), bool)
        active = np.flatnonzero(start < end)
        while len(active):
            mid = (start[active] + end[active]) >> 1
            diff = self._low.at(mid) - low_bits[active]
            start[active] = np.where(diff < 0, mid + 1, start[active])
            end[active] = np.where(diff < 0, end[active], mid)
            found[active[diff == 0]] = True
            active = active[start[active] < end[active]]
        return start, found

    def _select(self, rank: np.ndarray, bit: bool) -> np.ndarray:
        """Return the position of the zero-based ``rank``-th occurrence of ``bit`` in the high bits (Vigna 2008)."""
        cumulative_counts = self._ones_before if bit else self._zeros_before
        word_idx = np.searchsorted(cumulative_counts, rank, "right") - 1
        word = self._high.take(word_idx) if bit else ~self._high.take(word_idx)
        rank = (rank - cumulative_counts.take(word_idx)).view(np.uint64)
        byte_sums = np.bitwise_count(word.view(np.uint8)).view(np.uint64) * _EACH_BYTE
        shift = (
            np.bitwise_count(
                (rank * _EACH_BYTE | _BYTE_TOPS) - byte_sums & _BYTE_TOPS
            ).astype(np.uint64)
            << 3
        )
        lookup_idx = (word >> shift & 255) << 3 | rank - (byte_sums << 8 >> shift & 255)
        return (
            (word_idx << 6)
            + shift.view(np.int64)
            + _NTH_ONE_OF_BYTE.take(lookup_idx.view(np.int64))
        )


def _pack_bits(values: np.ndarray, bit_offsets: np.ndarray, n_bits: int) -> np.ndarray:
    """Pack values into 64-bit words, with a trailing padding word. ``bit_offsets`` must be non-decreasing."""
    words = np.zeros(n_bits // 64 + 2, np.uint64)
    shift = (bit_offsets & 63).view(np.uint64)
    starts = run_bounds(bit_offsets >> 6)[:-1]
    words[bit_offsets[starts] >> 6] = np.bitwise_or.reduceat(values << shift, starts)
    words[(bit_offsets[starts] >> 6) + 1] |= np.bitwise_or.reduceat(
        values >> 1 >> (63 - shift), starts
    )
    return words
