"""Utilities for ragged arrays, runs of equal values and 64-bit fingerprints."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPANS_TYPE = "array<struct<start: int, end: int>>"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to offsets: the start of each group, followed by the end of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def positions_in_group(bounds: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its group."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values in each group. Empty groups sum to 0."""
    non_empty = np.flatnonzero(np.diff(bounds))
    sums = np.add.reduceat(values, bounds[non_empty])
    result = np.zeros((len(bounds) - 1, *values.shape[1:]), sums.dtype)
    result[non_empty] = sums
    return result


def group_fingerprints(items: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive fingerprint of each group of 64-bit items."""
    return group_sums(
        mix64(items + (positions_in_group(bounds).view(np.uint64) + 1) * GOLDEN), bounds
    )


def window_fingerprints(
    fingerprints: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Compute a rolling hash of each short window of fingerprints, in constant time per window. Windows may overlap.

    The hash is a polynomial modulo ``2 ** 64``, so collisions can be constructed for windows of about a thousand items.
    """
    powers = np.cumprod(np.full(len(fingerprints), GOLDEN))
    prefix_sums = np.zeros(len(fingerprints) + 1, np.uint64)
    np.cumsum(fingerprints * powers, out=prefix_sums[1:])
    shifted = (prefix_sums[end] - prefix_sums[start]) * powers[::-1][start]
    return shifted * np.uint64(pow(int(GOLDEN), -len(fingerprints), 1 << 64))


def build_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def unpack_list_array(column: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of a list column. Null lists are treated as empty."""
    return column.flatten(), sizes_to_bounds(
        column.value_lengths().fill_null(0).to_numpy()
    )


class Spans(NamedTuple):
    """Half-open intervals, grouped by the text they belong to."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    @classmethod
    def read(cls, column: pa.ListArray) -> Spans:
        spans, bounds = unpack_list_array(column)
        return cls(
            *(
                spans.field(name).to_numpy().astype(np.int64)
                for name in ("start", "end")
            ),
            bounds,
        )

    @classmethod
    def union(
        cls, text_idx: np.ndarray, start: np.ndarray, end: np.ndarray, n_texts: int
    ) -> Spans:
        """Merge overlapping and adjacent intervals within each text."""
        text_offset = text_idx.astype(np.int64) << 32
        start = np.sort(start + text_offset)
        end = np.sort(end + text_offset)
        is_gap = np.ones(len(start) + 1, bool)
        is_gap[1:-1] = start[1:] > end[:-1]
        start, end = start[is_gap[:-1]], end[is_gap[1:]]
        return cls(
            start & 0xFFFFFFFF,
            end & 0xFFFFFFFF,
            np.searchsorted(start >> 32, np.arange(n_texts + 1)),
        )

    @classmethod
    def windows(cls, bounds: np.ndarray, width: int) -> Spans:
        """Build sliding windows of ``width`` elements over each group. A shorter, non-empty group yields one window."""
        sizes = np.diff(bounds)
        counts = np.maximum(sizes - width + 1, np.minimum(sizes, 1))
        window_bounds = sizes_to_bounds(counts)
        start = np.arange(window_bounds[-1]) + np.repeat(
            bounds[:-1] - window_bounds[:-1], counts
        )
        return cls(
            start, start + np.repeat(np.minimum(sizes, width), counts), window_bounds
        )

    @property
    def owner(self) -> np.ndarray:
        return owners(self.bounds)

    def total_lengths(self) -> np.ndarray:
        return group_sums(self.end - self.start, self.bounds)

    def write(self) -> pa.ListArray:
        endpoints = [pa.array(self.start, pa.int32()), pa.array(self.end, pa.int32())]
        return build_list_array(
            pa.StructArray.from_arrays(endpoints, ["start", "end"]), self.bounds
        )
