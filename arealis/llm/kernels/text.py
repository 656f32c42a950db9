"""Vectorised tokenisation and fingerprinting for a batch of texts stored in a single UTF-8 buffer."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from arealis.llm.kernels.arrays import (
    GOLDEN,
    Spans,
    sizes_to_bounds,
    group_fingerprints,
    mix64,
    positions_in_group,
    run_bounds,
)

SLICE_BYTES = 1 << 18

# Lookup tables from byte value to character class. A word is a run of bytes of the same non-zero class.
NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
ALPHANUMERIC_OR_MARKS = bytes(a + b for a, b in zip(NOT_SPACE, ALPHANUMERIC))

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def iter_text_slices(column: pa.Array) -> Iterator[slice]:
    """Split a text column at row boundaries into slices sized to fit the CPU cache."""
    starts = _get_offsets(column.cast(pa.large_binary()))[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise(run_bounds(starts // SLICE_BYTES).tolist())
    )


def _get_offsets(column: pa.LargeBinaryArray) -> np.ndarray:
    return np.frombuffer(column.buffers()[1], np.int64)[
        column.offset : column.offset + len(column) + 1
    ]


class TextBatch(NamedTuple):
    """Concatenated texts, where text ``i`` is ``raw[offsets[i]:offsets[i + 1]]``. Positions are byte offsets into ``raw``."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def read(cls, column: pa.Array | list[str | None]) -> TextBatch:
        """Build a batch from a text column, treating nulls as empty strings."""
        column = pa.array(column, pa.string()) if isinstance(column, list) else column
        column = column.cast(pa.large_binary()).fill_null(b"")
        offsets = _get_offsets(column)
        return cls(
            bytes(memoryview(column.buffers()[2] or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8)

    def lower(self) -> TextBatch:
        """Lowercase ASCII letters only, so that byte offsets are preserved."""
        return TextBatch(self.raw.lower(), self.offsets)

    def words(self, class_table: bytes = NOT_SPACE) -> Spans:
        byte_classes = np.frombuffer(self.raw.translate(class_table), np.uint8)
        is_boundary = np.empty(len(byte_classes) + 1, bool)
        np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
        is_boundary[self.offsets] = True
        in_word = byte_classes != 0
        start = np.flatnonzero(is_boundary[:-1] & in_word)
        return Spans(
            start,
            np.flatnonzero(is_boundary[1:] & in_word) + 1,
            np.searchsorted(start, self.offsets),
        )

    def octets(self) -> np.ndarray:
        """Return the eight bytes starting at each position as a little-endian uint64."""
        return np.ndarray(len(self.raw), "<u8", self.raw + bytes(8), strides=(1,))

    def fingerprints(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return a 64-bit fingerprint of each byte range. Ranges must be non-empty."""
        chunks, length = self.octets(), end - start
        hashes = (chunks[start] & _LOW_BYTE_MASKS[np.minimum(length, 8)]) + length.view(
            np.uint64
        ) * GOLDEN
        long_idx = np.flatnonzero(length > 8)
        n_extra_chunks = (length[long_idx] - 1) >> 3
        bounds = sizes_to_bounds(n_extra_chunks)
        chunk_starts = np.minimum(
            np.repeat(start[long_idx] + 8, n_extra_chunks)
            + 8 * positions_in_group(bounds),
            np.repeat(end[long_idx] - 8, n_extra_chunks),
        )
        hashes[long_idx] += group_fingerprints(chunks[chunk_starts], bounds)
        return mix64(hashes)

    def word_fingerprints(
        self, class_table: bytes = NOT_SPACE
    ) -> tuple[np.ndarray, Spans]:
        """Return the fingerprints of the lowercased words, along with their spans."""
        words = self.words(class_table)
        return self.lower().fingerprints(words.start, words.end), words

    def in_characters(self, spans: Spans) -> Spans:
        """Convert byte spans to code point spans, relative to the start of the text that contains them."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_start, start, end = (
            positions - np.searchsorted(continuations, positions)
            for positions in (self.offsets[spans.owner], spans.start, spans.end)
        )
        return Spans(start - text_start, end - text_start, spans.bounds)
