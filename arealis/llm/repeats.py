"""Corpus-wide self-join on fingerprints, shared by the deduplication operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from arealis.llm.documents import DOC_KEY_COLUMNS, Columns
from arealis.llm.exchange import (
    Batches,
    group_into_blocks,
    choose_bucket_count,
    filter_by_bucket,
)
from arealis.llm.kernels.arrays import run_bounds
from arealis.llm.kernels.text import TextBatch, iter_text_slices
from arealis.llm.staging import stage_in_waves

_ENTRY_FIELDS = [
    ("key", "u8"),
    ("doc", "i8"),
    ("variant", "i4"),
    ("count", "u4"),
    ("is_first", "?"),
]


class DuplicateEntries(NamedTuple):
    """A batch of entries whose ``key`` occurs more than once in the corpus, grouped by document.

    In addition to its own fields, each entry has the ``count`` of its key and an ``is_first`` flag that marks the first
    occurrence in the corpus.
    """

    entries: np.ndarray
    bounds: np.ndarray

    def keys(self, indices: np.ndarray | slice | None = None) -> Columns:
        """Return the document keys of the entries at ``indices``, or one key per document by default."""
        return {
            name: self.entries[name][self.bounds[:-1] if indices is None else indices]
            for name in DOC_KEY_COLUMNS
        }


def find_duplicate_entries(
    texts_df: DataFrame,
    extract_entries: Callable[..., tuple[np.ndarray, Columns]],
    fields: Sequence[str],
    build_output: Callable[[DuplicateEntries], Columns],
    output_schema: str,
    n_entries: float,
    waves: int = 1,
) -> DataFrame:
    """Find all entries whose fingerprint occurs more than once, apply ``build_output`` to them and stage the result.

    ``texts_df`` must have the document key and ``text``; any other columns are passed to ``extract_entries`` as extra
    arguments. ``extract_entries`` returns each entry's text index, and the entries in text order: a 64-bit ``key`` and
    the integer ``fields``. ``build_output`` returns the document key and the columns in the DDL string
    ``output_schema``. ``n_entries`` is an estimate used to choose the bucket count.

    Blocks are pre-aggregated map-side into one representative entry (a delegate) per key, with a count, so even a hot
    key adds only one record per block to its bucket. Unique entries are then dropped. Each of the ``waves`` scans all
    texts, but shuffles and outputs only one key range. A document with duplicate rows may be output more than once.
    """
    dtype = np.dtype(_ENTRY_FIELDS + [(name, "i4") for name in fields])
    extra_columns = [
        name for name in texts_df.columns if name not in (*DOC_KEY_COLUMNS, "text")
    ]
    n_buckets = choose_bucket_count(texts_df.sparkSession, n_entries / waves)

    def read_entries(batches: Batches, wave: int) -> Iterator[np.ndarray]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        ):
            text_idx, columns = extract_entries(
                TextBatch.read(rows["text"]), *(rows[name] for name in extra_columns)
            )
            wave_entry_idx = np.flatnonzero(
                (columns["key"] >> 48) * waves >> 16 == wave
            )
            entries = np.zeros(len(wave_entry_idx), dtype)
            for name, values in columns.items():
                entries[name] = values[wave_entry_idx]
            for name in DOC_KEY_COLUMNS:
                entries[name] = rows[name].to_numpy()[text_idx[wave_entry_idx]]
            yield entries

    def run_wave(wave: int) -> DataFrame:
        def map_to_buckets(
            batches: Batches,
        ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            for block in group_into_blocks(read_entries(batches, wave)):
                delegates, local_duplicates = _pre_aggregate_block(
                    np.frombuffer(b"".join(block), dtype)
                )
                yield delegates["key"] % n_buckets, delegates, local_duplicates

        def finalise_block(
            local_duplicates: np.ndarray, delegates: np.ndarray
        ) -> Columns:
            return build_output(_propagate_counts(delegates, local_duplicates))

        return filter_by_bucket(
            texts_df.sortWithinPartitions(*DOC_KEY_COLUMNS),
            map_to_buckets,
            dtype,
            _mark_duplicate_keys,
            finalise_block,
            f"doc long, variant int, {output_schema}",
        )

    return stage_in_waves(run_wave, waves)


def _group_by_key(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.ascontiguousarray(entries["key"])
    order = np.argsort(keys)
    return order, run_bounds(keys[order])


def _pre_aggregate_block(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split a block into delegates (the first entry per key, with its count in the block) and local duplicates."""
    order, bounds = _group_by_key(entries)
    counts = np.zeros(len(entries), np.uint32)
    counts[np.minimum.reduceat(order, bounds[:-1])] = np.diff(bounds)
    delegates = entries.compress(counts > 0)
    delegates["count"] = counts[counts > 0]
    return delegates, entries.compress(counts == 0)


def _mark_duplicate_keys(delegates: np.ndarray) -> np.ndarray:
    """Set the total ``count`` and ``is_first`` in place on the delegates of duplicate keys, and return their indices."""
    order, bounds = _group_by_key(delegates)
    totals = np.repeat(
        np.add.reduceat(delegates["count"][order], bounds[:-1], dtype=np.int64),
        np.diff(bounds),
    )
    order = order[totals > 1]
    totals = totals[totals > 1]
    bounds = run_bounds(delegates["key"][order])
    is_first = np.ones(len(order), bool)
    for name in DOC_KEY_COLUMNS:
        values = np.where(
            is_first, delegates[name][order], np.iinfo(delegates.dtype[name]).max
        )
        is_first &= values == np.repeat(
            np.minimum.reduceat(values, bounds[:-1]), np.diff(bounds)
        )
    delegates["count"][order] = np.minimum(totals, np.iinfo(np.uint32).max)
    delegates["is_first"][order] = is_first
    return np.sort(order)


def _propagate_counts(
    delegates: np.ndarray, local_duplicates: np.ndarray
) -> DuplicateEntries:
    """Propagate ``count`` and ``is_first`` from the delegates to the entries removed by pre-aggregation."""
    delegates = delegates.take(np.argsort(delegates["key"]))
    matched_delegates = delegates.take(
        np.searchsorted(np.ascontiguousarray(delegates["key"]), local_duplicates["key"])
    )
    local_duplicates["count"], local_duplicates["is_first"] = (
        matched_delegates["count"],
        matched_delegates["is_first"],
    )
    # A local duplicate keeps is_first only if it is an exact copy of its delegate, i.e. it comes from a duplicate row.
    local_duplicates["is_first"] &= local_duplicates == matched_delegates
    entries = np.concatenate([delegates, local_duplicates])
    entries = entries.take(np.lexsort([entries["variant"], entries["doc"]]))
    return DuplicateEntries(entries, run_bounds(entries["doc"], entries["variant"]))
