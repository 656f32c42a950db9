"""Exact substring deduplication (Lee et al. 2022) using distributed prefix doubling (Manber and Myers 1993).

The suffix array is sparse. Suffixes start at content-defined anchors, so identical strings have anchors at the same
offsets (Kempa and Kociumaka 2019). Every threshold-length window maps to one anchor near its start, and contains that
anchor's seed: the first half-threshold bytes of its suffix.

1. Rank suffixes by seed and drop the unique ones.
2. In each iteration, pair a suffix's rank with the rank 1, 2, 4, ... anchors ahead, then sort and re-rank the pairs.
   A suffix is done once it is unique or its duplicated prefix reaches the threshold.
3. Those prefixes end on seed boundaries, so an exact check extends each duplicate span to its exact byte offsets.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    inline,
    lead,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from arealis.llm.documents import (
    DOC_KEY_COLUMNS,
    Columns,
    annotate_documents,
    select_keyed_text,
    total_text_bytes,
)
from arealis.llm.kernels.arrays import (
    GOLDEN,
    SPANS_TYPE,
    Spans,
    sizes_to_bounds,
    mix64,
    owners,
    positions_in_group,
    run_bounds,
    window_fingerprints,
)
from arealis.llm.kernels.text import TextBatch
from arealis.llm.repeats import DuplicateEntries, find_duplicate_entries
from arealis.llm.staging import stage, stage_with_metrics
from arealis.operators.joins import join_null_safe

MIN_THRESHOLD = 16

_ANCHOR_FIELDS = ["number", "start", "first_window", "n_windows"]
_BYTE_FINGERPRINTS = mix64(np.arange(1, 257, dtype=np.uint64))


def remove_repeated_bytes(
    docs: DataFrame, threshold: int = 200, waves: int = 2
) -> DataFrame:
    """Remove every byte covered by a ``threshold``-byte substring that also occurs elsewhere in the corpus.

    Texts are treated as UTF-8, and substrings never cross document boundaries. Duplicates are detected on the original
    input, and all occurrences are removed, including the first and any that overlap. Seeds and exact-check windows are
    compared by 64-bit fingerprint; the exact check shuffles its windows in ``waves`` passes.

    Adds ``n_bytes``, ``removed`` (the maximal byte ranges) and ``kept_bytes``. ``text`` is replaced by the kept bytes,
    with a replacement character wherever a multi-byte character was split. Null text is treated as empty, and text
    shorter than the threshold is unchanged. Every row counts as an occurrence, so duplicate rows all lose their text.
    """
    if threshold < MIN_THRESHOLD:
        raise ValueError(f"the threshold must be at least {MIN_THRESHOLD} bytes")
    texts = select_keyed_text(docs).drop("doc_id")
    anchors = find_duplicate_entries(
        texts,
        partial(_select_anchors, threshold=threshold),
        _ANCHOR_FIELDS,
        _build_anchor_rows,
        f"{', '.join(f'{name} int' for name in _ANCHOR_FIELDS)}, seed long",
        n_entries=2 * total_text_bytes(docs) / _anchor_range(threshold),
    )
    suffixes = anchors.selectExpr(
        *DOC_KEY_COLUMNS,
        "number",
        "start",
        f"start + {_seed_length(threshold)} as end",
        "seed as rank",
    )
    core_spans = stage(_merge_spans(run_prefix_doubling(suffixes, threshold)))
    boundary_spans = _resolve_boundary_windows(
        texts, anchors, core_spans, threshold, waves
    )
    doc_spans = (
        core_spans.union(boundary_spans)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(collect_set(struct("start", "end")).alias("spans"))
    )
    result = annotate_documents(
        docs,
        _remove_spans,
        f"n_bytes long, removed {SPANS_TYPE}, kept_bytes binary",
        doc_spans,
    )
    return result.withColumn("text", make_valid_utf8(col("kept_bytes").cast("string")))


def run_prefix_doubling(suffixes: DataFrame, threshold: int) -> DataFrame:
    """Return the suffixes that share a prefix of at least ``threshold`` bytes with another suffix.

    Each suffix has its document key, its anchor ``number`` within the document, and the ``rank`` of its prefix from
    ``start`` to ``end``. Identical rank pairs are aggregated before sorting, so even a very frequent string adds only
    one row to the sort. Adaptive query execution (AQE) can split skewed keys in the join that assigns the new ranks.
    """
    doc_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("number")
    is_short = col("end") - col("start") < threshold
    finished, offset = [], 1
    while True:
        leads = {
            name: lead(name, offset).over(doc_window)
            for name in ("number", "end", "rank")
        }
        # Retain a finished suffix while an earlier, shorter one may still need its rank.
        last_short_start = F.max(when(is_short, col("start"))).over(
            doc_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        retained = suffixes.withColumn(
            "needed", last_short_start + threshold > col("start")
        ).where(~is_short & col("needed"))
        pairs = suffixes.select(
            *DOC_KEY_COLUMNS,
            "number",
            "start",
            leads["end"].alias("end"),
            col("rank").alias("left"),
            when(
                is_short & (leads["number"] == col("number") + offset), leads["rank"]
            ).alias("right"),
        ).where("right is not null")
        ranks = (
            pairs.groupBy("left", "right")
            .count()
            .where("count > 1")
            .orderBy("left", "right")
        )
        ranks = ranks.select(
            "left",
            "right",
            (monotonically_increasing_id() * 32 + len(finished)).alias("rank"),
        )
        ranked = (
            join_null_safe(pairs, ranks, ["left", "right"])
            .drop("left", "right")
            .withColumn("new", lit(True))
        )
        if finished:
            ranked = ranked.unionByName(
                retained.drop("needed").withColumn("new", lit(False))
            )
        suffixes, metrics = stage_with_metrics(ranked, n_short=count_if(is_short))
        finished.append(suffixes.where(col("new") & ~is_short).drop("new"))
        if not metrics["n_short"]:
            return reduce(DataFrame.union, finished)
        offset *= 2


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_starts = spans.withColumn(
        "opens",
        when(prev_max_end.isNull() | (prev_max_end < col("start")), col("start")),
    )
    runs = with_run_starts.select(
        *DOC_KEY_COLUMNS, F.max("opens").over(doc_window).alias("start"), "end"
    )
    return runs.groupBy(*DOC_KEY_COLUMNS, "start").agg(F.max("end").alias("end"))


def _resolve_boundary_windows(
    texts: DataFrame,
    anchors: DataFrame,
    core_spans: DataFrame,
    threshold: int,
    waves: int,
) -> DataFrame:
    """Run the exact check on windows that have a duplicate seed but extend beyond the core spans.

    Such a window can only match a window with the same seed, so the windows of all anchors with that seed are compared.
    """
    anchor_windows = anchors.where("n_windows > 0").selectExpr(
        *DOC_KEY_COLUMNS,
        "first_window as start",
        "first_window + n_windows as end",
        "seed",
    )
    events = anchor_windows.unionByName(
        core_spans.withColumnRenamed("end", "core_end"), allowMissingColumns=True
    )
    max_core_end = coalesce(
        F.max("core_end").over(Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start")),
        lit(0),
    )
    unresolved = events.withColumn("reached", max_core_end).where(
        f"end - 1 + {threshold} > reached"
    )
    candidates = join_null_safe(
        anchor_windows, unresolved.select("seed").distinct(), ["seed"]
    )
    windows = candidates.groupBy(*DOC_KEY_COLUMNS).agg(
        sort_array(collect_set(struct("start", "end"))).alias("windows")
    )
    n_windows = F.sum(
        expr("aggregate(windows, 0L, (total, span) -> total + span.end - span.start)")
    )
    candidate_texts, metrics = stage_with_metrics(
        texts.join(windows, DOC_KEY_COLUMNS), n_windows=n_windows
    )
    duplicates = find_duplicate_entries(
        candidate_texts,
        partial(_build_window_entries, threshold=threshold),
        ["start"],
        partial(_build_window_spans, threshold=threshold),
        f"spans {SPANS_TYPE}",
        n_entries=metrics["n_windows"] or 0,
        waves=waves,
    )
    return duplicates.select(*DOC_KEY_COLUMNS, inline("spans"))


def _anchor_range(threshold: int) -> int:
    """Return the number of candidate anchor positions per window, capped so that a seed determines the next anchor."""
    return (threshold - 7) // 2


def _seed_length(threshold: int) -> int:
    return threshold - _anchor_range(threshold) + 1


def _select_anchors(texts: TextBatch, threshold: int) -> tuple[np.ndarray, Columns]:
    """Select each window's anchor: the leading position with the lowest 8-byte hash, taking the first on ties."""
    width = _anchor_range(threshold)
    octets = texts.octets()
    minimizers = (octets * GOLDEN) & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(octets), dtype=np.uint64
    )
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step

    is_boundary = np.ones(len(minimizers) + 1, bool)
    is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
    is_boundary[texts.offsets[texts.offsets < len(minimizers)]] = True
    bounds = np.flatnonzero(is_boundary)
    first_window = bounds[:-1]
    start = (minimizers[bounds[:-1]] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text_idx = np.searchsorted(texts.offsets, first_window, "right") - 1
    anchor_idx = np.flatnonzero(
        start + _seed_length(threshold) <= texts.offsets[text_idx + 1]
    )
    seeds = _fingerprint_substrings(texts, start[anchor_idx], _seed_length(threshold))

    # Periodic text such as "ha ha ha" has one anchor per period, all with the same seed. Keep only the first and last,
    # and assign the windows in between to the first, where the exact check resolves them.
    runs = run_bounds(seeds, text_idx[anchor_idx])
    endpoints = np.union1d(runs[:-1], runs[1:] - 1)
    window_end = bounds[anchor_idx[np.append(endpoints, len(anchor_idx))[1:] - 1] + 1]
    anchor_idx, text_idx = anchor_idx[endpoints], text_idx[anchor_idx[endpoints]]
    return text_idx, {
        "key": seeds[endpoints],
        "number": positions_in_group(np.searchsorted(first_window, texts.offsets))[
            anchor_idx
        ],
        "start": start[anchor_idx] - texts.offsets[text_idx],
        "first_window": first_window[anchor_idx] - texts.offsets[text_idx],
        "n_windows": np.maximum(
            np.minimum(window_end, texts.offsets[text_idx + 1] - threshold + 1)
            - first_window[anchor_idx],
            0,
        ),
    }


def _fingerprint_substrings(
    texts: TextBatch, start: np.ndarray, length: int
) -> np.ndarray:
    """Fingerprint the ``length``-byte substring at each start offset."""
    return window_fingerprints(
        _BYTE_FINGERPRINTS.take(texts.data), start, start + length
    )


def _build_anchor_rows(repeats: DuplicateEntries) -> Columns:
    fields = {name: repeats.entries[name] for name in _ANCHOR_FIELDS}
    return (
        repeats.keys(slice(None))
        | fields
        | {"seed": repeats.entries["key"].view(np.int64)}
    )


def _build_window_entries(
    texts: TextBatch, windows: pa.Array, threshold: int
) -> tuple[np.ndarray, Columns]:
    ranges = Spans.read(windows)
    sizes = ranges.end - ranges.start
    text_idx = np.repeat(ranges.owner, sizes)
    start = np.repeat(ranges.start, sizes) + positions_in_group(sizes_to_bounds(sizes))
    keys = _fingerprint_substrings(texts, texts.offsets[text_idx] + start, threshold)
    return text_idx, {"key": keys, "start": start}


def _build_window_spans(repeats: DuplicateEntries, threshold: int) -> Columns:
    start = repeats.entries["start"]
    merged_spans = Spans.union(
        owners(repeats.bounds), start, start + threshold, len(repeats.bounds) - 1
    )
    return repeats.keys() | {"spans": merged_spans.write()}


def _remove_spans(texts: TextBatch, spans: pa.Array) -> Columns:
    duplicates = Spans.read(spans)
    removed = Spans.union(
        duplicates.owner, duplicates.start, duplicates.end, texts.n_texts
    )
    text_start = texts.offsets[removed.owner]
    sizes = np.diff(texts.offsets)
    kept_ranges = zip(
        [0, *(text_start + removed.end).tolist()],
        [*(text_start + removed.start).tolist(), len(texts.raw)],
    )
    buffers = [
        sizes_to_bounds(sizes - removed.total_lengths()),
        b"".join(texts.raw[start:end] for start, end in kept_ranges),
    ]
    kept_bytes = pa.Array.from_buffers(
        pa.large_binary(), texts.n_texts, [None, *map(pa.py_buffer, buffers)]
    )
    return {"n_bytes": sizes, "removed": removed.write(), "kept_bytes": kept_bytes}
