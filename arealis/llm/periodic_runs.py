"""Detect periodic runs (consecutively repeated word sequences) in text and collapse each to a single period."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from arealis.llm.documents import Columns, annotate_documents
from arealis.llm.kernels.arrays import (
    SPANS_TYPE,
    Spans,
    sizes_to_bounds,
    build_list_array,
)
from arealis.llm.kernels.maximal_pairs import find_periodic_runs
from arealis.llm.kernels.text import TextBatch

RESULT_SCHEMA = (
    "text string, n_words long, n_dropped_words long, runs array<struct<start: long, length: long, period: long>>, "
    f"removed {SPANS_TYPE}"
)


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = 12, min_repeats: float = 2
) -> DataFrame:
    """Find and collapse the periodic runs in each text by enumerating maximal pairs, without a shuffle.

    A run is a maximal sequence of whitespace-separated words in which words ``period`` positions apart are
    byte-identical, using the smallest such period. It must span at least ``min_words`` words and ``min_repeats``
    periods. Runs may overlap or be nested, and all are detected on the original text.

    Returns the input with ``text`` replaced: a word and its preceding whitespace are removed if the word lies past the
    first period of any run. Adds ``n_words``; ``n_dropped_words``; ``runs``, in 0-based word offsets, ordered by start
    and then by period; and ``removed``, the character ranges deleted from the original. Text without runs is unchanged,
    and null text becomes an empty string. Each row is processed in full and independently, regardless of its length or
    any duplicates, and needs no id. Input columns with the same names as the output columns are overwritten. An empty
    input gives an empty result.
    """
    if min_words < 1 or min_repeats < 2:
        raise ValueError("a run has at least one word and two periods")
    return annotate_documents(
        docs,
        partial(_collapse_runs, min_words=min_words, min_repeats=min_repeats),
        RESULT_SCHEMA,
    )


def _collapse_runs(texts: TextBatch, min_words: int, min_repeats: float) -> Columns:
    words = texts.words()
    runs = find_periodic_runs(_encode_words(texts, words), min_words)
    start, period, length = runs[runs[:, 2] >= min_repeats * runs[:, 1]].T
    text_idx = np.searchsorted(words.bounds, start, "right") - 1
    run_structs = pa.StructArray.from_arrays(
        [start - words.bounds[text_idx], length, period], ["start", "length", "period"]
    )

    dropped_words = Spans.union(text_idx, start + period, start + length, texts.n_texts)
    dropped_bytes = Spans(
        words.end[dropped_words.start - 1],
        words.end[dropped_words.end - 1],
        dropped_words.bounds,
    )
    cleaned = b"".join(
        texts.raw[lo:hi]
        for lo, hi in zip(
            [0, *dropped_bytes.end], [*dropped_bytes.start, len(texts.raw)]
        )
    )
    return {
        "text": _build_binary_array(
            cleaned, texts.offsets - sizes_to_bounds(dropped_bytes.total_lengths())
        ).view(pa.string()),
        "n_words": np.diff(words.bounds),
        "n_dropped_words": dropped_words.total_lengths(),
        "runs": build_list_array(run_structs, np.searchsorted(start, words.bounds)),
        "removed": texts.in_characters(dropped_bytes).write(),
    }


def _encode_words(texts: TextBatch, words: Spans) -> np.ndarray:
    """Dictionary-encode words as integer ids scoped to their text, so that runs cannot cross text boundaries."""
    word_bytes = _build_binary_array(
        texts.raw.translate(None, b" \t\n\v\f\r"),
        sizes_to_bounds(words.end - words.start),
    )
    return words.owner << 32 | word_bytes.dictionary_encode().indices.to_numpy()


def _build_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
