"""Detects benchmark contamination in a corpus with a single Aho-Corasick automaton (Aho and Corasick 1975)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, octet_length

from arealis.llm.documents import Columns, annotate_documents
from arealis.llm.exchange import Batches
from arealis.llm.kernels.arrays import (
    SPANS_TYPE,
    Spans,
    sizes_to_bounds,
    build_list_array,
    owners,
    positions_in_group,
    run_bounds,
)
from arealis.llm.kernels.automaton import AhoCorasickAutomaton
from arealis.llm.kernels.text import ALPHANUMERIC, TextBatch
from arealis.llm.model_files import read_arrays, write_arrays
from arealis.llm.staging import stage_with_metrics
from arealis.runtime import new_scratch_path
from arealis.sources.files import FileSystem


def find_benchmark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window_words: int = 10,
    max_benchmark_bytes: int = 64 << 20,
) -> DataFrame:
    """Flag every word that is part of an n-gram of ``window_words`` words shared with a benchmark item.

    ``benchmark`` has an ``item_id`` column and the ``text_columns``, such as a question and an answer. A benchmark text
    shorter than ``window_words`` forms a single window. Words are runs of digits, letters and non-ASCII characters, and
    are compared by 64-bit fingerprint, ignoring ASCII case and separators. Matches may overlap.

    One executor builds the automaton and writes it to shared storage, and all workers on a machine memory-map the same
    copy. The corpus is scanned once, without a shuffle. The file takes about 25 bytes per byte of benchmark text, and
    building it takes twice that, so a benchmark larger than ``max_benchmark_bytes`` raises ``ValueError``.

    Adds ``n_words``; ``n_hit``, the number of flagged words; ``item_ids``, the sorted IDs of the matched items; and the
    maximal flagged runs as ``hit_words`` (word ranges) and ``hit_spans`` (character ranges in the original text). Text
    that is null or has no words, on either side, matches nothing. An item with a null ID flags words but is omitted
    from ``item_ids``. Duplicate items count once.
    """
    texts = explode(
        F.array(*(col(f"`{name}`").cast("string") for name in text_columns))
    )
    items = (
        benchmark.select("item_id", texts.alias("text")).where("text != ''").distinct()
    )
    items, metrics = stage_with_metrics(items, n_bytes=F.sum(octet_length("text")))
    if (metrics["n_bytes"] or 0) > max_benchmark_bytes:
        raise ValueError(
            f"the benchmark has {metrics['n_bytes']:,} bytes, more than {max_benchmark_bytes:,}"
        )

    location = new_scratch_path(docs.sparkSession, "automaton")
    matcher = _BenchmarkMatcher(
        FileSystem(docs.sparkSession, location).absolute(location), window_words
    )
    # Add an all-null row, which matches nothing, so that the automaton is built even for an empty benchmark.
    padded_items = items.union(docs.sparkSession.sql("select null, null")).coalesce(1)
    padded_items.mapInArrow(matcher.build, "n_states long").collect()
    id_type = items.schema["item_id"].dataType.simpleString()
    ddl = f"n_words long, n_hit long, item_ids array<{id_type}>, hit_words {SPANS_TYPE}, hit_spans {SPANS_TYPE}"
    return annotate_documents(docs, matcher.scan, ddl)


class _BenchmarkWindows(NamedTuple):
    """Distinct benchmark windows, sorted by their final automaton state.

    ``widths`` holds each window's length in words, and ``bounds`` delimits its slice of ``items``.
    """

    states: np.ndarray
    widths: np.ndarray
    bounds: np.ndarray
    items: np.ndarray


@dataclass
class _BenchmarkMatcher:
    location: str
    window_words: int

    def build(self, batches: Batches) -> Batches:
        items = pa.concat_batches(list(batches))
        fingerprints, words = TextBatch.read(items["text"]).word_fingerprints(
            ALPHANUMERIC
        )
        vocabulary, word_ids = np.unique(fingerprints, return_inverse=True)
        spans = Spans.windows(words.bounds, self.window_words)
        automaton, end_states = AhoCorasickAutomaton.build(word_ids + 1, spans)

        item_ids = items["item_id"].unique().sort()
        item_idx = pc.index_in(items["item_id"], item_ids).to_numpy()[spans.owner]
        postings, first = np.unique(end_states << 32 | item_idx, return_index=True)
        bounds = run_bounds(postings >> 32)
        first = first[bounds[:-1]]
        windows = _BenchmarkWindows(
            end_states[first],
            (spans.end - spans.start)[first],
            bounds,
            postings & 0xFFFFFFFF,
        )
        write_arrays(self.location, [item_ids, vocabulary, *automaton, *windows])
        yield pa.record_batch({"n_states": [len(automaton.edges)]})

    @cached_property
    def _opened(
        self,
    ) -> tuple[pa.Array, np.ndarray, AhoCorasickAutomaton, _BenchmarkWindows]:
        """Load the automaton file, once per task."""
        item_ids, *numeric_arrays = read_arrays(self.location)
        vocabulary, *rest = (array.to_numpy() for array in numeric_arrays)
        return (
            item_ids,
            vocabulary,
            AhoCorasickAutomaton(*rest[:4]),
            _BenchmarkWindows(*rest[4:]),
        )

    def scan(self, texts: TextBatch) -> Columns:
        item_ids, vocabulary, automaton, windows = self._opened
        fingerprints, words = texts.word_fingerprints(ALPHANUMERIC)
        word_ids = vocabulary.searchsorted(fingerprints, "right")
        word_ids[word_ids > 0] *= (
            vocabulary[word_ids[word_ids > 0] - 1] == fingerprints[word_ids > 0]
        )

        last_word, state = automaton.matches(word_ids, self.window_words)
        doc_idx, window = words.bounds.searchsorted(
            last_word, "right"
        ) - 1, windows.states.searchsorted(state)
        end = last_word + 1 - words.bounds[doc_idx]
        doc_idx, end, window = (
            array[end >= windows.widths[window]] for array in (doc_idx, end, window)
        )
        hits = Spans.union(doc_idx, end - windows.widths[window], end, texts.n_texts)
        word_offset = words.bounds[hits.owner]
        byte_spans = Spans(
            words.start[word_offset + hits.start],
            words.end[word_offset + hits.end - 1],
            hits.bounds,
        )

        doc_idx, window = np.divmod(np.unique(doc_idx << 32 | window), 1 << 32)
        item_bounds = sizes_to_bounds(
            windows.bounds[window + 1] - windows.bounds[window]
        )
        item_idx = windows.items[
            windows.bounds[window][owners(item_bounds)]
            + positions_in_group(item_bounds)
        ]
        non_null_pairs = (doc_idx[owners(item_bounds)] << 32 | item_idx)[
            item_idx < len(item_ids) - item_ids.null_count
        ]
        doc_idx, item_idx = np.divmod(np.unique(non_null_pairs), 1 << 32)
        return {
            "n_words": np.diff(words.bounds),
            "n_hit": hits.total_lengths(),
            "item_ids": build_list_array(
                item_ids.take(item_idx),
                doc_idx.searchsorted(np.arange(texts.n_texts + 1)),
            ),
            "hit_words": hits.write(),
            "hit_spans": texts.in_characters(byte_spans).write(),
        }
