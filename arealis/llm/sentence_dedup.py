"""Deduplicate passages across the corpus using sliding spans of sentences (Raffel et al. 2020)."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from arealis.llm.documents import (
    DOC_KEY_COLUMNS,
    Columns,
    annotate_documents,
    select_keyed_text,
    total_text_bytes,
)
from arealis.llm.kernels.arrays import (
    SPANS_TYPE,
    Spans,
    group_fingerprints,
    owners,
    run_bounds,
    window_fingerprints,
)
from arealis.llm.kernels.text import TextBatch
from arealis.llm.repeats import DuplicateEntries, find_duplicate_entries

RESULT_SCHEMA = (
    f"text string, n_sentences long, n_removed_sentences long, removed {SPANS_TYPE}"
)
TYPICAL_BYTES_PER_SPAN = 25

_IS_STOP, _IS_CLOSER = (
    np.isin(np.arange(256), list(marks)) for marks in (b".!?", b"\"')]")
)


def remove_repeated_sentences(
    docs: DataFrame, span_sentences: int = 3, min_words: int = 20, long_words: int = 40
) -> DataFrame:
    """Remove every sentence that belongs to a span which also occurs earlier in the corpus.

    A sentence ends at a line break, or at a word ending in ``.``, ``!`` or ``?``, optionally followed by one closing
    quote or bracket. Sentences are kept or removed whole, regardless of length; duplicates within a sentence are left
    to suffix array deduplication. A span is a sequence of at least ``span_sentences`` sentences and ``min_words``
    words, so short sequences such as "Yes. No. Why?" are not treated as duplicates. A sequence of at least
    ``long_words`` words is a span regardless of its sentence count. Spans are compared by 64-bit fingerprint, ignoring
    ASCII case and the amount of whitespace. Occurrences are ordered by document id, then by position in the document.
    All spans are evaluated on the original text, before any removal.

    Returns the input with ``text`` replaced, and adds ``n_sentences``, ``n_removed_sentences`` and ``removed``, the
    character ranges deleted from the original. Text without duplicates is unchanged; null or fully duplicated text
    becomes an empty string. Rows with the same id and text count as one document, not as duplicates of each other.
    """
    if min(span_sentences, min_words, long_words) < 1:
        raise ValueError("a span has at least one sentence and one word")
    duplicates_df = find_duplicate_entries(
        select_keyed_text(docs).drop("doc_id"),
        partial(
            _build_span_entries,
            span_sentences=span_sentences,
            min_words=min_words,
            long_words=long_words,
        ),
        ["start", "end"],
        _find_duplicate_sentences,
        f"sentences {SPANS_TYPE}",
        n_entries=total_text_bytes(docs) / TYPICAL_BYTES_PER_SPAN,
    )
    return annotate_documents(
        docs,
        _remove_sentences,
        RESULT_SCHEMA,
        duplicates_df.dropDuplicates(DOC_KEY_COLUMNS),
    )


def _split_sentences(texts: TextBatch, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return sentence boundaries as word offsets, and text boundaries as sentence offsets."""
    last_byte = texts.data[words.end - 1]
    penultimate_byte = texts.data[np.maximum(words.end - 2, words.start)]
    is_sentence_start = np.ones(len(words.start) + 1, bool)
    is_sentence_start[1:] = _IS_STOP[last_byte] | (
        _IS_CLOSER[last_byte] & _IS_STOP[penultimate_byte]
    )
    is_sentence_start[
        np.searchsorted(words.start, np.flatnonzero(texts.data == ord("\n")))
    ] = True
    is_sentence_start[words.bounds] = True
    sentence_bounds = np.flatnonzero(is_sentence_start)
    return sentence_bounds, np.searchsorted(sentence_bounds, words.bounds)


def _build_span_entries(
    texts: TextBatch, span_sentences: int, min_words: int, long_words: int
) -> tuple[np.ndarray, Columns]:
    """Fingerprint the shortest span starting, and the shortest ending, at each sentence. These cover all longer spans."""
    fingerprints, words = texts.word_fingerprints()
    sentence_bounds, text_bounds = _split_sentences(texts, words)
    text_idx = owners(text_bounds)
    sentence_idx = np.arange(text_bounds[-1])

    min_words_bound, long_words_bound = (
        np.searchsorted(sentence_bounds, sentence_bounds[:-1] + n)
        for n in (min_words, long_words)
    )
    ends = np.minimum(
        np.maximum(sentence_idx + span_sentences, min_words_bound), long_words_bound
    )
    min_words_bound, long_words_bound = (
        np.searchsorted(sentence_bounds, sentence_bounds[1:] - n, "right") - 1
        for n in (min_words, long_words)
    )
    starts = np.maximum(
        np.minimum(sentence_idx + 1 - span_sentences, min_words_bound), long_words_bound
    )
    forward_spans = sentence_idx << 32 | ends
    backward_spans = starts << 32 | sentence_idx + 1
    packed_spans = np.sort(
        np.concatenate(
            [
                forward_spans[ends <= text_bounds[text_idx + 1]],
                backward_spans[starts >= text_bounds[text_idx]],
            ]
        )
    )
    start, end = np.divmod(packed_spans[run_bounds(packed_spans)[:-1]], 1 << 32)

    keys = window_fingerprints(
        group_fingerprints(fingerprints, sentence_bounds), start, end
    )
    text_offset = text_bounds[text_idx[start]]
    return text_idx[start], {
        "key": keys,
        "start": start - text_offset,
        "end": end - text_offset,
    }


def _find_duplicate_sentences(repeats: DuplicateEntries) -> Columns:
    is_duplicate = ~repeats.entries["is_first"]
    entries = repeats.entries.compress(is_duplicate)
    doc_idx = owners(repeats.bounds)[is_duplicate]
    duplicate_spans = Spans.union(
        doc_idx, entries["start"], entries["end"], len(repeats.bounds) - 1
    )
    return repeats.keys() | {"sentences": duplicate_spans.write()}


def _remove_sentences(texts: TextBatch, sentences: pa.Array) -> Columns:
    words = texts.words()
    to_remove = Spans.read(sentences)
    sentence_bounds, text_bounds = _split_sentences(texts, words)
    text_offset = text_bounds[to_remove.owner]
    start = words.start[sentence_bounds[text_offset + to_remove.start]]
    end = words.end[sentence_bounds[text_offset + to_remove.end] - 1]
    cleaned = []
    for (text_start, text_end), (lo, hi) in zip(
        pairwise(texts.offsets.tolist()), pairwise(to_remove.bounds.tolist())
    ):
        cleaned.append(
            _join_pieces(
                [
                    texts.raw[i:j]
                    for i, j in zip(
                        [text_start, *end[lo:hi]], [*start[lo:hi], text_end]
                    )
                ]
            )
        )
    return {
        "text": pa.array(cleaned, pa.binary()).view(pa.string()),
        "n_sentences": np.diff(text_bounds),
        "n_removed_sentences": to_remove.total_lengths(),
        "removed": texts.in_characters(Spans(start, end, to_remove.bounds)).write(),
    }


def _join_pieces(pieces: list[bytes]) -> bytes:
    """Join the remaining pieces, separated by the adjacent whitespace with the most line breaks (the first on a tie)."""
    if len(pieces) == 1:
        return pieces[0]
    parts, separators = [], []
    for piece in pieces:
        separators.append(piece[: len(piece) - len(piece.lstrip())])
        if stripped := piece.strip():
            parts += (
                [max(separators, key=lambda sep: sep.count(b"\n")), stripped]
                if parts
                else [stripped]
            )
            separators = [piece[len(piece.rstrip()) :]]
    return b"".join(parts)
