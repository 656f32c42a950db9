"""A sharded corpus vocabulary, with word ids assigned in descending order of frequency."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, octet_length, pmod, xxhash64

from arealis.llm.documents import DOC_KEY_COLUMNS, Columns, select_keyed_text
from arealis.llm.exchange import (
    Batches,
    group_into_blocks,
    choose_bucket_count,
    lookup_in_shards,
    reduce_buckets,
)
from arealis.llm.kernels.arrays import sizes_to_bounds, group_sums, run_bounds
from arealis.llm.kernels.text import TextBatch, iter_text_slices
from arealis.llm.model_files import read_sections, write_sections
from arealis.llm.staging import stage, stage_in_waves, stage_with_metrics
from arealis.operators.ranking import number_rows
from arealis.runtime import collect_bounded

# BOUNDARY is the end-of-text token when predicted, and the start-of-text token when used as context.
UNKNOWN, BOUNDARY = 0, 1
PSEUDO_COUNT = 0.1
TYPICAL_BYTES_PER_NEW_WORD = 30

_PAIR = np.dtype((np.uint64, 2))


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary of space-separated, ASCII-lowercased words, identified by 64-bit fingerprint.

    Ids are ordered by frequency, so counts can be run-length encoded: ids in the run starting at ``first_ids[i]`` occur
    ``counts[i]`` times. ``n`` tokens have at most ``sqrt(2 n)`` distinct counts, so this table is small enough to send
    to every task.
    """

    folder: str
    n_shards: int
    n_words: int
    n_tokens: int
    first_ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def load(cls, folder: str) -> Vocabulary:
        sizes, first_ids, counts = (
            section.astype(np.int64) for section in read_sections(f"{folder}/unigrams")
        )
        return cls(folder, *sizes.tolist(), first_ids, counts)

    @property
    def id_type(self) -> np.dtype:
        return np.dtype(np.uint32 if self.n_words + BOUNDARY < 2**32 else np.uint64)

    def counts_of(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[
            np.searchsorted(self.first_ids, ids.astype(np.int64), "right") - 1
        ]

    def smoothed(self, counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities, adding ``PSEUDO_COUNT`` per observed token type and once for unknown words."""
        n_types = self.n_words + (self.n_tokens > 0) + 1
        return (counts + PSEUDO_COUNT) / (self.n_tokens + PSEUDO_COUNT * n_types)

    def ids_of(self, shard: int, words: np.ndarray) -> np.ndarray:
        shard_words, ids = read_sections(f"{self.folder}/words/{shard}")
        if not len(shard_words):
            return np.full(len(words), UNKNOWN)
        positions = np.minimum(
            np.searchsorted(shard_words, words), len(shard_words) - 1
        )
        return np.where(shard_words[positions] == words, ids[positions], UNKNOWN)

    def encoded_rows(self, context: list, ids: np.ndarray) -> Columns:
        codes, sizes, doc_ids = context
        codes = np.insert(codes, np.cumsum(sizes), len(ids))
        ids = np.append(ids, self.id_type.type(BOUNDARY))
        bounds = sizes_to_bounds(sizes + 1)
        counts = self.counts_of(ids)
        buffers = [None, pa.py_buffer(bounds * ids.itemsize), pa.py_buffer(ids[codes])]
        return {
            "doc_id": doc_ids,
            "tokens": pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers),
            "n_tokens": sizes + 1,
            "n_known": group_sums((counts > 0)[codes], bounds),
            "base_score": group_sums(np.log10(self.smoothed(counts))[codes], bounds),
        }


def count_words(docs: DataFrame, folder: str) -> Vocabulary:
    """Count words across all documents and save the resulting vocabulary to ``folder``."""
    spark = docs.sparkSession
    texts = select_keyed_text(docs).select("doc_id", "text")
    n_docs, n_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    n_buckets = choose_bucket_count(spark, (n_bytes or 0) / TYPICAL_BYTES_PER_NEW_WORD)
    count_per_block = partial(_count_block_words, n_buckets=n_buckets)
    words = reduce_buckets(
        texts,
        count_per_block,
        _PAIR,
        _sum_word_counts,
        "word long, count long",
        n_buckets,
    )
    words, totals = stage_with_metrics(
        words, n_words=count("*"), n_tokens=F.sum("count")
    )
    n_tokens = (totals["n_tokens"] or 0) + n_docs
    n_shards = choose_bucket_count(spark, totals["n_words"])
    word_ids = number_rows(words, [desc("count"), "word"], "id").withColumn(
        "id", col("id") + BOUNDARY
    )

    def assign_shards(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for block in map(pa.concat_batches, group_into_blocks(batches)):
            pairs = np.column_stack([block["word"], block["id"]]).view(np.uint64)
            yield pairs[:, 0] % n_shards, pairs

    def write_shard(shard: int, pairs: np.ndarray) -> Columns:
        return {
            "n_bytes": [
                write_sections(
                    f"{folder}/words/{shard}", pairs[np.argsort(pairs[:, 0])].T
                )
            ]
        }

    stage(
        reduce_buckets(
            word_ids.select("word", "id"),
            assign_shards,
            _PAIR,
            write_shard,
            "n_bytes long",
            n_shards,
        )
    )
    count_runs = word_ids.groupBy("count").agg(F.min("id").alias("id"))
    count_runs = collect_bounded(
        count_runs, math.isqrt(2 * n_tokens), "different counts"
    ).sort_by("id")
    first_ids = np.concatenate([[UNKNOWN, BOUNDARY], count_runs["id"].to_numpy()])
    counts = np.concatenate([[0, n_docs], count_runs["count"].to_numpy()])
    write_sections(
        f"{folder}/unigrams",
        [np.array([n_shards, totals["n_words"], n_tokens]), first_ids, counts],
    )
    return Vocabulary.load(folder)


def encode(docs: DataFrame, vocabulary: Vocabulary, waves: int) -> DataFrame:
    """Encode each document as token ids and stage the result.

    Returns ``doc_id``, ``tokens`` (word ids followed by the boundary token, packed as bytes), ``n_tokens``, ``n_known``
    (in-vocabulary tokens), ``base_score`` (the unigram log10 probability) and the ``wave`` that processed the row.
    """

    def build_requests(
        batches: Batches,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, tuple]]:
        return (
            (words % vocabulary.n_shards, words, context)
            for words, *context in _word_blocks(batches)
        )

    def encode_wave(wave: int) -> DataFrame:
        wave_docs = (
            select_keyed_text(docs)
            .where(pmod(xxhash64(*DOC_KEY_COLUMNS), lit(waves)) == wave)
            .sortWithinPartitions(*DOC_KEY_COLUMNS)
        )
        schema = (
            "doc_id long, tokens binary, n_tokens long, n_known long, base_score double"
        )
        dtypes = np.dtype(np.uint64), vocabulary.id_type
        encoded = lookup_in_shards(
            wave_docs,
            build_requests,
            dtypes,
            vocabulary.ids_of,
            vocabulary.encoded_rows,
            schema,
        )
        return encoded.withColumn("wave", lit(wave))

    return stage_in_waves(encode_wave, waves)


def _word_blocks(
    batches: Batches,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[int | None]]]:
    """Yield each block's distinct words, each token's index into them, and each document's word count and id."""

    def tokenize() -> Iterator[tuple[np.ndarray, np.ndarray, list[int | None]]]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        ):
            fingerprints, words = TextBatch.read(rows["text"]).word_fingerprints()
            yield fingerprints, np.diff(words.bounds), rows["doc_id"].to_pylist()

    for block in group_into_blocks(
        tokenize(), size=lambda chunk: chunk[0].nbytes + chunk[1].nbytes
    ):
        fingerprints, sizes, doc_ids = zip(*block)
        encoded = pa.array(np.concatenate(fingerprints)).dictionary_encode()
        yield encoded.dictionary.to_numpy(), encoded.indices.to_numpy(), np.concatenate(
            sizes
        ), sum(doc_ids, [])


def _count_block_words(
    batches: Batches, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for words, codes, _, _ in _word_blocks(batches):
        yield words % n_buckets, np.column_stack(
            [words, np.bincount(codes).view(np.uint64)]
        )


def _sum_word_counts(_: int, pairs: np.ndarray) -> Columns:
    words, counts = pairs[np.argsort(pairs[:, 0])].view(np.int64).T
    bounds = run_bounds(words)
    return {"word": words[bounds[:-1]], "count": group_sums(counts, bounds)}
