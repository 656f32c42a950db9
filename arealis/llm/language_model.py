"""A trigram language model of a whole corpus, kept in memory-mapped Elias-Fano tries.

Smoothing is by a hierarchical Dirichlet prior (MacKay and Peto 1995). Its strength ``s`` grows with the count that the
frequencies of a context's words lead one to expect, as the number of words that follow it does. With counts ``c``::

    P(w | v)    = (c(v w)   + s(v)   P(w))     / (c(v)   + s(v))
    P(w | u, v) = (c(u v w) + s(u v) P(w | v)) / (c(u v) + s(u v))

The model grows with the corpus, so it is never broadcast. Trigrams are sharded by their last two words (Brants et al.
2007), and each shard is a trie on the path ``v, w, u``. A node stores one quantised logarithm: its probability, without
the back-off weight ``s / (c + s)`` of the context before it and with that of the context after it (Heafield et al.
2012). These weights cancel along a text, so one search in one shard scores a token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from arealis.llm.documents import Columns
from arealis.llm.exchange import (
    Batches,
    group_into_blocks,
    choose_bucket_count,
    lookup_in_shards,
    reduce_buckets,
)
from arealis.llm.kernels.arrays import (
    GOLDEN,
    sizes_to_bounds,
    group_sums,
    mix64,
    owners,
    run_bounds,
)
from arealis.llm.kernels.text import TextBatch, iter_text_slices
from arealis.llm.kernels.trie import Trie, level_bounds, argsort_paths
from arealis.llm.model_files import read_sections, write_sections
from arealis.llm.staging import stage_in_waves
from arealis.llm.vocabulary import BOUNDARY, UNKNOWN, Vocabulary, count_words, encode
from arealis.runtime import collect_bounded, new_scratch_path
from arealis.sources.files import FileSystem

PRIOR_SCALE, PRIOR_POWER = 4.0, 0.75
STEPS_PER_DECADE = 256

# A bigram with more occurrences than this has its trigrams spread over several shards.
MAX_BIGRAM_TOKENS = 250_000
# Every task gets the list of those bigrams. In a corpus that could have more than this many, the limit above rises.
MAX_HOT_BIGRAMS = 500_000

_SAMPLES_OF_HOT_BIGRAM = 8
_SEARCH_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class TrigramModel:
    """Where a model's shards are, and what a task needs to build or search one.

    The trigrams of a hot bigram are spread over several shards. The number of such bigrams is bounded.
    """

    vocabulary: Vocabulary
    n_shards: int
    hot_bigrams: np.ndarray
    hot_counts: np.ndarray
    hot_spreads: np.ndarray
    _last_opened: dict[int, Trie] = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def load(cls, folder: str) -> TrigramModel:
        n_shards, *hot = (
            section.astype(np.int64) for section in read_sections(f"{folder}/layout")
        )
        return cls(Vocabulary.load(folder), int(n_shards[0]), *hot)

    def encode_shard(self, shard: int, records: np.ndarray) -> list[np.ndarray]:
        # A hot bigram must be found in each of its shards, even one that got none of its trigrams.
        hot = np.full((len(self.hot_bigrams), 3), UNKNOWN, records.dtype)
        hot[:, 0], hot[:, 1] = np.divmod(self.hot_bigrams, 1 << 32)
        hot = hot[(shard - self._homes_of(hot)) % self.n_shards < self.hot_spreads]
        paths = np.concatenate([records[:, :3], hot])
        paths, counts = _sum_counts_by_path(
            paths, np.pad(records[:, 3].astype(np.int64), (0, len(hot)))
        )

        contexts, bigrams, _ = level_bounds(paths)
        pairs = paths[bigrams[:-1]]
        pair_counts = group_sums(counts, bigrams)
        pair = owners(bigrams)
        among, which = _match_bigrams(pairs, self.hot_bigrams)
        pair_counts[among] = self.hot_counts[which]
        v_counts, w_counts, u_counts = map(
            self.vocabulary.counts_of, (pairs[:, 0], pairs[:, 1], paths[:, 2])
        )

        prior = _prior_strength(v_counts)
        chances = (pair_counts + prior * self.vocabulary.smoothed(w_counts)) / (
            v_counts + prior
        )
        prior = self.pair_strength(v_counts, w_counts)
        onward = np.where(pairs[:, 1] == BOUNDARY, 1.0, prior / (pair_counts + prior))
        lifted = counts / self.pair_strength(u_counts, v_counts[pair]) + chances[pair]
        values = [
            np.zeros(len(contexts) - 1, np.int64),
            _quantise_log_probs(chances * onward),
            _quantise_log_probs(lifted * onward[pair]),
        ]
        return Trie.encode(paths, values)

    def search(self, shard: int, paths: np.ndarray) -> np.ndarray:
        if shard not in self._last_opened:  # a task gets its questions shard by shard
            self._last_opened.clear()
            self._last_opened[shard] = Trie(read_sections(self.shard_file(shard)))
        trie = self._last_opened[shard]
        order = argsort_paths(paths)
        steps = np.empty(len(paths), np.int16)
        for part in np.split(
            order, range(_SEARCH_BATCH_SIZE, len(order), _SEARCH_BATCH_SIZE)
        ):
            wanted = paths.take(part, axis=0)
            depths, found = trie.longest_match(wanted)
            v_counts, w_counts = map(
                self.vocabulary.counts_of, wanted[depths < 2, :2].T
            )
            found[depths < 2] = _quantise_log_probs(
                self.vocabulary.smoothed(w_counts)
                / (1 + v_counts / _prior_strength(v_counts))
            )
            steps[part] = found
        return steps

    def pair_strength(
        self, first_counts: np.ndarray, second_counts: np.ndarray
    ) -> np.ndarray:
        return _prior_strength(
            first_counts / max(self.vocabulary.n_tokens, 1) * second_counts
        )

    def _homes_of(self, paths: np.ndarray) -> np.ndarray:
        return (
            mix64(paths[:, 0].astype(np.uint64) * GOLDEN + paths[:, 1]) % self.n_shards
        ).view(np.int64)

    def shards_of(self, paths: np.ndarray) -> np.ndarray:
        """The home of each trigram's bigram or, if that is hot, one of the shards from there on."""
        shards, (among, which) = self._homes_of(paths), _match_bigrams(
            paths, self.hot_bigrams
        )
        further = paths[among, 2].astype(np.int64) % self.hot_spreads[which]
        shards[among] = (shards[among] + further) % self.n_shards
        return shards

    def shard_file(self, shard: int) -> str:
        return f"{self.vocabulary.folder}/trigrams/{shard}"


def train_trigram_model(
    docs: DataFrame, folder: str | None = None, waves: int = 3
) -> TrigramModel:
    """Learns every n-gram of every row, repeated or not. A model of no documents knows no token.

    ``folder`` must be new; without it, the model lasts as long as the application. The steps that shuffle every token
    do so in ``waves``; more of them take less disk and give the same scores.
    """
    vocabulary = count_words(docs, _resolve_model_folder(docs, folder))
    return _build_model(vocabulary, encode(docs, vocabulary, waves), waves)


def score(docs: DataFrame, model: TrigramModel, waves: int = 3) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

    A text's tokens are its words and then one end, so a null or empty text has one. ``n_known`` counts those seen in
    training. ``score`` is the log10 probability of the text, within half a step per token, and ``base_score`` is that
    under the unigram model.
    """
    return _score_documents(encode(docs, model.vocabulary, waves), model, waves)


def train_and_score(
    docs: DataFrame, training: Column, folder: str | None = None, waves: int = 3
) -> tuple[TrigramModel, DataFrame]:
    """Trains on the rows that meet a condition on ``doc_id`` and scores all rows, looking each word up only once."""
    vocabulary = count_words(docs.where(training), _resolve_model_folder(docs, folder))
    encoded = encode(docs, vocabulary, waves)
    model = _build_model(vocabulary, encoded.where(training), waves)
    return model, _score_documents(encoded, model, waves)


def _build_model(
    vocabulary: Vocabulary, encoded: DataFrame, waves: int
) -> TrigramModel:
    tokens = encoded.select("tokens")
    id_type = vocabulary.id_type
    per_wave = choose_bucket_count(encoded.sparkSession, vocabulary.n_tokens / waves)
    hot = _find_hot_bigrams(tokens, vocabulary)
    model = TrigramModel(vocabulary, per_wave * waves, *hot)

    def run(wave: int) -> DataFrame:
        def due(batches: Batches) -> Iterator[np.ndarray]:
            for _, paths in _iter_trigrams(batches, id_type):
                yield paths.compress(model.shards_of(paths) // per_wave == wave, axis=0)

        def send(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for paths in map(np.concatenate, group_into_blocks(due(batches))):
                paths, counts = _sum_counts_by_path(
                    paths, np.ones(len(paths), np.int64)
                )
                yield model.shards_of(paths) % per_wave, np.column_stack(
                    [paths, counts.astype(id_type)]
                )

        def save(bucket: int, records: np.ndarray) -> Columns:
            shard = wave * per_wave + bucket
            return {
                "n_bytes": [
                    write_sections(
                        model.shard_file(shard), model.encode_shard(shard, records)
                    )
                ]
            }

        return reduce_buckets(
            tokens, send, np.dtype((id_type, 4)), save, "n_bytes long", per_wave
        )

    stage_in_waves(run, waves)
    write_sections(f"{vocabulary.folder}/layout", [np.array([model.n_shards]), *hot])
    return model


def _score_documents(encoded: DataFrame, model: TrigramModel, waves: int) -> DataFrame:
    id_type = model.vocabulary.id_type
    carried = ["doc_id", "n_tokens", "n_known", "base_score"]
    n_docs = model.vocabulary.counts_of(np.array([BOUNDARY]))
    first_back_off = -np.log10(1 + n_docs / model.pair_strength(n_docs, n_docs))

    def ask(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray, Columns]]:
        for block in group_into_blocks(
            _iter_trigrams(batches, id_type), size=lambda part: part[1].nbytes
        ):
            paths = np.concatenate([paths for _, paths in block])
            rows = pa.concat_batches([rows.select(carried) for rows, _ in block])
            yield model.shards_of(paths), paths, rows.to_pydict()

    def finish(rows: Columns, steps: np.ndarray) -> Columns:
        scores = (
            group_sums(steps, sizes_to_bounds(rows["n_tokens"])) / STEPS_PER_DECADE
            + first_back_off
        )
        return rows | {"score": np.minimum(scores, 0)}

    def run(wave: int) -> DataFrame:
        ddl = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        dtypes = np.dtype((id_type, 3)), np.dtype(np.int16)
        return lookup_in_shards(
            encoded.where(col("wave") == wave), ask, dtypes, model.search, finish, ddl
        )

    return stage_in_waves(run, waves).withColumn(
        "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
    )


def _resolve_model_folder(docs: DataFrame, folder: str | None) -> str:
    folder = folder or new_scratch_path(docs.sparkSession, "model")
    files = FileSystem(docs.sparkSession, folder)
    if files.exists(folder):
        raise FileExistsError(folder)
    return files.absolute(folder)


def _prior_strength(expected_counts: np.ndarray) -> np.ndarray:
    return PRIOR_SCALE * np.maximum(expected_counts, 1) ** PRIOR_POWER


def _quantise_log_probs(chances: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(chances) * STEPS_PER_DECADE).astype(np.int64)


def _iter_trigrams(
    batches: Batches, id_type: np.dtype
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of encoded rows, with the path ``v, w, u`` of each token ``w``. Boundaries stand before a text."""
    for rows in (
        batch[part] for batch in batches for part in iter_text_slices(batch["tokens"])
    ):
        tokens = np.frombuffer(TextBatch.read(rows["tokens"]).raw, id_type)
        before = np.roll(tokens, 1)
        yield rows, np.column_stack(
            [before, tokens, np.where(before == BOUNDARY, before, np.roll(tokens, 2))]
        )


def _sum_counts_by_path(
    paths: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct paths in order, and the total count of each."""
    order = argsort_paths(paths)
    paths = paths.take(order, axis=0)
    bounds = run_bounds(*paths.T)
    return paths.take(bounds[:-1], axis=0), group_sums(counts[order], bounds)


def _bigram_keys(paths: np.ndarray) -> np.ndarray:
    return paths[:, 0].astype(np.int64) << 32 | paths[:, 1].astype(np.int64)


def _match_bigrams(
    paths: np.ndarray, bigrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The paths that start with one of some sorted bigram keys, and with which. Frequent words have low ids."""
    highest = np.max([bigrams >> 32, bigrams & 0xFFFFFFFF], initial=-1)
    among = np.flatnonzero(np.maximum(paths[:, 0], paths[:, 1]) <= highest)
    keys = _bigram_keys(paths[among])
    which = np.minimum(np.searchsorted(bigrams, keys), len(bigrams) - 1)
    return among[bigrams[which] == keys], which[bigrams[which] == keys]


def _find_hot_bigrams(
    tokens: DataFrame, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys of the bigrams that may be too frequent for one shard, their exact counts, and the shards each gets.

    A thin sample nominates them. It decides only where trigrams are stored, never a probability.
    """
    max_tokens = max(MAX_BIGRAM_TOKENS, vocabulary.n_tokens // MAX_HOT_BIGRAMS)
    thinning = max(max_tokens // (2 * _SAMPLES_OF_HOT_BIGRAM), 1)

    def sample(batches: Batches) -> Batches:
        random = np.random.default_rng(TaskContext.get().partitionId())
        for _, paths in _iter_trigrams(batches, vocabulary.id_type):
            drawn = paths[
                random.integers(
                    len(paths), size=random.binomial(len(paths), 1 / thinning)
                )
            ]
            if len(drawn := drawn[drawn[:, :2].max(axis=1) < 1 << 31]):
                yield pa.record_batch({"bigram": _bigram_keys(drawn)})

    often = tokens.mapInArrow(sample, "bigram long").groupBy("bigram").count()
    often = collect_bounded(
        often.where(col("count") >= _SAMPLES_OF_HOT_BIGRAM),
        4 * MAX_HOT_BIGRAMS,
        "hot bigrams",
    )
    bigrams = np.sort(often["bigram"].to_numpy())

    def count(batches: Batches) -> Batches:
        counts = np.zeros(len(bigrams), np.int64)
        for _, paths in _iter_trigrams(batches, vocabulary.id_type):
            np.add.at(counts, _match_bigrams(paths, bigrams)[1], 1)
        yield pa.record_batch({"bigram": bigrams[counts > 0], "n": counts[counts > 0]})

    counts = np.zeros(0, np.int64)
    if len(bigrams):
        totals = (
            tokens.mapInArrow(count, "bigram long, n long")
            .groupBy("bigram")
            .agg(F.sum("n").alias("n"))
        )
        counts = (
            collect_bounded(totals, len(bigrams), "hot bigrams")
            .sort_by("bigram")["n"]
            .to_numpy()
        )
    return bigrams, counts, counts // max_tokens + 1
