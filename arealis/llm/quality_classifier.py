"""Document quality classifier: a support vector machine on naive Bayes features (NBSVM, Wang and Manning 2012)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from arealis.llm.documents import (
    DOC_KEY_COLUMNS,
    Columns,
    annotate_documents,
    select_keyed_text,
)
from arealis.llm.kernels.arrays import (
    GOLDEN,
    sizes_to_bounds,
    mix64,
    owners,
    positions_in_group,
)
from arealis.llm.kernels.linear import SparseRows, fit_linear_svm, logistic
from arealis.llm.kernels.text import ALPHANUMERIC_OR_MARKS, TextBatch, iter_text_slices

HASH_BITS = 20

# Log-odds assigned to a document that lies exactly on the SVM margin.
MARGIN_LOG_ODDS = 3.0

_BYTE_SHAPES = np.array(
    [bytes([b]).isupper() + 2 * bytes([b]).isdigit() for b in range(256)], np.uint64
)
_BYTE_SHAPES[np.frombuffer(ALPHANUMERIC_OR_MARKS, np.uint8) == 1] = 3


@dataclass(frozen=True)
class QualityModel:
    """A linear model over hashed n-gram features. Scores depend only on the text.

    Tokens are runs of alphanumeric characters or runs of punctuation. The features are token unigrams, token bigrams
    and token shape trigrams. A shape encodes whether a token starts and ends with an uppercase letter, digit or
    punctuation mark, and whether it repeats either of the previous two tokens. This captures all-caps text and word
    repetition even for out-of-vocabulary words.
    """

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_examples: int = 5_000,
        max_text_bytes: int = 16 << 20,
        cost: float = 1.0,
    ) -> QualityModel:
        """Train on the binary (0 or 1) column ``label`` of ``labels``, which is joined to ``docs`` on ``doc_id``.

        Whole labelled documents are sampled in hash order, up to ``max_examples`` documents and ``max_text_bytes`` of
        text. Null and conflicting labels are ignored, and duplicate rows count once. If the sample contains only one
        class, the model always predicts that class. If the sample is empty, every score is 0.5.
        """
        examples = _collect_examples(docs, labels, label, max_examples, max_text_bytes)
        is_positive = examples["good"].to_numpy()
        text = examples["text"].combine_chunks()
        if is_positive.all() or not is_positive.any():
            return cls(
                np.zeros(1 << HASH_BITS, np.float32),
                float(is_positive.any()) - float(not is_positive.all()),
            )
        feature_batches = [
            _extract_features(TextBatch.read(text[rows]))[::2]
            for rows in iter_text_slices(text)
        ]
        feature_idx = np.concatenate(
            [batch_idx for batch_idx, _ in feature_batches], dtype=np.int32
        )
        bounds = sizes_to_bounds(
            np.concatenate(
                [np.diff(batch_bounds) for _, batch_bounds in feature_batches]
            )
        )

        ratios = log_count_ratios(
            feature_idx, np.repeat(is_positive, np.diff(bounds)), 1 << HASH_BITS
        )
        weights, bias = fit_linear_svm(
            SparseRows(feature_idx, ratios[feature_idx], bounds),
            2 * is_positive - 1,
            len(ratios),
            cost,
        )
        return cls((weights * ratios).astype(np.float32), bias)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, from 0 to 1 and increasing with the margin, and ``predicted``, which is 1 if ``score >= 0.5``.

        Requires no shuffle. Null or empty text has no n-grams, so its score depends only on the bias.
        """

        def predict(texts: TextBatch) -> Columns:
            scores = logistic(
                MARGIN_LOG_ODDS
                * (_extract_features(texts).dot(self.weights) + self.bias)
            )
            return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

        return annotate_documents(docs, predict, "score double, predicted int")


def log_count_ratios(
    feature_idx: np.ndarray, is_positive: np.ndarray, n_features: int
) -> np.ndarray:
    """Return the log ratio of each feature's Laplace-smoothed frequency in positive versus negative examples."""
    pos_counts, neg_counts = (
        np.bincount(feature_idx[mask], minlength=n_features) + 1.0
        for mask in (is_positive, ~is_positive)
    )
    return np.log(
        pos_counts / pos_counts.sum() / (neg_counts / neg_counts.sum())
    ).astype(np.float32)


def _collect_examples(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_examples: int,
    max_text_bytes: int,
) -> pa.Table:
    is_positive = col(f"`{label}`").cast("boolean")
    labels = labels.groupBy("doc_id").agg(
        bool_and(is_positive).alias("good"), bool_or(is_positive).alias("any_good")
    )
    sizes_df = select_keyed_text(docs).select(
        *DOC_KEY_COLUMNS, "doc_id", coalesce(octet_length("text"), lit(0)).alias("size")
    )
    labelled_df = (
        sizes_df.join(labels.where("good = any_good"), "doc_id")
        .select(*DOC_KEY_COLUMNS, "size", "good")
        .distinct()
    )
    sample = (
        labelled_df.orderBy(xxhash64(*DOC_KEY_COLUMNS), *DOC_KEY_COLUMNS)
        .limit(max_examples)
        .toArrow()
    )
    remaining_bytes = max_text_bytes
    within_budget = []
    for size in sample["size"].to_pylist():
        within_budget.append(size <= remaining_bytes)
        remaining_bytes -= size * within_budget[-1]
    selected_df = broadcast(
        docs.sparkSession.createDataFrame(
            sample.filter(pa.array(within_budget, pa.bool_()))
        )
    )
    examples_df = (
        select_keyed_text(docs)
        .join(selected_df, DOC_KEY_COLUMNS)
        .select(*DOC_KEY_COLUMNS, "text", "good")
        .distinct()
    )
    return examples_df.toArrow().sort_by(
        [(name, "ascending") for name in DOC_KEY_COLUMNS]
    )


def _extract_features(texts: TextBatch) -> SparseRows:
    tokens, spans = texts.word_fingerprints(ALPHANUMERIC_OR_MARKS)
    positions = positions_in_group(spans.bounds)

    def lag(values: np.ndarray, offset: int) -> np.ndarray:
        return np.roll(values, offset) * (positions >= offset)

    shapes = 1 + (
        _BYTE_SHAPES[texts.data[spans.start]] << 4
        | _BYTE_SHAPES[texts.data[spans.end - 1]] << 2
    )
    shapes += (tokens == lag(tokens, 1)) + np.uint64(2) * (tokens == lag(tokens, 2))
    shape_trigrams = shapes << 16 | lag(shapes, 1) << 8 | lag(shapes, 2)
    ngrams = np.concatenate(
        [tokens, mix64(tokens + lag(tokens, 1) * GOLDEN), mix64(shape_trigrams)]
    )
    return SparseRows.indicators(
        np.tile(owners(spans.bounds), 3), ngrams >> 64 - HASH_BITS, texts.n_texts
    )
