"""URL classification by explicit rules, falling back to logistic regression on hashed character n-grams."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    translate,
    when,
    xxhash64,
)

from arealis.llm.documents import Columns, make_text_udf
from arealis.llm.kernels.arrays import GOLDEN, Spans, mix64, owners
from arealis.llm.kernels.linear import SparseRows, fit_logistic, logistic
from arealis.llm.kernels.text import TextBatch

ALLOW, BLOCK = "allow", "block"
NGRAM_BYTES = (3, 4, 5)
HASH_BITS = 17


class UrlRule(NamedTuple):
    """A rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with separate weights for hashed host and path n-grams."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, examples: DataFrame, max_examples: int = 50_000, penalty: float = 0.05
    ) -> UrlModel:
        """Train on ``url`` and ``blocked``, sampling at most ``max_examples`` rows by lowest URL hash.

        Rows with nulls and duplicate rows are dropped. A model trained on no examples blocks nothing.
        """
        examples = (
            examples.select("url", col("blocked").cast("boolean").cast("int"))
            .dropna()
            .distinct()
        )
        sample = examples.orderBy(xxhash64("url"), "url", "blocked").limit(max_examples)
        table = sample.select(
            *_add_boundary_markers(url_host(col("url")), url_path(col("url"))),
            "blocked",
        ).toArrow()
        features = _extract_features(
            *(TextBatch.read(column.to_pylist()) for column in table.columns[:2])
        )
        weights, biases = fit_logistic(
            features, table["blocked"].to_numpy(), 2 << HASH_BITS, 2, penalty
        )
        return cls(
            (weights[:, 1] - weights[:, 0]).astype(np.float32),
            float(biases[1] - biases[0]),
        )

    def block_chance(self, host: Column, path: Column) -> Column:
        def predict(hosts: TextBatch, paths: pa.Array) -> Columns:
            return {
                "chance": logistic(
                    _extract_features(hosts, TextBatch.read(paths)).dot(self.weights)
                    + self.bias
                )
            }

        return make_text_udf(predict, "chance double")(
            *_add_boundary_markers(host, path)
        )["chance"]


def build_seed_urls(spark: SparkSession) -> DataFrame:
    """Load labelled URLs for 200 sites, to bootstrap a model until better training data is available.

    Gambling, adult, pharmacy, advertising, spam and piracy sites are labelled as blocked. All URLs are synthetic and
    use reserved domains.
    """
    return spark.createDataFrame(
        csv.read_csv(Path(__file__).parent / "data" / "labelled_urls.csv")
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_chance`` and ``verdict`` for each ``url``, without a shuffle.

    The longest matching rule applies, with block rules taking precedence on ties. If no rule matches, a URL is blocked
    when its predicted probability exceeds ``threshold``. A null URL, or one without ``://``, has an empty host and path
    and is scored as usual. URLs are never truncated or deduplicated. Existing columns with the output names are
    overwritten, and empty input produces empty output.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    url = col("url").cast("string")
    host = col("host")
    path = col("path")
    rule_names, rule_verdicts = [], []
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    ):
        is_match = concat(lit("."), host).endswith(
            f".{rule.host.lower()}"
        ) & path.startswith(rule.path)
        rule_names.append(when(is_match, rule.host + rule.path))
        rule_verdicts.append(when(is_match, rule.verdict))
    model_verdict = when(col("block_chance") > threshold, BLOCK).otherwise(ALLOW)
    return (
        pages.withColumns({"host": url_host(url), "path": url_path(url)})
        .withColumn("rule", coalesce(*rule_names, lit(None).cast("string")))
        .withColumn("block_chance", model.block_chance(host, path))
        .withColumn("verdict", coalesce(*rule_verdicts, model_verdict))
    )


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters lowercased."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def _add_boundary_markers(host: Column, path: Column) -> list[Column]:
    """Pad the host and path with dots and replace separators with dots, so that n-grams capture token boundaries."""
    return [
        concat(lit("."), translate(part, "-_/", "..."), lit("."))
        for part in (host, path)
    ]


def _extract_features(hosts: TextBatch, paths: TextBatch) -> SparseRows:
    """Build host and path n-gram features, each normalised to unit length so that a long path cannot dominate."""
    parts = [_ngram_features(texts.lower()).normalised() for texts in (hosts, paths)]
    order = np.argsort(
        np.concatenate([owners(part.bounds) for part in parts]), kind="stable"
    )
    columns = np.concatenate([parts[0].columns, parts[1].columns + (1 << HASH_BITS)])
    values = np.concatenate([part.values for part in parts])
    return SparseRows(columns[order], values[order], parts[0].bounds + parts[1].bounds)


def _ngram_features(texts: TextBatch) -> SparseRows:
    rows, columns, octets = [], [], texts.octets()
    for width in NGRAM_BYTES:
        windows = Spans.windows(texts.offsets, width)
        ngrams = octets[windows.start] << (64 - 8 * (windows.end - windows.start)).view(
            np.uint64
        )
        rows.append(windows.owner)
        columns.append(mix64(ngrams + GOLDEN) >> 64 - HASH_BITS)
    return SparseRows.indicators(
        np.concatenate(rows), np.concatenate(columns), texts.n_texts
    )
