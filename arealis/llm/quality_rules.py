"""Rule-based quality filtering of documents (based on Rae et al. 2021) and of their source hosts.

Uses only built-in Spark SQL functions, so no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    array_size,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    get,
    length,
    lit,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_samp,
    when,
    xxhash64,
)

from arealis.llm.documents import (
    DOC_KEY_COLUMNS,
    join_by_key,
    key_columns,
    non_conflicting_columns,
)
from arealis.llm.staging import get_shuffle_partitions, stage, stage_with_metrics

WHITESPACE_CHARS = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Bounds on the prior's effective sample size, in documents.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 1000.0


@dataclass(frozen=True)
class QualityThresholds:
    """Quality rule thresholds. A document fails if it violates any rule, and a host if its failure rate is too high."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 30
    free_dup_lines: int = 2
    mean_word_length: tuple[float, float] = (2, 15)
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Map each rule name to a predicate on the metric columns that is true when the rule is violated."""
        n_words = col("n_words")
        n_dup_lines = col("n_dup_lines")
        return {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": 100 * col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "duplicate_lines": (n_dup_lines > self.free_dup_lines)
            & (100 * n_dup_lines > self.max_dup_line_percent * col("n_lines")),
            "word_length": ~col("word_chars").between(
                *(limit * n_words for limit in self.mean_word_length)
            ),
        }


def evaluate_documents(
    docs: DataFrame,
    host: str = "source",
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Evaluate the quality rules for each document and its ``host``, a column containing a domain or other origin.

    Each host's failure rate is shrunk towards the mean across hosts using a beta prior fitted to all of them, so that
    one bad page does not get a small site rejected. A document is ``kept`` if it passes every rule and its host is not
    rejected.

    Returns one row per input row: ``doc_id``, ``host``, the columns of :func:`compute_text_metrics`, ``failed_rules``,
    ``host_docs``, ``host_failures``, ``host_failure_rate``, ``host_rejected`` and ``kept``. Null or empty text has no
    words and fails as too short. Documents with a null host skip the host check. Duplicate rows are each counted.
    """
    return _apply_quality_rules(docs, host, rules).drop(*DOC_KEY_COLUMNS)


def drop_rejected_documents(
    docs: DataFrame,
    host: str = "source",
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the input rows that :func:`evaluate_documents` marks as ``kept``, unchanged."""
    same_host = col(f"docs.`{host}`").cast("string").eqNullSafe(col("found.host"))
    return join_by_key(
        docs,
        _apply_quality_rules(docs, host, rules).where("kept"),
        "left_semi",
        same_host,
    )


def compute_text_metrics(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with its quality metrics.

    The metrics are ``n_words``; ``word_chars``, the number of code points in words; ``n_symbols``; ``n_lines``, the
    number of non-blank lines; ``n_dup_lines``, the number of those that duplicate an earlier line; and
    ``n_repeat_words``, the number of words covered by a three-word window that occurs more than once.
    """
    text = coalesce("text", lit(""))
    tokenised_df = df.select(
        struct(*non_conflicting_columns(df, ["text", *METRIC_COLUMNS])).alias("others"),
        array_remove(split(text, f"[{WHITESPACE_CHARS}]+"), "").alias("words"),
        F.filter(
            split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
        ).alias("lines"),
        regexp_count(text, lit(f"[{SYMBOLS}]")).alias("n_symbols"),
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("n_symbols"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeats(col("windows")),
    }
    windows_df = tokenised_df.withColumn("windows", _sorted_windows(col("words")))
    metrics_df = windows_df.select(
        "others", *(metrics[name].cast("long").alias(name) for name in METRIC_COLUMNS)
    )
    return metrics_df.select("others.*", *METRIC_COLUMNS)


def fit_beta_prior(
    mean: float | None, variance: float | None, mean_inverse_size: float | None
) -> tuple[float, float]:
    """Fit a beta prior for the true host failure rates by the method of moments (Kleinman 1973).

    Part of the observed variance is sampling noise, which is larger for smaller hosts. Only the remainder is treated as
    between-host variance.
    """
    mean, strength = mean or 0.0, MIN_PRIOR_STRENGTH
    if variance is not None and 0 < mean < 1 and mean_inverse_size < 1:
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
            1 - mean_inverse_size
        )
        strength = max(
            1 / max(correlation, 1 / (MAX_PRIOR_STRENGTH + 1)) - 1, MIN_PRIOR_STRENGTH
        )
    return mean * strength, (1 - mean) * strength


def _sorted_windows(words: Column) -> Column:
    """Return sliding word windows with their positions, sorted so duplicates are adjacent, or null if there are none."""
    n_windows = size(words) - (REPEAT_WINDOW - 1)
    windows = arrays_zip(
        *(
            F.slice(words, k + 1, n_windows).alias(f"word{k}")
            for k in range(REPEAT_WINDOW)
        ),
        sequence(lit(1), n_windows).alias("place"),
    )
    return when(n_windows > 0, sort_array(windows))


def _count_words_in_repeats(windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        any_match = lit(False)
        for neighbour in (get(windows, index - 1), get(windows, index + 1)):
            is_equal = lit(True)
            for k in reversed(range(REPEAT_WINDOW)):
                is_equal &= window[f"word{k}"] == neighbour[f"word{k}"]
            any_match |= is_equal
        return any_match

    covered_positions = transform(
        F.filter(windows, is_duplicate)["place"],
        lambda start: sequence(start, start + (REPEAT_WINDOW - 1)),
    )
    return coalesce(array_size(array_distinct(flatten(covered_positions))), lit(0))


def _apply_quality_rules(
    docs: DataFrame, host: str, rules: QualityThresholds
) -> DataFrame:
    host_col = col(f"`{host}`").cast("string").alias("host")
    metrics_df = stage(
        compute_text_metrics(
            docs.select(*key_columns(), "doc_id", host_col, col("text").cast("string"))
        )
    )
    failed_rules = array_compact(
        array(*(when(condition, name) for name, condition in rules.failures().items()))
    )
    # Salt the join to spread large hosts across tasks. Host stats are replicated to each salt their documents use.
    salt = pmod(
        xxhash64(*DOC_KEY_COLUMNS), lit(8 * get_shuffle_partitions(docs.sparkSession))
    )
    evaluated_df = metrics_df.withColumns({"failed_rules": failed_rules, "salt": salt})
    has_failures = size("failed_rules") > 0

    host_counts = count("*").alias("host_docs"), count_if(has_failures).alias(
        "host_failures"
    )
    observed_rate = col("host_failures") / col("host_docs")
    hosts_df, moments = stage_with_metrics(
        evaluated_df.where("host is not null")
        .groupBy("host")
        .agg(*host_counts, collect_set("salt").alias("salts")),
        mean=avg(observed_rate),
        variance=var_samp(observed_rate),
        mean_inverse_size=avg(1 / col("host_docs")),
    )
    alpha, beta = fit_beta_prior(**moments)
    smoothed_rate = (col("host_failures") + alpha) / (col("host_docs") + (alpha + beta))
    hosts_df = hosts_df.select(
        "*", smoothed_rate.alias("host_failure_rate"), explode("salts").alias("salt")
    ).drop("salts")

    is_host_rejected = coalesce(
        col("host_failure_rate") > rules.max_host_failure_rate, lit(False)
    )
    return evaluated_df.join(hosts_df, ["host", "salt"], "left").select(
        *metrics_df.columns,
        "failed_rules",
        "host_docs",
        "host_failures",
        "host_failure_rate",
        is_host_rejected.alias("host_rejected"),
        (~has_failures & ~is_host_rejected).alias("kept"),
    )
