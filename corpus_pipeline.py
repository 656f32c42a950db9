"""Pipeline that builds a training mixture from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes the Spark session, the output of the previous stage and the input table directory. All stages but the
last return only the columns of ``documents``. Every stage accepts full texts of any length, nulls in any column and
empty input.
"""

from __future__ import annotations

from itertools import count, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, regexp_count, when

from arealis.llm.decontamination import find_benchmark_contamination
from arealis.llm.jaccard_join import drop_near_duplicates
from arealis.llm.mixing import mix_sources, temperature_weights
from arealis.llm.quality_rules import (
    WHITESPACE_CHARS,
    QualityThresholds,
    drop_rejected_documents,
)
from arealis.llm.sentence_dedup import remove_repeated_sentences
from arealis.llm.staging import stage
from arealis.llm.tables import read_table
from arealis.runtime import ScratchWorkspace

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts, or that come from a rejected source."""
    return drop_rejected_documents(docs.select(COLUMNS), host="source")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster, and deduplicate identical rows."""
    return drop_near_duplicates(docs.select(COLUMNS))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages, then drop the documents that this leaves too short for the quality rules.

    Documents with nothing removed are unchanged, except that a null text becomes an empty string.
    """
    deduped_df = remove_repeated_sentences(docs.select(COLUMNS))
    is_modified = col("n_removed_sentences") > 0
    deduped_df = deduped_df.withColumn(
        "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
    )
    has_min_words = (
        regexp_count("text", lit(f"[^{WHITESPACE_CHARS}]+"))
        >= QualityThresholds().min_words
    )
    return deduped_df.where(~is_modified | has_min_words).select(COLUMNS)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain any benchmark text. Documents with a null text are kept."""
    contamination_df = find_benchmark_contamination(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return contamination_df.where("n_hit = 0").select(COLUMNS)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample about as many documents as the input has, weighting each source by the square root of its size.

    Returns one row per sampled occurrence of a document; sort by ``position`` for the training order. A null source is
    weighted like any other, null texts are sampled normally, and duplicate rows count as separate documents.
    """
    return mix_sources(docs.select(COLUMNS), temperature_weights(docs)).where(
        "position is not null"
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_contaminated),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet for the next stage to read.

    Once a stage's output is written, its intermediate tables and the previous stage's output are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    temperature_weights(
        docs
    )  # Fail fast if there are more sources than the mixing stage supports
    for (_, transform), (workspace, next_workspace) in zip(
        STAGES, pairwise(ScratchWorkspace(spark) for _ in count())
    ):
        with workspace.in_use():
            result_df = transform(spark, docs, sf_dir)
        with next_workspace.in_use():
            docs = stage(result_df)
        workspace.release()
    return docs
