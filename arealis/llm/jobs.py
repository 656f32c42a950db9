"""Jobs that run each operator on a full table from an input directory, using production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from arealis.llm.decontamination import find_benchmark_contamination
from arealis.llm.jaccard_join import JaccardJoin
from arealis.llm.language_model import train_and_score
from arealis.llm.licence_scan import LicenceModel
from arealis.llm.mixing import mix_sources, temperature_weights
from arealis.llm.multi_index import MultiIndex
from arealis.llm.quality_classifier import QualityModel
from arealis.llm.quality_rules import evaluate_documents
from arealis.llm.sentence_dedup import remove_repeated_sentences
from arealis.llm.suffix_dedup import remove_repeated_bytes
from arealis.llm.tables import read_table
from arealis.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlModel,
    UrlRule,
    classify_urls,
    build_seed_urls,
)

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def sentence_span_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove from each document the sentence spans that occurred earlier in the corpus."""
    deduplicated = remove_repeated_sentences(read_table(spark, input_dir, "documents"))
    return deduplicated.select(
        "doc_id", "text", "n_sentences", "n_removed_sentences", "removed"
    )


def host_quality_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality metrics, its source's smoothed failure rate, and whether it is kept."""
    evaluated = evaluate_documents(
        read_table(spark, input_dir, "documents"), host="source"
    )
    base_failed = arrays_overlap(
        "failed_rules", lit(["too_short", "repeated_words"])
    ).alias("base_failed")
    metric_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        *metric_cols,
        base_failed,
        "kept",
        "failed_rules",
        "host",
        "host_failure_rate",
        "host_rejected",
    )


def pfair_mixture(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's position in a mixture that weights sources by the square root of their size."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, temperature_weights(docs))


def url_verdicts(
    spark: SparkSession, input_dir: str, labelled_urls: DataFrame | None = None
) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to a model trained on labelled URLs."""
    model = UrlModel.fit(
        build_seed_urls(spark) if labelled_urls is None else labelled_urls
    )
    classified = classify_urls(read_table(spark, input_dir, "pages"), model, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_chance"
    )


def trigram_scores(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute each document's log probability under a trigram model trained on 90% of the corpus."""
    held_out = _in_fold(0, 10)
    model, scores = train_and_score(
        read_table(spark, input_dir, "documents"), ~held_out, model_dir
    )
    scores = scores.withColumns(
        {
            "held_out": held_out,
            "train_tokens": lit(model.vocabulary.n_tokens).cast("long"),
        }
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def near_duplicate_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a Jaccard threshold of 0.75."""
    components = JaccardJoin.of(read_table(spark, input_dir, "documents")).components()
    return components.select("doc_id", "n_shingles", "component_id")


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how much of each document matches benchmark text, which items it matches, and the matching spans."""
    contamination = find_benchmark_contamination(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "hit_spans",
    )


def document_licences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect the licence families whose notices appear in each document."""
    scanned = LicenceModel.fit().scan(read_table(spark, input_dir, "documents"))
    return scanned.select(
        "doc_id", "has_license", "license", "licenses", "n_paragraphs", "findings"
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained with one third of the labels held out."""
    docs = read_table(spark, input_dir, "documents")
    held_out = _in_fold(1, 3)
    model = QualityModel.fit(
        docs, read_table(spark, input_dir, "labels").where(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def repeated_byte_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings, and a digest of the remainder."""
    return remove_repeated_bytes(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        "removed",
    )


def embedding_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, input_dir, "embeddings")
    return MultiIndex.build(embeddings).search(
        embeddings.where("vec_id % 20 = 0"), k=20
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check fold membership by the CRC32 of the id, so any system can reproduce the split. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
