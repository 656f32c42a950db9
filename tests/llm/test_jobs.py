import hashlib
import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from arealis.llm import jobs
from arealis.llm.tables import SCHEMAS
from arealis.plans.statements import load_statement
from tests.llm import test_sentence_dedup
from tests.llm.corpus import collect_rows
from tests.llm.test_suffix_dedup import reference_suffix_dedup
from tests.support.datasets import assert_same_rows


@pytest.fixture
def folder(data_root):
    return data_root / "sf0.01"


def column(data_dir, table, column_name):
    return {
        row["doc_id"]: row[column_name]
        for row in pq.read_table(data_dir / f"{table}.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (jobs.host_quality_rules, "document_rule_measures"),
        (jobs.url_verdicts, "url_rule_matches"),
        (jobs.trigram_scores, "unigram_scores"),
        (jobs.near_duplicate_components, "near_duplicate_components"),
        (jobs.benchmark_contamination, "benchmark_contamination"),
    ],
)
def test_job_matches_reference_sql(spark, folder, job, name):
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(str(folder / f"{table}.parquet")).create_view(table)
    expected = connection.sql(load_statement(name)).to_arrow_table()
    assert_same_rows(
        job(spark, str(folder)).toArrow().select(range(expected.num_columns)), expected
    )


def test_urls_without_matching_rule_are_classified_by_model(spark, data_root):
    unmatched_rows = collect_rows(
        jobs.url_verdicts(spark, str(data_root / "sf0.1")).where("rule is null")
    )
    blocked_host_pattern = re.compile("adult|spam|pills|ads|casino|bets")
    n_correct = sum(
        (row["verdict"] == "block") == bool(blocked_host_pattern.search(row["host"]))
        for row in unmatched_rows
    )
    assert n_correct >= 0.995 * len(unmatched_rows)


def test_sentence_dedup_matches_brute_force(spark, folder):
    expected = test_sentence_dedup.reference_sentence_dedup(
        column(folder, "documents", "text").items()
    )
    deduplicated_rows = collect_rows(jobs.sentence_span_dedup(spark, str(folder)))
    assert {
        row["doc_id"]: test_sentence_dedup.reference_split_sentences(row["text"])
        for row in deduplicated_rows
    } == expected


def test_mixture_matches_source_weights_within_one_block(spark, folder):
    sources = column(folder, "documents", "source")
    weights = {name: size**0.5 for name, size in Counter(sources.values()).items()}
    rows = collect_rows(jobs.pfair_mixture(spark, str(folder)))
    sampled_counts = Counter(
        row["source"] for row in rows if row["position"] is not None
    )
    assert {row["doc_id"] for row in rows} == set(sources)
    assert all(
        abs(
            sampled_counts[name]
            - sampled_counts.total() * weights[name] / sum(weights.values())
        )
        < 8
        for name in weights
    )


def test_quality_scores_predict_held_out_labels(spark, folder):
    labels = column(folder, "labels", "quality")
    rows = collect_rows(jobs.quality_scores(spark, str(folder)).where("held_out"))
    for label in (0, 1):
        predicted = [
            row["predicted"] for row in rows if labels.get(row["doc_id"]) == label
        ]
        assert predicted.count(label) >= 0.9 * len(predicted) > 0


def test_licence_scan_flags_exactly_the_documents_with_notices(spark, folder):
    texts = column(folder, "documents", "text")
    flagged_ids = {
        row["doc_id"]
        for row in collect_rows(jobs.document_licences(spark, str(folder)))
        if row["has_license"]
    }
    notice_pattern = re.compile(
        "MIT License|Apache License|Public License|CC BY|All rights reserved"
    )
    assert flagged_ids == {
        doc_id for doc_id, text in texts.items() if notice_pattern.search(text)
    }


def test_byte_dedup_digests_match_reference(spark, data_root):
    texts = column(data_root / "sf0.001", "documents", "text")
    result = collect_rows(jobs.repeated_byte_dedup(spark, str(data_root / "sf0.001")))
    assert sorted(tuple(row.values())[:5] for row in result) == sorted(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_suffix_dedup(
            texts.items(), 200
        )
    )
