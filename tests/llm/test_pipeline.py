from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from arealis.llm.staging import stage
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    TextGenerator,
    make_documents_df,
    collect_rows,
    words,
)

write = TextGenerator(14)
PASSAGE = write.prose(10)
QUESTION = " ".join(write.words(15))


def table(spark, rows, clashing=False):
    sources = [("web", "books", None)[i % 3] for i in range(len(rows))]
    docs_df = make_documents_df(
        spark, rows, clashing, lang=[None] * len(rows), source=sources
    )
    return docs_df.withColumn("n_chars", length("text").cast("long"))


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_only_expected_content(spark, folder):
    texts = {i: write.prose(20) for i in range(40)}
    texts |= {
        50: texts[0],
        51: write.edited(texts[1], 2),
        70: f"{write.prose(20)} {QUESTION}",
        None: write.prose(20),
    }
    texts |= {
        60: f"{write.prose(20)}\n{PASSAGE}",
        61: f"{write.prose(20)}\n{PASSAGE}",
        62: f"{texts[2]} {texts[3]}",
    }
    docs_df, expected = table(
        spark, [*texts.items(), (4, texts[4]), *EDGE_CASE_ROWS], clashing=True
    ), dict(texts)
    for (_, stage_fn), dropped_ids in zip(
        corpus_pipeline.STAGES, [[], [50, 51], [62], [70]]
    ):
        docs_df = stage(stage_fn(spark, docs_df, folder))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        }
        expected[61] = (
            expected[61] if 62 in expected else texts[61].removesuffix(f"\n{PASSAGE}")
        )
        assert docs_df.dtypes == table(spark, []).dtypes
        assert {row["doc_id"]: row["text"] for row in collect_rows(docs_df)} == expected
    assert (
        docs_df.count() == len(expected)
        and docs_df.where("n_chars != length(text)").isEmpty()
    )
    mixed_rows = collect_rows(corpus_pipeline.STAGES[-1][1](spark, docs_df, folder))
    assert sorted(row["position"] for row in mixed_rows) == list(range(48))
    assert all(row["text"] == expected[row["doc_id"]] for row in mixed_rows)


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, folder):
    for stage_name, stage_fn in corpus_pipeline.STAGES[1:4]:
        retained_ids = {
            row["doc_id"]
            for row in collect_rows(
                stage_fn(spark, table(spark, EDGE_CASE_ROWS, clashing=True), folder)
            )
        }
        assert retained_ids == set(dict(EDGE_CASE_ROWS)) - (
            {9005} if stage_name == "near_duplicates" else set()
        )


def test_drops_documents_trimmed_below_min_length(spark, folder):
    rows = [
        (1, PASSAGE),
        *((n, f"{' '.join(write.words(n))}\n{PASSAGE}") for n in (49, 50)),
        (2, "short but uncut"),
    ]
    deduplicated_df = corpus_pipeline.remove_repeated_passages(
        spark, table(spark, rows), folder
    )
    assert sorted(row["doc_id"] for row in collect_rows(deduplicated_df)) == [1, 2, 50]


def test_mixing_handles_null_texts_duplicate_rows_and_column_name_conflicts(
    spark, folder
):
    rows = [*EDGE_CASE_ROWS, EDGE_CASE_ROWS[0], (None, "no id")]
    docs_df = table(spark, rows, clashing=True).withColumn(
        "source", lit(None).cast("string")
    )
    mixed_rows = collect_rows(
        corpus_pipeline.mix_to_target_weights(spark, docs_df, folder)
    )
    assert sorted(
        ((row["doc_id"], row["text"]) for row in mixed_rows), key=str
    ) == sorted(rows, key=str)


def test_end_to_end_run_handles_long_text_and_cleans_up_intermediate_files(
    spark, data_root, folder
):
    input_path = data_root / "sf0.001" / "documents.parquet"
    long_text = write.prose(40_000)
    long_docs_df = table(
        spark, [(-1, long_text), (-2, f"{write.prose(40_000)} {QUESTION}")]
    )
    docs_df = (
        spark.read.parquet(str(input_path))
        .unionByName(long_docs_df)
        .withColumn("source", lit("web"))
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", f"{folder}/shared")
    mixed_rows = collect_rows(corpus_pipeline.run(session, folder))
    assert (
        len(
            {
                part_file.parent
                for part_file in Path(folder, "shared").rglob("*.parquet")
            }
        )
        == 1
    )
    texts = {row["doc_id"]: row["text"] for row in mixed_rows}
    assert sorted(row["position"] for row in mixed_rows) == list(range(len(mixed_rows)))
    assert (
        texts[-1] == long_text
        and -2 not in texts
        and min(len(words(text)) for text in texts.values()) >= 50
    )
    assert (
        len(set(texts.values()))
        == len(texts)
        > pq.read_metadata(input_path).num_rows / 3
    )


def test_empty_table(spark, folder):
    table(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert collect_rows(corpus_pipeline.run(spark, folder)) == []
