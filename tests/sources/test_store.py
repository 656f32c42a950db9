from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from arealis.functions.crs import WGS84_SRID, get_srid
from arealis.runtime import collect_bounded, materialise
from arealis.sources.store import DatasetStore
from tests.support.shapes import box, layer

JANUARY = date(2021, 1, 1)
FEBRUARY = date(2021, 2, 1)


@pytest.fixture
def store(spark, tmp_path):
    return DatasetStore(spark, tmp_path)


def test_save_respects_replace_flag_and_isolates_existing_readers(spark, store):
    with pytest.raises(FileNotFoundError):
        store.load("numbers")
    original_df = store.save("numbers", spark.range(3), replace=False)
    store.save("numbers", store.load("numbers").where("id > 0"))
    assert (original_df.count(), store.load("numbers").count()) == (3, 2)
    with pytest.raises(FileExistsError):
        store.save("numbers", spark.range(9), replace=False)


def test_failed_write_preserves_previous_version(spark, store):
    store.save("numbers", spark.range(3), notes={"run": 1})
    with pytest.raises(PySparkException):
        store.save(
            "numbers",
            spark.range(9).where("assert_true(id < 8) is null"),
            notes={"run": 2},
        )
    assert (store.load("numbers").count(), store.notes("numbers")) == (3, {"run": 1})


def test_save_preserves_srid(spark, store):
    store.save("shapes", layer(spark, "id", {"a": [box(0, 0, 1, 1)]}, WGS84_SRID))
    assert get_srid(store.load("shapes")) == WGS84_SRID


def test_merge_rewrites_only_affected_partitions(spark, store):
    total = F.sum("n").alias("n")

    def merge_and_list_january_files(*updates):
        updates_df = spark.createDataFrame(updates, "month date, n long")
        store.merge(
            "totals",
            updates_df,
            lambda df: df.groupBy("month").agg(total),
            period=col("month"),
        )
        return store.load("totals", [str(JANUARY)]).inputFiles()

    assert (
        merge_and_list_january_files((JANUARY, 1), (FEBRUARY, 2))
        == merge_and_list_january_files((FEBRUARY, 5))
        == merge_and_list_january_files()
    )
    assert dict(store.load("totals").collect()) == {JANUARY: 1, FEBRUARY: 7}


def test_first_merge_partitions_unpartitioned_dataset(spark, store):
    store.save(
        "totals",
        spark.createDataFrame([(JANUARY, 1), (FEBRUARY, 2)], "month date, n long"),
    )
    updates_df = spark.createDataFrame([(FEBRUARY, 5)], "month date, n long")
    store.merge(
        "totals",
        updates_df,
        lambda df: df.groupBy("month").agg(F.sum("n").alias("n")),
        period=col("month"),
    )
    assert sorted(store.load("totals").collect()) == [(JANUARY, 1), (FEBRUARY, 7)]
    assert store.load("totals", [str(JANUARY)]).count() == 1


def test_small_increments_do_not_rewrite_base_files_and_old_versions_expire(
    spark, store, tmp_path
):
    def accumulate_counts(target_store, n_keys):
        df = spark.range(0, n_keys, 1, 1).selectExpr("id", "1L as n")
        target_store.accumulate(
            "totals",
            df,
            lambda union_df: union_df.groupBy("id").agg(F.sum("n").alias("n")),
        )
        return set(target_store.load("totals").inputFiles())

    base_files = accumulate_counts(store, 50_000)
    accumulate_counts(store, 1)
    reopened_store = DatasetStore(spark, tmp_path)
    assert all(base_files < accumulate_counts(reopened_store, 1) for _ in range(8))
    assert reopened_store.load("totals").count() <= 50_000 + 5
    [retained_path] = reopened_store.expire("totals", keep=1)
    assert (
        Path(retained_path).exists() and len(list(tmp_path.glob("totals/data-*"))) <= 7
    )
    assert store.load("totals").selectExpr("sum(n)").first()[0] == 50_000 + 9


def test_export_csv_includes_header_and_writes_null_as_na(spark, store):
    df = spark.createDataFrame(
        [("E01", 'Isles, "West"', None)], "id string, name string, macro string"
    ).coalesce(1)
    folders = [store.export_csv("lookup", df) for _ in range(2)]
    assert folders[0] != folders[1]
    [part_file] = Path(folders[1]).glob("*.csv")
    assert part_file.read_text() == 'id,name,macro\nE01,"Isles, ""West""",NA\n'


def test_materialise_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialise(spark.range(3)).inputFiles()
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert collect_bounded(spark.range(3), 3, "numbers").num_rows == 3
    with pytest.raises(ValueError, match="more than 3 numbers"):
        collect_bounded(spark.range(4), 3, "numbers")
