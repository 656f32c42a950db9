"""Test failure recovery and incremental processing in stateful jobs."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from arealis.catalog import JOBS
from arealis.plans.statements import load_statement
from arealis.sources.store import DatasetStore
from tests.support.datasets import Dataset, assert_same_rows, copy_tables


class InjectedFailure(Exception):
    pass


def run_with_injected_failure(monkeypatch, run_job, should_fail, *, after_commit):
    """Run a job and fail it just before or after the first commit for which ``should_fail(name, notes)`` is true."""
    original_commit = DatasetStore._commit

    def failing_commit(store, name, rows, folders, notes):
        if not should_fail(name, notes or {}):
            return original_commit(store, name, rows, folders, notes)
        if after_commit:
            original_commit(store, name, rows, folders, notes)
        raise InjectedFailure("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        (InjectedFailure, StreamingQueryException), match="stopped by the test"
    ):
        patch.setattr(DatasetStore, "_commit", failing_commit)
        run_job()


def expected_summary(dataset):
    row_count_jobs = [
        "area_lookup",
        "boundary_layers",
        "traffic_locations",
        "area_segmentation",
        "region_lookup",
    ]
    key_columns = dict.fromkeys(row_count_jobs) | dict.fromkeys(
        ["census_facts_2011", "area_crosswalk"], "geo_id"
    )
    key_columns |= dict.fromkeys(
        ["traffic_catchments", "catchment_facts"], "location_id"
    )
    return {
        job: (
            "saved",
            (
                pc.count_distinct(table[key_columns[job]]).as_py()
                if key_columns[job]
                else table.num_rows
            ),
        )
        for job, table in dataset.results(key_columns).items()
    }


def compute_expected_result(sessions, job):
    connection = duckdb.connect()
    connection.register("web_sessions", sessions)
    return connection.sql(load_statement(job)).to_arrow_table()


def summary(df):
    return {row.dataset: (row.status, row.n) for row in df.collect()}


def test_rebuild_reuses_committed_datasets_and_recomputes_uncommitted_one(
    small, tmp_path, monkeypatch
):
    def rebuild():
        return small.run("full_rebuild", tmp_path)

    store = DatasetStore(small.spark, tmp_path)
    run_with_injected_failure(
        monkeypatch,
        rebuild,
        lambda name, _: name == "area_crosswalk",
        after_commit=False,
    )
    assert list(tmp_path.glob("area_crosswalk/*/*.parquet")) and not store.exists(
        "area_crosswalk"
    )
    committed_files = store.load("traffic_catchments").inputFiles()

    assert summary(rebuild()) == expected_summary(small)
    assert store.load("traffic_catchments").inputFiles() == committed_files
    assert_same_rows(
        store.load("area_crosswalk").toArrow(),
        small.result("area_crosswalk"),
        atol=1e-8,
    )
    assert_same_rows(
        store.load("area_segmentation").toArrow(), small.result("area_segmentation")
    )
    facts = store.load("catchment_facts").unpivot(
        ["location_id", "city"], None, "name", "value"
    )
    assert_same_rows(facts.toArrow(), small.result("catchment_facts"), rtol=1e-7)


def test_invalid_census_blocks_only_dependent_jobs(small, tmp_path):
    def duplicate_first_line(lines):
        duplicate = lines.slice(0, 1).set_column(0, "line_id", pa.array([-1]))
        return pa.concat_tables([duplicate, lines])

    invalid_dataset = Dataset(
        small.spark,
        small.jts,
        copy_tables(small.folder, tmp_path, census_lines=duplicate_first_line),
    )
    blocked = dict.fromkeys(
        ["census_facts_2011", "catchment_facts", "area_segmentation"], ("blocked", None)
    )
    assert (
        summary(invalid_dataset.run("full_rebuild"))
        == expected_summary(small) | blocked
    )


def test_totals_upsert_resumes_after_failure_and_is_idempotent(
    small, tmp_path, monkeypatch
):
    def upsert():
        return small.run("traffic_totals_upsert", tmp_path)

    run_with_injected_failure(
        monkeypatch,
        upsert,
        lambda _, notes: len(notes["deliveries"]) == 4,
        after_commit=False,
    )
    stored_df = DatasetStore(small.spark, tmp_path).load("monthly_traffic_totals")
    assert 0 < stored_df.count() < small.expected("traffic_totals_upsert").num_rows
    for _ in range(2):
        assert_same_rows(upsert().toArrow(), small.expected("traffic_totals_upsert"))


def test_totals_upsert_ingests_remaining_rows_of_partial_quarter(small, tmp_path):
    def upsert(sessions):
        pq.write_table(sessions, tmp_path / "web_sessions.parquet")
        totals = JOBS["traffic_totals_upsert"](
            small.spark, str(tmp_path), str(tmp_path / "output")
        )
        assert_same_rows(
            totals.toArrow(), compute_expected_result(sessions, "traffic_totals_upsert")
        )
        return set(totals.inputFiles())

    sessions = (
        pq.read_table(small.folder / "web_sessions.parquet")
        .sort_by("exported_at")
        .slice(0, 1200)
    )
    upsert(sessions.slice(0, 700))
    assert upsert(sessions) == upsert(sessions)
    upsert(sessions.slice(0, 500))


def test_location_ids_resume_from_saved_state(small, tmp_path, monkeypatch):
    def merge():
        return small.run("location_ids_merge", tmp_path)

    expected = small.expected("location_ids_merge")
    id_threshold = expected.num_rows * 0.7
    run_with_injected_failure(
        monkeypatch,
        merge,
        lambda _, notes: notes["last_id"] > id_threshold,
        after_commit=True,
    )
    assert_same_rows(merge().toArrow(), expected)


@pytest.mark.parametrize(
    "job, after_commit",
    [
        ("stream_weekly_city_sessions", True),
        ("stream_district_sessions", True),
        ("stream_new_locations", False),
        ("stream_distinct_sessions", False),
    ],
)
def test_stream_processes_failed_batch_exactly_once(
    small, tmp_path, monkeypatch, job, after_commit
):
    def run_stream():
        return small.run(job, tmp_path)

    run_with_injected_failure(
        monkeypatch,
        run_stream,
        lambda _, notes: notes["batch"] == 1,
        after_commit=after_commit,
    )
    assert_same_rows(run_stream().toArrow(), small.expected(job))


def test_streaming_benchmark_recovers_from_failure_after_totals_commit(
    small, tmp_path, monkeypatch
):
    def run_stream():
        return small.run("stream_traffic_benchmark", tmp_path, min_rows=100)

    run_with_injected_failure(
        monkeypatch,
        run_stream,
        lambda _, notes: notes.get("batch") == 2,
        after_commit=True,
    )
    expected = small.run("traffic_benchmark", min_rows=100).toArrow()
    assert expected.num_rows
    assert_same_rows(run_stream().toArrow(), expected)


def test_redelivered_exports_are_deduplicated(small, tmp_path):
    def ingest():
        return small.run(
            "stream_distinct_sessions",
            tmp_path / "output",
            exports_dir=str(exports_dir),
        ).toArrow()

    sessions = pq.read_table(small.folder / "web_sessions.parquet")
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    assert ingest().num_rows == 0
    pq.write_table(sessions.slice(0, 3000), exports_dir / "first.parquet")
    assert ingest().num_rows > 0
    pq.write_table(sessions, exports_dir / "everything.parquet")
    assert_same_rows(ingest(), small.expected("stream_distinct_sessions"))


def test_location_stream_rewrites_only_changed_quarter_partitions(small, tmp_path):
    schema = pq.read_schema(small.folder / "web_sessions.parquet")
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()

    def ingest_export(name, *records):
        location = {
            "country": "United Kingdom",
            "latitude": "51.5",
            "longitude": "-0.1",
        }
        rows = [
            location
            | {"city": city, "exported_at": datetime(2021, month, 15), "view_id": view}
            for city, month, view in records
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), exports_dir / f"{name}.parquet"
        )
        locations_df = small.run(
            "stream_new_locations", tmp_path / "output", exports_dir=str(exports_dir)
        )
        assert_same_rows(
            locations_df.toArrow(),
            compute_expected_result(pq.read_table(exports_dir), "stream_new_locations"),
        )
        files_by_quarter = {
            path.split("=")[-1][:7]: path for path in locations_df.inputFiles()
        }
        return {
            row.city: row.first_view_id for row in locations_df.collect()
        }, files_by_quarter

    views, initial_files = ingest_export(
        "first", ("Ayr", 2, 7), (None, 5, 7), ("Ely", 8, 7)
    )
    assert views == {"Ayr": 7, None: 7, "Ely": 7} and initial_files.keys() == {
        "2021-01",
        "2021-04",
        "2021-07",
    }
    assert ingest_export("known", ("Ayr", 11, 1), (None, 5, 8)) == (
        views,
        initial_files,
    )

    views, updated_files = ingest_export(
        "late", ("Ely", 6, 9), (None, 5, 3), ("Rye", 11, 4)
    )
    assert views == {"Ayr": 7, None: 3, "Ely": 9, "Rye": 4}
    assert (
        updated_files.keys() == {"2021-01", "2021-04", "2021-10"}
        and updated_files["2021-01"] == initial_files["2021-01"]
    )


def test_streams_match_batch_results_as_files_are_added(small, tmp_path):
    sessions = pq.read_table(small.folder / "web_sessions.parquet")
    input_dir = tmp_path / "growing"
    (input_dir / "web_sessions.parquet").mkdir(parents=True)
    for name in ("web_views.parquet", "area_boundaries.parquet"):
        (input_dir / name).symlink_to(small.folder / name)

    def run_stream(job):
        options = {"min_rows": 50} if job == "stream_traffic_benchmark" else {}
        return JOBS[job](
            small.spark, str(input_dir), str(tmp_path / "output"), **options
        ).toArrow()

    jobs = [job for job in JOBS if job.startswith("stream_")]
    for i in range(4):
        pq.write_table(
            sessions.slice(2000 * i, 2000),
            input_dir / "web_sessions.parquet" / f"{i}.parquet",
        )
        snapshot_dir = copy_tables(
            small.folder,
            tmp_path,
            web_sessions=lambda table: table.slice(0, 2000 * (i + 1)),
        )
        batch_dataset = Dataset(small.spark, small.jts, snapshot_dir)
        with ThreadPoolExecutor() as pool:
            stream_results = dict(zip(jobs, pool.map(run_stream, jobs)))
        benchmark = batch_dataset.run("traffic_benchmark", min_rows=50).toArrow()
        assert benchmark.num_rows
        for job, actual in stream_results.items():
            assert_same_rows(
                actual,
                (
                    benchmark
                    if job == "stream_traffic_benchmark"
                    else batch_dataset.expected(job)
                ),
            )


def test_single_file_stream_ingests_appended_rows_and_rejects_other_changes(
    small, tmp_path
):
    def run_stream(sessions, **options):
        pq.write_table(sessions, tmp_path / "web_sessions.parquet")
        totals = JOBS["stream_weekly_city_sessions"](
            small.spark, str(tmp_path), str(tmp_path / "output"), **options
        )
        assert_same_rows(
            totals.toArrow(),
            compute_expected_result(sessions, "stream_weekly_city_sessions"),
        )

    sessions = pq.read_table(small.folder / "web_sessions.parquet")
    run_stream(sessions.slice(0, 3000))
    run_stream(pa.concat_tables([sessions, sessions.slice(0, 10)]))
    with pytest.raises(ValueError, match="may only grow"):
        run_stream(sessions)
    with pytest.raises(ValueError, match="progress"):
        run_stream(sessions, exports_dir=str(small.folder))
