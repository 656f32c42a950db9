from datetime import date

import pytest
from pyspark.errors import AnalysisException

from arealis.sources.session_archive import SessionArchive
from arealis.sources.tables import InputTables
from tests.support.datasets import Dataset, assert_same_rows, copy_tables


def test_archive_preserves_rows_and_appends_late_data_to_month_partition(
    small, tmp_path
):
    tables = InputTables(small.spark, str(small.folder))
    archive = SessionArchive.open(tables, tmp_path / "archive")
    sessions_df = tables["web_sessions"]
    assert_same_rows(archive.read().toArrow(), sessions_df.toArrow())
    late_df = sessions_df.where("session_date <= '2020-12-09'")
    archive.append(late_df)
    assert (
        SessionArchive.open(tables, archive.folder)
        .read((None, date(2020, 12, 9)))
        .count()
        == 2 * late_df.count()
        > 0
    )

    (tmp_path / "unfinished").mkdir()
    with pytest.raises(AnalysisException, match="already exists"):
        SessionArchive.open(tables, tmp_path / "unfinished")


def test_read_prunes_partitions_outside_date_ranges(small):
    archive = SessionArchive.open(InputTables(small.spark, str(small.folder)))
    df = archive.read(("2021-03-30", "2021-04-01"), ("2022-02-10", "2022-02-11"))
    assert {f"{row.session_date:%m-%d}" for row in df.collect()} == {
        "03-30",
        "03-31",
        "04-01",
        "02-10",
        "02-11",
    }
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numPartitions").value() == 3


def test_reports_read_only_required_archive_partitions(small, tmp_path):
    archive = SessionArchive.open(
        InputTables(small.spark, str(small.folder)), tmp_path / "archive"
    )
    for part_file in (tmp_path / "archive").glob("*/*.parquet"):
        if not "2021-10" <= part_file.parent.name.partition("=")[2] < "2022-11":
            part_file.write_text("deliberately ruined for the test")
    without_sessions = Dataset(
        small.spark,
        small.jts,
        copy_tables(small.folder, tmp_path, web_sessions=lambda t: t.slice(0, 0)),
    )
    lift_df = without_sessions.run("regional_campaign_lift", archive_dir=archive.folder)
    assert_same_rows(lift_df.toArrow(), small.expected("regional_campaign_lift"))
    date_range = {"start": "2021-10-15", "end": "2022-01-31"}
    report = without_sessions.run(
        "traffic_report", archive_dir=archive.folder, **date_range
    ).toArrow()
    assert_same_rows(report, small.run("traffic_report", **date_range).toArrow())
