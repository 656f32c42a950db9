"""Round-trip tests for CSV files and shapefiles on disk."""

import struct
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from arealis.functions.crs import WGS84_SRID, CoordinateSystemError, get_srid
from arealis.plans.postcodes.positions import read_point_files, round_trip_point_files
from arealis.sources import census_delivery, shapefile
from arealis.sources.census_delivery import CensusDelivery, count_data_lines
from arealis.sources.csv import read_csv, round_trip_csv
from arealis.sources.tables import SCHEMAS
from tests.support.shapes import box, geom, layer


def test_csv_round_trip_is_lossless(spark):
    texts = [
        None,
        "",
        " ",
        "NA",
        " padded ",
        'a "b", c',
        "two\nlines",
        "back\\slash",
        "#1",
        "Môr",
    ]
    texts += ["\\N", "\\n", "\\s\\", "cr\r\n", "\0", "\N{BYTE ORDER MARK}"]
    rows = [(i, text, None if i % 2 else True) for i, text in enumerate(texts)]
    rows = spark.createDataFrame(rows, "id long, text string, flag boolean")
    assert sorted(round_trip_csv(rows).collect()) == rows.collect()


def test_read_csv_resolves_schema_columns_by_name(spark, tmp_path):
    (tmp_path / "areas.csv").write_text("code,remark,n\nE01,x,NA\nE02,y,7\n")
    assert read_csv(
        spark, str(tmp_path / "areas.csv"), "n int, code string"
    ).collect() == [(None, "E01"), (7, "E02")]
    with pytest.raises(ValueError, match="no columns named"):
        read_csv(spark, str(tmp_path), "n int, name string")


def test_read_point_files_resolves_columns_by_position(spark, tmp_path):
    (tmp_path / "q.csv").write_text(
        '"Q1  7FA",10,310051,447993,"E92000001","","E19000001"\n'
    )
    (tmp_path / "qz.csv").write_text("QZ200BG,90,,0\n")
    (tmp_path / "readme.txt").write_text("not positions\n")
    actual = read_point_files(spark, str(tmp_path)).collect()
    assert sorted(actual) == [("Q1  7FA", 310051, 447993), ("QZ200BG", None, 0)]


def test_point_file_round_trip_preserves_postcodes(spark):
    rows = [
        (text, 10, 1.0, None, "a.csv")
        for text in ("\N{BYTE ORDER MARK}", "\\N", "Q1\n7FA", "", ' "')
    ]
    actual = round_trip_point_files(
        spark.createDataFrame(rows, SCHEMAS["postcode_points"])
    ).collect()
    assert sorted(actual) == sorted((row[0], 1.0, None) for row in rows)


def test_delivery_listing_includes_hidden_and_unreadable_files(spark, tmp_path):
    # The last file has a .gz extension but is not actually compressed.
    for path in ("_late/.kept/a [1]*.csv", "_hidden.csv", "12:30.txt", "old.csv.gz"):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text("code\nE1\n")
    line_counts = dict(count_data_lines(spark, str(tmp_path)).drop("file_id").collect())
    assert line_counts == {
        "_late/.kept/a [1]*.csv": 1,
        "_hidden.csv": None,
        "12:30.txt": None,
        "old.csv.gz": None,
    }
    delivery = CensusDelivery.from_folder(
        spark, str(tmp_path), lambda files_df: files_df.where("file_path like '%/%'")
    )
    assert delivery.files.join(delivery.lines, "file_id").select(
        "csv_header", "csv_line"
    ).collect() == [("code", "E1")]
    with pytest.raises(ValueError, match="12:30.txt, _hidden.csv, old.csv.gz"):
        CensusDelivery.from_folder(spark, str(tmp_path))


def test_delivery_round_trip_splits_large_file_into_parts(spark, monkeypatch):
    monkeypatch.setattr(census_delivery, "MAX_LINES_PER_PART", 10)
    contents = {
        ("a b/50%+[x]#é.csv", '"","Ìre, 1"'): [
            'S1,"1,234"',
            "",
            '"","Ìre, 1"',
            "#note",
            "  ",
            "S1, 2 ",
        ],
        ("a b/deep/er/large.csv", "code,n"): [
            f"E{number},{number}" for number in range(35)
        ],
        ("no_lines.csv", "code"): [],
        ("../_a//.b/c:d.gz/part-1", "code"): ["E1"],
    }
    files = spark.createDataFrame(
        [(i, *file) for i, file in enumerate(contents)], SCHEMAS["census_files"]
    )
    lines = [(i, line) for i, file in enumerate(contents) for line in contents[file]]
    lines = spark.createDataFrame(
        [(n, *line) for n, line in enumerate(lines)], SCHEMAS["census_lines"]
    )
    folder = CensusDelivery(files, lines).lay_out()
    assert len(list(Path(folder, "a b/deep/er/large.csv").glob("part-*"))) == 4
    assert Path(folder, "no_lines.csv").read_text() == "code\n"

    actual = CensusDelivery.from_folder(spark, folder)
    assert sorted(actual.files.select("file_path", "csv_header").collect()) == sorted(
        contents
    )
    expected = Counter(
        (path, line)
        for (path, _), texts in contents.items()
        for line in texts
        if line.strip()
    )
    assert (
        Counter(
            actual.files.join(actual.lines, "file_id")
            .select("file_path", "csv_line")
            .collect()
        )
        == expected
    )
    line_counts_df = count_data_lines(spark, folder).join(actual.files, "file_id")
    assert sorted(row.n_lines for row in line_counts_df.collect()) == [0, 1, 5, 35]


@pytest.fixture(scope="module")
def shapes():
    clockwise = {
        f"Môr {number}": [box(number, 0, number + 1, 1)[::-1]] for number in range(20)
    }
    return clockwise | {
        "holed": [box(0, 0, 9, 9)[::-1], box(1, 1, 2, 2)],
        "long label " * 30 + "without a shape": None,
    }


def test_shapefiles_are_written_in_shards_and_read_in_ranges(
    spark, tmp_path, monkeypatch, shapes
):
    monkeypatch.setattr(shapefile, "BYTES_PER_SHARD", 3000)
    monkeypatch.setattr(shapefile, "BYTES_PER_RANGE", 500)
    folder = str(tmp_path / "with space")
    shapefile.write_shapefiles(
        layer(spark, "NAME", shapes, WGS84_SRID).withColumn("kind", lit("a/b c")),
        folder,
        "kind",
    )
    assert len(list(tmp_path.rglob("*.shp"))) == 3
    for path in tmp_path.rglob("*.shp"):
        assert struct.unpack(">i20xi", path.read_bytes()[:28]) == (
            9994,
            path.stat().st_size // 2,
        )

    actual_df = shapefile.read_shapefiles(spark, folder, "name string", split_by="kind")
    assert get_srid(actual_df) == WGS84_SRID
    expected = [
        {"name": name, "kind": "a/b c", "geom": geom(shapes[name]) or []}
        for name in sorted(shapes)
    ]
    assert actual_df.orderBy("name").toArrow().to_pylist() == expected


def test_read_shapefiles_rejects_unknown_crs(spark, tmp_path, shapes):
    folder = str(tmp_path / "layers")
    shapefile.write_shapefiles(
        layer(spark, "name", shapes).withColumn("kind", lit("a")), folder, "kind"
    )
    [prj_path] = tmp_path.rglob("*.prj")
    prj_path.write_text('PROJCS["WGS_1984_UTM_Zone_30N",GEOGCS["GCS_WGS_1984"]]')
    with pytest.raises(CoordinateSystemError, match="unknown"):
        shapefile.read_shapefiles(spark, folder, "name string")
    prj_path.unlink()
    with pytest.raises(CoordinateSystemError, match="unknown"):
        shapefile.read_shapefiles(spark, folder, "name string")
