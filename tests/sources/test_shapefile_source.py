"""Tests for reading shapefiles with an inferred schema. All test data is synthetic."""

from datetime import date
from struct import pack

import pyarrow as pa
import pytest

from arealis.functions.crs import WGS84_SRID, BNG_SRID, get_srid
from arealis.plans.boundaries.jobs import shapefile_folder_import
from arealis.sources.shapefile import PROJECTION_WKT
from arealis.sources.shapefile_format import HEADER_BYTES, encode_shapes
from arealis.sources.shapefile_source import read_layer, register
from arealis.sources.store import DatasetStore
from tests.support.datasets import assert_rows
from tests.support.shapes import ARROW_GEOM, box, geom

# DBF field descriptors: (name, type, width, decimal places).
FIELDS = [("GEO_CODE", "C", 6, 0), ("homes", "N", 5, 0), ("share", "N", 6, 2)]
FIELDS += [("urban", "L", 1, 0), ("since", "D", 8, 0)]
RECORDS = [
    (" E1", "12", "0.25", "T", "20110327"),
    ("Né", "7", "1.50", "n", "20010429"),
    ("", "*****", "", "?", "00000000"),
    ("NA", "-3", "2", "Y", ""),
    ("Wé", "12", "-0.50", "F", "20210321"),
]


def write_raw_shapefile(
    stem, fields=FIELDS, records=RECORDS, srid=BNG_SRID, deleted=(), broken=()
):
    """Write a shapefile with a hand-encoded DBF. Records listed in ``broken`` get an invalid shape type."""
    stem.parent.mkdir(parents=True, exist_ok=True)
    shp, shx = encode_shapes(
        pa.array([geom([box(i, 0, i + 1, 1)]) for i in range(len(records))], ARROW_GEOM)
    )
    shp = bytearray(shp)
    for record in broken:
        shp[HEADER_BYTES + record * (len(shp) - HEADER_BYTES) // len(records) + 8] = 99
    dbf = pack(
        "<4BI2H20x",
        3,
        1,
        1,
        1,
        len(records),
        33 + 32 * len(fields),
        1 + sum(field[2] for field in fields),
    )
    dbf += b"".join(
        pack("<11sc4x2B14x", name.encode(), type_code.encode(), *sizes)
        for name, type_code, *sizes in fields
    )
    dbf += b"\r"
    for index, record in enumerate(records):
        cells = [text.rjust(field[2]) for text, field in zip(record, fields)]
        dbf += "".join(["*" if index in deleted else " ", *cells]).encode("latin-1")
    for suffix, data in {
        ".shp": shp,
        ".shx": shx,
        ".dbf": dbf,
        ".prj": PROJECTION_WKT[srid].encode(),
    }.items():
        stem.with_suffix(suffix).write_bytes(data)
    return f"{stem}.shp"


def test_infers_schema_and_crs_from_files(spark, tmp_path):
    register(spark)
    path = write_raw_shapefile(tmp_path / "wards", srid=WGS84_SRID, deleted=[1])
    wards_df = spark.read.format("shapefile").option("range_bytes", 300).load(path)
    assert (
        wards_df.drop("geom").schema.toDDL()
        == "GEO_CODE STRING,homes BIGINT,share DOUBLE,urban BOOLEAN,since DATE"
    )
    assert (
        get_srid(wards_df) == WGS84_SRID
        and wards_df.selectExpr("spark_partition_id()").distinct().count() == 3
    )
    assert wards_df.where("homes = 12").count() == 2
    assert wards_df.selectExpr("* except (geom)", "geom[0][0][0].x").collect() == [
        ("E1", 12, 0.25, True, date(2011, 3, 27), 0),
        (None, None, None, None, None, 2),
        ("NA", -3, 2.0, True, None, 3),
        ("Wé", 12, -0.5, False, date(2021, 3, 21), 4),
    ]


@pytest.mark.parametrize(
    ("condition", "kept"),
    [
        ("geo_code not like 'N%'", [0, 4]),
        ("geo_code is null", [2]),
        ("geo_code not in ('E1', 'NA') and share < 1", [4]),
        ("not homes <=> 12", [1, 2, 3]),
        ("since >= date '2011-03-27' and geo_code like '%é'", [4]),
    ],
)
def test_filter_pushdown_skips_decoding_excluded_shapes(
    spark, tmp_path, condition, kept
):
    path = write_raw_shapefile(tmp_path / "wards", broken=set(range(5)) - set(kept))
    assert [
        row.geom[0][0][0].x for row in read_layer(spark, path, condition).collect()
    ] == kept


def test_corrupt_shape_raises_when_it_matches_filter(spark, tmp_path):
    with pytest.raises(Exception, match="shape type 99"):
        read_layer(
            spark, write_raw_shapefile(tmp_path / "wards", broken=[1]), "homes > 0"
        ).collect()


def test_downstream_filters_do_not_leak_between_queries(spark, tmp_path):
    wards_df = read_layer(
        spark, write_raw_shapefile(tmp_path / "wards"), "homes > 0 and share * 4 > -9"
    ).drop("geom")
    assert [
        row.homes
        for row in wards_df.where("homes = 7")
        .union(wards_df.where("homes = 12"))
        .collect()
    ] == [7, 12, 12]
    assert wards_df.count() == 3


def test_rejects_schema_mismatch_between_part_files(spark, tmp_path):
    write_raw_shapefile(tmp_path / "part-0")
    write_raw_shapefile(tmp_path / "part-1", fields=FIELDS[:2])
    with pytest.raises(Exception, match="has other fields"):
        read_layer(spark, str(tmp_path)).collect()


def test_imports_arbitrary_folder_and_overwrites_previous_import(spark, tmp_path):
    folder = tmp_path / "our files"
    output = str(tmp_path / "output")
    for part in ("part-0", "part-1"):
        write_raw_shapefile(folder / "wards" / part, FIELDS[:2], broken=[1, 3])
    write_raw_shapefile(
        folder / "green space" / "parks", [("geom", "C", 6, 0)], srid=WGS84_SRID
    )
    write_raw_shapefile(folder / "ulster", FIELDS[:1], RECORDS[1:2])
    assert_rows(
        shapefile_folder_import(spark, "unused", output, shapefiles_dir=str(folder)),
        [
            ("wards", "GEO_CODE", 1, "string", 2, 2, BNG_SRID, 6, 30),
            ("wards", "homes", 2, "bigint", 2, 1, BNG_SRID, 6, 30),
            ("green space/parks", "geom_", 1, "string", 1, 4, WGS84_SRID, 5, 25),
        ],
    )
    shapefile_folder_import(
        spark,
        "unused",
        output,
        shapefiles_dir=str(folder),
        skip={"homes": "homes < 100"},
    )
    wards_df = DatasetStore(spark, output).load("imported/wards")
    assert get_srid(wards_df) == BNG_SRID and [
        row.geom[0][0][0].x for row in wards_df.collect()
    ] == [2, 2]
