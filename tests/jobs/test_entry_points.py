"""Test the input handling and side effects of the job entry points."""

import csv
import logging

import pytest
from pyspark.sql.functions import lit

from arealis.__main__ import main
from arealis.functions.crs import WGS84_SRID, CoordinateSystemError, get_srid
from arealis.functions.geometry import multipolygon_wkt
from arealis.plans.boundaries.relations import assign_regions
from arealis.sources.shapefile import write_shapefiles
from arealis.sources.store import DatasetStore
from arealis.sources.tables import SCHEMAS, InputTables
from tests.support.datasets import Dataset, assert_same_rows, copy_tables


def test_boundary_layers_can_be_read_from_shapefiles(small, tmp_path):
    tables = InputTables(small.spark, str(small.folder))
    areas_dir = str(tmp_path / "areas")
    coast_dir = str(tmp_path / "coast")
    write_shapefiles(tables["area_boundaries"], areas_dir, "layer")
    write_shapefiles(
        tables["coastline"].withColumn("layer", lit("coastline")), coast_dir, "layer"
    )
    layers_df = small.run(
        "boundary_layers",
        tmp_path / "output",
        boundary_shapefiles=areas_dir,
        coastline_shapefiles=coast_dir,
    )
    assert_same_rows(
        layers_df.drop("geo_name").toArrow(),
        small.result("boundary_layers").drop_columns("geo_name"),
    )
    assert (
        get_srid(DatasetStore(small.spark, tmp_path / "output").load("shapes_lad"))
        == WGS84_SRID
    )


def test_assign_regions_raises_on_crs_mismatch(small):
    tables = InputTables(small.spark, str(small.folder))
    with pytest.raises(CoordinateSystemError):
        assign_regions(tables["area_boundaries"], tables["tv_regions"])


def test_enrichment_has_one_row_per_live_postcode_and_is_exported(data, tmp_path):
    query = """
        SELECT DISTINCT pcd7, lsoa11cd, ladcd, region_id, region_name, value AS area_residents
        FROM directory
        LEFT JOIN (FROM region_lookup QUALIFY region_id = min(region_id) OVER (PARTITION BY geo_id)) r
            ON r.geo_id = lsoa11cd
        LEFT JOIN census_facts_2011 f ON f.geo_id = lsoa11cd AND name = 'variable_all_usual_residents'
        WHERE doterm IS NULL
    """
    expected = data.sql(
        query,
        "region_lookup",
        "census_facts_2011",
        directory=data.expected("clean_directory"),
    )
    assert_same_rows(data.run("postcode_enrichment", tmp_path).toArrow(), expected)
    parts = [
        part.read_text().splitlines() for part in tmp_path.glob("exports/*/*/*.csv")
    ]
    exported = [row for lines in parts for row in csv.DictReader(lines)]
    assert len(exported) == expected.num_rows
    assert (
        sum(row["region_id"] == "NA" for row in exported)
        == expected["region_id"].null_count
    )


def test_region_lookup_csv_export_matches_result(small, tmp_path):
    lookup = small.run("region_lookup", tmp_path).toArrow().to_pylist()
    parts = [
        part.read_text().splitlines()
        for part in tmp_path.glob("exports/region_lookup/*/*.csv")
    ]
    expected = [
        {name: "NA" if value is None else str(value) for name, value in row.items()}
        for row in lookup
    ]
    assert (
        sorted((row for lines in parts for row in csv.DictReader(lines)), key=str)
        == sorted(expected, key=str)
        != []
    )


def test_demand_model_saves_and_logs_holdout_rmse(small, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "arealis"):
        held_out = (
            small.run("traffic_demand_model", tmp_path).toPandas().query("held_out")
        )
    [metrics] = (
        DatasetStore(small.spark, tmp_path).load("traffic_demand_error").collect()
    )
    assert metrics == (
        len(held_out),
        pytest.approx(((held_out.actual - held_out.predicted) ** 2).mean() ** 0.5),
    )
    assert f"{len(held_out)} held-out locations: {metrics.rmse}" in caplog.text


def test_segment_map_is_saved_with_prepared_geometries(small, tmp_path):
    small.run("segment_map_layer", tmp_path)
    saved_df = DatasetStore(small.spark, tmp_path).load("segment_map_layer")
    expected = {
        row["geo_id"]: row["wkt"]
        for row in small.rows("boundary_layers")
        if row["layer"] == "lsoa"
    }
    assert (
        get_srid(saved_df) == WGS84_SRID
        and dict(saved_df.select("geo_id", multipolygon_wkt()).collect()) == expected
    )


def test_empty_inputs_return_empty_results_with_same_schema(data, tmp_path):
    jobs = [
        "catchment_facts",
        "national_outline",
        "segment_scoring_2021",
        "demographic_raking",
        "location_ids_merge",
    ]
    empty_tables_dir = copy_tables(
        data.folder, tmp_path, **dict.fromkeys(SCHEMAS, lambda table: table.slice(0, 0))
    )
    for job, result in (
        Dataset(data.spark, data.jts, empty_tables_dir).results(jobs).items()
    ):
        assert_same_rows(result, data.result(job).slice(0, 0))


def test_cli_runs_job_with_options(small, tmp_path):
    main(["benchmark_views", str(small.folder), str(tmp_path), "min_rows=0"])
    n_sites = len({row["website_url"] for row in small.table("web_views")})
    assert (
        DatasetStore(small.spark, tmp_path).load("results/benchmark_views").count()
        == n_sites
    )
    with pytest.raises(SystemExit):
        main(["benchmark_views", str(small.folder), str(tmp_path), "colour=red"])
