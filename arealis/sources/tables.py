"""Schemas and readers for the input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from arealis.functions.crs import WGS84_SRID, BNG_SRID, with_srid
from arealis.functions.geometry import GEOM
from arealis.sources.csv import read_csv, round_trip_csv
from arealis.sources.shapefile import read_shapefiles
from arealis.sources.store import DatasetStore

SCHEMAS = {
    "variable_names": (
        "entry_id bigint, table_code string, scot_name string, eng_wa_name string, common_name string, included boolean"
    ),
    "census_files": "file_id bigint, file_path string, csv_header string",
    "census_lines": "line_id bigint, file_id bigint, csv_line string",
    "postcode_directory": (
        "pcd7 string, dointr string, doterm string, oa11cd string, lsoa11cd string, msoa11cd string, ladcd string, "
        "lsoa11nm string, msoa11nm string, ladnm string"
    ),
    "postcode_points": "postcode string, quality int, easting double, northing double, source_file string",
    "area_boundaries": f"geo_code string, layer string, geo_label string, geom {GEOM}",
    "coastline": f"feature_id bigint, geom {GEOM}",
    "country_shapes": f"feature_id bigint, name_1 string, geom {GEOM}",
    "tv_regions": f"region_id bigint, region_name string, macro_name string, geom {GEOM}",
    "segment_styles": "cluster_no bigint, colour string, cluster_name string",
    "web_views": "view_id bigint, account_id bigint, account_name string, website_url string, view_name string",
    "web_sessions": (
        "view_id bigint, session_date date, country string, city string, latitude string, longitude string, "
        "age_bracket string, gender string, sessions bigint, exported_at timestamp"
    ),
}

SRIDS = {
    "area_boundaries": BNG_SRID,
    "coastline": BNG_SRID,
    "country_shapes": WGS84_SRID,
    "tv_regions": WGS84_SRID,
}


@dataclass(frozen=True)
class InputTables:
    """Access to the input tables in a directory by name: ``InputTables(spark, folder)["web_views"]``.

    The variable dictionary and three layers can be read from their published CSV or shapefiles instead. A layer can
    also be loaded from a dataset of the same name in ``layers_dir``. ``saved_dir`` is the output directory of upstream
    jobs, whose datasets are reused rather than recomputed. They are not checked for staleness.
    """

    spark: SparkSession
    folder: str
    saved_dir: str | None = None
    dictionary_csv: str | None = None
    country_shapefiles: str | None = None
    region_shapefiles: str | None = None
    coastline_shapefiles: str | None = None
    layers_dir: str | None = None

    def __getitem__(self, name: str) -> DataFrame:
        if name == "variable_names" and self.dictionary_csv:
            return self.from_csv(name, self.dictionary_csv)
        shapefiles_by_table = {
            "coastline": self.coastline_shapefiles,
            "country_shapes": self.country_shapefiles,
            "tv_regions": self.region_shapefiles,
        }
        if shapefiles := shapefiles_by_table.get(name):
            attribute_schema = SCHEMAS[name].removesuffix(f", geom {GEOM}")
            return read_shapefiles(
                self.spark,
                shapefiles,
                attribute_schema,
                id_attribute=attribute_schema.split()[0],
            )
        if (
            name in SRIDS
            and self.layers_dir
            and (store := DatasetStore(self.spark, self.layers_dir)).exists(name)
        ):
            return store.load(name)
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        return with_srid(df, SRIDS[name]) if name in SRIDS else df

    def saved(self, dataset: str) -> DataFrame | None:
        """Load a dataset from ``saved_dir``, or return None if it is not available."""
        if self.saved_dir and (
            store := DatasetStore(self.spark, self.saved_dir)
        ).exists(dataset):
            return store.load(dataset)
        return None

    def from_csv(self, name: str, path: str | None = None) -> DataFrame:
        """Read a table from the CSV at ``path``, which has a header, or round-trip the stored table through CSV."""
        return (
            read_csv(self.spark, path, SCHEMAS[name])
            if path
            else round_trip_csv(self[name])
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def load_required_datasets(store: DatasetStore, *names: str) -> list[DataFrame]:
    """Load the datasets a job requires. If any are missing, raise an error listing them all; none is recomputed."""
    if missing := [name for name in names if not store.exists(name)]:
        raise FileNotFoundError(
            f"{store.root} has no dataset named {' or '.join(missing)}"
        )
    return [store.load(name) for name in names]
