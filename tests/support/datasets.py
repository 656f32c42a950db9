"""Helpers for building input datasets, running jobs on them and comparing results."""

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pytest import approx

from arealis.catalog import JOBS
from arealis.kernels.projection import bng_to_wgs84
from arealis.plans.statements import load_statement
from arealis.sources.tables import SCHEMAS
from tests.support.brute_force import voronoi_cell
from tests.support.jts import geom_to_rings

_NULLABLE_COLUMNS = {
    "postcode_directory": ["oa11cd", "lsoa11cd", "msoa11cd", "ladcd", "ladnm"],
    "postcode_points": ["quality", "easting", "northing"],
    "area_boundaries": ["geo_label", "geom"],
    "web_views": ["account_name", "website_url", "view_name"],
    "web_sessions": [
        "country",
        "city",
        "latitude",
        "longitude",
        "age_bracket",
        "gender",
    ],
}
_TABLES_ALLOWING_DUPLICATES = ("postcode_directory", "postcode_points", "web_sessions")


def copy_tables(source, target, **transforms):
    """Copy the input tables, applying any transform given for a table by name."""
    for name in SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        pq.write_table(
            transforms[name](table) if name in transforms else table,
            target / f"{name}.parquet",
        )
    return target


def write_tables(folder, **tables):
    """Write the named tables from tuples, which may omit trailing columns. All other tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return folder


def make_census_tables(files):
    """Build both census tables from each path's header and lines. Line ``n`` of file ``i`` has ID ``100 * i + n``."""
    return {
        "census_files": [
            (i, path, lines[0]) for i, (path, lines) in enumerate(files.items())
        ],
        "census_lines": [
            (100 * i + n, i, lines[n])
            for i, lines in enumerate(files.values())
            for n in range(1, len(lines))
        ],
    }


def assert_rows(actual_df, expected, **tolerances):
    """Assert that a DataFrame contains exactly the expected tuples in any order, comparing floats approximately."""

    def sort_key(row):
        return str([value for value in row if isinstance(value, str | int)])

    rows, expected = (
        sorted(map(tuple, side), key=sort_key)
        for side in (actual_df.collect(), expected)
    )
    assert len(rows) == len(expected), rows[:50]
    for row, expected_row in zip(rows, expected):
        assert row == tuple(
            approx(x, **tolerances) if isinstance(x, float) else x for x in expected_row
        ), (row, expected_row)


def write_dirty_copy(source, target):
    """Copy the input tables with synthetic data quality issues: extra nulls, duplicates and missing census lines."""
    rng = np.random.default_rng(7)

    def make_dirty_transform(name):
        def transform(table):
            if name == "postcode_directory":
                table = table.group_by(table.column_names, use_threads=False).aggregate(
                    []
                )
            for column in _NULLABLE_COLUMNS[name]:
                indices = pa.array(
                    np.arange(len(table)), mask=rng.random(len(table)) < 0.02
                )
                table = table.set_column(
                    table.schema.get_field_index(column),
                    column,
                    table[column].take(indices),
                )
            duplicate_indices = rng.choice(
                len(table),
                len(table) // 20 if name in _TABLES_ALLOWING_DUPLICATES else 0,
            )
            return table.take(
                rng.permutation(
                    np.concatenate([np.arange(len(table)), duplicate_indices])
                )
            )

        return transform

    transforms = {name: make_dirty_transform(name) for name in _NULLABLE_COLUMNS}
    return copy_tables(
        source,
        target,
        census_lines=lambda t: t.filter(rng.random(len(t)) > 0.003),
        **transforms,
    )


def assert_same_rows(actual, expected, rtol=1e-9, atol=1e-9):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for field, expected_field in zip(actual.schema, expected.schema):
        assert (
            field.type == expected_field.type
            or pa.types.is_nested(field.type)
            or pa.types.is_timestamp(field.type)
        ), field
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(sortable_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    for name, left, right in zip(
        actual.column_names,
        actual.sort_by(sort_keys).columns,
        expected.sort_by(sort_keys).columns,
    ):
        if pa.types.is_floating(left.type):
            assert pc.is_null(left).to_pylist() == pc.is_null(right).to_pylist(), name
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=rtol, atol=atol, err_msg=name
            )
        else:
            mismatches = [
                pair
                for pair in zip(left.to_pylist(), right.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches[:5], name


class Dataset:
    """A folder of input tables, with job results cached by job name."""

    def __init__(self, spark, jts, folder):
        self.spark = spark
        self.jts = jts
        self.folder = folder
        self._results = {}
        self._database = duckdb.connect()
        for name in SCHEMAS:
            self._database.read_parquet(str(folder / f"{name}.parquet")).create_view(
                name
            )

    def run(self, job, *args, **options):
        return JOBS[job](self.spark, str(self.folder), *map(str, args), **options)

    def result(self, job):
        if job not in self._results:
            self._results[job] = self.run(job).toArrow()
        return self._results[job]

    def results(self, jobs):
        """Run the jobs concurrently and return their results keyed by job name."""
        with ThreadPoolExecutor(4) as pool:
            return dict(zip(jobs, pool.map(self.result, jobs)))

    def rows(self, job):
        return self.result(job).to_pylist()

    def frame(self, job):
        return self.result(job).to_pandas()

    def table(self, name):
        return pq.read_table(self.folder / f"{name}.parquet").to_pylist()

    def sql(self, query, *jobs, **tables):
        """Run a DuckDB query over the input tables, the results of the named jobs and any additional tables."""
        for name, table in ({job: self.result(job) for job in jobs} | tables).items():
            self._database.register(name, table)
        return self._database.sql(query).to_arrow_table()

    def expected(self, name):
        return self.sql(load_statement(name))

    def rings(self, table, in_degrees=False):
        """Return each feature's rings, keyed by the table's first column."""
        rings = {
            next(iter(row.values())): geom_to_rings(row["geom"])
            for row in self.table(table)
        }
        if not in_degrees:
            return rings
        return {
            key: [
                bng_to_wgs84(r @ [1, 1j]).view(float).reshape(-1, 2) for r in rings[key]
            ]
            for key in rings
        }

    def ground(self, table, in_degrees=False):
        return {
            key: self.jts.even_odd(rings)
            for key, rings in self.rings(table, in_degrees).items()
        }

    def cells(self, sites, bounds):
        """Return the Voronoi cell for each site in a dictionary of distinct points."""
        points = np.array(list(sites.values()))
        cell_vertices = [voronoi_cell(site, points, bounds) for site in points]
        return {
            key: self.jts.polygon(cell).convexHull()
            for key, cell in zip(sites, cell_vertices)
        }

    @cached_property
    def boundaries_on_grid(self):
        return self.ground("area_boundaries")

    @cached_property
    def boundaries(self):
        return self.ground("area_boundaries", in_degrees=True)

    @cached_property
    def layer_of(self):
        return {row["geo_code"]: row["layer"] for row in self.table("area_boundaries")}

    @cached_property
    def small_areas(self):
        return {
            code: shape
            for code, shape in self.boundaries.items()
            if self.layer_of[code] == "lsoa"
        }

    @cached_property
    def british_areas(self):
        return {
            code: shape
            for code, shape in self.small_areas.items()
            if not code.startswith("N")
        }

    @cached_property
    def coast(self):
        return self.ground("coastline", in_degrees=True)

    @cached_property
    def britain(self):
        countries = {
            row["feature_id"]: row["name_1"] for row in self.table("country_shapes")
        }
        shapes = self.ground("country_shapes")
        return self.jts.union(
            shapes[key]
            for key, name in countries.items()
            if name not in (None, "Northern Ireland")
        )
