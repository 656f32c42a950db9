"""The ``shapefile`` data source, which reads polygon layers without a declared schema.

The schema is inferred from the .dbf file and the coordinate reference system (CRS) from the .prj file. Each task reads
a range of records, decoding their attributes first and then only the geometries of those that pass the pushed filters.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.datasource import DataSource, DataSourceReader, Filter, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from arealis.functions.crs import require_same_srid
from arealis.sources import shapefile_format as codec
from arealis.sources.files import arrow_location
from arealis.sources.shapefile import BYTES_PER_RANGE, parse_srid

_GEOM_TYPE = pa.list_(
    pa.list_(pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})))
)
# Maps each Spark filter type to the Arrow compute function that evaluates it.
_COMPARISON_FUNCTIONS = {
    datasource.EqualTo: pc.equal,
    datasource.GreaterThan: pc.greater,
    datasource.GreaterThanOrEqual: pc.greater_equal,
    datasource.LessThan: pc.less,
    datasource.LessThanOrEqual: pc.less_equal,
    datasource.StringStartsWith: pc.starts_with,
    datasource.StringEndsWith: pc.ends_with,
    datasource.StringContains: pc.match_substring,
}

_registered_sessions: WeakSet[SparkSession] = WeakSet()


def register(spark: SparkSession) -> None:
    """Register the ``shapefile`` format with the session and enable filter pushdown for Python data sources."""
    if spark not in _registered_sessions:
        spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
        spark.dataSource.register(ShapefileSource)
        _registered_sessions.add(spark)


def read_layer(
    spark: SparkSession, paths: str | Sequence[str], where: Column | str | None = None
) -> DataFrame:
    """Read features from .shp files, or directories of them, optionally filtered by ``where``.

    Comparisons with literals, null checks, and prefix, suffix and substring matches are pushed down to the reader, even
    when negated or combined with ``and``. Geometries of the records they filter out are not decoded.
    """
    register(spark)
    paths = [paths] if isinstance(paths, str) else list(paths)
    features_df = spark.read.load(paths, "shapefile", push_filters=where is not None)
    if where is None:
        return features_df
    # Spark shares one set of pushed filters across all uses of a loaded table, so a caller's later filters must not be
    # pushed down. The partition-dependent predicate acts as a pushdown barrier: no filter is moved past it.
    return features_df.where(where).where(spark_partition_id() >= 0)


class ShapefileSource(DataSource):
    """Data source that loads .shp files, or directories of them, as one layer. All must have the same schema and CRS.

    Strings are trimmed and blank fields become null. A field that collides with the geometry column, ``geom``, gets a
    trailing underscore. The ``range_bytes`` option sets the approximate number of bytes per input partition.
    ``push_filters`` is intended for :func:`read_layer`.
    """

    @classmethod
    def name(cls) -> str:
        return "shapefile"

    def schema(self) -> StructType:
        metadata = _ShapefileMetadata.open(self._stems()[0])
        column_types = {name: field.type for name, field in metadata.columns().items()}
        schema = from_arrow_schema(pa.schema(column_types | {"geom": _GEOM_TYPE}))
        schema["geom"].metadata = {"srid": metadata.srid}
        return schema

    def reader(self, schema: StructType) -> DataSourceReader:
        reader_cls = (
            _FilterPushdownReader
            if self.options.get("push_filters") == "true"
            else _ShapefileReader
        )
        return reader_cls(
            self._stems(),
            schema.fieldNames(),
            int(self.options.get("range_bytes", BYTES_PER_RANGE)),
        )

    def _stems(self) -> list[str]:
        stems = []
        for location in (
            json.loads(self.options["paths"])
            if "paths" in self.options
            else [self.options["path"]]
        ):
            if location.endswith(".shp"):
                stems.append(location.removesuffix(".shp"))
            else:
                filesystem, directory = arrow_location(location)
                names = sorted(
                    entry.base_name
                    for entry in filesystem.get_file_info(fs.FileSelector(directory))
                )
                stems += [
                    f"{location}/{name.removesuffix('.shp')}"
                    for name in names
                    if name.endswith(".shp")
                ]
        if not stems:
            raise FileNotFoundError("there is no .shp file to read")
        return stems


@dataclass(frozen=True)
class _ShapefileMetadata:
    """The SRID, code page and DBF header of one shapefile."""

    stem: str
    srid: int
    code_page: str | None
    layout: codec.DbfHeader

    @classmethod
    def open(cls, stem: str) -> _ShapefileMetadata:
        filesystem, path = arrow_location(stem)

        def read_sidecar(extension: str) -> str | None:
            if not filesystem.get_file_info(f"{path}.{extension}").is_file:
                return None
            with filesystem.open_input_file(f"{path}.{extension}") as sidecar_file:
                return sidecar_file.read().decode("latin-1")

        with filesystem.open_input_file(f"{path}.dbf") as dbf_file:
            return cls(
                stem,
                parse_srid(read_sidecar("prj"), stem),
                read_sidecar("cpg"),
                codec.DbfHeader.read(dbf_file),
            )

    def columns(self) -> dict[str, codec.DbfField]:
        return {
            field.name + "_" * (field.name.lower() == "geom"): field
            for field in self.layout.fields
        }


@dataclass
class _ShapefilePartition(InputPartition):
    """An input partition covering one of a file's evenly sized record ranges."""

    stem: str
    number: int
    n_parts: int


class _ShapefileReader(DataSourceReader):
    def __init__(self, stems: list[str], names: list[str], range_bytes: int):
        self.stems = stems
        self.names = names
        self.range_bytes = range_bytes
        self.first = _ShapefileMetadata.open(stems[0])
        self.condition = pc.scalar(True)

    def partitions(self) -> list[_ShapefilePartition]:
        partitions = []
        for stem in self.stems:
            filesystem, path = arrow_location(f"{stem}.shp")
            n_partitions = math.ceil(
                filesystem.get_file_info(path).size / self.range_bytes
            )
            partitions += [
                _ShapefilePartition(stem, index, n_partitions)
                for index in range(n_partitions)
            ]
        return partitions

    def read(self, partition: _ShapefilePartition) -> Iterator[pa.RecordBatch]:
        metadata, (filesystem, path) = _ShapefileMetadata.open(
            partition.stem
        ), arrow_location(partition.stem)
        require_same_srid(self.first.srid, metadata.srid)
        if (
            len(
                {
                    frozenset((field.name, field.type) for field in m.layout.fields)
                    for m in (self.first, metadata)
                }
            )
            > 1
        ):
            raise ValueError(
                f"{metadata.stem}.shp has other fields than {self.first.stem}.shp"
            )
        record_range = range(
            *(
                metadata.layout.n_records * (partition.number + i) // partition.n_parts
                for i in (0, 1)
            )
        )

        with filesystem.open_input_file(f"{path}.dbf") as dbf_file:
            raw_values, is_live = metadata.layout.decode(
                dbf_file, record_range, metadata.columns(), metadata.code_page
            )
        # Defer geometry decoding: the geom column holds the record index until the filters have been applied.
        values = {
            name: field.convert(raw_values[name])
            for name, field in metadata.columns().items()
        }
        filtered = (
            pa.table(values | {"geom": np.array(record_range, np.int64)})
            .filter(is_live)
            .filter(self.condition)
        )
        if not filtered.num_rows:
            return
        with (
            filesystem.open_input_file(f"{path}.shp") as shp,
            filesystem.open_input_file(f"{path}.shx") as shx,
        ):
            geom = codec.decode_shapes(shp, shx, filtered["geom"].to_numpy())
        yield from filtered.drop_columns("geom").append_column("geom", geom).select(
            self.names
        ).to_batches()


class _FilterPushdownReader(_ShapefileReader):
    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for predicate in filters:
            if (condition := _translate_filter(predicate)) is None:
                yield predicate
            else:
                self.condition &= condition


def _translate_filter(predicate: Filter) -> pc.Expression | None:
    """Translate an attribute filter to an Arrow expression with SQL null semantics, or return None if unsupported."""
    if isinstance(predicate, datasource.Not):
        return (
            None
            if (child_expr := _translate_filter(predicate.child)) is None
            else ~child_expr
        )
    if predicate.attribute[0] == "geom":
        return None
    field = pc.field(*predicate.attribute)
    match predicate:
        case datasource.IsNull():
            return field.is_null()
        case datasource.IsNotNull():
            return field.is_valid()
        case datasource.EqualNullSafe():
            return field.is_valid() & (field == predicate.value)
        case datasource.In() if None not in predicate.value:
            return pc.if_else(
                field.is_valid(),
                field.isin(predicate.value),
                pa.scalar(None, pa.bool_()),
            )
    return (
        _COMPARISON_FUNCTIONS[type(predicate)](field, predicate.value)
        if type(predicate) in _COMPARISON_FUNCTIONS
        else None
    )
