"""Distributed I/O for polygon shapefiles. Executors write one shapefile per shard and read files in record ranges."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    element_at,
    expr,
    lit,
    pmod,
    split,
    url_decode,
    url_encode,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from arealis.functions.crs import (
    WGS84_SRID,
    BNG_SRID,
    CoordinateSystemError,
    get_srid,
    with_srid,
)
from arealis.functions.geometry import GEOM
from arealis.operators.ranking import number_rows
from arealis.runtime import collect_bounded, run_concurrently
from arealis.sources import shapefile_format as codec
from arealis.sources.files import FileSystem, arrow_location

BYTES_PER_SHARD = 32 << 20
BYTES_PER_RANGE = 8 << 20

# The WKT written to the .prj file for each supported coordinate reference system (CRS).
PROJECTION_WKT = {
    BNG_SRID: (
        'PROJCS["British_National_Grid",GEOGCS["GCS_OSGB_1936",DATUM["D_OSGB_1936",'
        'SPHEROID["Airy_1830",6377563.396,299.3249646]],PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]],'
        'PROJECTION["Transverse_Mercator"],PARAMETER["False_Easting",400000.0],PARAMETER["False_Northing",-100000.0],'
        'PARAMETER["Central_Meridian",-2.0],PARAMETER["Scale_Factor",0.9996012717],'
        'PARAMETER["Latitude_Of_Origin",49.0],UNIT["Meter",1.0]]'
    ),
    WGS84_SRID: (
        'GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984",SPHEROID["WGS_1984",6378137.0,298.257223563]],'
        'PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]'
    ),
}
_PROJECTION_PATTERNS = {
    BNG_SRID: r'\s*PROJCS\["[^"]*British[ _]National[ _]Grid"',
    WGS84_SRID: r'\s*GEOGCS\["(GCS_)?WGS[ _](19)?84"',
}


def write_shapefiles(layer_df: DataFrame, folder: str, split_by: str) -> None:
    """Write a layer to a new directory, partitioned by ``split_by``. Attributes are stored as integers or strings."""
    root = _create_output_folder(layer_df.sparkSession, folder)
    shard_counts_df = layer_df.groupBy(split_by).agg(_shard_count())
    _write_shards(
        layer_df.join(shard_counts_df, split_by)
        .withColumn("shard_folder", url_encode(split_by))
        .drop(split_by),
        root,
    )


def write_layers(
    spark: SparkSession, layers: Mapping[str, DataFrame], folder: str
) -> None:
    """Write a new directory with one subdirectory per layer, each with its own attributes and CRS.

    Attribute names are truncated to the format's ten-character limit.
    """
    root = _create_output_folder(spark, folder)

    def write_layer(name: str, layer_df: DataFrame) -> None:
        _create_output_folder(spark, f"{root}/{name}")
        renamed_df = layer_df.toDF(
            *(column[: codec.MAX_NAME_BYTES] for column in layer_df.columns)
        )
        shard_cols = {
            "shard_folder": lit(name),
            "shard_count": lit(layer_df.agg(_shard_count()).first()[0] or 1),
        }
        _write_shards(renamed_df.withColumns(shard_cols), root)

    run_concurrently(spark, *(partial(write_layer, *item) for item in layers.items()))


def _shard_count() -> Column:
    record_bytes = expr("200 + 16 * coalesce(array_size(flatten(flatten(geom))), 0)")
    return ceil(F.sum(record_bytes) / BYTES_PER_SHARD).alias("shard_count")


def _create_output_folder(spark: SparkSession, folder: str) -> str:
    file_system = FileSystem(spark, folder)
    if file_system.exists(folder):
        raise FileExistsError(folder)
    file_system.make_folder(folder)
    return file_system.absolute(folder)


def _write_shards(layer_df: DataFrame, root: str) -> None:
    """Hash-partition the features of each ``shard_folder`` into ``shard_count`` shards, one shapefile per shard."""
    wkt = PROJECTION_WKT[get_srid(layer_df)]
    attributes = [
        name
        for name in layer_df.columns
        if name not in ("shard_folder", "shard_count", "geom")
    ]
    dtypes = {
        name: (
            "long"
            if isinstance(layer_df.schema[name].dataType, IntegralType)
            else "string"
        )
        for name in attributes
    }

    def write_shard(shard: pa.Table) -> pa.Table:
        order = pc.sort_indices(
            shard, [(name, "ascending") for name in [*attributes, "shard_order"]]
        ).to_numpy()
        arrow_fs, stem = arrow_location(
            f"{root}/{shard['shard_folder'][0]}/part-{shard['shard_number'][0].as_py():05d}"
        )
        arrow_fs.create_dir(posixpath.dirname(stem))
        shp, shx = codec.encode_shapes(shard["geom"].combine_chunks(), order)
        dbf = codec.encode_attributes(
            shard.drop_columns("geom").take(order).select(attributes)
        )
        contents = {
            "shp": shp,
            "shx": shx,
            "dbf": dbf,
            "prj": wkt.encode(),
            "cpg": b"UTF-8",
        }
        for extension, content in contents.items():
            with arrow_fs.open_output_stream(f"{stem}.{extension}") as stream:
                stream.write(content)
        return pa.table({"n_records": [shard.num_rows]})

    sharded_df = layer_df.select(
        "shard_folder",
        xxhash64(*attributes, "geom").alias("shard_order"),
        pmod("shard_order", "shard_count").alias("shard_number"),
        *(col(name).cast(dtype) for name, dtype in dtypes.items()),
        "geom",
    )
    counts_df = sharded_df.groupBy("shard_folder", "shard_number").applyInArrow(
        write_shard, "n_records bigint"
    )
    counts_df.write.save(format="noop", mode="append")


def read_shapefiles(
    spark: SparkSession,
    folder: str,
    schema: str,
    split_by: str | None = None,
    id_attribute: str | None = None,
) -> DataFrame:
    """Read all shapefiles under a directory into one layer with the attributes in ``schema`` and a ``geom`` column.

    Attribute names are matched case-insensitively on their first ten characters. Strings are trimmed, and blanks
    become null. ``split_by`` adds a column containing each file's parent directory name. If a file lacks the declared
    ``id_attribute``, IDs are generated from the file and record numbers. Raises if a CRS is missing, unknown or
    inconsistent across files.
    """
    target_schema = spark.createDataFrame([], schema).schema
    names = target_schema.fieldNames()

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in (task for batch in batches for task in batch.to_pylist()):
            arrow_fs, stem = arrow_location(task["stem"])
            records = range(
                task["first"], min(task["first"] + task["step"], task["n_records"])
            )
            with (
                arrow_fs.open_input_file(f"{stem}.shp") as shp,
                arrow_fs.open_input_file(f"{stem}.shx") as shx,
                arrow_fs.open_input_file(f"{stem}.dbf") as dbf,
            ):
                columns, not_deleted = codec.decode_attributes(
                    dbf, records, names, task["cpg"], id_attribute
                )
                if id_attribute and id_attribute not in columns:
                    columns[id_attribute] = [
                        str((task["file_no"] << 32) + record + 1) for record in records
                    ]
                columns |= {
                    "stem": [task["stem"]] * len(records),
                    "geom": codec.decode_shapes(shp, shx, records),
                }
            yield pa.record_batch(columns).select([*names, "stem", "geom"]).filter(
                not_deleted
            )

    files_df = _list_shapefiles(spark, folder)
    file_groups = files_df.groupBy(
        "prj", col("n_records").isNull().alias("unindexed")
    ).agg(
        F.min("stem").alias("stem"),
        F.sum(ceil(col("n_records") / col("step"))).alias("n_ranges"),
    )
    file_groups = collect_bounded(
        file_groups, 1000, "different coordinate system files"
    ).to_pylist()
    srid = _get_common_srid(file_groups)
    if id_attribute:
        files_df = number_rows(files_df, ["stem"], "file_no").withColumn(
            "file_no", col("file_no") - 1
        )
    ranges_df = files_df.where("n_records > 0").selectExpr(
        "*", "explode(sequence(0, n_records - 1, step)) as first"
    )
    features_df = ranges_df.repartition(
        max(sum(group["n_ranges"] for group in file_groups), 1)
    ).mapInArrow(
        read_ranges,
        ", ".join(
            [*(f"`{name}` string" for name in names), "stem string", f"geom {GEOM}"]
        ),
    )
    partition_cols = (
        [url_decode(element_at(split("stem", "/"), -2)).alias(split_by)]
        if split_by
        else []
    )
    attribute_cols = [col(field.name).cast(field.dataType) for field in target_schema]
    return with_srid(features_df.select(*attribute_cols, *partition_cols, "geom"), srid)


def parse_srid(wkt: str | None, stem: str) -> int:
    """Return the SRID that matches the WKT in a shapefile's .prj file."""
    for srid, pattern in _PROJECTION_PATTERNS.items():
        if re.match(pattern, wkt or "", re.IGNORECASE):
            return srid
    raise CoordinateSystemError(f"the coordinate system of {stem}.shp is unknown")


def _list_shapefiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per .shp file: ``stem``, ``n_records``, records per range (``step``), ``prj`` and ``cpg``."""

    def list_files(pattern: str) -> DataFrame:
        df = spark.read.load(
            folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
        )
        return df.selectExpr(
            "left(path, length(path) - 4) as stem",
            "right(path, 3) as kind",
            "length",
            "content",
        )

    files_df = (
        list_files("*.{shp,shx}")
        .drop("content")
        .unionByName(list_files("*.{prj,cpg}"), allowMissingColumns=True)
    )
    record_count_expr = f"(length - {codec.HEADER_BYTES}) div {codec.INDEX_ENTRY_BYTES}"
    shapefiles_df = files_df.groupBy("stem").agg(
        expr("max(length) filter (where kind = 'shp') as n_bytes"),
        expr(f"max({record_count_expr}) filter (where kind = 'shx') as n_records"),
        expr("max(string(content)) filter (where kind = 'prj') as prj"),
        expr("max(string(content)) filter (where kind = 'cpg') as cpg"),
    )
    step_expr = (
        f"greatest(1, ceil(n_records / ceil(n_bytes / {BYTES_PER_RANGE}))) as step"
    )
    return shapefiles_df.where("n_bytes is not null").selectExpr("*", step_expr)


def _get_common_srid(file_groups: list[dict]) -> int:
    srids = set()
    for group in file_groups:
        if group["unindexed"]:
            raise FileNotFoundError(f"{group['stem']}.shx")
        srids.add(parse_srid(group["prj"], group["stem"]))
    if len(srids) > 1:
        raise CoordinateSystemError(
            f"the shapefiles mix coordinate systems {sorted(srids)}"
        )
    return srids.pop() if srids else BNG_SRID
