"""Ingest a directory of shapefiles with unknown schemas and profile their contents."""

from __future__ import annotations

import operator
import re
from collections import defaultdict
from collections.abc import Mapping
from functools import partial, reduce
from itertools import batched, product
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    flatten,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
)

from arealis.functions.crs import get_srid
from arealis.runtime import run_concurrently, create_empty_df
from arealis.sources.files import FileSystem
from arealis.sources.shapefile_source import read_layer, register
from arealis.sources.store import DatasetStore

MAX_CONCURRENT_LAYERS = 8
PROFILE_SCHEMA = (
    "layer string, field string, position int, field_type string, n_null bigint, n_distinct bigint, srid int, "
    "n_features bigint, n_vertices bigint"
)


def import_layers(
    store: DatasetStore, input_dir: str, skip_conditions: Mapping[str, str]
) -> DataFrame:
    """Save each layer under ``input_dir`` as the dataset ``imported/<layer>`` and return the combined field profiles.

    ``skip_conditions`` maps field names to SQL predicates. In layers that have the field, matching features are
    filtered out before their geometry is decoded. Features where the field is null are kept.
    """
    register(store.spark)

    def import_layer(name: str, paths: list[str]) -> DataFrame:
        saved = store.save(
            f"imported/{name}",
            _read_filtered_layer(store.spark, paths, skip_conditions),
        )
        return profile_fields(saved).select(lit(name).alias("layer"), "*")

    tasks = [
        partial(import_layer, *layer)
        for layer in find_layers(store.spark, input_dir).items()
    ]
    profiles = [
        profile
        for batch in batched(tasks, MAX_CONCURRENT_LAYERS)
        for profile in run_concurrently(store.spark, *batch)
    ]
    return reduce(
        DataFrame.unionByName, profiles, create_empty_df(store.spark, PROFILE_SCHEMA)
    )


def find_layers(spark: SparkSession, input_dir: str) -> dict[str, list[str]]:
    """Group .shp paths by layer name: the file's relative path, or its directory's for ``part-<number>`` files."""
    fs = FileSystem(spark, input_dir)
    layers = defaultdict(list)
    root = fs.absolute(input_dir)
    for path in sorted(
        unquote(uri) for uri in fs.walk(input_dir) if uri.endswith(".shp")
    ):
        layers[re.sub(r"(/part-\d+)?\.shp$", "", path[len(root) + 1 :])].append(path)
    return layers


def profile_fields(layer: DataFrame) -> DataFrame:
    """Return each field's position, type, null count and distinct count, with layer totals. Empty layers give no rows."""
    fields = [(name, dtype) for name, dtype in layer.dtypes if name != "geom"]
    values = array(*(col(f"`{name}`").cast("string") for name, _ in fields)).cast(
        "array<string>"
    )
    exploded = layer.select(
        posexplode(values), size(flatten(flatten("geom"))).alias("n_vertices")
    )
    value_counts = exploded.groupBy("pos", "col").agg(
        count("*").alias("n"), F.sum("n_vertices").alias("n_vertices")
    )
    field_stats = value_counts.groupBy("pos").agg(
        expr("sum(if(col is null, n, 0)) as n_null"),
        count("col").alias("n_distinct"),
        lit(get_srid(layer)).alias("srid"),
        F.sum("n").alias("n_features"),
        F.sum("n_vertices").alias("n_vertices"),
    )
    name, dtype = (
        lit([field[index] for field in fields]).cast("array<string>")[col("pos")]
        for index in (0, 1)
    )
    metadata_columns = [
        name.alias("field"),
        expr("pos + 1 as position"),
        dtype.alias("field_type"),
    ]
    return field_stats.select(*metadata_columns, *field_stats.columns[1:])


def _read_filtered_layer(
    spark: SparkSession, paths: list[str], skip_conditions: Mapping[str, str]
) -> DataFrame:
    """Read a layer, excluding features that match ``skip_conditions``.

    Filters containing ``or`` are not pushed down to the data source, so features with a null field get a separate scan.
    """
    unfiltered = read_layer(spark, paths)
    column_names = {name.lower() for name in unfiltered.columns}
    filter_pairs = [
        (isnull(name), isnotnull(name) & ~expr(condition))
        for name, condition in skip_conditions.items()
        if name.lower() in column_names
    ]
    if not filter_pairs:
        return unfiltered
    return reduce(
        DataFrame.union,
        (
            read_layer(spark, paths, reduce(operator.and_, filters))
            for filters in product(*filter_pairs)
        ),
    )
