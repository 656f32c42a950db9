"""Polygon overlay: the intersection of two layers, as areas or as geometries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr

from arealis.functions import geometry
from arealis.functions.crs import (
    get_precision_scale,
    require_same_srid,
    get_srid,
    alias_with_srid,
)
from arealis.kernels.outline import covered_twice
from arealis.operators.spatial import udfs
from arealis.operators.spatial.box_join import BoxIndex, box_join
from arealis.operators.spatial.layers import replace_column
from arealis.operators.spatial.welding import (
    weld_any_size,
    merge_fragments_keep_empty,
    weld_in_one_task,
)


def intersect(left: BoxIndex, right: BoxIndex, condition: str = "true") -> DataFrame:
    """Return intersection fragments, with the attributes of both sides, for the pairs that satisfy a SQL condition."""
    srid = require_same_srid(
        get_srid(left.rows, "edges"), get_srid(right.rows, "edges")
    )
    return _intersect_pairs(box_join(left, right).where(condition), srid)


def intersect_grid(fragments: DataFrame, width: int) -> DataFrame:
    """Split fragments along a regular grid. ``square_x`` and ``square_y`` give each square's lower-left corner."""

    def explode_corners_sql(axis: str) -> str:
        first = f"floor(array_min(edges.{axis}0) / {width})"
        last = f"ceil(array_max(edges.{axis}0) / {width}) - 1"
        return f"explode(sequence({first} * {width}, greatest({first}, {last}) * {width}, {width})) as square_{axis}"

    square = f"cast(struct(square_x, square_y, square_x + {width}, square_y + {width}) as {geometry.BOX}) as square"
    pairs = (
        fragments.selectExpr("*", explode_corners_sql("x"))
        .selectExpr("*", explode_corners_sql("y"))
        .selectExpr("*", square)
    )
    pairs = replace_column(
        pairs, "square", geometry.box_outline("square").alias("other_edges")
    )
    return _intersect_pairs(pairs, get_srid(fragments, "edges"))


def total_areas(fragments: DataFrame, *keys: str) -> DataFrame:
    """Sum ``area_m2`` per key. Keys with only slivers too narrow for the precision grid count as touching and are omitted."""
    srid = get_srid(fragments, "edges")
    totals = (
        fragments.selectExpr(*keys, "edges[0].x0 as origin_x", "explode(edges) as e")
        .groupBy(*keys)
        .agg(
            F.sum(geometry.edge_geodesic_area("origin_x", srid)).alias("area_m2"),
            F.sum(
                geometry.edge_area_minus_buffer(
                    "origin_x", 1 / get_precision_scale(srid)
                )
            ).alias("surplus"),
        )
    )
    return totals.where("surplus > 0").drop("surplus")


def merge_fragments(
    fragments: DataFrame, *keys: str, any_size: bool = False
) -> DataFrame:
    """Merge fragments into one valid geometry per key, with its ``area_m2``.

    Each group holds only the fragments of its own output row. A key's fragments must all come from one geometry, or
    from the intersection of two; use ``dissolve`` otherwise. Set ``any_size`` if a geometry may be very large, such as
    a mainland: it costs an extra pass but distributes the merge across tasks.
    """
    return _with_area(
        (weld_any_size if any_size else weld_in_one_task)(fragments, *keys),
        get_srid(fragments, "edges"),
    )


def merge_fragments_for_keys(keys_df: DataFrame, fragments: DataFrame) -> DataFrame:
    """Like :func:`merge_fragments`, but return a row for each of the distinct keys in ``keys_df``.

    The columns of ``keys_df`` are the grouping keys. A key with no area gets a null ``geom`` and an ``area_m2`` of 0.
    The keys are unioned with the fragments before grouping, because a join afterwards would reshuffle every geometry.
    """
    keys = keys_df.columns
    srid = get_srid(fragments, "edges")
    combined = fragments.select(*keys, "edges").unionByName(
        keys_df, allowMissingColumns=True
    )
    geometries = _with_area(merge_fragments_keep_empty(combined, *keys), srid)
    return geometries.select(
        *keys,
        alias_with_srid(expr("if(size(geom) > 0, geom, null)"), "geom", srid),
        "area_m2",
    )


def _with_area(geometries: DataFrame, srid: int) -> DataFrame:
    with_edges = geometries.withColumn("edges", geometry.ring_edges())
    return replace_column(
        with_edges, "edges", geometry.ground_area("edges", srid).alias("area_m2")
    )


def _intersect_pairs(pairs: DataFrame, srid: int) -> DataFrame:
    intersection = udfs.combine_outlines(
        concat("edges", "other_edges"), covered_twice, srid
    )
    return (
        replace_column(pairs, "edges", alias_with_srid(intersection, "edges", srid))
        .drop("other_edges")
        .where("size(edges) > 0")
    )
