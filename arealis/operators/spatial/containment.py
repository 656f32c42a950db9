"""Point-in-polygon join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if

from arealis.functions.crs import get_boundary_tolerance, require_same_srid, get_srid
from arealis.functions.geometry import edge_distance, edge_crosses_ray, edge_spans_x
from arealis.operators.joins import join_null_safe
from arealis.operators.spatial.box_join import BoxIndex, probe_index


def join_within(
    points: DataFrame, polygon_index: BoxIndex, how: str = "left"
) -> DataFrame:
    """Join each row of ``points`` to the attributes of every geometry that strictly contains its ``point``.

    The attributes must uniquely identify the geometry. A point in a hole or on a boundary is not contained. An
    ``inner`` join returns the distinct matches; a ``left`` join keeps all rows, including duplicate and unmatched ones.
    """
    tolerance = get_boundary_tolerance(
        require_same_srid(
            get_srid(points, "point"), get_srid(polygon_index.rows, "edges")
        )
    )
    candidates = probe_index(
        points.distinct(), polygon_index
    )  # Duplicate rows would double-count ray crossings
    edges = candidates.selectExpr("*", "explode(other_edges) as e").where(
        edge_spans_x("point.x", tolerance)
    )
    on_boundary = ~col("e.seam") & (edge_distance("point.x", "point.y") <= tolerance)
    matches = (
        edges.groupBy(*points.columns, *polygon_index.attributes)
        .agg(
            count_if(edge_crosses_ray("point.x", "point.y")).alias("n_below"),
            bool_or(on_boundary).alias("touches"),
        )
        .where("n_below % 2 = 1 and not touches")
        .drop("n_below", "touches")
    )
    return (
        matches
        if how == "inner"
        else join_null_safe(points, matches, points.columns, how)
    )
