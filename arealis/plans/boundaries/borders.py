"""Extract deduplicated border lines, classified by level, so that maps can draw and style each border once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, expr

from arealis.functions import geometry
from arealis.plans.boundaries.relations import undirected_segments


def classify_segments(boundaries: DataFrame) -> DataFrame:
    """Return each distinct small-area segment with the highest-level ``kind`` of border it belongs to.

    ``kind`` is ``outer`` if only one small area has the segment, otherwise ``country``, ``lad``, ``msoa`` or ``lsoa``.
    """
    segments = undirected_segments(
        boundaries.select("layer", "geo_code", "geom")
    ).groupBy("x0", "y0", "x1", "y1")
    segment_areas = segments.agg(
        expr("min(if(layer = 'lsoa', geo_code, null)) as first_area"),
        expr("max(if(layer = 'lsoa', geo_code, null)) as last_area"),
        expr("any(layer = 'lad') as of_district"),
        expr("any(layer = 'msoa') as of_middle_area"),
    )
    kind_sql = """
        case when first_area = last_area then 'outer'
             when left(first_area, 1) != left(last_area, 1) then 'country'
             when of_district then 'lad'
             when of_middle_area then 'msoa'
             else 'lsoa' end
    """
    return segment_areas.where("first_area is not null").selectExpr(
        f"{kind_sql} as kind", "x0", "y0", "x1", "y1"
    )


def describe_lines(lines: DataFrame) -> DataFrame:
    """Return each line's WKT, segment count and length, keyed by the endpoints of its first segment in sort order."""
    segments_sql = "transform(slice(line, 2, size(line)), (v, i) -> struct(least(line[i], v) a, greatest(line[i], v) b))"
    lines = lines.withColumn("segments", expr(segments_sql)).withColumn(
        "lowest", array_min("segments")
    )
    return lines.withColumn("wkt", geometry.line_wkt("line")).selectExpr(
        "kind",
        *(
            "lowest.a.x as x1",
            "lowest.a.y as y1",
            "lowest.b.x as x2",
            "lowest.b.y as y2",
        ),
        "line[0] = element_at(line, -1) as closed",
        "bigint(size(segments)) as n_segments",
        "aggregate(segments, 0D, (total, s) -> total + hypot(s.b.x - s.a.x, s.b.y - s.a.y)) as length_m",
        "wkt",
    )
