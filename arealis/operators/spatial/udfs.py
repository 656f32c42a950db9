"""The geometry steps that built-in functions cannot express, as Arrow UDFs."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from arealis.functions.crs import get_boundary_tolerance, get_precision_scale
from arealis.functions.geometry import BOX, EDGES, GEOM, POINT
from arealis.kernels.arrays import (
    Edges,
    Shapes,
    build_list_array,
    points_from_arrow,
    expand_run_lengths,
    flatten_list_array,
    points_to_arrow,
)
from arealis.kernels.cutting import bisect_shapes, subdivide
from arealis.kernels.outline import (
    FillRule,
    min_coverage_rule,
    covered_once,
    even_odd,
    merge_fragments,
    compute_outline,
)
from arealis.kernels.projection import bng_to_wgs84
from arealis.kernels.rings import polygonise
from arealis.kernels.thinning import simplify_shapes

_SLICE_BYTES = 1 << 20


def point_in_degrees(point: str) -> Column:
    def convert(points: pa.Array) -> pa.Array:
        converted = points_to_arrow(bng_to_wgs84(points_from_arrow(points)))
        return pa.StructArray.from_arrays(
            converted.flatten(), ["x", "y"], mask=points.is_null()
        )

    return _sliced_udf(convert, POINT)(point)


def shape_in_degrees(geom: str) -> Column:
    def convert(column: pa.Array) -> pa.Array:
        shapes = Shapes.read(column)
        return shapes._replace(points=bng_to_wgs84(shapes.points)).write()

    return _sliced_udf(convert, GEOM)(geom)


def shape_outline(geom: str, srid: int, max_vertices: int) -> Column:
    """The outline of what a shape covers. Null stands for a shape of over ``max_vertices``, here and below."""
    scale = get_precision_scale(srid)

    def trace(column: pa.Array) -> pa.Array:
        return compute_outline(Shapes.read(column).edges(scale), even_odd).write(
            len(column), scale
        )

    return _nondeterministic_udf(_with_vertex_limit(trace, max_vertices), EDGES)(geom)


def make_valid(geom: str, srid: int, max_vertices: int) -> Column:
    scale = get_precision_scale(srid)

    def repair(column: pa.Array) -> pa.Array:
        return polygonise(
            compute_outline(Shapes.read(column).edges(scale), even_odd),
            len(column),
            scale,
        ).write()

    return _nondeterministic_udf(_with_vertex_limit(repair, max_vertices), GEOM)(geom)


def outline_pieces(
    geom: str, max_whole: int, max_piece: int, srid: int, max_vertices: int
) -> Column:
    """A shape's outline, cut into a list of small closed pieces."""
    scale = get_precision_scale(srid)

    def cut(column: pa.Array) -> pa.Array:
        return _split_into_pieces(
            compute_outline(Shapes.read(column).edges(scale), even_odd),
            len(column),
            max_whole,
            max_piece,
            scale,
        )

    return _nondeterministic_udf(
        _with_vertex_limit(cut, max_vertices), f"array<{EDGES}>"
    )(geom)


def ring_pieces(geom: str, max_whole: int, max_piece: int, srid: int) -> Column:
    """A shape's rings as stored, cut into a list of closed pieces. No edges are crossed."""
    scale = get_precision_scale(srid)

    def cut(column: pa.Array) -> pa.Array:
        return _split_into_pieces(
            Shapes.read(column).edges(scale), len(column), max_whole, max_piece, scale
        )

    return _nondeterministic_udf(cut, f"array<{EDGES}>")(geom)


def fill_rule_pieces(
    edges: str, rule: FillRule, max_whole: int, max_piece: int, srid: int
) -> Column:
    """What some edges cover under a fill rule, cut into a list of small closed pieces."""
    scale = get_precision_scale(srid)

    def cut(column: pa.Array) -> pa.Array:
        return _split_into_pieces(
            compute_outline(Edges.read(column, scale), rule),
            len(column),
            max_whole,
            max_piece,
            scale,
        )

    return _nondeterministic_udf(cut, f"array<{EDGES}>")(edges)


def simplify_shape(
    geom: Column | str, tolerance: float, srid: int, obstacles: str | None = None
) -> Column:
    """A valid shape with fewer vertices, which keeps a list of ``obstacles`` on the side that they were."""
    clearance = get_boundary_tolerance(srid)

    def simplify(column: pa.Array, nearby: pa.Array | None = None) -> pa.Array:
        foreign = (
            None
            if nearby is None
            else (
                expand_run_lengths(flatten_list_array(nearby)[1])[0],
                points_from_arrow(nearby.flatten()),
            )
        )
        simple = simplify_shapes(
            Shapes.read(column), tolerance - clearance, clearance, foreign
        ).write()
        return _nullify(simple, column.is_null().to_numpy(zero_copy_only=False))

    return _nondeterministic_udf(simplify, GEOM)(geom, *filter(None, [obstacles]))


def combine_outlines(outlines: Column | str, rule: FillRule, srid: int) -> Column:
    """The outline of what several concatenated outlines cover under a fill rule."""
    scale = get_precision_scale(srid)

    def combine(column: pa.Array) -> pa.Array:
        return compute_outline(Edges.read(column, scale), rule).write(
            len(column), scale
        )

    return _nondeterministic_udf(combine, EDGES)(outlines)


def union_outlines(outlines: Column | str, srid: int) -> Column:
    """The union of concatenated outlines, as a valid shape."""
    scale = get_precision_scale(srid)

    def merge(column: pa.Array) -> pa.Array:
        return polygonise(
            compute_outline(Edges.read(column, scale), covered_once), len(column), scale
        ).write()

    return _nondeterministic_udf(merge, GEOM)(outlines)


def stitch_fragments(fragments: Column | str, srid: int) -> Column:
    """The valid shape that concatenated fragments were cut from. They are linked, not crossed again."""
    scale = get_precision_scale(srid)

    def weld(column: pa.Array) -> pa.Array:
        return polygonise(
            merge_fragments(Edges.read(column, scale)), len(column), scale
        ).write()

    return _nondeterministic_udf(weld, GEOM)(fragments)


def tile_outlines(
    outlines: str, box: str, halvings: int, srid: int, max_depth: int
) -> Column:
    """Concatenated outlines merged into one per depth of cover, and cut along the tiles that halving makes of a box."""
    scale = get_precision_scale(srid)

    def cut(column: pa.Array, boxes: pa.Array) -> pa.Array:
        stacked = Edges.read(column, scale)
        source = np.arange(len(column))
        edges = Edges.merge(
            *(
                compute_outline(stacked, min_coverage_rule(depth))
                for depth in range(1, max_depth + 1)
            )
        )
        low, high = _scaled_box_corners(boxes, scale)
        for _ in range(halvings):
            edges, parent, low, high = bisect_shapes(edges, low, high)
            source = source[parent]
        sides = [side / scale for side in (low.real, low.imag, high.real, high.imag)]
        tiles = pa.StructArray.from_arrays(sides, ["x0", "y0", "x1", "y1"])
        parts = pa.StructArray.from_arrays(
            [tiles, edges.write(len(source), scale)], ["tile", "edges"]
        )
        return build_list_array(parts, np.bincount(source, minlength=len(column)))

    return _nondeterministic_udf(cut, f"array<struct<tile:{BOX},edges:{EDGES}>>")(
        outlines, box
    )


def _split_into_pieces(
    edges: Edges, n_shapes: int, max_whole: int, max_piece: int, scale: float
) -> pa.Array:
    pieces, source = subdivide(edges, max_whole, max_piece)
    return build_list_array(
        pieces.write(len(source), scale), np.bincount(source, minlength=n_shapes)
    )


def _with_vertex_limit(
    step: Callable[[pa.Array], pa.Array], max_vertices: int
) -> Callable[[pa.Array], pa.Array]:
    def guarded(column: pa.Array) -> pa.Array:
        large = (
            np.bincount(Shapes.read(column).owners(), minlength=len(column))
            > max_vertices
        )
        return _nullify(step(_nullify(column, large)), large)

    guarded.__name__ = step.__name__
    return guarded


def _nullify(column: pa.Array, mask: np.ndarray) -> pa.Array:
    return (
        column.take(pa.array(np.arange(len(column)), mask=mask))
        if mask.any()
        else column
    )


def _scaled_box_corners(
    boxes: pa.StructArray, scale: float
) -> tuple[np.ndarray, np.ndarray]:
    return np.rint(points_from_arrow(boxes, "x0", "y0") * scale), np.rint(
        points_from_arrow(boxes, "x1", "y1") * scale
    )


def _sliced_udf(
    step: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Feeds a step slices of each batch, so that its working arrays stay small."""

    def in_slices(*columns: pa.Array) -> pa.Array:
        n_rows = len(columns[0])
        n_slices = 1 + columns[0].nbytes // _SLICE_BYTES
        size = max(math.ceil(n_rows / n_slices), 1)
        starts = range(0, max(n_rows, 1), size)
        return pa.concat_arrays(
            [
                step(*(column.slice(start, size) for column in columns))
                for start in starts
            ]
        )

    in_slices.__name__ = step.__name__
    return arrow_udf(in_slices, result_type)


def _nondeterministic_udf(
    step: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """The optimiser copies a deterministic UDF into every filter on its result; this marking stops it."""
    return _sliced_udf(step, result_type).asNondeterministic()
