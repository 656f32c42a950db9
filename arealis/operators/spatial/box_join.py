"""Bounding-box spatial join, implemented as equi-joins on the cells of a hierarchical grid.

Each box is assigned to the grid *level* whose cells are just larger than the box, so it intersects at most four cells
(Koudas and Sevcik 1997). Two boxes are joined at the level of the larger one. Dense areas have small geometries and
therefore small cells, so the number of boxes per cell does not grow with density and there is no cell size to tune. A
pair is emitted only in the cell containing the lower-left corner of its intersection (Dittrich and Seeger 2000), so no
deduplication is needed.

A level with a few large boxes would produce a handful of hot keys. Such levels are broadcast, up to a size limit, and
only the heavily populated levels are shuffled. In those, cells shared by many overlapping or long, thin boxes are
salted, and adaptive query execution splits any cell that is skewed by many probe points. Most cells of a shuffled level
contain boxes from only one side, and a fixed-size bitmap filters those out before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, collect_set, expr, xxhash64

from arealis.functions.geometry import Box, extent, point_box
from arealis.operators.joins import split_hot_keys
from arealis.runtime import materialise, materialise_with_metrics, evaluate_once

# Load is measured in edges (about 56 bytes each), counted once for every cell that a row is replicated to.
MAX_BROADCAST_LOAD = 800_000
EDGE_BYTES = 56
ROW_OVERHEAD_EDGES = 2
# Approximate cost of overlaying two pieces, relative to a simple comparison.
PAIR_COST = 250
BITMAP_WORDS = 1 << 18

_LEVEL = "int(ceil(log(4, greatest(1.5D * (box.x1 - box.x0), 1.5D * (box.y1 - box.y0), 1e-9D))))"
_CELL = ["cell_level", "cell_x", "cell_y"]
_OWN_CELL = ((0, 0),)
_FOUR_CELLS = ((0, 0), (0, 1), (1, 0), (1, 1))

# Match only in the first cell shared by both boxes: the one where, on each axis, at least one of the boxes starts.
_CELL_JOIN_CONDITION = """
    step_x * other_step_x + step_y * other_step_y = 0
    and box.x0 <= other_box.x1 and other_box.x0 <= box.x1 and box.y0 <= other_box.y1 and other_box.y0 <= box.y1
"""


@dataclass(frozen=True)
class BoxIndex:
    """Materialised rows with a bounding ``box`` and its grid ``level``, reusable across joins."""

    rows: DataFrame
    extent: Box | None
    broadcast_levels: tuple[int, ...]
    shuffled_levels: tuple[int, ...]

    @property
    def attributes(self) -> list[str]:
        return [
            name for name in self.rows.columns if name not in ("edges", "box", "level")
        ]

    def select(self, *attributes: Column | str) -> BoxIndex:
        """Return a copy of the index with the given attribute columns."""
        index_cols = [name for name in self.rows.columns if name not in self.attributes]
        return replace(self, rows=self.rows.select(*attributes, *index_cols))


def build_box_index(rows: DataFrame) -> BoxIndex:
    string_loads = [
        f"coalesce(octet_length(`{name}`), 0) / {EDGE_BYTES}"
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    cells_per_axis = [
        f"(floor(box.{axis}1 / pow(4, level)) - floor(box.{axis}0 / pow(4, level)) + 1)"
        for axis in "xy"
    ]
    row_load = " + ".join(
        [str(ROW_OVERHEAD_EDGES), *string_loads]
        + ["size(edges)"] * ("edges" in rows.columns)
    )
    load = expr(f"sum(({row_load}) * {' * '.join(cells_per_axis)})")
    indexed_df, metrics = materialise_with_metrics(
        rows.withColumn("level", expr(_LEVEL)),
        levels=collect_set("level"),
        load=load,
        extent=extent(),
    )
    levels = sorted(metrics["levels"])
    if not levels:
        return BoxIndex(indexed_df, None, (0,), ())
    n_broadcast = len(levels)
    if metrics["load"] > MAX_BROADCAST_LOAD:
        load_by_level = dict(indexed_df.groupBy("level").agg(load).collect())
        levels.sort(key=load_by_level.get)
        n_broadcast = sum(
            total <= MAX_BROADCAST_LOAD
            for total in accumulate(map(load_by_level.get, levels))
        )
    return BoxIndex(
        indexed_df,
        Box(*metrics["extent"]),
        tuple(levels[:n_broadcast]),
        tuple(levels[n_broadcast:]),
    )


def probe_index(points: DataFrame, index: BoxIndex) -> DataFrame:
    """Join each ``point`` to the indexed rows whose bounding box contains it.

    The index's ``edges`` column is returned as ``other_edges``. No other column name may appear on both sides.
    """
    return _join_index_levels(
        points.withColumn("box", evaluate_once(point_box("point.x", "point.y"))),
        index,
        _OWN_CELL,
        "true",
    )


def box_join(left: BoxIndex, right: BoxIndex) -> DataFrame:
    """Return each pair of rows whose bounding boxes intersect, exactly once.

    The two ``edges`` columns are returned as ``edges`` and ``other_edges``; either may come from either side.
    """
    smaller_left = _join_index_levels(
        left.rows, right, _FOUR_CELLS, "level <= cell_level"
    )
    return smaller_left.unionByName(
        _join_index_levels(right.rows, left, _FOUR_CELLS, "level < cell_level")
    )


def _join_index_levels(
    probe_df: DataFrame,
    index: BoxIndex,
    offsets: Sequence[tuple[int, int]],
    level_filter: str,
) -> DataFrame:
    has_edges = "edges" in index.rows.columns
    output_cols = [
        name for name in probe_df.columns if name not in ("box", "level")
    ] + index.attributes

    def join_levels(levels: Sequence[int], strategy: str) -> DataFrame:
        index_cells = _explode_to_cells(
            index.rows,
            ["level"],
            _FOUR_CELLS,
            f"level in ({', '.join(map(str, levels))})",
        ).selectExpr(
            *index.attributes,
            *(
                f"{name} as other_{name}"
                for name in ["box", "step_x", "step_y"] + ["edges"] * has_edges
            ),
            *_CELL,
        )
        probe_cells, join_keys = (
            _explode_to_cells(probe_df, levels, offsets, level_filter),
            _CELL,
        )
        if strategy == "merge" and offsets == _FOUR_CELLS:
            sides = (
                side.withColumn("lot", xxhash64("*"))
                for side in _prefilter_by_cell_bitmap(probe_cells, index_cells)
            )
            probe_cells, index_cells, join_keys = split_hot_keys(
                *sides, _CELL, "lot", PAIR_COST
            )
        pairs = probe_cells.join(index_cells.hint(strategy), join_keys).where(
            _CELL_JOIN_CONDITION
        )
        return pairs.selectExpr(output_cols + ["other_edges"] * has_edges)

    level_strategies = (
        (index.broadcast_levels, "broadcast"),
        (index.shuffled_levels, "merge"),
    )
    return reduce(
        DataFrame.union,
        [
            join_levels(levels, strategy)
            for levels, strategy in level_strategies
            if levels
        ],
    )


def _prefilter_by_cell_bitmap(
    probe_cells: DataFrame, index_cells: DataFrame
) -> list[DataFrame]:
    """Drop most rows whose cell has no rows on the other side, using a bitmap in which each cell hashes to one bit.

    The bitmap is broadcast, so its size is capped by the same load limit as the broadcast levels.
    """
    if not (n_words := min(BITMAP_WORDS, MAX_BROADCAST_LOAD)):
        return [probe_cells, index_cells]
    cell_hash = f"xxhash64({', '.join(f'bigint({name})' for name in _CELL)})"
    word_index = f"pmod(shiftright({cell_hash}, 6), {n_words})"
    bit_mask = f"shiftleft(1L, int({cell_hash} & 63))"
    cell_bits = probe_cells.selectExpr(word_index, bit_mask, "0L").union(
        index_cells.selectExpr(word_index, "0L", bit_mask)
    )
    bits_by_word = cell_bits.toDF("cell_word", "guest", "host").groupBy("cell_word")
    bitmap = bits_by_word.agg(expr("bit_or(guest) & bit_or(host) as cell_bits"))
    bitmap = broadcast(materialise(bitmap.where("cell_bits != 0")))
    is_shared = expr(f"{word_index} = cell_word and ({bit_mask} & cell_bits) != 0")
    return [
        side.join(bitmap, is_shared, "left_semi") for side in (probe_cells, index_cells)
    ]


def _explode_to_cells(
    rows: DataFrame,
    levels: Sequence[int | str],
    offsets: Sequence[tuple[int, int]],
    where: str,
) -> DataFrame:
    """Explode each row to the cells that its box intersects, given as offsets from its lower-left corner's cell."""
    cells = ", ".join(
        f"struct({level}, pow(4, {level}), {x}, {y})"
        for level in levels
        for x, y in offsets
    )
    x = "floor(box.x0 / cell_size) + step_x"
    y = "floor(box.y0 / cell_size) + step_y"
    return (
        rows.selectExpr(
            "*", f"inline(array({cells})) as (cell_level, cell_size, step_x, step_y)"
        )
        .where(f"{where} and {x} <= box.x1 / cell_size and {y} <= box.y1 / cell_size")
        .selectExpr("*", f"{x} as cell_x", f"{y} as cell_y")
    )
