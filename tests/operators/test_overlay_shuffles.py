"""Test that overlays do not shuffle unmatched or already merged geometries."""

from arealis.operators.spatial import box_join
from tests.support.plans import get_planned_shuffles


def test_boxes_without_join_candidates_in_their_cell_are_not_shuffled(
    spark, monkeypatch
):
    shuffled_dfs = []
    original_split = box_join.split_hot_keys
    monkeypatch.setattr(
        box_join,
        "split_hot_keys",
        lambda *args: shuffled_dfs.extend(args[:2]) or original_split(*args),
    )

    def make_box_index(id_col, step):
        box_expr = "named_struct('x0', 8D * id + 1, 'y0', 1D, 'x1', 8D * id + 2, 'y1', 2D) as box"
        with monkeypatch.context() as patch:
            patch.setattr(box_join, "MAX_BROADCAST_LOAD", 0)
            return box_join.build_box_index(
                spark.range(0, 1000, step).selectExpr(f"id as {id_col}", box_expr)
            )

    pairs_df = box_join.box_join(
        make_box_index("many", 1), make_box_index("few", 100)
    ).select("many", "few")
    assert sorted(pairs_df.collect()) == [(n, n) for n in range(0, 1000, 100)]
    assert sum(df.count() for df in shuffled_dfs) == 20


def test_postcode_unit_shapes_are_not_shuffled_after_merging(small):
    assert [
        keys for keys, _ in get_planned_shuffles(small.run("postcode_unit_shapes"))
    ] == [["easting", "northing", "n_postcodes"]]
