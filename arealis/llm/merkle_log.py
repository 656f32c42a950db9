"""Merkle trees stored as append-only logs in postorder, the order in which their nodes are computed.

Each tree is split into aligned blocks of a few levels. The nodes of a block are stored in one *page*, and the page
roots are the inputs of the next *tier*, so a task never needs more than one block to build a page. Nodes store no
pointers: a node's position is derived from the sizes of the subtrees before and below it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    concat,
    expr,
    inline,
    sha2,
    size,
)

from arealis.llm.documents import ddl_to_arrow_schema
from arealis.llm.staging import stage_with_metrics

NODES_TYPE = "array<struct<level: int, index: long, digest: string>>"
# One entry per level, from the leaf up, holding the concatenated digests of the left and of the right siblings.
PROOF_TYPE = "array<struct<left: string, right: string>>"


@dataclass(frozen=True)
class MerkleForest:
    """Merkle trees in which each parent hashes ``arity`` consecutive nodes, or fewer at the end of a level.

    Each of the ``tiers`` has one row per page: ``tree``, ``block``, ``n_inputs`` and ``nodes`` (including the inputs).
    """

    tiers: Sequence[DataFrame]
    arity: int
    block_levels: int

    @classmethod
    def grow(cls, leaves: DataFrame, arity: int, block_levels: int) -> MerkleForest:
        """Build and stage the trees from leaves with ``tree``, ``index`` (zero-based per tree) and ``digest``."""
        return cls([], arity, block_levels)._stack(leaves)

    def extended(self, leaves: DataFrame, changes_df: DataFrame) -> MerkleForest:
        """Return the forest for the full, updated ``leaves``, rebuilding only pages that cover new or shifted leaves.

        ``changes_df`` lists each new or extended ``tree`` with ``n_settled``, the number of leaves that keep their index.
        """
        tiers, nodes = [], leaves
        for tier, existing_pages in enumerate(self.tiers, 1):
            is_stale = expr(
                f"coalesce(block >= n_settled div {self._width**tier}, false)"
            )
            rebuilt_pages, is_top_tier = self._build_pages(
                self._in_blocks(nodes).join(changes_df, "tree").where(is_stale)
            )
            unchanged_pages = (
                existing_pages.join(changes_df, "tree", "left")
                .where(~is_stale)
                .drop("n_settled")
            )
            tiers.append(unchanged_pages.unionByName(rebuilt_pages))
            nodes = _select_block_roots(tiers[-1])
        forest = replace(self, tiers=tiers)
        return forest if is_top_tier else forest._stack(nodes)

    def roots(self) -> DataFrame:
        """Return each ``tree`` with its root ``digest``. The root of a single-leaf tree is the leaf itself."""
        return _select_block_roots(self.tiers[-1]).drop("index")

    def log(self) -> DataFrame:
        """Return one row per node: ``tree``, ``position`` in the tree's full log, ``level``, ``index`` and ``digest``."""
        n_levels = len(self.tiers) * self.block_levels + 1
        tier_dfs = []
        for tier, pages in enumerate(self.tiers):
            nodes = pages.select("tree", "block", inline("nodes")).where(
                f"level > 0 or {tier} = 0"
            )
            index_sql = f"block * {self._spans(n_levels)}[{self.block_levels} - level] + index as index"
            tier_dfs.append(
                nodes.selectExpr(
                    "tree",
                    f"level + {tier * self.block_levels} as level",
                    index_sql,
                    "digest",
                )
            )
        leaf_counts = (
            self.tiers[0].groupBy("tree").agg(F.sum("n_inputs").alias("n_leaves"))
        )
        position_sql = self._position(
            "index", f"{self._spans(n_levels)}[level]", "n_leaves", n_levels
        )
        nodes = reduce(DataFrame.union, tier_dfs).join(leaf_counts, "tree")
        return nodes.selectExpr(
            "tree", f"{position_sql} as position", "level", "index", "digest"
        )

    def prove(
        self, queries_df: DataFrame, root_proofs_df: DataFrame | None = None
    ) -> DataFrame:
        """Add ``tree_root`` and ``proof`` for the leaf at each row's ``tree`` and ``index``, or nulls if there is none.

        ``root_proofs_df`` optionally gives a ``proof`` per ``tree`` to append to the proofs of its leaves. Proofs are
        assembled top-down, so the part shared by a page's leaves is looked up once and full proofs are never shuffled.
        """
        proofs_df = self.roots().selectExpr(
            "tree", "0L as block", "digest as tree_root"
        )
        proofs_df = (
            proofs_df.withColumn("proof", array().cast(PROOF_TYPE))
            if root_proofs_df is None
            else _left_merge_join(proofs_df, root_proofs_df, "tree")
        )
        for pages, child_pages in zip(self.tiers[:0:-1], self.tiers[-2::-1]):
            proofs_df = self._climb(
                _select_block_roots(child_pages).drop("digest"), pages, proofs_df
            ).withColumnRenamed("index", "block")
        return self._climb(queries_df, self.tiers[0], proofs_df)

    @property
    def _width(self) -> int:
        """The number of inputs in a full block."""
        return self.arity**self.block_levels

    def _stack(self, nodes: DataFrame) -> MerkleForest:
        """Add tiers above the nodes until the top tier has a single page per tree."""
        pages, is_top_tier = self._build_pages(self._in_blocks(nodes))
        forest = replace(self, tiers=[*self.tiers, pages])
        return forest if is_top_tier else forest._stack(_select_block_roots(pages))

    def _in_blocks(self, nodes: DataFrame) -> DataFrame:
        return nodes.withColumn("block", expr(f"index div {self._width}"))

    def _build_pages(self, nodes: DataFrame) -> tuple[DataFrame, bool]:
        """Build and stage one page per block. Return the pages and whether every page is block 0 of its tree."""
        node_type = ddl_to_arrow_schema(f"nodes {NODES_TYPE}").types[0]
        arity = self.arity
        block_levels = self.block_levels

        @arrow_udf(NODES_TYPE)
        def build_pages(inputs: pa.Array, blocks: pa.Array) -> pa.Array:
            pages = zip(inputs.to_pylist(), blocks.to_pylist())
            return pa.array(
                [
                    list(_iter_block_nodes(digests, block, arity, block_levels))
                    for digests, block in pages
                ],
                node_type,
            )

        inputs = expr(
            "sort_array(collect_list(struct(index, digest))).digest as inputs"
        )
        blocks = nodes.groupBy("tree", "block").agg(inputs)
        pages = blocks.withColumns(
            {"n_inputs": size("inputs"), "nodes": build_pages("inputs", "block")}
        )
        pages, metrics = stage_with_metrics(
            pages.drop("inputs"), last_block=F.max("block")
        )
        return pages, not metrics["last_block"]

    def _climb(
        self, queries_df: DataFrame, pages: DataFrame, page_proofs_df: DataFrame
    ) -> DataFrame:
        """Build the proof from each queried input to its page root, then append the proof of that page root."""
        pages = pages.selectExpr(
            "tree",
            "block",
            "n_inputs",
            "nodes.digest as digests",
            "element_at(nodes.level, -1) as height",
        )
        located_df = queries_df.selectExpr(
            "*", f"index div {self._width} as block", f"index % {self._width} as place"
        )
        joined_df = _left_merge_join(
            located_df,
            _left_merge_join(pages, page_proofs_df, "tree", "block"),
            "tree",
            "block",
        )
        siblings_sql = f"'left', {self._siblings(1 - self.arity, -1)}, 'right', {self._siblings(1, self.arity - 1)}"
        steps_sql = f"transform(slice({self._spans(self.block_levels)}, 1, height), span -> named_struct({siblings_sql}))"
        return joined_df.selectExpr(
            *queries_df.columns, "tree_root", f"{steps_sql} || proof as proof"
        )

    def _siblings(self, min_offset: int, max_offset: int) -> str:
        """Return SQL concatenating the sibling digests at these offsets from the ``span``-input node over ``place``."""
        candidates_sql = (
            f"sequence(place div span + {min_offset}, place div span + {max_offset})"
        )
        is_sibling = f"i >= 0 and i * span < n_inputs and i div {self.arity} = place div span div {self.arity}"
        position_sql = self._position("i", "span", "n_inputs", self.block_levels)
        return f"array_join(transform(filter({candidates_sql}, i -> {is_sibling}), i -> digests[int({position_sql})]), '')"

    def _position(self, index: str, span: str, n_leaves: str, n_levels: int) -> str:
        """Return SQL for a node's postorder position: after the full subtrees over earlier leaves and its descendants.

        ``span`` is the number of leaves under a full node at its level. Both node counts are summed level by level.
        """
        n_preceding = f"{index} * {span} div unit"
        n_descendants = f"if(unit < {span}, (least({span}, {n_leaves} - {index} * {span}) + unit - 1) div unit, 0)"
        return f"aggregate({self._spans(n_levels)}, 0L, (n_nodes, unit) -> n_nodes + {n_preceding} + {n_descendants})"

    def _spans(self, n_levels: int) -> str:
        return (
            f"array({', '.join(f'{self.arity**level}L' for level in range(n_levels))})"
        )


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and its inclusion proof. Matching it to a trusted root suffices to verify a row."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def _iter_block_nodes(
    inputs: list[str], block: int, arity: int, block_levels: int
) -> Iterator[tuple[int, int, str]]:
    """Yield the nodes of one block in postorder. A single-block tree stops at the first level with only one node."""
    height = next(
        level for level in range(block_levels + 1) if arity**level >= len(inputs)
    )
    pending_children: list[list[str]] = [
        [] for _ in range(block_levels if block else height)
    ]
    for index, digest in enumerate(inputs):
        yield 0, index, digest
        for level, children in enumerate(pending_children, 1):
            children.append(digest)
            if len(children) < arity and index < len(inputs) - 1:
                break
            digest = hashlib.sha256("".join(children).encode()).hexdigest()
            children.clear()
            yield level, index // arity**level, digest


def _select_block_roots(pages: DataFrame) -> DataFrame:
    return pages.selectExpr(
        "tree", "block as index", "element_at(nodes.digest, -1) as digest"
    )


def _left_merge_join(
    left_df: DataFrame, right_df: DataFrame, *join_keys: str
) -> DataFrame:
    """Left join with a sort-merge hint, because the right side grows with the corpus and must not be broadcast."""
    return left_df.join(right_df.hint("merge"), list(join_keys), "left")
