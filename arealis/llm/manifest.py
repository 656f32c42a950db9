"""Merkle manifest of a dataset: a root hash that commits to every row, with a compact inclusion proof per row."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
)

from arealis.llm.merkle_log import MerkleForest, compute_root_from_proof
from arealis.llm.staging import stage
from arealis.operators.joins import join_null_safe
from arealis.operators.ranking import number_rows
from arealis.sources.store import DatasetStore


@dataclass(frozen=True)
class ManifestSpec:
    """Defines the fields to hash and the row order. Each ``group`` forms one tree, sorted ascending by ``key``.

    ``block_levels`` only controls how many tree levels are built per block. It does not affect any digest.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    group: str = "source"
    arity: int = 3
    block_levels: int = 6

    def __post_init__(self) -> None:
        if not self.fields or self.arity < 2 or self.block_levels < 1:
            raise ValueError(
                "a leaf needs a field, a node room for two children, and a block a level"
            )

    def digest(self) -> Column:
        """Return the row's SHA-256. Each field is encoded as ``<byte length>:<text>``, or as ``-`` if null."""
        string_cols = [_quoted_column(name).cast("string") for name in self.fields]
        encoded_cols = [
            coalesce(concat(octet_length(col), lit(":"), col), lit("-"))
            for col in string_cols
        ]
        return sha2(concat(*encoded_cols), 256)

    def hashed(self, df: DataFrame) -> DataFrame:
        """Return each row's ``tree``, ``key`` and ``digest``. ``tree`` is ``/<group>``, or empty for a null group."""
        tree = coalesce(
            concat(lit("/"), _quoted_column(self.group).cast("string")), lit("")
        )
        return df.select(
            tree.alias("tree"),
            _quoted_column(self.key).alias("key"),
            self.digest().alias("digest"),
        )


@dataclass(frozen=True)
class Manifest:
    """Row hashes (``leaves``), per-group trees (``groups``) and the top-level tree over their roots (``crown``)."""

    recipe: ManifestSpec
    leaves: DataFrame
    subroots: DataFrame
    groups: MerkleForest
    crown: MerkleForest
    root: str | None

    @classmethod
    def build(cls, df: DataFrame, spec: ManifestSpec = ManifestSpec()) -> Manifest:
        """Build a manifest in a single scan. Only digests are shuffled, and large groups are split across tasks.

        Groups are sorted in byte order. Null groups and keys sort first, and null and empty fields hash differently.
        Ties on the key are broken by digest, and each duplicate row gets its own leaf, so the root is independent of
        input order. Columns not in the spec are ignored. The root of an empty table is ``None``.
        """
        leaves = stage(_build_leaves(spec.hashed(df)))
        return cls._crowned(
            spec, leaves, MerkleForest.grow(leaves, spec.arity, spec.block_levels)
        )

    def extended(self, df: DataFrame) -> Manifest:
        """Add rows incrementally, giving the same result as a full :meth:`build` without rereading existing rows.

        Rows that sort after the rest of their group are appended to its log, and only the last page of each tier is
        rebuilt. A row that sorts earlier shifts the subsequent leaves, so their pages are rebuilt too.
        """
        added_df = stage(self.recipe.hashed(df))
        sort_key = struct("key", "digest")
        first_added_df = stage(
            added_df.groupBy("tree").agg(F.min(sort_key).alias("first_added"))
        )
        existing_df = self.leaves.join(first_added_df, "tree", "left")
        is_shifted = sort_key > F.col("first_added")
        unchanged_df = existing_df.where(isnull("first_added") | ~is_shifted).select(
            self.leaves.columns
        )
        unchanged_counts = existing_df.where(~is_shifted).groupBy("tree").count()
        changes_df = stage(
            first_added_df.join(unchanged_counts, "tree", "left").selectExpr(
                "tree", "coalesce(count, 0) as n_settled"
            )
        )

        reindexed_df = _build_leaves(
            existing_df.where(is_shifted).select(added_df.columns).union(added_df)
        ).join(changes_df, "tree")
        reindexed_df = reindexed_df.withColumn(
            "index", F.col("n_settled") + F.col("index")
        ).drop("n_settled")
        leaves = stage(unchanged_df.unionByName(reindexed_df))
        return self._crowned(
            self.recipe, leaves, self.groups.extended(leaves, changes_df)
        )

    @classmethod
    def _crowned(
        cls, spec: ManifestSpec, leaves: DataFrame, groups: MerkleForest
    ) -> Manifest:
        subroots = _add_row_index(groups.roots(), ["tree"])
        top_tree = MerkleForest.grow(
            subroots.withColumn("tree", lit("")), spec.arity, spec.block_levels
        )
        root_row = top_tree.roots().first()
        return cls(
            spec,
            leaves,
            subroots,
            groups,
            top_tree,
            root_row.digest if root_row else None,
        )

    def audit(self, df: DataFrame) -> DataFrame:
        """Verify each row against its inclusion proof. The input may be a later copy or any subset of the dataset.

        Returns one row per input row: its ``key`` and current ``digest``; the recorded ``leaf``, ``subroot``, ``root``
        and ``proof``; ``folded_root``, recomputed from the digest and proof; and ``verified``, true if the roots match.

        Each row is matched to the first identical leaf, falling back to the first with the same group and key.
        Unmatched rows fail verification and have a null ``leaf``, ``subroot``, ``proof`` and ``folded_root``.
        """
        hashed_df = self.recipe.hashed(df)
        for match_col, join_keys in {
            "same": ["tree", "key", "digest"],
            "namesake": ["tree", "key"],
        }.items():
            first_leaf = F.min(struct("index", F.col("digest").alias("leaf"))).alias(
                match_col
            )
            hashed_df = join_null_safe(
                hashed_df,
                self.leaves.groupBy(join_keys).agg(first_leaf).hint("merge"),
                join_keys,
                "left",
            )
        queries_df = hashed_df.withColumn("own", coalesce("same", "namesake")).select(
            "tree", "key", "digest", "own.*"
        )

        subroot_proofs_df = self.crown.prove(
            self.subroots.selectExpr("tree as name", "'' as tree", "index")
        )
        proofs_df = self.groups.prove(
            queries_df, subroot_proofs_df.selectExpr("name as tree", "proof")
        )
        root = lit(self.root).cast("string")
        audit_df = proofs_df.select(
            "key",
            "digest",
            "leaf",
            F.col("tree_root").alias("subroot"),
            root.alias("root"),
            "proof",
            compute_root_from_proof("digest", "proof").alias("folded_root"),
        )
        return audit_df.withColumn(
            "verified", coalesce(F.col("folded_root") == root, lit(False))
        )

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the ``key`` and ``leaf`` of each recorded row that is missing from or modified in ``df``."""
        missing_df = join_null_safe(
            self.leaves, self.recipe.hashed(df), ["tree", "key", "digest"], "left_anti"
        )
        return missing_df.selectExpr("key", "digest as leaf")

    def save(self, folder: str) -> None:
        """Write the manifest to a folder that does not already contain one. It is loadable only once fully written."""
        store = DatasetStore(self.leaves.sparkSession, folder)
        store.require_absent("leaves")
        forests = {"groups": self.groups, "crown": self.crown}
        for name, forest in forests.items():
            for tier, pages in enumerate(forest.tiers):
                store.save(f"{name}_{tier}", pages)
        store.save("subroots", self.subroots)
        tier_counts = {name: len(forest.tiers) for name, forest in forests.items()}
        store.save(
            "leaves",
            self.leaves,
            notes={
                "recipe": asdict(self.recipe),
                "root": self.root,
                "tiers": tier_counts,
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Manifest:
        store = DatasetStore(spark, folder)
        leaves = store.load("leaves")
        metadata = store.notes("leaves")
        spec = ManifestSpec(**metadata["recipe"])
        forests = {
            name: MerkleForest(
                [store.load(f"{name}_{tier}") for tier in range(n_tiers)],
                spec.arity,
                spec.block_levels,
            )
            for name, n_tiers in metadata["tiers"].items()
        }
        return cls(
            spec, leaves, store.load("subroots"), root=metadata["root"], **forests
        )


def _build_leaves(hashed_df: DataFrame) -> DataFrame:
    """Index the rows of each tree. A unique tiebreaker lets the sort split duplicate rows across partitions."""
    with_tiebreaker_df = stage(
        hashed_df.withColumn("copy", monotonically_increasing_id())
    )
    return _add_row_index(
        with_tiebreaker_df, ["key", "digest", "copy"], within=["tree"]
    ).drop("copy")


def _add_row_index(
    df: DataFrame, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    return number_rows(df, order_by, "index", within).withColumn(
        "index", F.col("index") - 1
    )


def _quoted_column(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")
