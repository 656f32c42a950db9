"""Join keys for families of sets that share even their rarest shingles, such as pages generated from one template.

Two sets that differ in at most ``d`` shingles differ in at most ``d`` segments, however the ordered shingle space is
partitioned (Arasu et al. 2006). With more than ``d`` fragments, at least one segment must therefore be identical. A
segment's signature also reflects which template shingles a page lacks, which is what distinguishes pages in a family.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    explode,
    expr,
    get,
    lit,
    max_by,
    posexplode_outer,
    row_number,
    size,
    struct,
)

from arealis.llm.kernels.arrays import sizes_to_bounds, build_list_array, mix64, owners
from arealis.llm.staging import stage
from arealis.operators.joins import join_null_safe
from arealis.runtime import get_task_count

# Maximum slack of each band. Narrower bands produce fewer candidate pairs but more signatures.
BAND_SLACKS = [*range(8), *(round(8 * 2 ** (step / 4)) for step in range(108))]
# Extra fragments allow each set to skip its most frequent signatures.
FRAGMENTS_PER_DIFFERENCE = 1.5


def select_rare_signatures(members_df: DataFrame, sets: DataFrame) -> DataFrame:
    """Return one row per member and ``signature`` on which it must be joined to the sets of a ``partner`` band.

    ``members_df`` has one row per ``node``, with its ``family``, ``component`` and ``slack``; ``sets`` has the node's
    ``shingles``. Two members of the same family but different components share a signature if their symmetric
    difference is at most the sum of their slacks. Also adds each member's slack ``band``, and ``astray``, which is true
    if the member is outside its family's largest component.
    """
    members_df = stage(_assign_bands(members_df))
    signatures_df = stage(_build_signatures(members_df, sets))
    pair_count_expr = "if(min(component) = max(component), 0, count_if(band <= partner) * count_if(band >= partner))"
    costs_df = signatures_df.groupBy("signature").agg(
        expr(pair_count_expr).alias("cost")
    )
    # Prefix filter: all sets use the same ordering, so a pair's first shared signature ranks within differences + 1.
    rank = row_number().over(
        Window.partitionBy("node", "partner").orderBy("cost", "signature")
    )
    ranked_df = join_null_safe(signatures_df, costs_df, ["signature"]).withColumn(
        "place", rank
    )
    rare_df = ranked_df.where("place <= differences + 1 and cost > 0").select(
        "node", "partner", "signature"
    )
    return stage(rare_df.join(members_df.drop("partners"), "node"))


def _assign_bands(members_df: DataFrame) -> DataFrame:
    """Add ``band``, ``astray`` and ``partners``, the bands in its family that a member may need to be compared with."""
    members_df = members_df.withColumn(
        "band",
        size(F.filter(lit(BAND_SLACKS), lambda max_slack: max_slack < col("slack"))),
    )
    component_sizes_df = members_df.groupBy("family", "component").count()
    largest_components_df = component_sizes_df.groupBy("family").agg(
        max_by("component", struct("count", "component")).alias("main")
    )
    members_df = join_null_safe(
        members_df, largest_components_df, ["family"]
    ).selectExpr(*members_df.columns, "component != main as astray")
    family_bands_df = members_df.groupBy("family").agg(
        collect_set("band").alias("of_all"),
        expr("collect_set(if(astray, band, null)) as of_strays"),
    )
    partners_expr = "if(astray, of_all, of_strays) as partners"
    return join_null_safe(members_df, family_bands_df, ["family"]).selectExpr(
        *members_df.columns, partners_expr
    )


def _build_signatures(members_df: DataFrame, sets: DataFrame) -> DataFrame:
    """Segment each member once per partner band and return a signature for every segment, including empty ones."""
    sets = members_df.join(sets, "node").repartition(
        get_task_count(members_df.sparkSession), "node", "band"
    )
    sets = sets.withColumn("partner", explode("partners"))
    sets = sets.withColumn(
        "differences", get(lit(BAND_SLACKS), "band") + get(lit(BAND_SLACKS), "partner")
    )
    n_fragments = ceil(FRAGMENTS_PER_DIFFERENCE * (col("differences") + 1))
    digests = arrow_udf(_compute_segment_digests, "array<long>")(
        "shingles", n_fragments
    )
    passthrough_columns = ["node", "component", "band", "partner", "differences"]
    segments_df = sets.select(
        *passthrough_columns,
        "family",
        posexplode_outer(digests).alias("fragment", "digest"),
    )
    signature_expr = "xxhash64(family, least(band, partner), greatest(band, partner), fragment, digest) as signature"
    return segments_df.selectExpr(*passthrough_columns, signature_expr)


def _compute_segment_digests(sets: pa.Array, n_fragments: pa.Array) -> pa.Array:
    shingles = sets.flatten().to_numpy().view(np.uint64)
    fragment_counts = n_fragments.to_numpy()
    set_idx = owners(sizes_to_bounds(sets.value_lengths().to_numpy()))
    bounds = sizes_to_bounds(fragment_counts)
    fragment_idx = (shingles >> 32) * fragment_counts[set_idx].astype(np.uint64) >> 32
    digests = np.zeros(bounds[-1], np.uint64)
    np.add.at(digests, bounds[set_idx] + fragment_idx.astype(np.int64), mix64(shingles))
    return build_list_array(digests.view(np.int64), bounds)
