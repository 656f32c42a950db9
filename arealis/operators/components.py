"""Connected components by repeated local contraction (Lacki, Mirrokni and Wlodarczyk 2018)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealis.runtime import materialise, materialise_with_count

MAX_BLOCK_LINKS = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(node, other)`` with its ``component``, identified by a member node.

    Edges are range-partitioned into blocks of bounded size, which also splits the edges of high-degree nodes. Each
    block contracts its locally connected nodes, and the next iteration runs on the contracted graph. Labels are chosen
    by a hash with a new salt in each iteration, so that even a long chain shrinks by a constant factor.
    """
    edges = edges.selectExpr(
        "inline(array(struct(node, other), struct(other as node, node as other)))"
    )
    label_maps = []
    for salt in count():
        edges, n_edges = materialise_with_count(edges)
        n_blocks = max(math.ceil(n_edges / MAX_BLOCK_LINKS), 1)
        blocks = (
            edges.repartitionByRange(n_blocks, "node", "other")
            if n_blocks > 1
            else edges.coalesce(1)
        )
        blocks = blocks.selectExpr(
            "*",
            f"xxhash64(node, {salt}) as node_lot",
            f"xxhash64(other, {salt}) as other_lot",
        )
        labels = (
            blocks.mapInArrow(_label_block_components, edges.schema)
            .groupBy("node")
            .agg(F.min("other").alias("component"))
        )
        label_maps.append(materialise(labels))
        if n_blocks == 1:
            break
        for _ in range(2):
            edges = (
                edges.join(label_maps[-1], "node")
                .selectExpr("other as node", "component as other")
                .distinct()
            )
        edges = edges.where("node != other")

    labels = label_maps.pop()
    for prev_labels in reversed(label_maps):
        next_labels = labels.selectExpr("node as component", "component as merged")
        labels = prev_labels.join(next_labels, "component", "left").selectExpr(
            "node", "coalesce(merged, component) as component"
        )
    return labels


def _label_block_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each ``node`` in a block to the node with the lowest hash in its block-local component."""
    if not (batches := list(batches)):
        return
    block = pa.concat_batches(batches)
    endpoints = pa.concat_arrays([block["node"], block["other"]]).dictionary_encode()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[endpoints.indices.to_numpy()] = np.concatenate(
        [block["node_lot"], block["other_lot"]]
    )
    hash_order = np.argsort(hashes)
    node, other = np.split(np.argsort(hash_order)[endpoints.indices.to_numpy()], 2)

    root = np.arange(len(hashes))
    while (root[node] != root[other]).any():
        np.minimum.at(
            root,
            np.maximum(root[node], root[other]),
            np.minimum(root[node], root[other]),
        )
        while (root[root] != root).any():
            root = root[root]
    node = np.flatnonzero(np.bincount(node))
    node_ids = endpoints.dictionary.take(hash_order)
    yield pa.record_batch(
        {"node": node_ids.take(node), "other": node_ids.take(root[node])}
    )
