"""Settings that make small test tables exercise the large-scale code paths."""

LOW_THRESHOLDS = {
    "arealis.operators.components.MAX_BLOCK_LINKS": 400,
    "arealis.operators.joins.MAX_BLOCK_ROWS": 60,
    "arealis.operators.neighbours.MAX_SHARD_VECTORS": 80,
    "arealis.operators.spatial.box_join.MAX_BROADCAST_LOAD": 500,
    "arealis.operators.spatial.dissolve.MAX_TILE_EDGES": 500,
    "arealis.operators.spatial.layers.MAX_TASK_VERTICES": 150,
    "arealis.operators.spatial.layers.TILE_EDGES": 80,
    "arealis.operators.spatial.lines.MAX_BLOCK_SEGMENTS": 40,
    "arealis.operators.spatial.voronoi.MAX_BLOCK_SITES": 400,
    "arealis.operators.spatial.welding.MAX_WELD_EDGES": 600,
    "arealis.operators.vectors.MIN_PARTITION_ROWS": 10,
    "arealis.plans.traffic.reports.MAX_BROADCAST_VIEW_BYTES": 0,
    "arealis.sources.census_delivery.MAX_LINES_PER_PART": 600,
    "arealis.sources.shapefile.BYTES_PER_RANGE": 50_000,
    "arealis.sources.shapefile.BYTES_PER_SHARD": 100_000,
}


def as_if_large(monkeypatch):
    """Lower the library's size thresholds and return the matching Spark session config."""
    for name, threshold in LOW_THRESHOLDS.items():
        monkeypatch.setattr(name, threshold)
    return {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    }
