"""Test the cost of a k-means iteration and that its optimisations preserve cluster assignments."""

import numpy as np
import pytest
from pytest import approx

from arealis.operators import kmeans
from tests.operators.test_learning import vectors


def test_iteration_task_count_does_not_exceed_default_parallelism(spark, monkeypatch):
    sc = spark.sparkContext
    monkeypatch.setattr("arealis.operators.vectors.MAX_PARTITION_ROWS", 10)
    matrix = np.random.default_rng(22).normal(size=(20 * sc.defaultParallelism, 4))
    data = vectors(spark, matrix)
    tracker = sc.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "steps")
    try:
        centres, _ = kmeans.refine_centres(data, matrix[:3], 2)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert centres == approx(kmeans.run_lloyd(matrix, matrix[:3], 2))
    last_job = tracker.getJobInfo(max(tracker.getJobIdsForGroup("steps")))
    assert (
        tracker.getStageInfo(max(last_job.stageIds)).numTasks <= sc.defaultParallelism
    )


@pytest.mark.parametrize("offset", [0, 0.1, 1e9])
def test_nearest_centres_match_argmin_with_ties_and_large_offsets(offset):
    matrix = offset + np.random.default_rng(23).integers(4, size=(500, 3)).astype(float)
    centres = matrix[[0, 1, 2, 1, 3, 4]]
    sq_dists = np.square(matrix[:, None] - centres).sum(axis=2)
    labels, min_sq_dists = kmeans.nearest_centres(matrix, centres)
    assert (
        labels.tolist() == sq_dists.argmin(axis=1).tolist()
        and min_sq_dists.tolist() == sq_dists.min(axis=1).tolist()
    )
