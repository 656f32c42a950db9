"""Tests that encoding a shard needs little memory beyond its input and encoded output."""

import tracemalloc

import numpy as np
import pyarrow as pa

from arealis.kernels.arrays import Shapes
from arealis.sources import shapefile_format as codec


def make_circles(n_shapes, n_vertices):
    points = 3 * np.arange(n_shapes)[:, None] + np.exp(
        2j * np.pi * np.linspace(0, 1, n_vertices)
    )
    ones = np.ones(n_shapes, int)
    return Shapes(points.ravel(), n_vertices * ones, ones, ones).write()


def test_encode_shapes_does_not_copy_entire_shard():
    column = make_circles(4000, 250)
    tracemalloc.start()
    try:
        records, _ = codec.encode_shapes(column)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * len(records)


def test_encoded_output_is_independent_of_batch_size(monkeypatch):
    column = make_circles(30, 9).take(pa.array([None, *range(30), None]))
    order = np.random.default_rng(24).permutation(len(column))
    expected = codec.encode_shapes(column.take(order))
    monkeypatch.setattr(codec, "VERTICES_AT_ONCE", 1)
    assert codec.encode_shapes(column, order) == expected


def test_attributes_are_padded_by_byte_length():
    dbf_bytes = codec.encode_attributes(
        pa.table({"name": [" Môr ", None, "a"], "n": [7, -12, None]})
    )
    assert dbf_bytes.endswith("\r Môr  7     -12 a      \x1a".encode())
