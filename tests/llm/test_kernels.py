import bisect
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from arealis.llm.kernels.arrays import window_fingerprints
from arealis.llm.kernels.elias_fano import EliasFano, BitPackedArray
from arealis.llm.kernels.linear import (
    SparseRows,
    fit_linear_svm,
    fit_logistic,
    log_softmax,
)
from arealis.llm.kernels.text import TextBatch
from arealis.llm.kernels.trie import Trie, level_bounds, argsort_paths
from tests.llm.corpus import lower, words

hypothesis_settings = settings(max_examples=150, deadline=None)
texts_strategy = st.lists(
    st.none() | st.text("aAb É😀\n\t\x00", max_size=40), max_size=6
)


@hypothesis_settings
@given(texts_strategy)
def test_word_fingerprints_are_equal_iff_words_are_equal(texts):
    batch = TextBatch.read(pa.array(["cut off", *texts], pa.string())[1:])
    fingerprints, spans = batch.word_fingerprints()
    expected = [word for text in texts for word in words(lower(text))]
    assert (
        len(set(zip(fingerprints, expected)))
        == len(set(fingerprints))
        == len(set(expected))
    )
    char_spans = batch.in_characters(spans)
    assert list(zip(char_spans.owner, char_spans.start, char_spans.end)) == [
        (i, *match.span())
        for i, text in enumerate(texts)
        for match in re.finditer("[^ \n\t]+", text or "")
    ]


def test_window_fingerprints_are_position_independent():
    items = np.random.default_rng(0).integers(1 << 63, size=50).view(np.uint64)
    all_fingerprints, tail_fingerprints = (
        window_fingerprints(values, *np.add.outer([0, 5], range(len(values) - 4)))
        for values in (items, items[20:])
    )
    assert (
        len(set(all_fingerprints)) == 46
        and all_fingerprints[20:].tolist() == tail_fingerprints.tolist()
    )


@hypothesis_settings
@given(st.lists(st.integers(-(1 << 40), 1 << 40)))
def test_packed_integers_round_trip(values):
    packed = BitPackedArray(BitPackedArray.encode(np.array(values, np.int64)))
    assert packed.at(np.arange(len(values))).tolist() == values


@hypothesis_settings
@given(*[st.lists(st.integers(0, 200) | st.integers(0, 1 << 50), max_size=300)] * 2)
def test_elias_fano_round_trips_and_finds_successors(values, extra_queries):
    values, queries = sorted(values), values + extra_queries
    sequence = EliasFano(*EliasFano.encode(np.array(values, np.int64)))
    assert sequence.at(np.arange(len(values))).tolist() == values
    indices, is_exact_match = sequence.successor(np.array(queries, np.int64))
    assert indices.tolist() == [bisect.bisect_left(values, value) for value in queries]
    assert is_exact_match.tolist() == [value in values for value in queries]


def test_elias_fano_meets_space_bound():
    values = np.sort(np.random.default_rng(0).integers(10_000 << 8, size=10_000))
    assert 8 * sum(section.nbytes for section in EliasFano.encode(values)) < 10_000 * (
        2 + 8.1
    )


@hypothesis_settings
@given(
    *[st.lists(st.tuples(*[st.sampled_from([0, 1, 2, 70_000])] * 3), unique=True)] * 2
)
def test_trie_finds_longest_stored_prefix(stored_paths, query_paths):
    paths = np.array(stored_paths, np.uint32).reshape(-1, 3)
    paths = paths[argsort_paths(paths)]
    assert list(map(tuple, paths)) == sorted(stored_paths)
    values = [
        paths[nodes[:-1], : depth + 1].sum(axis=1, dtype=int)
        for depth, nodes in enumerate(level_bounds(paths))
    ]
    depths, matched_values = Trie(Trie.encode(paths, values)).longest_match(
        np.array(query_paths, np.uint32).reshape(-1, 3)
    )
    prefixes = {path[:n] for path in stored_paths for n in (1, 2, 3)}
    assert depths.tolist() == [
        sum(path[:n] in prefixes for n in (1, 2, 3)) for path in query_paths
    ]
    assert matched_values.tolist() == [
        sum(path[:depth]) for path, depth in zip(query_paths, depths)
    ]


def make_random_matrices():
    dense = np.random.default_rng(0).random((80, 12)) < 0.3
    return dense, SparseRows.indicators(*np.nonzero(dense), len(dense))


def test_logistic_regression_converges_to_near_zero_gradient():
    (dense, sparse), labels = make_random_matrices(), np.arange(80) % 3
    weights, biases = fit_logistic(sparse, labels, 12, 3, penalty=0.1)
    errors = np.exp(log_softmax(dense @ weights + biases)) - np.eye(3)[labels]
    assert np.abs(dense.T @ errors + 0.1 * weights).max() < 0.02


def test_dual_coordinate_descent_minimises_hinge_loss():
    dense, sparse = make_random_matrices()
    signs = np.where(dense[:, 0] ^ (np.arange(80) % 9 == 0), 1, -1)
    solution = np.append(
        *fit_linear_svm(sparse, signs, 12, cost=0.5, epochs=2000, tolerance=1e-6)
    )

    def objective(params):
        return (
            params @ params / 2
            + 0.5 * np.maximum(1 - signs * (dense @ params[:-1] + params[-1]), 0).sum()
        )

    perturbations = np.random.default_rng(1).normal(scale=0.01, size=(300, 13))
    assert objective(solution) <= min(
        objective(solution + perturbation) for perturbation in perturbations
    )
