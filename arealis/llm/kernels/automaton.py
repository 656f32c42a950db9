"""Aho-Corasick automaton over word ids, stored in flat arrays that can be searched in a memory-mapped file."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from arealis.llm.kernels.arrays import Spans

LANE_WORDS = 40


class AhoCorasickAutomaton(NamedTuple):
    """A multi-pattern matcher. Word ids start at 1, with 0 reserved for words in no pattern. State 0 is the root.

    ``edges`` stores ``parent << 32 | word`` for each state. States are numbered breadth-first, so it is sorted and a
    transition is a binary search. ``openings`` also indexes the root transitions by word id. ``fallback`` holds the
    failure links, which point to the state of the longest proper suffix. ``output`` holds the output links, which point
    to the first terminal state on the failure chain, including the state itself.
    """

    edges: np.ndarray
    openings: np.ndarray
    fallback: np.ndarray
    output: np.ndarray

    @classmethod
    def build(
        cls, words: np.ndarray, patterns: Spans
    ) -> tuple[AhoCorasickAutomaton, np.ndarray]:
        """Build the automaton level by level from spans of ``words``. Also return each pattern's terminal state."""
        lengths = patterns.end - patterns.start
        capacity = lengths.sum() + 1
        root_transitions = np.zeros(words.max(initial=0) + 1, np.int32)
        edges, failure_links, output_links = (
            np.zeros(capacity, dtype) for dtype in (np.int64, np.int32, np.int32)
        )
        states = np.zeros(len(lengths), np.int64)
        n_states = 1
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > depth)
            keys, inverse = np.unique(
                states[active] << 32 | words[patterns.start[active] + depth],
                return_inverse=True,
            )
            states[active], new_states = n_states + inverse, np.arange(
                n_states, n_states + len(keys)
            )
            if depth:
                partial_automaton = cls(
                    edges[:n_states], root_transitions, failure_links, output_links
                )
                failure_links[new_states] = partial_automaton.advance(
                    failure_links[keys >> 32], keys & 0xFFFFFFFF
                )
            else:
                root_transitions[keys] = new_states
            edges[new_states], output_links[new_states], n_states = (
                keys,
                output_links[failure_links[new_states]],
                n_states + len(keys),
            )
            output_links[states[lengths == depth + 1]] = states[lengths == depth + 1]
        return (
            cls(
                edges[:n_states],
                root_transitions,
                failure_links[:n_states],
                output_links[:n_states],
            ),
            states,
        )

    def advance(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the next state for each state and word, following failure links until a transition exists."""
        next_states = self.openings[words]
        pending = np.flatnonzero((states != 0) & (words != 0))
        states = states[pending]
        while len(pending):
            keys = states.astype(np.int64) << 32 | words[pending]
            edge_idx = self.edges.searchsorted(keys)
            found = self.edges.take(edge_idx, mode="clip") == keys
            next_states[pending[found]] = edge_idx[found]
            states = self.fallback[states] * ~found
            pending = pending[states != 0]
            states = states[states != 0]
        return next_states

    def matches(self, words: np.ndarray, max_pattern_length: int) -> np.ndarray:
        """Return the position of the last word and the terminal state of every pattern match.

        A state depends only on the last ``max_pattern_length`` words, so the text is split into overlapping chunks
        (lanes) that are scanned together in a single vectorised pass.
        """
        overlap = max_pattern_length - 1
        stride = max(LANE_WORDS, max_pattern_length)
        padded = np.concatenate(
            [
                np.zeros(overlap, words.dtype),
                words,
                np.zeros(stride - len(words) % stride, words.dtype),
            ]
        )
        columns = np.lib.stride_tricks.sliding_window_view(padded, overlap + stride)[
            ::stride
        ].T.copy()
        states = [np.zeros(columns.shape[1], np.int32)]
        for column in columns:
            states.append(self.advance(states[-1], column))

        terminal_states = self.output[np.column_stack(states[overlap + 1 :]).ravel()]
        hits = [
            np.stack(
                [np.flatnonzero(terminal_states), terminal_states[terminal_states != 0]]
            )
        ]
        while hits[-1].size:
            suffix_states = self.output[self.fallback[hits[-1][1]]]
            hits.append(np.stack([hits[-1][0], suffix_states])[:, suffix_states != 0])
        return np.hstack(hits)
