"""A word-level Aho-Corasick automaton (Aho and Corasick, 1975) stored in flat arrays.

Each state uses about :data:`BYTES_PER_WORD` bytes, compared with roughly 300 per word for a pointer-based
character trie. This lets an entire benchmark suite fit in a single automaton on every executor.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BYTES_PER_WORD = 13

_LANE_WORDS = 256


@dataclass(frozen=True)
class WordAutomaton:
    """An automaton over non-negative integer symbols. State 0 is the root, and edge ``k`` leads to state ``k + 1``.

    ``edges`` is sorted, and each edge packs its source state and symbol into one integer. ``fallback`` holds each
    state's failure link (the state of its longest proper suffix). ``has_match`` indicates whether a phrase ends at
    a state or along its failure links. ``finals`` holds each phrase's accepting state in sorted order, with
    ``length`` and ``phrase_no`` as parallel arrays.
    """

    edges: np.ndarray
    fallback: np.ndarray
    has_match: np.ndarray
    finals: np.ndarray
    length: np.ndarray
    phrase_no: np.ndarray

    @classmethod
    def of(cls, phrases: pa.ListArray) -> "WordAutomaton":
        """Build from non-empty symbol lists. The trie is built breadth-first, so failure link targets already exist."""
        symbols = phrases.flatten().to_numpy()
        lengths = phrases.value_lengths().to_numpy()
        starts = lengths.cumsum() - lengths
        states = np.zeros(len(lengths), np.int64)
        edges, fallback, has_match = (
            np.zeros(len(symbols) + 1, dtype) for dtype in (np.int64, np.int32, bool)
        )
        n_edges = 0
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > depth)
            new_edges, inverse = np.unique(
                states[active] << 32 | symbols[starts[active] + depth],
                return_inverse=True,
            )
            new_states = slice(n_edges + 1, n_edges + 1 + len(new_edges))
            if depth:
                fallback[new_states] = _next_states(
                    edges[:n_edges],
                    fallback,
                    fallback[new_edges >> 32],
                    new_edges & 0xFFFFFFFF,
                )
            states[active], has_match[new_states] = (
                new_states.start + inverse,
                has_match[fallback[new_states]],
            )
            has_match[states[lengths == depth + 1]] = True
            edges[n_edges : n_edges + len(new_edges)] = new_edges
            n_edges += len(new_edges)
        order = np.argsort(states).astype(np.int32)
        state_arrays = fallback[: n_edges + 1], has_match[: n_edges + 1]
        return cls(
            edges[:n_edges],
            *state_arrays,
            states[order].astype(np.int32),
            lengths[order],
            order
        )

    def matches(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the exclusive end offset and first index in ``finals`` for every occurrence of a distinct phrase.

        Negative symbols represent out-of-vocabulary words.
        """
        states = self._states(symbols)
        offsets = np.flatnonzero(self.has_match[states])
        states = states[offsets]
        ends = [offsets[:0]]
        final_indices = [offsets[:0]]
        while len(offsets):
            indices = np.searchsorted(self.finals, states)
            is_final = self.finals.take(indices, mode="clip") == states
            ends.append(offsets[is_final] + 1)
            final_indices.append(indices[is_final])
            states = self.fallback[states]
            offsets = offsets[self.has_match[states]]
            states = states[self.has_match[states]]
        return np.concatenate(ends), np.concatenate(final_indices)

    def _states(self, symbols: np.ndarray) -> np.ndarray:
        """Return the state after each symbol, splitting the text into lanes so NumPy can vectorize the transitions.

        A state depends on no more words than the longest phrase has, which bounds the overlap needed between lanes.
        """
        if not (len(self.edges) and len(symbols)):
            return np.zeros(len(symbols), np.int32)
        overlap = int(self.length.max()) - 1
        padded = np.pad(
            symbols, (overlap, -len(symbols) % _LANE_WORDS), constant_values=-1
        )
        lanes = np.lib.stride_tricks.sliding_window_view(padded, overlap + _LANE_WORDS)[
            ::_LANE_WORDS
        ]
        states_by_step = [np.zeros(len(lanes), np.int32)]
        for next_symbols in lanes.T:
            states_by_step.append(
                _next_states(
                    self.edges, self.fallback, states_by_step[-1], next_symbols
                )
            )
        return np.stack(states_by_step[1 + overlap :], axis=1).ravel()[: len(symbols)]


def _next_states(
    edges: np.ndarray, fallback: np.ndarray, states: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    """Advance each state on its symbol, following failure links until an edge matches and defaulting to the root."""
    next_states = np.zeros(len(states), np.int32)
    pending = np.flatnonzero(symbols >= 0)
    states = states[pending]
    while len(pending):
        edge_keys = states.astype(np.int64) << 32 | symbols[pending]
        edge_indices = np.searchsorted(edges, edge_keys)
        has_edge = edges.take(edge_indices, mode="clip") == edge_keys
        next_states[pending[has_edge]] = edge_indices[has_edge] + 1
        needs_fallback = ~has_edge & (states > 0)
        pending = pending[needs_fallback]
        states = fallback[states[needs_fallback]]
    return next_states
