"""Data-parallel execution of a deterministic transducer over chunks of many sequences.

Each chunk is summarised by a state map from entry state to exit state and emitted count. Maps
compose associatively, so a parallel prefix scan gives each chunk's actual entry state and running
count without a sequential pass over the input.
"""

from itertools import count
from typing import Protocol

import numpy as np

from keelwatch.llm.arrays import parent_indices, concat_ranges

_CHUNK_BITS = 32


class Transducer(Protocol):
    """A state machine that starts in state 0 and emits a count on each transition."""

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and emitted count for each (state, symbol) pair."""


class StateScan:
    """Runs a transducer over each sequence in ``symbols``, as delimited by ``offsets``.

    ``counts`` holds each sequence's total emitted count, and ``states`` holds its final state.
    """

    def __init__(
        self,
        machine: Transducer,
        symbols: np.ndarray,
        offsets: np.ndarray,
        chunk_size: int,
    ) -> None:
        self._machine, self._symbols = machine, symbols
        num_chunks = -(-np.diff(offsets) // chunk_size)
        seq_ids = parent_indices(num_chunks)
        chunk_positions = concat_ranges(0, num_chunks)
        self._starts = offsets[seq_ids] + chunk_positions * chunk_size
        self._lengths = np.minimum(offsets[seq_ids + 1] - self._starts, chunk_size)
        self._chunks_after = num_chunks[seq_ids] - chunk_positions - 1

        first_chunks = np.flatnonzero(chunk_positions == 0)
        self._entries, exit_states, totals = self._compose(
            *self._state_maps(), first_chunks
        )
        is_last = self._chunks_after == 0
        self.counts, self.states = np.zeros((2, len(num_chunks)), np.int64)
        self.counts[seq_ids[is_last]], self.states[seq_ids[is_last]] = (
            totals[is_last],
            exit_states[is_last],
        )

    def emissions(self) -> np.ndarray:
        """Return the count emitted for each symbol."""
        emitted = np.zeros(len(self._symbols), np.int32)
        self._run(np.arange(len(self._starts)), self._entries, emitted)
        return emitted

    def _run(
        self,
        chunks: np.ndarray,
        entry_states: np.ndarray,
        emitted: np.ndarray | None = None,
    ) -> np.ndarray:
        """Advance the chunks in lockstep and return their exit states and counts."""
        order = np.argsort(-self._lengths[chunks])
        starts = self._starts[chunks[order]]
        lengths = self._lengths[chunks[order]]
        states = entry_states[order]
        counts = np.zeros(len(chunks), np.int64)
        active_per_step = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        for step, num_active in enumerate(active_per_step):
            positions = starts[:num_active] + step
            states[:num_active], step_counts = self._machine.step(
                states[:num_active], self._symbols[positions]
            )
            counts[:num_active] += step_counts
            if emitted is not None:
                emitted[positions] = step_counts
        results = np.empty((2, len(chunks)), np.int64)
        results[0, order], results[1, order] = states, counts
        return results

    def _state_maps(self) -> np.ndarray:
        """Build state maps as rows of keys (entry state, chunk), exit states and counts, in key order.

        A machine may have millions of states, so each chunk is evaluated only from the start state
        and the previous chunk's possible exit states. Most chunks quickly converge regardless of
        entry state. Periodic ones don't, so each new state is also evaluated speculatively on
        later chunks, with a lookahead that doubles every iteration.
        """
        maps = np.empty((3, 0), np.int64)
        keys = np.arange(len(self._starts))
        for iteration in count():
            entry_states, chunks = np.divmod(keys, 1 << _CHUNK_BITS)
            exit_states, counts = self._run(chunks, entry_states)
            maps = np.hstack([maps, [keys, exit_states, counts]])
            maps = maps[:, np.argsort(maps[0], kind="stable")]
            next_keys = (exit_states << _CHUNK_BITS | chunks + 1)[
                self._chunks_after[chunks] > 0
            ]
            missing_keys = _find_missing_keys(np.unique(next_keys), maps[0])
            if not len(missing_keys):
                return maps
            lookahead = np.minimum(
                self._chunks_after[missing_keys % (1 << _CHUNK_BITS)] + 1,
                2.0**iteration,
            )
            lookahead[:-1] = np.minimum(lookahead[:-1], np.diff(missing_keys))
            keys = _find_missing_keys(
                concat_ranges(missing_keys, lookahead.astype(np.int64)), maps[0]
            )

    def _compose(
        self,
        keys: np.ndarray,
        exit_states: np.ndarray,
        counts: np.ndarray,
        first_chunks: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Resolve each chunk's entry state, exit state and running count by recursive doubling.

        After k steps, ``jump`` and ``jump_counts`` are the composition of 2 ** k consecutive maps,
        and the first 2 ** k chunks of every sequence are resolved.
        """
        entry_states, chunks = np.divmod(keys, 1 << _CHUNK_BITS)
        sentinel = len(keys)
        successors = np.searchsorted(keys, exit_states << _CHUNK_BITS | chunks + 1)
        jump = np.append(
            np.where(self._chunks_after[chunks] > 0, successors, sentinel), sentinel
        )
        jump_counts = np.append(counts, 0)
        prefix_sums = np.zeros(sentinel, np.int64)
        resolved = first_chunks
        while len(active := resolved[jump[resolved] != sentinel]):
            prefix_sums[jump[active]] = prefix_sums[active] + jump_counts[active]
            resolved = np.concatenate([resolved, jump[active]])
            jump, jump_counts = jump[jump], jump_counts + jump_counts[jump]
        resolved = resolved[np.argsort(chunks[resolved], kind="stable")]
        return (
            entry_states[resolved],
            exit_states[resolved],
            (prefix_sums + counts)[resolved],
        )


def _find_missing_keys(keys: np.ndarray, known_keys: np.ndarray) -> np.ndarray:
    """Return the keys absent from ``known_keys``, which must be sorted in ascending order."""
    return keys[
        np.searchsorted(known_keys, keys) == np.searchsorted(known_keys, keys, "right")
    ]
