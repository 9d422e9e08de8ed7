"""Word-level suffix automaton over a shard of passages (Blumer et al., 1985)."""

import pickle
import zlib
from collections.abc import Sequence
from itertools import chain

import numpy as np

from keelwatch.llm.arrays import parent_indices

NO_MATCH = np.iinfo(np.int64).max

# Reserved symbols for the end of a passage and for out-of-vocabulary words.
_BREAK, _UNKNOWN = 0, 1
_FIRST_WORD_ID = 2


def _build_states(symbols: list[int]) -> tuple[list[dict[int, int]], np.ndarray]:
    """Return per-state transitions, plus rows of suffix links, max lengths and first end positions."""
    transitions: list[dict[int, int]] = [{}]
    link, max_length, first_end = [-1], [0], [0]

    def add_state(
        outgoing: dict[int, int], suffix_link: int, length: int, end: int
    ) -> int:
        transitions.append(outgoing)
        link.append(suffix_link)
        max_length.append(length)
        first_end.append(end)
        return len(link) - 1

    last = 0
    for position, symbol in enumerate(symbols):
        state = last
        last = add_state({}, 0, position + 1, position)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = link[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if max_length[target] == max_length[state] + 1:
            link[last] = target
            continue
        clone = add_state(
            transitions[target].copy(),
            link[target],
            max_length[state] + 1,
            first_end[target],
        )
        link[last] = link[target] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = link[state]
    return transitions, np.array([link, max_length, first_end], np.int32)


def build_automaton(passages: Sequence[tuple[int, bytes]], window: int) -> bytes:
    """Build a serialized automaton from (doc id, text) pairs to match ``window``-word sequences."""
    vocabulary: dict[bytes, int] = {}
    symbols: list[int] = []
    doc_ids: list[int] = []
    for doc_id, text in sorted(passages):
        symbols += [
            vocabulary.setdefault(w, len(vocabulary) + _FIRST_WORD_ID)
            for w in text.split()
        ]
        symbols.append(_BREAK)
        doc_ids += [doc_id] * (len(symbols) - len(doc_ids))
    transitions, (link, max_length, first_end) = _build_states(symbols)

    # A state's last window belongs to its furthest suffix-link ancestor with max length >= window.
    ancestor = np.where(
        (link >= 0) & (max_length[link] >= window), link, np.arange(len(link))
    )
    while not np.array_equal(ancestor, next_ancestor := ancestor[ancestor]):
        ancestor = next_ancestor
    payload = (
        b" ".join(vocabulary),
        np.fromiter(map(len, transitions), np.int32),
        np.fromiter(chain.from_iterable(transitions), np.int32),
        np.fromiter(chain.from_iterable(map(dict.values, transitions)), np.int32),
        link,
        max_length,
        np.array(doc_ids, np.int64)[first_end[ancestor]],
    )
    return zlib.compress(pickle.dumps(payload), 1)


class SuffixAutomaton:
    """A deserialized suffix automaton for matching word sequences."""

    def __init__(self, serialized: bytes) -> None:
        payload = pickle.loads(zlib.decompress(serialized))
        words, out_degrees, symbols, targets, link, max_length, self._first_document = (
            payload
        )
        self._symbol = {word: n for n, word in enumerate(words.split(), _FIRST_WORD_ID)}
        self._width = len(self._symbol) + _FIRST_WORD_ID
        transition_keys = parent_indices(out_degrees) * self._width + symbols
        self._moves = dict(zip(transition_keys.tolist(), targets.tolist()))
        self._link = link.tolist()
        self._longest = max_length.tolist()

    def matching_statistics(
        self, words: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and state of the longest match ending at each word."""
        lengths, states = [], []
        state = length = 0
        for word in words:
            symbol = self._symbol.get(word, _UNKNOWN)
            while (
                not (target := self._moves.get(state * self._width + symbol, 0))
                and state
            ):
                state = self._link[state]
                length = self._longest[state]
            state = target
            length = length + 1 if target else 0
            lengths.append(length)
            states.append(state)
        return np.array(lengths, np.int64), np.array(states, np.int64)

    def first_documents(self, words: Sequence[bytes], window: int) -> np.ndarray:
        """Return the smallest document id in this shard containing each window, or ``NO_MATCH``."""
        lengths, states = self.matching_statistics(words)
        return np.where(lengths >= window, self._first_document[states], NO_MATCH)[
            window - 1 :
        ]
