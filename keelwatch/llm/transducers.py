"""A byte-level BPE tokenizer as two deterministic transducers that emit counts, not tokens."""

from array import array
from enum import IntEnum
from functools import lru_cache
from itertools import accumulate, count
from os.path import commonprefix

import numpy as np
from tokenizers import Tokenizer

# CLITIC is the apostrophe of an English contraction and GAP is whitespace. LAST_* is the last whitespace
# before other characters: it is split from the preceding run and, if a space, joins the next pre-token.
_Symbol = IntEnum(
    "_Symbol",
    "LETTER NUMBER OTHER GAP LAST_GAP LAST_SPACE SHORT_CLITIC LONG_CLITIC",
    start=0,
)
_State = IntEnum(
    "_State", "BETWEEN LETTERS NUMBERS OTHERS GAPS SPACE ONE_MORE TWO_MORE", start=0
)
_UNCLASSIFIED = 255
# Contraction suffixes that can follow an apostrophe.
_ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")

# In the vocabulary, printable bytes map to themselves and the rest map to U+0100 onwards.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}


def _pretokenizer_transition(state: _State, symbol: _Symbol) -> tuple[_State, bool]:
    if state in (_State.TWO_MORE, _State.ONE_MORE):
        return _State.ONE_MORE if state == _State.TWO_MORE else _State.BETWEEN, False
    if symbol in (_Symbol.LAST_SPACE, _Symbol.LAST_GAP):
        return _State.SPACE if symbol == _Symbol.LAST_SPACE else _State.BETWEEN, True
    is_contraction = symbol in (_Symbol.SHORT_CLITIC, _Symbol.LONG_CLITIC)
    if is_contraction and state not in (_State.OTHERS, _State.SPACE):
        return (
            _State.ONE_MORE if symbol == _Symbol.SHORT_CLITIC else _State.TWO_MORE
        ), True
    next_state = _State.OTHERS if is_contraction else _State[f"{symbol.name}S"]
    return next_state, state not in (next_state, _State.SPACE)


class SplitTransducer:
    """Pre-tokenizer that reads character classes and emits 1 at the start of each pre-token."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._classes = np.full(0x110000, _UNCLASSIFIED, np.uint8)
        transitions = [
            _pretokenizer_transition(state, symbol)
            for state in _State
            for symbol in _Symbol
        ]
        self._targets, self._emits = np.array(transitions, np.int64).T.copy()

    def _classify(self, char: str) -> _Symbol:
        # Probe the tokenizer because its Unicode version may differ from Python's.
        probes = {"a": _Symbol.LETTER, "1": _Symbol.NUMBER, "!": _Symbol.OTHER}
        matches = (
            symbol
            for text, symbol in probes.items()
            if len(self._split(text + char)) == 1
        )
        return next(matches, _Symbol.GAP)

    def symbols(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Map each code point in a batch of texts to a symbol that encodes any required lookahead."""
        for code_point in np.unique(
            code_points[self._classes[code_points] == _UNCLASSIFIED]
        ):
            self._classes[code_point] = self._classify(chr(code_point))
        symbols = self._classes[code_points]
        in_same_text = np.ones(len(code_points) + 2, bool)
        in_same_text[offsets] = False

        is_whitespace = symbols == _Symbol.GAP.value
        run_ends = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & in_same_text[1:-2]
        )
        symbols[run_ends] = np.where(
            code_points[run_ends] == ord(" "), _Symbol.LAST_SPACE, _Symbol.LAST_GAP
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in _ENDINGS:
            positions = apostrophes
            for lookahead, letter in enumerate(suffix, 1):
                positions = positions[in_same_text[positions + lookahead]]
                positions = positions[code_points[positions + lookahead] == ord(letter)]
            symbols[positions] = (
                _Symbol.SHORT_CLITIC if len(suffix) == 1 else _Symbol.LONG_CLITIC
            )
        return symbols

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and a pre-token start flag for each (state, symbol) pair."""
        indices = states * len(_Symbol) + symbols
        return self._targets[indices], self._emits[indices]


class MergeTransducer:
    """BPE merge stage that reads a pre-token's bytes and emits the token count each one finalises.

    A state is the pending text after the last token boundary that later bytes cannot change. For
    any continuation, a token starts at some position where the remaining pending text is a token
    prefix, and text before a boundary is tokenized independently. Tokens common to all such
    candidate positions are therefore final. Transitions are compiled lazily on first use.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        remapped_codes = count(256)
        model = tokenizer.model
        self._alphabet = [
            chr(b if b in _PRINTABLE else next(remapped_codes)) for b in range(256)
        ]
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        self._beginnings = {
            token[:end] for token in vocabulary for end in range(len(token))
        }
        self._boundaries = lru_cache(maxsize=1 << 16)(
            lambda text: (
                0,
                *accumulate(len(token.value) for token in model.tokenize(text)),
            )
        )
        self.reset()

    def reset(self) -> None:
        """Clear all compiled states and transitions."""
        self._pending, self._state_of, self._unsettled = [""], {"": 0}, array("q", [0])
        self._cells = np.array([np.iinfo(np.int64).max])
        self._targets, self._emits = np.zeros((2, 1), np.int32)

    def __len__(self) -> int:
        return len(self._pending)

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        text = self._pending[state] + self._alphabet[byte]
        candidate_starts = [
            pos for pos in range(len(text) + 1) if text[pos:] in self._beginnings
        ]
        final_boundaries = commonprefix(
            [self._boundaries(text[:pos]) for pos in candidate_starts]
        )
        remainder = text[final_boundaries[-1] :]
        if remainder not in self._state_of:
            self._state_of[remainder] = len(self._pending)
            self._pending.append(remainder)
            self._unsettled.append(len(self._boundaries(text)) - len(final_boundaries))
        return self._state_of[remainder], len(final_boundaries) - 1

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and finalised token count for each (state, byte) pair."""
        keys = states << 8 | symbols
        indices = np.searchsorted(self._cells, keys)
        if len(missing := np.unique(keys[self._cells[indices] != keys])):
            targets, emissions = zip(
                *(self._compile(*divmod(key, 256)) for key in missing.tolist())
            )
            insert_positions = np.searchsorted(self._cells, missing)
            self._cells = np.insert(self._cells, insert_positions, missing)
            self._targets = np.insert(self._targets, insert_positions, targets)
            self._emits = np.insert(self._emits, insert_positions, emissions)
            indices += np.searchsorted(missing, keys)
        return self._targets[indices], self._emits[indices]

    def finish(self, states: np.ndarray) -> np.ndarray:
        """Return the pending token counts for pre-tokens that end in the given states."""
        return np.frombuffer(self._unsettled, np.int64)[states]
