"""Find maximal scoring segments of a sequence and estimate their statistical significance."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

# A segment is significant if its E-value is below this threshold. The E-value is the expected
# number of segments scoring at least as high in a non-toxic text of the same length.
MAX_E_VALUE = 0.01


class Segment(NamedTuple):
    """The half-open range ``[start, end)`` and the sum of its scores."""

    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    # Index of the nearest preceding candidate with a lower ``total_before``.
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Find all maximal scoring segments in linear time (Ruzzo and Tompa, 1999).

    Equivalent to taking the highest-scoring segment and recursing on both sides of it. Segments
    are returned in position order, and none has a prefix or suffix that sums to 0.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    candidates: list[_Candidate] = []
    for position in np.flatnonzero(scores > 0).tolist():
        start = position
        total_before = prefix_sums[position]
        total_after = prefix_sums[position + 1]
        lower_index = len(candidates) - 1
        while lower_index >= 0 and candidates[lower_index].total_before >= total_before:
            lower_index = candidates[lower_index].lower
        while lower_index >= 0 and candidates[lower_index].total_after < total_after:
            merged = candidates[lower_index]
            del candidates[lower_index:]
            start = merged.start
            total_before = merged.total_before
            lower_index = merged.lower
        candidates.append(
            _Candidate(start, position + 1, total_before, total_after, lower_index)
        )
    return [
        Segment(c.start, c.end, float(c.total_after - c.total_before))
        for c in candidates
    ]


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null model for segment scores.

    Segments occur by chance at ``rate`` per word, with scores that decay exponentially above
    ``floor``. A text's maximum score then follows a Gumbel distribution (Karlin and Altschul, 1990).
    """

    rate: float
    decay: float
    floor: float

    @classmethod
    def fit(
        cls, n_segments: int, total_score: float, n_words: int, floor: float
    ) -> Self:
        """Fit the model to segments from non-toxic texts.

        Smooths with one pseudo-segment at a decay of 1, the value for exact log-odds scores.
        """
        excess = max(total_score - n_segments * floor, 0.0)
        return cls(
            (n_segments + 1) / (n_words + 1), (n_segments + 1) / (excess + 1), floor
        )

    def surprise(self, score: float, n_words: int) -> float:
        """Return the negative log E-value of ``score`` in a text of ``n_words`` words."""
        return self.decay * (score - self.floor) - math.log(self.rate * n_words)

    def evidence(self, scores: Sequence[float], n_words: int) -> float:
        """Sum the margins by which negative log E-values exceed the significance threshold."""
        margins = (
            self.surprise(score, n_words) + math.log(MAX_E_VALUE) for score in scores
        )
        return sum((margin for margin in margins if margin > 0), 0.0)
