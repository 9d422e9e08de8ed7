"""Fuzzy match keys for 64-bit fingerprints, based on the perfect binary Golay code of length 23.

Every 23-bit word is within Hamming distance 3 of exactly one codeword, and within distance 4 of
either one or six. Two words at distance 2 or less share one of those codewords: the one nearest
their midpoint.
"""

from functools import cache
from itertools import combinations

import numpy as np

# Maximum Hamming distance at which two fingerprints are guaranteed to share a key.
MAX_DISTANCE = 4

_LENGTH, _CHECK_BITS = 23, 11
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(_LENGTH - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit) * (_GENERATOR_POLYNOMIAL << bit - _CHECK_BITS)
    return words


@cache
def _build_error_patterns() -> np.ndarray:
    """Map each syndrome to its error patterns of weight at most 4, padded to six with -1."""
    error_bits = (
        bits for weight in range(5) for bits in combinations(range(_LENGTH), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in error_bits])
    table = np.full((1 << _CHECK_BITS, 6), -1)
    for pattern, syndrome in zip(patterns, _compute_syndromes(patterns)):
        table[syndrome, table[syndrome].argmin()] = pattern
    return table


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return 12-bit indices of codewords within distance 4 of each word, padded to six with -1."""
    errors = _build_error_patterns()[_compute_syndromes(words)]
    return np.where(errors >= 0, (words[:, None] ^ errors) >> _CHECK_BITS, -1)


def compute_fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of fingerprint indices and keys, about 31 keys per fingerprint.

    Each fingerprint is split into segments of 23, 23 and 18 bits. If the first two segments each
    contain at most 2 of the 4 differing bits, the fingerprints share a codeword pair. Otherwise
    one segment contains at least 3, leaving at most one for the other two, so one of those
    matches exactly and serves as a key.
    """
    unsigned = fingerprints.view(np.uint64)
    segments = [
        (unsigned >> n * _LENGTH & (1 << _LENGTH) - 1).astype(np.int64)
        for n in range(3)
    ]
    first = find_nearby_codewords(segments[0])
    second = find_nearby_codewords(segments[1])
    pair_rows, i, j = np.nonzero((first >= 0)[:, :, None] & (second >= 0)[:, None, :])
    pair_keys = first[pair_rows, i] << 12 | second[pair_rows, j]
    exact_keys = [
        key_type << 24 | segment for key_type, segment in enumerate(segments, 1)
    ]
    exact_rows = np.tile(np.arange(len(fingerprints)), len(segments))
    return np.concatenate([pair_rows, exact_rows]), np.concatenate(
        [pair_keys, *exact_keys]
    )
