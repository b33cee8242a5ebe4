"""Golay code fuzzy hashing: fingerprints within Hamming distance 3 always share a key.

The binary (23, 12) Golay code is perfect: every 23-bit word is within three bits of exactly one
codeword, its *nearest* codeword. Decoding a word and its one-bit neighbours gives its *nearby*
codewords, of which there are one or six (Berkovich and El-Qawasmeh 2000). Words one bit apart
have each other's nearest codeword among their nearby codewords, and words two bits apart share
the nearest codeword of the word between them.

A fingerprint is split into three segments. By the pigeonhole principle, up to three bit errors
fall into one of two cases:

- One segment is error-free and the next one (cyclically) has at most two errors. The error-free
  segment and a nearby codeword of the next form a shared key of 33 or 34 bits.
- Each segment has one error, so exactly one fingerprint has odd parity. It uses the nearby
  codewords of two segments, the other fingerprint uses those of the third, and each uses the
  nearest codeword for its remaining segments. This forms a shared key of 36 bits.

A fingerprint has about 33 keys, and about 5 in 10**8 unrelated pairs collide on a key.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

MAX_DISTANCE = 3

_WORD_BITS = 23
_CHECK_BITS = 11
_INDEX_BITS = _WORD_BITS - _CHECK_BITS
_N_NEARBY_CODEWORDS = 6

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101

# The bit offset and width of each segment of a 64-bit fingerprint.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


class GolayKeyGenerator:
    """Generates hash keys for fingerprints using a syndrome lookup table."""

    def __init__(self) -> None:
        bits = [1 << bit for bit in range(_WORD_BITS)]
        errors = np.array(
            [sum(subset) for n in range(4) for subset in combinations(bits, n)]
        )
        coset_leaders = errors[np.argsort(_compute_syndromes(errors))]
        flips = np.array([0, *bits])
        masks = (
            flips
            ^ coset_leaders[
                np.arange(len(coset_leaders))[:, None] ^ _compute_syndromes(flips)
            ]
        )
        distinct = (list(dict.fromkeys(row)) for row in masks.tolist())
        self._corrections = np.array(
            [(row * _N_NEARBY_CODEWORDS)[:_N_NEARBY_CODEWORDS] for row in distinct]
        )

    def nearby(self, words: np.ndarray) -> np.ndarray:
        """Return the 12-bit indices of six nearby codewords per word, nearest first.

        If a word has only one nearby codeword, it is repeated.
        """
        return (
            words[:, None] ^ self._corrections[_compute_syndromes(words)]
        ) >> _CHECK_BITS

    def keys(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct keys of each signed 64-bit fingerprint and each key's fingerprint."""
        segments = [
            (fingerprints >> offset) & ((1 << width) - 1) for offset, width in _SEGMENTS
        ]
        first, second, third = (self.nearby(segment) for segment in segments)
        key_groups = [
            exact_segment[:, None] << _INDEX_BITS | next_codewords
            for exact_segment, next_codewords in zip(segments, (second, third, first))
        ]
        is_odd = np.bitwise_count(fingerprints.view(np.uint64))[:, None] % 2 == 1
        odd_keys = _extend_keys(_extend_keys(first, second), third[:, :1])
        even_keys = _extend_keys(_extend_keys(first[:, :1], second[:, :1]), third)
        key_groups.append(
            np.where(is_odd, odd_keys, np.tile(even_keys, _N_NEARBY_CODEWORDS))
        )

        keys = np.sort(
            np.hstack([group << 2 | tag for tag, group in enumerate(key_groups)])
        )
        is_distinct = np.diff(keys, prepend=-1) != 0
        return keys[is_distinct], np.repeat(fingerprints, is_distinct.sum(axis=1))


def _extend_keys(keys: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Append every codeword index to every key in the same row (a Cartesian product)."""
    return (keys[:, :, None] << _INDEX_BITS | indices[:, None, :]).reshape(
        len(keys), -1
    )


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word modulo the generator polynomial over GF(2)."""
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ ((words >> bit) & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words
