"""Find word pairs at edit distance 1 within blocks, using Gram matrices of character counts.

An insertion or deletion changes one character count by one, and a substitution changes two. The
count vectors of words one edit apart therefore have a squared distance of at most two, and one
matrix product gives all such distances for a block. The few candidate pairs that pass this filter
are then verified character by character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from knotwork.llm.kernels.buffers import lengths_to_offsets

# Characters are hashed into this many buckets. An edit still changes at most two counts, so
# collisions cause no false negatives.
_N_COUNTERS = 32

# Maximum number of rows and columns per matrix product.
_TILE_ROWS, _TILE_COLUMNS = 128, 2_048

# Number of candidate pairs to buffer before verifying, and approximate characters per comparison.
_PAIRS_AT_A_TIME = 100_000
_LETTERS_AT_A_TIME = 100_000

IndexPairs = tuple[np.ndarray, np.ndarray]


class PackedWords:
    """Words stored as one contiguous array of code points."""

    def __init__(self, words: list[str]):
        self.lengths = np.array([len(word) for word in words], np.int64)
        self._starts = lengths_to_offsets(self.lengths)[:-1]
        self._letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)

    def near_pairs(self, block_ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``(first, second, edit position)`` batches of same-block words one edit apart.

        Words must be distinct within a block and sorted by block, then length. ``block_ends`` holds
        the end index of each word's block, or 0 to skip pairs in which that word comes first.
        """
        pending: list[IndexPairs] = []
        n_pending = 0
        for candidates in self._close_in_counts(block_ends):
            pending.append(candidates)
            n_pending += len(candidates[0])
            if n_pending >= _PAIRS_AT_A_TIME:
                yield self._verified(*map(np.concatenate, zip(*pending)))
                pending, n_pending = [], 0
        if n_pending:
            yield self._verified(*map(np.concatenate, zip(*pending)))

    def _close_in_counts(self, block_ends: np.ndarray) -> Iterator[IndexPairs]:
        """Yield candidate pairs per tile. Small blocks share a tile and large ones span several."""
        n_words = len(self.lengths)
        offsets = np.repeat(np.arange(n_words), self.lengths) * _N_COUNTERS
        counts = np.bincount(
            offsets + self._letters % _N_COUNTERS, minlength=n_words * _N_COUNTERS
        )
        counts = counts.reshape(n_words, _N_COUNTERS).astype(np.float64)
        # |a - b|^2 <= 2 is equivalent to dot(a, b) - |b|^2/2 >= |a|^2/2 - 1.
        half_sq_norms = np.einsum("ij,ij->i", counts, counts) / 2
        for row_start in range(0, n_words, _TILE_ROWS):
            rows = row_start + np.flatnonzero(
                block_ends[row_start : row_start + _TILE_ROWS]
            )
            end = block_ends[rows].max(initial=0)
            for column_start in range(row_start, end, _TILE_COLUMNS):
                columns = slice(column_start, min(column_start + _TILE_COLUMNS, end))
                gram = counts[rows] @ counts[columns].T
                gram -= half_sq_norms[columns]
                first, second = np.nonzero(gram >= half_sq_norms[rows, None] - 1)
                first, second = rows[first], second + column_start
                in_block = (first < second) & (second < block_ends[first])
                yield first[in_block], second[in_block]

    def _verified(
        self, first: np.ndarray, second: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Keep pairs whose suffixes match after the first mismatch. ``first`` is never longer."""
        length = self.lengths[first]
        length_diff = self.lengths[second] - self.lengths[first]
        edit_position = self._agreement(
            self._starts[first], self._starts[second], length
        )
        suffix_offset = edit_position + 1 - length_diff
        suffix_length = length - suffix_offset
        suffix_starts = (
            self._starts[first] + suffix_offset,
            self._starts[second] + edit_position + 1,
        )
        is_match = self._agreement(*suffix_starts, suffix_length) == suffix_length
        return first[is_match], second[is_match], edit_position[is_match]

    def _agreement(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the common prefix length at each pair of start offsets, capped at ``limits``."""
        prefix_lengths, active = np.zeros_like(limits), np.flatnonzero(limits)
        while len(active):
            n_remaining = limits[active] - prefix_lengths[active]
            stride = min(max(1, _LETTERS_AT_A_TIME // len(active)), n_remaining.max())
            offsets = prefix_lengths[active, None] + np.arange(stride)
            left_chars, right_chars = (
                self._letters.take(starts[active, None] + offsets, mode="clip")
                for starts in (left, right)
            )
            n_matched = np.logical_and.accumulate(
                left_chars == right_chars, axis=1
            ).sum(axis=1)
            prefix_lengths[active] += np.minimum(n_matched, n_remaining)
            active = active[(n_matched == stride) & (n_remaining > stride)]
        return prefix_lengths
