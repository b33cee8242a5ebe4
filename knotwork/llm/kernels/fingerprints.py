"""Compute SimHash fingerprints and link near-duplicates by Hamming distance."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash

_SEED = 42
_HASHES_PER_BATCH = 2**15


def compute_fingerprint(text: bytes, shingle_size: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the word shingle hashes."""
    words = text.lower().split()
    shifted = [
        islice(words, start, None) for start in range(min(shingle_size, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_spanning_edges(
    left_lists: pa.ListArray, right_lists: pa.ListArray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Match each row's left and right fingerprints and return a spanning forest of the matches.

    The returned edges form the same connected components as the full set of matches, but there
    is at most one edge per fingerprint, regardless of how many matches it has.
    """
    n_left = len(left_lists.flatten())
    combined = np.concatenate(
        [left_lists.flatten().to_numpy(), right_lists.flatten().to_numpy()]
    )
    distinct, nodes = np.unique(combined, return_inverse=True)
    bits = combined.view(np.uint64)
    bounds = (
        n_left
        + right_lists.offsets.to_numpy().astype(np.int64)
        - right_lists.offsets[0].as_py()
    )
    row = left_lists.value_parent_indices().to_numpy()

    # Scan the right lists in lockstep, dropping each left fingerprint once its list is exhausted.
    root = np.arange(len(distinct))
    left = np.arange(n_left)
    right = bounds[row]
    end = bounds[row + 1]
    while len(left):
        n_steps = (end - right).min()
        for step in range(n_steps):
            is_match = np.bitwise_count(bits[left] ^ bits[right + step]) <= max_distance
            root = _union_pairs(
                root, nodes[left[is_match]], nodes[right[is_match] + step]
            )
        has_more = right + n_steps < end
        left = left[has_more]
        right = right[has_more] + n_steps
        end = end[has_more]
    is_child = root != np.arange(len(root))
    return distinct[is_child], distinct[root[is_child]]


def _union_pairs(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of each pair of nodes, with full path compression."""
    while (is_disjoint := root[left] != root[right]).any():
        left = root[left[is_disjoint]]
        right = root[right[is_disjoint]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
    return root
