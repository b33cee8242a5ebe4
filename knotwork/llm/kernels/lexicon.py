"""Tokenize texts into words and map an open vocabulary onto the network's fixed symbol set.

The most frequent tokens get dedicated symbols. All other tokens share one symbol per *shape*, a
hash bucket based on the first two bytes and on whether the token ends in sentence punctuation.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from knotwork.llm.kernels.buffers import to_offsets_and_bytes

N_SHAPES = 256

# Words are never empty, so the empty string can serve as the end-of-text token.
END_TOKEN = ""

# Additive smoothing applied to the count of every token, including the unknown token.
PSEUDO_COUNT = 0.5


def tokenize(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return per-text offsets and flattened tokens: ASCII-lowercased words, then `END_TOKEN`."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(pc.ascii_lower(texts), space, empty)
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
    return tokens.offsets.to_numpy().astype(np.int64), tokens.flatten()


def get_token_shapes(tokens: pa.Array) -> np.ndarray:
    """Return the shape id of each token, in ``range(N_SHAPES)``."""
    offsets, data = to_offsets_and_bytes(tokens)
    data = np.pad(data, (0, 2))
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    # There is one shape per byte value, so uint8 overflow is harmless.
    prefix_hash = 31 * data.take(starts) + data[1:].take(starts) * (lengths > 1)
    last_byte = data.take(offsets[1:] - 1)
    ends_sentence = (
        (last_byte == ord(".")) | (last_byte == ord("!")) | (last_byte == ord("?"))
    )
    return ((2 * prefix_hash + ends_sentence) * (lengths > 0)).astype(np.int32)


class Lexicon:
    """Stores the counts and symbols of common tokens, and the smoothed count of each symbol.

    ``tokens`` must start with `END_TOKEN`, followed by the rest in descending order of count.
    ``shape_totals`` sums the smoothed counts of all training tokens per shape, including rare ones.
    Symbols after the end symbol are numbered by descending frequency, so each softmax class holds
    symbols of similar frequency.
    """

    def __init__(
        self,
        tokens: pa.Array,
        counts: np.ndarray,
        shape_totals: np.ndarray,
        n_symbols: int,
    ):
        self._tokens = tokens
        self._counts = np.append(counts, -1)
        n_top = min(len(tokens), n_symbols - N_SHAPES)
        shapes = get_token_shapes(tokens[:n_top])
        token_masses = counts[:n_top] + PSEUDO_COUNT
        shared_masses = shape_totals + PSEUDO_COUNT
        shared_masses -= np.bincount(
            shapes, token_masses * (counts[:n_top] > 0), N_SHAPES
        )
        unused_masses = np.full(n_symbols - N_SHAPES - n_top, 1e-6)
        masses = np.concatenate([token_masses, shared_masses, unused_masses])

        frequency_order = np.concatenate(
            [[0], 1 + np.argsort(-masses[1:], kind="stable")]
        )
        symbols = np.argsort(frequency_order).astype(np.int16)
        self.masses = masses[frequency_order]
        self._shape_symbols = symbols[n_top : n_top + N_SHAPES]
        self._symbols = symbols[:n_top]
        self._own_counts = np.full(n_symbols, -1)
        self._own_counts[self._symbols] = counts[:n_top]

    def symbols(self, tokens: pa.Array) -> np.ndarray:
        """Return the symbol of each token."""
        indices = _lookup_token_indices(self._tokens[: len(self._symbols)], tokens)
        symbols = self._symbols.take(indices)
        misses = np.flatnonzero(indices < 0)
        symbols[misses] = self._shape_symbols.take(
            get_token_shapes(tokens.take(misses))
        )
        return symbols

    def counts(self, tokens: pa.Array, symbols: np.ndarray) -> np.ndarray:
        """Return each token's count, or -1 for rare tokens. Most are looked up via `symbols`."""
        counts = self._own_counts.take(symbols)
        misses = np.flatnonzero(counts < 0)
        counts[misses] = self._counts.take(
            _lookup_token_indices(self._tokens, tokens.take(misses))
        )
        return counts


def _lookup_token_indices(vocabulary: pa.Array, tokens: pa.Array) -> np.ndarray:
    return pc.index_in(tokens, value_set=vocabulary).fill_null(-1).to_numpy()
