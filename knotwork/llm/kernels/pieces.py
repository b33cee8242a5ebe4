"""Tokenize texts by encoding each distinct word once and concatenating the token ids.

A byte-level BPE tokenizer pre-tokenizes its input with a fixed pattern and never merges across
the resulting boundaries. Two kinds of boundary can be detected from the adjacent bytes alone:
whitespace after non-whitespace, and a period or comma after an ASCII letter. Texts are split there
into *pieces*, which encode to the same ids in isolation as they do in context.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from knotwork.llm.kernels.buffers import (
    to_binary_array,
    to_offsets_and_bytes,
    lengths_to_offsets,
    split_array,
)

# The last two UTF-8 bytes of each non-ASCII whitespace character, as 16-bit integers.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code_point).encode()[-2:], "big")
    for code_point in range(0x80, 0x3001)
    if chr(code_point).isspace()
]

# BPE vocabularies map visible Latin-1 bytes to themselves and the rest to U+0100 and above.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
BYTE_ALPHABET = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)

_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

_BYTES_PER_BATCH = 2 * 2**20
_MAX_CACHED_PIECES = 600_000
_MAX_CACHED_PIECE_LENGTH = 32


class PieceEncoder:
    """Encodes texts with ``encode_piece``, keeping its results in a bounded cache.

    A larger ``step_bytes`` (the batch size) reduces cache lookups but uses more memory.
    """

    def __init__(
        self,
        encode_piece: Callable[[str], list[int]],
        capacity: int = _MAX_CACHED_PIECES,
        step_bytes: int = _BYTES_PER_BATCH,
    ):
        self._step_bytes = step_bytes
        self._encode_piece = encode_piece
        self._capacity = capacity
        self._cache: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text offsets and the concatenated token ids of all texts."""
        batches = split_array(texts, to_offsets_and_bytes(texts)[0], self._step_bytes)
        lengths, ids = map(np.concatenate, zip(*map(self._lengths_and_ids, batches)))
        return lengths_to_offsets(lengths), ids

    def _lengths_and_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text_offsets, data = to_offsets_and_bytes(texts)
        boundaries = _find_piece_boundaries(data, text_offsets)
        pieces = to_binary_array(boundaries, data).dictionary_encode()
        distinct_pieces = pieces.dictionary.cast(pa.large_string()).to_numpy(
            zero_copy_only=False
        )
        packed = pa.array(self._packed_ids(distinct_pieces.tolist()), pa.large_binary())
        offsets, ids = to_offsets_and_bytes(packed.take(pieces.indices))
        return np.diff(
            offsets[np.searchsorted(boundaries, text_offsets)]
        ) // 4, ids.view(np.int32)

    def _packed_ids(self, pieces: list[str]) -> list[bytes]:
        packed = list(map(self._cache.get, pieces))
        uncached = [index for index, ids in enumerate(packed) if ids is None]
        for index in uncached:
            packed[index] = array("i", self._encode_piece(pieces[index])).tobytes()
        if len(self._cache) + len(uncached) > self._capacity:
            # Rebuild the cache from this batch, which is a recent sample of the frequent pieces.
            self._cache, uncached = {}, range(min(len(pieces), self._capacity))
        for index in uncached:
            if len(pieces[index]) <= _MAX_CACHED_PIECE_LENGTH:
                self._cache[pieces[index]] = packed[index]
        return packed


def match_latin_word(piece: str) -> str | None:
    """Map a single Latin word, which needs no splitting, to `BYTE_ALPHABET`; else return None."""
    if _LATIN_WORD.fullmatch(piece):
        return codecs.charmap_decode(piece.encode(), "strict", BYTE_ALPHABET)[0]
    return None


def _find_piece_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the sorted byte offsets of the piece boundaries in UTF-8 texts."""
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_space[1:] & ~is_space[:-1]) | (
        is_punctuation[1:] & is_letter[:-1]
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    suffixes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    is_boundary[after_multibyte[np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)]] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
