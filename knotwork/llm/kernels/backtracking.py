"""Linear-time byte-pair encoding (BPE) of a word using backtracking instead of merges.

Two tokens are *compatible* if BPE encodes their concatenation as exactly those two tokens. The
BPE tokenization of a word is the only one in which all adjacent tokens are compatible, so it can
be found by a left-to-right search that tries the longest token first.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import ahocorasick

_NO_TOKEN = -1
_TABLE_ENTRIES = 300_000


class BacktrackingEncoder:
    """Encodes words as ``vocabulary`` ids, equivalent to applying ``merges`` in order."""

    def __init__(self, vocabulary: Mapping[str, int], merges: Sequence[Sequence[str]]):
        self._n_ids = max(vocabulary.values()) + 1
        self._rank = [-1] * self._n_ids
        self._parts: dict[int, tuple[int, int]] = {}
        self._merge_rank: dict[tuple[int, int], int] = {}
        self._compatible: dict[int, bool] = {}

        tokens = {text: token for text, token in vocabulary.items() if len(text) == 1}
        for rank, (left, right) in enumerate(merges):
            # Skip unreachable merges, whose parts can never be adjacent.
            if (
                left in tokens
                and right in tokens
                and self._stay_apart(tokens[left], tokens[right])
            ):
                token = tokens[left + right] = vocabulary[left + right]
                self._parts[token] = (tokens[left], tokens[right])
                self._rank[token] = self._merge_rank[self._parts[token]] = rank

        self._length = [0] * self._n_ids
        self._next_shorter = [_NO_TOKEN] * self._n_ids
        self._matcher = ahocorasick.Automaton()
        for text, token in tokens.items():
            prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
            prefix_ids = (tokens[prefix] for prefix in prefixes if prefix in tokens)
            self._length[token], self._next_shorter[token] = len(text), next(
                prefix_ids, _NO_TOKEN
            )
            self._matcher.add_word(text, token)
        self._matcher.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Return the token ids of a word. All of its characters must be in the vocabulary.

        The tokens before a position are always the BPE encoding of that prefix, so the search
        never advances to a position twice and tries each token starting there at most once.
        """
        length = self._length
        next_shorter = self._next_shorter
        longest_match = [_NO_TOKEN] * (len(word) + 1)
        for last_index, token in self._matcher.iter(word):
            longest_match[last_index + 1 - length[token]] = token

        tokens: list[int] = []
        position, token = 0, longest_match[0]
        while position < len(word):
            if token == _NO_TOKEN:
                rejected_token = tokens.pop()
                position -= length[rejected_token]
                token = next_shorter[rejected_token]
            elif tokens and not self._are_compatible(tokens[-1], token):
                token = next_shorter[token]
            else:
                tokens.append(token)
                position += length[token]
                token = longest_match[position]
        return tokens

    def _are_compatible(self, left: int, right: int) -> bool:
        """Return whether two tokens are compatible, caching the result."""
        cache_key = left * self._n_ids + right
        is_compatible = self._compatible.get(cache_key)
        if is_compatible is None:
            if len(self._compatible) >= _TABLE_ENTRIES:
                self._compatible.clear()
            is_compatible = self._compatible[cache_key] = self._stay_apart(left, right)
        return is_compatible

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo boundary merges, latest first, checking that no cross-boundary merge ranks first."""
        rank_limit = math.inf
        while self._merge_rank.get((left, right), math.inf) >= rank_limit:
            if self._rank[left] > self._rank[right]:
                rank_limit = self._rank[left]
                left = self._parts[left][1]
            elif right in self._parts:
                # Rank ties go to the leftmost merge, which is the one across the boundary.
                rank_limit = self._rank[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False
