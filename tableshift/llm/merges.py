"""Batch byte-pair encoding (BPE) using a single depth-first traversal of a trie of words.

Removing the last token from an encoding gives the encoding of a shorter prefix, so each trie node
only needs to store its last token. This is the unique token that is a suffix of the node's prefix
and does not merge with the preceding token. Words with a common prefix share that work, and
encoding time is linear in word length.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tableshift.llm.batches import list_array

# This byte never occurs in UTF-8, so it is safe to use as the end-of-word marker.
WORD_END = b"\xff"

_NO_TOKEN = -1
_WORDS_PER_TRAVERSAL = 2**15


@dataclass(frozen=True)
class Merges:
    """BPE merge table: token ids by byte string, merge ranks and each token's constituent pair."""

    ids: Mapping[bytes, int]
    ranks: Mapping[tuple[int, int], int]
    parts: Mapping[int, tuple[int, int]]
    marks_word_ends: bool

    @cached_property
    def _made_at(self) -> list[int]:
        tokens = range(max(self.ids.values()) + 1)
        return [self.ranks.get(self.parts.get(token), -1) for token in tokens]

    def stay_apart(self, left: int, right: int, before: float = inf) -> bool:
        """Return True if no merge across the token boundary preempts those that build the tokens."""
        ranks = self.ranks
        parts = self.parts
        token_ranks = self._made_at
        while ranks.get((left, right), inf) >= before:
            left_rank = token_ranks[left]
            right_rank = token_ranks[right]
            if left_rank > right_rank:
                before, left = left_rank, parts[left][1]
            elif right_rank >= 0:
                # Merges of equal rank are applied left to right.
                before, right = right_rank + 1, parts[right][0]
            else:
                return True
        return False

    def can_arise(self, token: int) -> bool:
        """Return True if the token is reachable, i.e. encoding its bytes yields the token itself."""
        pair = self.parts.get(token)
        return not pair or (
            all(map(self.can_arise, pair))
            and self.stay_apart(*pair, before=self.ranks[pair])
        )


class TrieEncoder:
    """Encodes a set of words, caching token lookups for reuse by subsequent words."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self._lengths = {
            token: len(token_bytes) for token_bytes, token in merges.ids.items()
        }
        self._beginnings = {
            text[:end] for text in merges.ids for end in range(len(text) + 1)
        }
        self._tails: dict[bytes, _Tail] = {}

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Words must be distinct and non-empty."""
        terminated = pc.binary_join_element_wise(words.cast(pa.binary()), WORD_END, b"")
        order = pc.array_sort_indices(terminated, order="descending").to_numpy()
        leaves = terminated.take(order)
        paths = (
            leaves
            if self.merges.marks_word_ends
            else words.cast(pa.binary()).take(order)
        )
        chunks = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(leaves), _WORDS_PER_TRAVERSAL):
            span = slice(start, start + _WORDS_PER_TRAVERSAL)
            ids, ends = self._walk(
                paths[span].to_numpy(zero_copy_only=False),
                _common_prefix_lengths(leaves[span]).tolist(),
            )
            offsets = len(ids) - np.array(ends[::-1])
            chunks.append(list_array(offsets, np.array(ids[::-1], np.int32)))
        # Break reference cycles between states so they don't outlive this call.
        while self._tails:
            self._tails.popitem()[1].clear()
        return pa.concat_arrays(chunks[::-1]).take(np.argsort(order[::-1]))

    def tail(self, text: bytes) -> "_Tail":
        """Return the state for the longest suffix of ``text`` that is a prefix of some token."""
        while text not in self._beginnings:
            text = text[1:]
        if text not in self._tails:
            tokens = self.tail(text[1:]).tokens if text else ()
            token = self.merges.ids.get(text)
            if token is not None and self.merges.can_arise(token):
                tokens = (
                    (len(text), token, _SuccessorCache(self.merges, token)),
                    *tokens,
                )
            self._tails[text] = _Tail(self, text, tokens)
        return self._tails[text]

    def _walk(
        self, paths: Sequence[bytes], prefix_lengths: Sequence[int]
    ) -> tuple[list[int], list[int]]:
        """Visit each trie node once, returning each word's ids in reverse and the word offsets.

        Sorted words are the leaves of their trie in depth-first order. Between consecutive words,
        the traversal backtracks to their common prefix and descends the new branch. Only the states
        on the current path are kept.
        """
        max_depth = max(map(len, paths), default=0)
        states = [self.tail(b"")] * (max_depth + 1)
        last_tokens = [_NO_TOKEN] * (max_depth + 1)
        lengths, ids, ends = self._lengths, [], [0]
        for path, depth in zip(paths, prefix_lengths, strict=True):
            state = states[depth]
            for byte in path[depth:]:
                depth += 1
                states[depth] = state = state[byte]
                for length, token, can_follow in state.tokens:
                    if can_follow[last_tokens[depth - length]]:
                        last_tokens[depth] = token
                        break
                else:
                    raise ValueError(f"the vocabulary cannot spell {path[:depth]!r}")
            while depth:
                ids.append(token := last_tokens[depth])
                depth -= lengths[token]
            ends.append(len(ids))
        return ids, ends


class _Tail(dict):
    """Automaton state: the ``tokens`` that end a prefix, longest first, and transitions by byte."""

    __slots__ = ("encoder", "text", "tokens")

    def __init__(self, encoder: TrieEncoder, text: bytes, tokens: tuple):
        self.encoder = encoder
        self.text = text
        self.tokens = tokens

    def __missing__(self, byte: int) -> "_Tail":
        self[byte] = next_state = self.encoder.tail(self.text + bytes([byte]))
        return next_state


class _SuccessorCache(dict):
    """Caches whether this token can follow a given previous token."""

    __slots__ = ("merges", "token")

    def __init__(self, merges: Merges, token: int):
        super().__init__({_NO_TOKEN: True})
        self.merges, self.token = merges, token

    def __missing__(self, prev_token: int) -> bool:
        self[prev_token] = allowed = self.merges.stay_apart(prev_token, self.token)
        return allowed


def _common_prefix_lengths(leaves: pa.Array) -> np.ndarray:
    """Return how many leading bytes each sorted, terminated word shares with the previous one."""
    data = np.frombuffer(leaves.buffers()[2], np.uint8)
    starts = np.frombuffer(leaves.buffers()[1], np.int32)[leaves.offset :]
    prefix_lengths = np.zeros(len(leaves), np.int64)
    matching = np.arange(1, len(leaves))
    depth = 0
    while len(matching):
        prefix_lengths[matching] = depth
        matching = matching[
            data[starts[matching] + depth] == data[starts[matching - 1] + depth]
        ]
        depth += 1
    return prefix_lengths
