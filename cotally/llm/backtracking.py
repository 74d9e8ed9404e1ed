"""Backtracking BPE encoder that splits a text segment into tokens; see :mod:`.pieces`.

BPE repeatedly merges the highest-scoring adjacent pair, leftmost on ties, until no merge applies. A token sequence
is the BPE output if and only if re-encoding each adjacent pair in isolation yields the same two tokens. The encoder
can therefore scan left to right, taking the longest token compatible with the previous one. Only one valid sequence
ends at any position, so failed positions are never retried and encoding runs in linear time.
"""

import math
from array import array
from collections.abc import Sequence
from functools import lru_cache, partial
from operator import add

import ahocorasick

from cotally.llm.piece_model import BYTE, NORMAL, PieceModel

# Per-task cache limits: number of encoded segments, length of a cached segment, and number of token pair checks.
_MAX_CACHED_SEGMENTS = 400_000
_MAX_CACHED_SEGMENT_LENGTH = 32
_MAX_CACHED_PAIRS = 2**17

# Score for a symbol pair whose concatenation is not in the vocabulary.
_NO_MERGE_SCORE = -math.inf


class BacktrackingEncoder:
    """BPE encoder with the lookup tables for one model and bounded result caches."""

    def __init__(self, model: PieceModel):
        entries = list(enumerate(zip(model.surfaces, model.kinds)))
        vocab = {
            surface.decode(): token_id
            for token_id, (surface, kind) in entries
            if kind == NORMAL
        }
        scores = {token: model.scores[token_id] for token, token_id in vocab.items()}
        self._ids = {
            token: array("i", [token_id]).tobytes() for token, token_id in vocab.items()
        }
        self._byte_ids = {
            surface[0]: token_id
            for token_id, (surface, kind) in entries
            if kind == BYTE
        }

        self._matcher = ahocorasick.Automaton()
        self._next_shorter = {}
        for token in (token for token in vocab if len(token) > 1):
            self._matcher.add_word(token, (len(token) - 1, token))
            prefixes = (token[:length] for length in range(len(token) - 1, 1, -1))
            self._next_shorter[token] = next(
                (prefix for prefix in prefixes if prefix in vocab), token[0]
            )
        self._matcher.make_automaton()
        self._compatible = lru_cache(_MAX_CACHED_PAIRS)(
            partial(_is_valid_token_pair, scores)
        )
        self._known: dict[str, bytes] = {}

    def encode_all(self, segments: Sequence[str]) -> list[bytes]:
        """Encode each non-empty segment as packed 32-bit token IDs, with byte fallback for unknown characters."""
        if len(self._known) > _MAX_CACHED_SEGMENTS:
            self._known.clear()
        return [
            ids or self._encode(segment)
            for segment, ids in zip(segments, map(self._known.get, segments))
        ]

    def split(self, text: str) -> list[str]:
        """Split a non-empty text into tokens."""
        longest_matches = list(text)
        for last_index, (start_offset, token) in self._matcher.iter(text):
            longest_matches[last_index - start_offset] = token

        is_compatible = self._compatible
        next_shorter = self._next_shorter.get
        failed_bitset = bytearray(len(text) // 8 + 1)
        tokens = [""]
        position = 0
        token = longest_matches[0]
        while True:
            end = position + len(token)
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and is_compatible(
                tokens[-1], token
            ):
                tokens.append(token)
                if end == len(text):
                    return tokens[1:]
                position, token = end, longest_matches[end]
                continue
            while (token := next_shorter(token)) is None:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                token = tokens.pop()
                position -= len(token)

    def _encode(self, segment: str) -> bytes:
        ids = b"".join(
            [
                self._ids.get(token) or self._spelled_out(token)
                for token in self.split(segment)
            ]
        )
        if len(segment) <= _MAX_CACHED_SEGMENT_LENGTH:
            self._known[segment] = ids
        return ids

    def _spelled_out(self, character: str) -> bytes:
        return array(
            "i", [self._byte_ids[byte] for byte in character.encode()]
        ).tobytes()


def _is_valid_token_pair(scores: dict[str, float], left: str, right: str) -> bool:
    """Check whether BPE on ``left + right`` yields the same two tokens. ``left`` is empty for the first token."""
    symbols = list(left + right)
    get_score = scores.get
    n_left = len(left)
    pair_scores = [
        get_score(pair, _NO_MERGE_SCORE) for pair in map(add, symbols, symbols[1:])
    ] + [_NO_MERGE_SCORE]
    while (best_score := max(pair_scores)) > _NO_MERGE_SCORE:
        index = pair_scores.index(best_score)
        if index + 1 == n_left:
            return False
        n_left -= index < n_left
        merged = symbols[index] = symbols[index] + symbols.pop(index + 1)
        del pair_scores[index]
        if index:
            pair_scores[index - 1] = get_score(
                symbols[index - 1] + merged, _NO_MERGE_SCORE
            )
        if index + 1 < len(symbols):
            pair_scores[index] = get_score(merged + symbols[index + 1], _NO_MERGE_SCORE)
    return n_left <= 1 and len(symbols) == n_left + 1
