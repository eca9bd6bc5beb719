"""Vectorised byte-pair encoding: match greedily, verify, and fall back to exact merging.

A token sequence is the encoding of a word if and only if every token and every adjacent pair
encodes to itself (Berglund and van der Merwe, 2023). A cheap speculative encoding can therefore
be verified with a few array operations.
"""

import heapq

import numpy as np
import pandas as pd

from tagtide.llm.batches import lengths_to_offsets

_NO_TOKEN = -1
# Vectorised merging iterates once per merge in the longest word; above this a heap is faster.
_LONG_WORD_THRESHOLD = 128


class MergeTable:
    """BPE merge rules for `vocab_size` token ids, as `(left, right, merged)` rows in rank order."""

    def __init__(self, vocab_size: int, merges: np.ndarray):
        left, right, self._merged = merges.reshape(-1, 3).T.astype(np.int64)
        ranks = np.arange(len(self._merged))
        self._size, self._never = vocab_size, len(ranks)
        self._born, self._left, self._right = np.full((3, vocab_size), -1)
        self._born[self._merged] = ranks
        self._left[self._merged], self._right[self._merged] = left, right
        max_child_rank = np.maximum(self._born[left], self._born[right])
        if (self._born[self._merged] != ranks).any() or (max_child_rank >= ranks).any():
            raise ValueError(
                "every token must come from one merge of two earlier tokens"
            )
        self._pairs = pd.Index(left * vocab_size + right)
        self._edges, self._token_at = self._trie(self._stay_apart(left, right, ranks))

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words in `symbols` delimited by `offsets`; return tokens and their offsets."""
        lengths = np.diff(offsets)
        word_ids = np.repeat(np.arange(len(lengths)), lengths)
        tokens = self.speculate(symbols, offsets)
        starts = np.flatnonzero(tokens != _NO_TOKEN)
        same_word = word_ids[starts[:-1]] == word_ids[starts[1:]]
        left = starts[:-1][same_word]
        right = starts[1:][same_word]
        failed = np.zeros(len(lengths), bool)
        failed[word_ids[left[~self.compatible(tokens[left], tokens[right])]]] = True

        short_idx = np.flatnonzero(
            (failed & (lengths <= _LONG_WORD_THRESHOLD))[word_ids]
        )
        tokens[short_idx] = self._merge_side_by_side(
            symbols[short_idx], word_ids[short_idx]
        )
        for word_id in np.flatnonzero(failed & (lengths > _LONG_WORD_THRESHOLD)):
            span = slice(offsets[word_id], offsets[word_id + 1])
            tokens[span] = self._merge_by_heap(symbols[span])
        has_token = tokens != _NO_TOKEN
        return tokens[has_token], lengths_to_offsets(has_token)[offsets]

    def speculate(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the greedy longest-match token starting at each position, or -1 inside a token."""
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        match_tokens = symbols.copy()
        match_lengths = np.ones(len(symbols), np.int64)
        pos = np.arange(len(symbols))
        node = symbols
        depth = 1
        while len(pos):
            active_idx = np.flatnonzero((node >= 0) & (pos + depth < word_ends[pos]))
            pos = pos[active_idx]
            edge = self._edges.get_indexer(
                node[active_idx] * self._size + symbols[pos + depth]
            )
            node = np.where(edge < 0, -1, edge + self._size)
            depth = depth + 1
            token = self._token_at[edge]
            match_idx = np.flatnonzero(token != _NO_TOKEN)
            match_tokens[pos[match_idx]], match_lengths[pos[match_idx]] = (
                token[match_idx],
                depth,
            )

        tokens = np.full(len(symbols), _NO_TOKEN)
        pos = offsets[:-1][np.diff(offsets) > 0]
        while len(pos):
            tokens[pos] = match_tokens[pos]
            next_pos = pos + match_lengths[pos]
            pos = next_pos[next_pos < word_ends[pos]]
        return tokens

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether re-encoding the bytes of each token pair yields the same pair."""
        return self._stay_apart(left, right, np.full(len(left), self._never))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * self._size + right)
        return np.where(ranks < 0, self._never, ranks)

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, cutoff: np.ndarray
    ) -> np.ndarray:
        """Check that no merge with a rank below `cutoff` crosses the boundary of each token pair.

        Repeatedly splitting the later-merged token visits every pair formed across the boundary.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        while len(pair_idx):
            crosses_boundary = self._rank(left, right) < cutoff
            is_compatible[pair_idx[crosses_boundary]] = False
            left_rank = self._born[left]
            right_rank = self._born[right]
            split_left = left_rank > right_rank
            active_idx = np.flatnonzero(
                ~crosses_boundary & (split_left | (right_rank >= 0))
            )
            # Add 1 because merges of equal rank are applied left to right.
            cutoff = np.where(split_left, left_rank, right_rank + 1)[active_idx]
            left = np.where(split_left, self._right[left], left)[active_idx]
            right = np.where(split_left, right, self._left[right])[active_idx]
            pair_idx = pair_idx[active_idx]
        return is_compatible

    def _trie(self, reachable: np.ndarray) -> tuple[pd.Index, np.ndarray]:
        """Build a trie of tokens that encode to themselves; return its edges and their tokens.

        Each base symbol is its own node, and edge `i` leads to node `vocab_size + i`.
        """
        token_symbols = {
            int(symbol): (int(symbol),) for symbol in np.flatnonzero(self._born < 0)
        }
        edges: dict[int, int] = {}
        terminals: dict[int, int] = {}
        for token in self._merged[reachable].tolist():
            parts = token_symbols.get(self._left[token]), token_symbols.get(
                self._right[token]
            )
            if all(parts):
                node, *suffix = token_symbols[token] = parts[0] + parts[1]
                for symbol in suffix:
                    node = self._size + edges.setdefault(
                        node * self._size + symbol, len(edges)
                    )
                terminals[node - self._size] = token
        # The extra last entry is a sentinel for missing edges (index -1).
        edge_tokens = np.full(len(edges) + 1, _NO_TOKEN)
        edge_tokens[list(terminals)] = list(terminals.values())
        return pd.Index(list(edges), np.int64), edge_tokens

    def _merge_side_by_side(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Run exact BPE on a batch, applying each unfinished word's lowest-rank merge per step."""
        result = np.full(len(symbols), _NO_TOKEN)
        pos = np.arange(len(symbols))
        tokens = symbols.copy()
        is_last = np.diff(word_ids, append=-1) != 0
        ranks = np.where(is_last, self._never, self._rank(tokens, np.roll(tokens, -1)))
        while len(pos):
            offsets = np.concatenate([[0], np.flatnonzero(is_last) + 1])
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(pos)), offsets[:-1]
            )
            has_merge = best_merges >> 32 < self._never
            keep_mask = np.repeat(has_merge, np.diff(offsets))
            result[pos[~keep_mask]] = tokens[~keep_mask]

            best_idx = best_merges[has_merge] & 0xFFFFFFFF
            tokens[best_idx], is_last[best_idx] = (
                self._merged[ranks[best_idx]],
                is_last[best_idx + 1],
            )
            for left, right in (
                (best_idx - 1, best_idx),
                (best_idx, (best_idx + 2) % len(pos)),
            ):
                rank = self._rank(tokens[left], tokens[right])
                ranks[left] = np.where(is_last[left], self._never, rank)
            keep_mask[best_idx + 1] = False
            active = np.flatnonzero(keep_mask)
            pos = pos[active]
            tokens = tokens[active]
            ranks = ranks[active]
            is_last = is_last[active]
        return result

    def _merge_by_heap(self, symbols: np.ndarray) -> list[int]:
        """Run exact BPE on a single word of any length in O(n log n) time."""
        tokens, size = symbols.tolist(), len(symbols)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        ranks = [*self._rank(symbols[:-1], symbols[1:]).tolist(), self._never]
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank < self._never
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right], ranks[right] = (
                int(self._merged[rank]),
                _NO_TOKEN,
                self._never,
            )
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos) if pos else (pos,):
                pair = (
                    tokens[left] * self._size + tokens[next_pos[left]]
                    if next_pos[left] < size
                    else -1
                )
                ranks[left] = (
                    self._pairs.get_loc(pair) if pair in self._pairs else self._never
                )
                if ranks[left] < self._never:
                    heapq.heappush(heap, (ranks[left], left))
        return tokens
