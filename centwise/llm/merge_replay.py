"""Vectorized byte-pair encoding (BPE) merges over all words in a corpus.

Words are stored contiguously as doubly linked lists of tokens. An inverted index maps the rank of
each mergeable pair to the positions where it occurs. Merges are replayed in rank order: each step
merges a pair in every word that contains it, and indexes only the two new pairs adjacent to each
merge. The cost scales with the number of merges performed, not with words times ranks.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from centwise.llm.batches import to_list_array, lengths_to_offsets

_SENTINEL = -1


class MergeTable:
    """Lookup from a token pair to the rank (also the id) of the token formed by their bytes."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, merged = zip(*merges, (np.iinfo(np.int64).max, _SENTINEL))
        self._pairs = np.array(pairs, np.int64)
        self._merged = np.array(merged, np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or -1 if it is not mergeable or either token is -1."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _SENTINEL)


def replay_merges(words: list[bytes], table: MergeTable) -> pa.ListArray:
    """Return each word's token ids, merging its lowest-ranked, leftmost pair until none remain."""
    return _MergeReplayer(words, table).run()


class _MergeReplayer:
    def __init__(self, words: list[bytes], table: MergeTable):
        self.table = table
        # Surround each word with sentinels so that no pair crosses a word boundary.
        offsets = lengths_to_offsets([len(word) for word in words])
        self.gaps = offsets + np.arange(len(offsets))
        symbols = np.insert(
            np.frombuffer(b"".join(words), np.uint8).astype(np.int32), offsets, 256
        )
        symbol_ids = np.append(table.byte_ids, np.int32(_SENTINEL))
        self.tokens = symbol_ids[symbols]
        positions = np.arange(len(symbols), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1

        # Current rank of the pair starting at each position; older index entries are stale.
        self.pair_ranks = np.full(len(symbols), _SENTINEL, np.int32)
        self.positions_by_rank: dict[int, list[np.ndarray]] = {}
        self.waiting_ranks: list[int] = []
        byte_pair_ranks = table.rank(symbol_ids[:, None], symbol_ids[None, :])
        self._index(positions[:-1], byte_pair_ranks[symbols[:-1], symbols[1:]])

    def run(self) -> pa.ListArray:
        while self.waiting_ranks:
            rank = heapq.heappop(self.waiting_ranks)
            candidates = np.concatenate(self.positions_by_rank.pop(rank))
            left_pos = candidates[self.pair_ranks[candidates] == rank]
            if len(left_pos):
                left_pos.sort()
                self._merge(self._due(left_pos, rank), rank)
        is_token = self.tokens != _SENTINEL
        lengths = np.diff(np.cumsum(is_token, dtype=np.int32)[self.gaps])
        return to_list_array(self.tokens[is_token], lengths)

    def _index(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self.pair_ranks[positions] = ranks
        mergeable = np.flatnonzero(ranks != _SENTINEL)
        if not len(mergeable):
            return
        by_rank = mergeable[ranks[mergeable].argsort()]
        positions = positions[by_rank]
        ranks = ranks[by_rank]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self.positions_by_rank:
                self.positions_by_rank[rank] = []
                heapq.heappush(self.waiting_ranks, rank)
            self.positions_by_rank[rank].append(positions[start:end])

    def _due(self, left_pos: np.ndarray, rank: int) -> np.ndarray:
        """Filter sorted pair positions to those sequential left-to-right BPE would merge next."""
        indices = np.arange(len(left_pos))
        # In a run of overlapping pairs, such as "aaaa", merge every other pair.
        run_starts = indices.copy()
        run_starts[1:][self.after[left_pos[:-1]] == left_pos[1:]] = 0
        is_selected = (indices - np.maximum.accumulate(run_starts)) % 2 == 0

        # If the vocabulary was edited after training, a merge can create a lower-ranked pair.
        # That pair takes priority, so the remaining pairs in its word are requeued in the index.
        selected = left_pos[is_selected]
        next_pos = self.after[self.after[selected]]
        merged = np.full_like(selected, rank)
        prev_tokens = self.tokens[self.before[selected]]
        prev_tokens[1:][next_pos[:-1] == selected[1:]] = rank
        context = np.array([prev_tokens, merged, self.tokens[next_pos]])
        new_ranks = self.table.rank(context[:-1], context[1:])
        priority_pos = selected[
            ((new_ranks != _SENTINEL) & (new_ranks < rank)).any(axis=0)
        ]
        if not len(priority_pos):
            return selected
        word_starts = self.gaps[self.gaps.searchsorted(left_pos) - 1]
        is_deferred = priority_pos.searchsorted(left_pos) > priority_pos.searchsorted(
            word_starts
        )
        self._index(left_pos[is_deferred], self.pair_ranks[left_pos[is_deferred]])
        return left_pos[is_selected & ~is_deferred]

    def _merge(self, left_pos: np.ndarray, rank: int) -> None:
        right_pos = self.after[left_pos]
        next_pos = self.after[right_pos]
        self.tokens[left_pos] = rank
        self.tokens[right_pos] = self.pair_ranks[right_pos] = _SENTINEL
        self.after[left_pos], self.before[next_pos] = next_pos, left_pos
        prev_pos = self.before[left_pos]
        dirty = np.concatenate(
            [left_pos, prev_pos[:1], prev_pos[1:][prev_pos[1:] != left_pos[:-1]]]
        )
        successors = self.after[dirty]
        self._index(dirty, self.table.rank(self.tokens[dirty], self.tokens[successors]))
