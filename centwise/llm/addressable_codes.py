"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each value is split into chunks, least significant bits first. Level 0 holds the first chunk of every
value, level 1 the second chunk of those that need one, and so on. A bitmap per level marks the
values that continue, and a value's rank (the number of set bits before its own) is its index in the
next level. A rank directory answers rank queries in constant time, which allows random access.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_WORDS_PER_BLOCK = 1024
# A continuation flag takes one bit, plus a quarter of a bit in the rank directory.
_BITS_PER_FLAG = 1.25
_ONE = np.uint64(1)


class Level(NamedTuple):
    """One chunk of every value that reaches this level. The last level has no bitmap.

    Attributes:
        chunks: ``width`` bits per value, packed into 64-bit words, with a trailing padding word.
        continues: the continuation bitmap, in 64-bit words.
        block_ranks: the number of set bits before each block of 1024 words.
        word_ranks: the number of set bits before each word, relative to the start of its block.
    """

    width: int
    chunks: np.ndarray
    continues: np.ndarray
    block_ranks: np.ndarray
    word_ranks: np.ndarray


def encode(values: np.ndarray) -> list[Level]:
    """Encode unsigned 32-bit integers using the chunk widths that minimize the encoded size."""
    levels, remaining = [], values.astype(np.uint32)
    *leading_widths, last_width = find_optimal_widths(remaining)
    for width in leading_widths:
        high_bits = remaining >> width
        levels.append(_build_level(width, remaining & (2**width - 1), high_bits > 0))
        remaining = high_bits[high_bits > 0]
    return [*levels, _build_level(last_width, remaining, np.zeros(0, bool))]


def read(levels: Sequence[Level], indices: np.ndarray) -> np.ndarray:
    """Decode the values at ``indices``, with one chunk, flag and rank lookup per level reached."""
    level, *next_levels = levels
    bit_offsets = indices * level.width
    # A strided view with a 64-bit word at every byte offset, so one read covers any whole chunk.
    unaligned_words = np.ndarray(
        level.chunks.nbytes - 7, "<i8", level.chunks, strides=1
    )
    values = unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7) & (
        2**level.width - 1
    )
    if next_levels:
        words = level.continues[indices >> 6]
        masks = _ONE << (indices & 63).astype(np.uint64)
        continuing = np.flatnonzero(words & masks)
        word_indices = indices[continuing] >> 6
        ranks = (
            level.block_ranks[word_indices // _WORDS_PER_BLOCK]
            + level.word_ranks[word_indices]
        )
        ranks += np.bitwise_count(words[continuing] & (masks[continuing] - _ONE))
        values[continuing] |= read(next_levels, ranks) << level.width
    return values


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize total bits, including flags, by dynamic programming."""
    n_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best_by_start: dict[int, tuple[float, list[int]]] = {}
    for start in reversed(range(n_bits)):
        n_values = np.count_nonzero(values >= 2**start) if start else len(values)
        candidates = [(n_values * (n_bits - start), [n_bits - start])]
        for end, (cost, widths) in best_by_start.items():
            level_cost = n_values * (end - start + _BITS_PER_FLAG)
            candidates.append((level_cost + cost, [end - start, *widths]))
        best_by_start[start] = min(candidates)
    return best_by_start[0][1]


def _build_level(width: int, chunks: np.ndarray, has_next_chunk: np.ndarray) -> Level:
    flags = np.pad(has_next_chunk, (0, -len(has_next_chunk) % 64))
    bitmap = np.packbits(flags, bitorder="little").view(np.uint64)
    popcounts = np.bitwise_count(bitmap).astype(np.int64)
    ranks = np.cumsum(popcounts) - popcounts
    block_ranks = ranks[::_WORDS_PER_BLOCK].copy()
    word_ranks = ranks - np.repeat(block_ranks, _WORDS_PER_BLOCK)[: len(ranks)]
    return Level(
        width, _pack_chunks(chunks, width), bitmap, block_ranks, word_ranks.astype("u2")
    )


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack the chunks, vectorized over groups of 64, which each fill exactly ``width`` words."""
    lanes = np.pad(chunks, (0, -len(chunks) % 64)).reshape(-1, 64).T
    words = np.zeros((width, lanes.shape[1]), np.uint64)
    for lane_index, lane in enumerate(lanes):
        word_index, shift = divmod(lane_index * width, 64)
        lane_u64 = lane.astype(np.uint64)
        words[word_index] |= lane_u64 << shift
        if shift + width > 64:
            words[word_index + 1] |= lane_u64 >> (64 - shift)
    return np.pad(words.T.ravel(), (0, 1))
