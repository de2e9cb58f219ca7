"""Suffix automaton for cross parsing texts against a reference text."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Sentinel for a slot with no transition. This byte never occurs in UTF-8.
_VACANT = 0xFF
# Offset of the dead state, which has no transitions. Slots 0 to 255 belong to the start state.
_DEAD_END = 256


class SuffixAutomaton(NamedTuple):
    """Accepts exactly the substrings of a UTF-8 text, in space linear in its length.

    The rows of the transition table are interleaved in one array. A state is the offset of its
    row, and has a transition on a byte if ``labels[state + byte]`` is that byte. The next state is
    ``targets[state + byte]``.
    """

    labels: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, reference: bytes) -> SuffixAutomaton:
        """Build the automaton of ``reference``."""
        transitions = _build_transitions(reference)
        offsets = _assign_row_offsets(transitions)
        labels = np.full(max(offsets[-1], _DEAD_END) + 256, _VACANT, np.uint8)
        targets = np.full(len(labels), _DEAD_END, np.int32)
        for offset, row in zip(offsets, transitions):
            for byte, state in row.items():
                labels[offset + byte], targets[offset + byte] = byte, offsets[state]
        return cls(labels, targets)

    def count_phrases(self, byte_matrix: np.ndarray) -> np.ndarray:
        """Count the phrases in a greedy longest-match parse of each column against the reference.

        A byte missing from the reference counts as one phrase. Parsing is vectorized over columns.
        """
        states = np.full(byte_matrix.shape[1], _DEAD_END, np.int32)
        n_extensions = np.zeros(byte_matrix.shape[1], np.int32)
        for byte_row in byte_matrix:
            has_transition = self.labels.take(states + byte_row) == byte_row
            n_extensions += has_transition
            states = self.targets.take(states * has_transition + byte_row)
        return len(byte_matrix) - n_extensions


def _build_transitions(reference: bytes) -> list[dict[int, int]]:
    """Build each state's transitions using the online construction of Blumer et al. (1985)."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, max_lengths, last = [-1], [0], 0
    for byte in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if max_lengths[target] == max_lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_links.append(suffix_links[target])
        max_lengths.append(max_lengths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state][byte] == target:
            transitions[state][byte] = clone
            state = suffix_links[state]
    return transitions


def _assign_row_offsets(transitions: list[dict[int, int]]) -> list[int]:
    """Assign each row the next offset at which its transitions collide with no occupied slot."""
    offsets, offset, occupied_mask = [0], _DEAD_END, 0
    for row in transitions[1:]:
        row_mask = sum(1 << byte for byte in row)
        offset = offset + 1
        occupied_mask = occupied_mask >> 1
        while occupied_mask & row_mask:
            offset = offset + 1
            occupied_mask = occupied_mask >> 1
        occupied_mask |= row_mask
        offsets.append(offset)
    return offsets
