"""The SentencePiece normaliser: a transducer that replaces the longest match at each position.

A model file stores it precompiled: the size of a double-array trie over UTF-8 bytes, the trie's 32-bit units,
and the null-terminated replacement strings.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewmart.llm.spans import expand_groups, flatten, lengths_to_offsets, split

# Bit masks for a trie unit: its label, whether a rule ends at it, and whether it stores a rule's value instead.
_LABEL = 0xFF
_ENDS_RULE = 1 << 8
_IS_VALUE = 1 << 31


class CharacterMap:
    """Normalisation rules, such as NFKC, vectorised over a batch of UTF-8 texts."""

    def __init__(self, charsmap: bytes):
        trie_bytes = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", trie_bytes // 4, 4).astype(np.int64)
        self._labels = units & (_LABEL | _IS_VALUE)
        self._values = units & ~_IS_VALUE
        self._ends_rule = units & _ENDS_RULE > 0
        # A state's child is at its base XOR the input byte; its rule's value is at the base itself.
        self._bases = np.arange(len(units)) ^ (units >> 10) << (8 * (units >> 9 & 1))
        self._replacements = np.frombuffer(charsmap, np.uint8, offset=4 + trie_bytes)
        self._replacement_ends = np.flatnonzero(self._replacements == 0)

    def apply(self, texts: pa.Array) -> pa.Array:
        """Apply the rules to each text from left to right, preserving nulls."""
        data, offsets = flatten(texts)
        starts, ends, repl_offsets = self._longest_matches(data, offsets)
        selected = _select_leftmost_matches(starts, ends)
        starts = starts[selected]
        ends = ends[selected]
        repl_offsets = repl_offsets[selected]
        lengths = (
            self._replacement_ends[
                np.searchsorted(self._replacement_ends, repl_offsets)
            ]
            - repl_offsets
        )

        match_ids, positions = expand_groups(ends - starts)
        unmatched = np.delete(data, starts[match_ids] + positions)
        removed_before = lengths_to_offsets(ends - starts)
        match_ids, positions = expand_groups(lengths)
        replacements = self._replacements[repl_offsets[match_ids] + positions]
        normalised = np.insert(
            unmatched, starts[match_ids] - removed_before[match_ids], replacements
        )
        offset_shifts = (lengths_to_offsets(lengths) - removed_before)[
            np.searchsorted(starts, offsets)
        ]
        return pc.if_else(
            texts.is_valid(), split(normalised, offsets + offset_shifts), None
        ).cast(texts.type)

    def _longest_matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and replacement offset of the longest match at each matching position within a text."""
        ends = np.zeros(len(data), np.int32)
        repl_offsets = np.zeros(len(data), np.int32)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        starts = np.arange(len(data), dtype=np.int32)
        states = 0
        depth = 0
        while len(starts):
            symbols = data[starts + depth]
            states = self._bases[states] ^ symbols
            depth = depth + 1
            has_transition = self._labels[states] == symbols
            starts = starts[has_transition]
            states = states[has_transition]
            is_match = self._ends_rule[states]
            ends[starts[is_match]] = starts[is_match] + depth
            repl_offsets[starts[is_match]] = self._values[self._bases[states[is_match]]]
            has_next_byte = ~is_boundary[starts + depth]
            starts = starts[has_next_byte]
            states = states[has_next_byte]
        starts = np.flatnonzero(ends)
        return starts, ends[starts], repl_offsets[starts]


def _select_leftmost_matches(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the matches that do not start inside an earlier selected match. Overlaps are rare."""
    selected = np.ones(len(starts), bool)
    covered_ends = ends.copy()
    for i in 1 + np.flatnonzero(starts[1:] < np.maximum.accumulate(ends)[:-1]):
        if starts[i] < covered_ends[i - 1]:
            selected[i], covered_ends[i] = False, covered_ends[i - 1]
    return selected
