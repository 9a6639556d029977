"""A SentencePiece model as a weighted finite-state transducer from bytes to piece ids, over the tropical semiring.

The transducer is the model's normaliser followed by the Kleene closure of a trie of pieces. A space follows the
arcs of the space marker, and an out-of-vocabulary character takes a fallback arc that emits its bytes, or the
unknown piece if the model has no byte fallback. Composing the transducer with a text gives a lattice whose nodes
are byte offsets, and the encoding is the shortest path through it.

In a unigram model, an arc's weight is the negated score of its piece. A BPE model ranks merges instead, which
additive scores cannot reproduce. However, a sequence is the BPE encoding of its text if and only if every adjacent
pair is the encoding of its own text (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). The state
therefore also tracks the previous piece, and an arc has infinite weight if its piece cannot follow that one. Every
node then has one reachable state, and the shortest path is the BPE encoding.
"""

import math
from array import array
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewmart.llm.character_map import CharacterMap
from reviewmart.llm.piece_model import SPACE_MARK, PieceType, Piece, PieceModel
from reviewmart.llm.spans import (
    expand_groups,
    flatten,
    sliding_integers,
    lengths_to_offsets,
    run_start_mask,
    split,
)
from reviewmart.llm.trie import NO_STATE, ROOT, ByteTrie

# Segments up to this many bytes use the vectorised search, longer ones the scalar search. Affects performance only.
LOCKSTEP_BYTES = 255

_FALLBACK_PENALTY = 10.0
_PAIR_SLOTS = 2_097_143
_CHARACTER_BYTES = np.repeat(np.array([1, 0, 2, 3, 4], np.int32), [128, 64, 32, 16, 16])


class PieceTransducer:
    """Batch SentencePiece encoder and decoder. All texts must be valid UTF-8, stored as binary."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._surfaces = [_surface_bytes(piece) for piece in model.pieces]
        initial_surfaces = [
            _initial_surface_bytes(piece, model) for piece in model.pieces
        ]
        # Decoding table: all surface forms, followed by their start-of-text variants.
        self._spellings = pa.array(self._surfaces + initial_surfaces, pa.large_binary())
        self._ends_start = np.array(
            [
                bool(text)
                for text in (
                    initial_surfaces if model.squeezes_spaces else self._surfaces
                )
            ]
        )
        ids_by_type = {
            kind: [i for i, piece in enumerate(model.pieces) if piece.kind == kind]
            for kind in PieceType
        }
        self._unknown = ids_by_type[PieceType.UNKNOWN][0]
        byte_ids = sorted(ids_by_type[PieceType.BYTE], key=self._surfaces.__getitem__)
        self._byte_ids = np.array(
            byte_ids if model.falls_back_on_bytes else [self._unknown] * 256, np.int32
        )
        self._character_map = (
            CharacterMap(model.character_map) if model.character_map else None
        )
        self._trie = ByteTrie(
            {self._surfaces[i]: i for i in ids_by_type[PieceType.NORMAL]}
        )
        self._scores = {
            self._surfaces[i].decode(): model.pieces[i].score
            for i in ids_by_type[PieceType.NORMAL]
        }
        # Sentinel id, used both as the label of fallback arcs and as the start state's previous piece.
        self._fallback = len(model.pieces)
        scores = [
            *(piece.score for piece in model.pieces),
            min(self._scores.values()) - _FALLBACK_PENALTY,
        ]
        self._weights = (
            np.zeros(len(scores)) if model.merges_pairs else -np.array(scores)
        )
        if model.merges_pairs and not set("".join(self._scores)) <= set(self._scores):
            raise ValueError("every character of a BPE piece must be a piece itself")
        # Indexed by a byte pair as a big-endian integer: whether every path has a node between the two bytes.
        self._separable = np.tile(_CHARACTER_BYTES > 0, 256)
        self._separable[
            [256 * a + b for piece in self._scores for a, b in pairwise(piece.encode())]
        ] = False
        self._pair_weight = lru_cache(maxsize=1 << 17)(self._weigh_pair)
        self._known_pairs = np.full(_PAIR_SLOTS, NO_STATE, np.int64)

    def normalise(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalisation rules and replace space markers with spaces. Nulls are preserved."""
        is_non_empty = pc.greater(pc.binary_length(texts), 0)
        if self._character_map:
            texts = self._character_map.apply(texts)
        if self._model.squeezes_spaces:
            texts = pc.replace_substring_regex(
                pc.replace_substring_regex(texts, " +", " "), "^ ", ""
            )
        if self._model.adds_leading_space:
            texts = pc.if_else(
                is_non_empty, pc.binary_replace_slice(texts, 0, 0, " "), texts
            )
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        return (
            pc.replace_substring_regex(texts, " +$", "")
            if self._model.squeezes_spaces
            else texts
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode normalised texts as lists of piece ids."""
        data, offsets = flatten(texts)
        # Split at nodes that every path passes through, then search each distinct segment only once.
        is_boundary = np.concatenate(
            [[True], self._separable[sliding_integers(data, ">u2")]]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = split(data, boundaries).dictionary_encode()
        paths = self._shortest_paths(*flatten(segments.dictionary)).take(
            segments.indices
        )
        id_offsets = paths.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        ids = paths.values.to_numpy()
        if not self._model.falls_back_on_bytes:
            id_offsets, ids = self._merge_unknown(id_offsets, ids)
        return pa.ListArray.from_arrays(id_offsets, ids, mask=texts.is_null())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of piece ids to bytes. Null and out-of-vocabulary ids decode as the unknown piece."""
        piece_ids = ids.flatten().fill_null(NO_STATE).to_numpy()
        piece_ids = np.where(
            (piece_ids >= 0) & (piece_ids < len(self._surfaces)),
            piece_ids,
            self._unknown,
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        n_non_empty = lengths_to_offsets(self._ends_start[piece_ids])
        row_idx, positions = expand_groups(
            np.minimum(
                np.searchsorted(n_non_empty, n_non_empty[offsets[:-1]], "right"),
                offsets[1:],
            )
            - offsets[:-1]
        )
        piece_ids[offsets[row_idx] + positions] += len(self._surfaces)
        data, piece_offsets = flatten(self._spellings.take(piece_ids))
        return pc.if_else(
            ids.is_valid(), split(data, piece_offsets[offsets]), None
        ).cast(pa.binary())

    def _merge_unknown(
        self, offsets: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive unknown pieces into one within each text."""
        keep_mask = np.append((ids != self._unknown) | run_start_mask(ids), True)
        keep_mask[offsets] = True
        return (
            lengths_to_offsets(keep_mask)[offsets].astype(np.int32),
            ids[keep_mask[:-1]],
        )

    def _shortest_paths(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return the output labels on the shortest path through each segment's lattice."""
        lengths = np.diff(offsets)
        # Backpointers: the label and byte width of each node's best incoming arc.
        label = np.full(len(data) + 1, self._fallback, np.int32)
        width = np.zeros(len(data) + 1, np.int32)
        self._relax_in_lockstep(data, lengths, label, width)
        for segment_idx in np.flatnonzero(lengths > LOCKSTEP_BYTES):
            start, stop = offsets[segment_idx : segment_idx + 2]
            label[start + 1 : stop + 1], width[start + 1 : stop + 1] = (
                self._relax_alone(data[start:stop].tobytes())
            )
        output_ids = np.full(len(data), NO_STATE, np.int32)
        nodes, starts = offsets[1:], offsets[:-1]
        while len(nodes):
            output_ids[nodes - 1] = label[nodes]
            nodes = nodes - width[nodes]
            nodes, starts = nodes[nodes > starts], starts[nodes > starts]
        fallback_last_bytes = np.flatnonzero(output_ids == self._fallback)
        char_idx, offsets_from_end = expand_groups(width[fallback_last_bytes + 1])
        fallback_positions = fallback_last_bytes[char_idx] - offsets_from_end
        output_ids[fallback_positions] = self._byte_ids[data[fallback_positions]]
        positions = np.flatnonzero(output_ids != NO_STATE)
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, offsets).astype(np.int32), output_ids[positions]
        )

    def _compose(
        self, data: np.ndarray, starts: np.ndarray, max_widths: np.ndarray
    ) -> list[np.ndarray]:
        """Return the start, width and label of every arc from ``starts`` spanning at most ``max_widths[start]`` bytes."""
        arcs = []
        fallback_width = np.zeros(len(data), np.int32)
        fallback_width[starts] = _CHARACTER_BYTES[data[starts]]
        states = np.full(len(starts), ROOT, np.int32)
        width = 0
        while len(starts):
            states = self._trie.step(states, data[starts + width])
            width += 1
            labels = self._trie.value[states]
            match_starts = starts[labels != NO_STATE]
            arcs.append(
                (
                    match_starts,
                    np.full(len(match_starts), width, np.int32),
                    labels[labels != NO_STATE],
                )
            )
            fallback_width[match_starts[fallback_width[match_starts] == width]] = 0
            is_active = (states != NO_STATE) & (max_widths[starts] > width)
            starts = starts[is_active]
            states = states[is_active]
        fallback_starts = np.flatnonzero(fallback_width).astype(np.int32)
        arcs.append(
            (
                fallback_starts,
                fallback_width[fallback_starts],
                np.full(len(fallback_starts), self._fallback, np.int32),
            )
        )
        return [np.concatenate(column) for column in zip(*arcs)]

    def _relax_in_lockstep(
        self,
        data: np.ndarray,
        lengths: np.ndarray,
        label: np.ndarray,
        width: np.ndarray,
    ) -> None:
        """Run a Viterbi forward pass vectorised across the short segments, updating ``label`` and ``width`` in place."""
        segment_idx, positions = expand_groups(lengths)
        segment_lengths = lengths.astype(np.int32)[segment_idx]
        char_starts = np.flatnonzero(
            (_CHARACTER_BYTES[data] > 0) & (segment_lengths <= LOCKSTEP_BYTES)
        ).astype(np.int32)
        starts, widths, labels = self._compose(
            data, char_starts, segment_lengths - positions
        )
        levels = (positions[starts] + widths).astype(np.uint8)
        distance = np.full(len(label), np.inf)
        distance[0] = 0
        for arc_idx in np.split(
            np.argsort(levels, kind="stable"), np.cumsum(np.bincount(levels))
        ):
            arc_starts = starts[arc_idx]
            arc_widths = widths[arc_idx]
            piece_ids = labels[arc_idx]
            # Node 0 is the shared start node of all segments.
            source = np.where(positions[arc_starts] > 0, arc_starts, 0)
            target = arc_starts + arc_widths
            cost = distance[source] + self._weights[piece_ids]
            if self._model.merges_pairs:
                cost[~self._may_follow(label[source], piece_ids)] = np.inf
            np.minimum.at(distance, target, cost)
            is_best = cost == distance[target]
            label[target[is_best]], width[target[is_best]] = (
                piece_ids[is_best],
                arc_widths[is_best],
            )

    def _relax_alone(self, segment: bytes) -> tuple[array, array]:
        """Run a Viterbi forward pass over one long segment, generating arcs lazily instead of storing the lattice."""
        distance = array("d", [0]) + array("d", [math.inf]) * len(segment)
        label = array("i", [self._fallback]) * len(distance)
        width = array("i", [0]) * len(distance)
        max_piece_bytes = max(map(len, self._surfaces))
        cached_arcs_from = lru_cache(maxsize=1 << 12)(self._arcs_from)
        for start in range(len(segment)):
            if distance[start] < math.inf:
                for arc_width, piece_id, weight in cached_arcs_from(
                    label[start], segment[start : start + max_piece_bytes]
                ):
                    if (cost := distance[start] + weight) < distance[start + arc_width]:
                        (
                            distance[start + arc_width],
                            label[start + arc_width],
                            width[start + arc_width],
                        ) = (cost, piece_id, arc_width)
        return label[1:], width[1:]

    def _arcs_from(self, last: int, ahead: bytes) -> list[tuple[int, int, float]]:
        labels = {_CHARACTER_BYTES.item(ahead[0]): self._fallback}
        state = ROOT
        for width, byte in enumerate(ahead, 1):
            if (state := self._trie.child(state, byte)) == NO_STATE:
                break
            if (piece_id := self._trie.value.item(state)) != NO_STATE:
                labels[width] = piece_id
        arcs = [
            (width, label, self._weights.item(label) + self._pair_weight(last, label))
            for width, label in labels.items()
        ]
        return [arc for arc in arcs if arc[2] < math.inf]

    def _may_follow(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        """Return whether each pair has finite weight. A cache slot packs the pair key with the result in the lowest bit."""
        pair_keys = prev_ids.astype(np.int64) * (self._fallback + 1) + piece_ids
        entries = self._known_pairs[pair_keys % _PAIR_SLOTS]
        cache_misses = np.flatnonzero(entries >> 1 != pair_keys)
        new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
        is_allowed = [
            self._pair_weight(*divmod(key, self._fallback + 1)) == 0
            for key in new_keys.tolist()
        ]
        new_entries = new_keys << 1 | np.array(is_allowed, bool)
        self._known_pairs[new_keys % _PAIR_SLOTS], entries[cache_misses] = (
            new_entries,
            new_entries[inverse],
        )
        return (entries & 1).astype(bool)

    def _weigh_pair(self, last: int, piece_id: int) -> float:
        """Return 0 if BPE-encoding the pair's concatenated text yields the same two pieces, otherwise infinity."""
        if piece_id == self._fallback or not self._model.merges_pairs:
            return 0.0
        pair = [
            self._surfaces[i].decode() for i in (last, piece_id) if i != self._fallback
        ]
        symbols = list("".join(pair))
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            i = scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return 0.0 if symbols == pair else math.inf


def _surface_bytes(piece: Piece) -> bytes:
    """Return the bytes that a piece decodes to. Byte pieces use the format ``<0x0A>``."""
    if piece.kind == PieceType.BYTE:
        return bytes.fromhex(piece.text[3:5])
    return (
        {PieceType.CONTROL: "", PieceType.UNKNOWN: " ⁇ "}
        .get(piece.kind, piece.text.replace(SPACE_MARK, " "))
        .encode()
    )


def _initial_surface_bytes(piece: Piece, model: PieceModel) -> bytes:
    """Return a piece's start-of-text bytes, dropping a leading space marker if the normaliser adds or trims spaces."""
    strip_space = piece.text.startswith(SPACE_MARK) and (
        model.adds_leading_space or model.squeezes_spaces
    )
    return _surface_bytes(piece)[1:] if strip_space else _surface_bytes(piece)
