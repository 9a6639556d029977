"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

See Song, Salcianu, Song, Dopson and Zhou, "Fast WordPiece tokenization" (EMNLP 2021). The vocabulary is stored
in a trie. When the next byte has no edge, a failure link leads to the state that remains after popping the
longest matching tokens off the front, so no backtracking is needed. Each link stores only the number of
popped tokens.
"""

import string
from collections.abc import Iterable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reviewmart.llm.piece_model import (
    SPACE_MARK,
    PieceType,
    PieceModel,
    default_model_path,
)
from reviewmart.llm.spans import IS_SPACE, flatten, lengths_to_offsets, split
from reviewmart.llm.tasks import with_computed_columns
from reviewmart.llm.trie import NO_STATE, ByteTrie

CONTINUATION_PREFIX = "##"
# Matching is vectorized for words up to this many bytes; longer words are matched one by one. Only affects speed.
LOCKSTEP_BYTES = 255

_IS_DELIMITER = IS_SPACE | np.isin(np.arange(256), list(string.punctuation.encode()))
# The first byte of a trie key distinguishes word-initial tokens from continuation tokens.
_STARTS, _CONTINUES = b"\0", b"\1"


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` for each full ``text``, in one pass without a shuffle.

    Words are split on ASCII whitespace, and each ASCII punctuation mark is a separate word. Case is preserved.
    Words of any length are tokenized longest-match-first; a word that cannot be tokenized counts as one unknown
    token. Null and empty texts get counts of 0. Every row is counted independently, including duplicates.

    :param vocabulary: the tokens, with continuation tokens prefixed by ``##``, as in a ``vocab.txt``.
    """
    tokens = tuple(vocabulary)
    schema = "n_words long, n_tokens long, n_unknown long"
    return with_computed_columns(
        docs,
        col("text").cast("binary"),
        lambda texts: _count_batch_tokens(tokens, texts),
        schema,
    )


def load_wordpiece_vocabulary(model_path: str | None = None) -> list[str]:
    """Load a SentencePiece vocabulary as WordPiece tokens.

    Pieces with a leading space mark are word-initial. Any single-character piece can also start a word.
    """
    model = PieceModel.parse(Path(model_path or default_model_path()).read_bytes())
    pieces = [
        piece.text
        for piece in model.pieces
        if piece.kind == PieceType.NORMAL and piece.text.strip(SPACE_MARK)
    ]
    initial_tokens = {
        piece.removeprefix(SPACE_MARK)
        for piece in pieces
        if piece[0] == SPACE_MARK or len(piece) == 1
    }
    return sorted(
        initial_tokens
        | {CONTINUATION_PREFIX + piece for piece in pieces if piece[0] != SPACE_MARK}
    )


class LongestMatchAutomaton:
    """A vocabulary trie with a failure link and a count of popped tokens for each state."""

    def __init__(self, vocabulary: Iterable[str]):
        keys = dict.fromkeys((_trie_key(token) for token in vocabulary if token), 0)
        self._trie = trie = ByteTrie(keys | {_STARTS: NO_STATE, _CONTINUES: NO_STATE})
        self._start = trie.states[_STARTS]
        continuation_root = trie.states[_CONTINUES]
        self._failure = np.full(len(trie.value), NO_STATE, np.int32)
        self._popped = np.zeros(len(trie.value), np.int32)
        # Number of tokens left to pop if a word ends in each state, or NO_STATE if it cannot end there.
        self._closing = np.full(len(trie.value), NO_STATE, np.int32)
        self._closing[continuation_root] = 0
        for prefix, state in trie.states.items():
            if trie.value.item(state) != NO_STATE:
                failure, num_popped = continuation_root, 1
            elif len(prefix) > 1:
                parent = trie.parent.item(state)
                failure, num_popped = self._advance(
                    self._failure.item(parent), prefix[-1:]
                )
                num_popped += self._popped.item(parent)
            else:
                continue
            self._failure[state], self._popped[state] = failure, num_popped
            if failure != NO_STATE and self._closing.item(failure) != NO_STATE:
                self._closing[state] = num_popped + self._closing.item(failure)

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token count of each non-empty word, or ``NO_STATE`` if the word cannot be tokenized."""
        states = np.full(len(offsets) - 1, self._start, np.int32)
        counts = np.zeros(len(states), np.int64)
        is_long = np.diff(offsets) > LOCKSTEP_BYTES
        for idx in np.flatnonzero(is_long):
            states[idx], counts[idx] = self._advance(
                self._start, data[offsets[idx] : offsets[idx + 1]].tobytes()
            )
        active_words = np.flatnonzero(~is_long)
        positions = offsets[active_words]
        while len(active_words):
            current_states = states[active_words]
            children = self._trie.step(current_states, data[positions])
            has_edge = children != NO_STATE
            states[active_words] = next_states = np.where(
                has_edge, children, self._failure[current_states]
            )
            counts[active_words] += np.where(has_edge, 0, self._popped[current_states])
            positions += has_edge
            is_active = (next_states != NO_STATE) & (
                positions < offsets[active_words + 1]
            )
            active_words = active_words[is_active]
            positions = positions[is_active]
        final_pops = np.where(states == NO_STATE, NO_STATE, self._closing[states])
        return np.where(final_pops == NO_STATE, NO_STATE, counts + final_pops)

    def _advance(self, state: int, text: bytes) -> tuple[int, int]:
        """Consume ``text`` and return the resulting state (or ``NO_STATE``) and the number of tokens popped."""
        num_popped = 0
        for byte in text:
            while (
                state != NO_STATE
                and (child := self._trie.child(state, byte)) == NO_STATE
            ):
                state, num_popped = self._failure.item(
                    state
                ), num_popped + self._popped.item(state)
            if state == NO_STATE:
                break
            state = child
        return state, num_popped


_compile_automaton = lru_cache(maxsize=1)(LongestMatchAutomaton)


def _trie_key(token: str) -> bytes:
    is_continuation = (
        token.startswith(CONTINUATION_PREFIX) and token != CONTINUATION_PREFIX
    )
    return (
        _CONTINUES + token.removeprefix(CONTINUATION_PREFIX).encode()
        if is_continuation
        else _STARTS + token.encode()
    )


def _count_batch_tokens(
    vocabulary: tuple[str, ...], texts: pa.Array
) -> list[np.ndarray]:
    data, offsets = flatten(texts)
    is_delimiter = _IS_DELIMITER[data]
    is_boundary = np.concatenate([is_delimiter, [True]]) | np.concatenate(
        [[True], is_delimiter]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = split(data, boundaries).dictionary_encode()
    distinct_data, distinct_offsets = flatten(words.dictionary)
    counts = _compile_automaton(vocabulary).count(distinct_data, distinct_offsets)
    is_word = ~IS_SPACE[distinct_data[distinct_offsets[:-1]]]
    word_metrics = (
        is_word,
        np.where(counts == NO_STATE, 1, counts) * is_word,
        (counts == NO_STATE) & is_word,
    )
    indices = words.indices.to_numpy()
    doc_word_offsets = np.searchsorted(boundaries, offsets)
    return [
        np.diff(lengths_to_offsets(values[indices])[doc_word_offsets])
        for values in word_metrics
    ]
