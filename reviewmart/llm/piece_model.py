"""Parse the vocabulary and settings from a SentencePiece ``.model`` file."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

SPACE_MARK = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"

# Protobuf field numbers for the model, piece, trainer and normaliser messages.
_PIECES = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    """The type of a SentencePiece vocabulary entry."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Its token id is its index in the vocabulary."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE vocabulary and its text normalisation rules.

    :ivar character_map: the precompiled character normalisation map; empty if the model has none.
    """

    pieces: tuple[Piece, ...]
    merges_pairs: bool
    falls_back_on_bytes: bool
    character_map: bytes
    adds_leading_space: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a serialised model. Raise ``ValueError`` for unsupported features that would encode incorrectly."""
        fields = list(_fields(content))
        trainer, normaliser, denormaliser = (
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALISER, _DENORMALISER)
        )
        pieces = tuple(
            _parse_piece(dict(_fields(value)))
            for field_number, value in fields
            if field_number == _PIECES
        )
        feature_checks = {
            "an algorithm other than unigram or BPE": trainer.get(_ALGORITHM, _UNIGRAM)
            not in (_UNIGRAM, _BPE),
            "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
            "unescaped spaces": not normaliser.get(_ESCAPE_SPACES, True),
            "rules that rewrite decoded text": denormaliser.get(_CHARACTER_MAP),
            "user-defined or unused pieces": any(
                piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED)
                for piece in pieces
            ),
        }
        if unsupported := [
            feature for feature, present in feature_checks.items() if present
        ]:
            raise ValueError(
                f"cannot use a SentencePiece model with {', '.join(unsupported)}"
            )
        return cls(
            pieces,
            merges_pairs=trainer.get(_ALGORITHM) == _BPE,
            falls_back_on_bytes=bool(trainer.get(_BYTE_FALLBACK)),
            character_map=normaliser.get(_CHARACTER_MAP, b""),
            adds_leading_space=bool(normaliser.get(_DUMMY_PREFIX, True)),
            squeezes_spaces=bool(normaliser.get(_SQUEEZE_SPACES, True)),
        )


def default_model_path() -> str:
    """Return the path of the default model in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceType(fields.get(_KIND, PieceType.NORMAL))
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            length, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], offset)
            )
            value = message[offset : offset + length]
            offset = offset + length
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        shift, offset = shift + 7, offset + 1
    return value | message[offset] << shift, offset + 1
