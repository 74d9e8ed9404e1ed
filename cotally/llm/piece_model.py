"""Load the vocabulary from a SentencePiece model file; see :mod:`.pieces`."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

from cotally.sources.filesystem import FileSystem

# The meta symbol that SentencePiece uses to represent a space.
SPACE_SIGN = "▁"

# Piece types, and field numbers from the public protobuf schema for the model, trainer spec and normalizer spec.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_PIECE = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_BEGIN_PIECE = 46
_END_PIECE = 47
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2


class PieceModel(NamedTuple):
    """A vocabulary indexed by token id: each piece's decoded bytes, type and score (its merge priority)."""

    surfaces: list[bytes]
    kinds: list[int]
    scores: list[float]
    begin_id: int
    end_id: int
    dummy_prefix: bool


def load_piece_model(spark: SparkSession, path: str) -> PieceModel:
    """Load a model from any file system that Spark supports. Executors do not need access to the file."""
    return parse_piece_model(FileSystem(spark, path).read_bytes(path))


def parse_piece_model(content: bytes) -> PieceModel:
    """Parse a BPE model with byte fallback and no text normalization. Raise ``ValueError`` for any other model."""
    fields = list(_fields(content))
    pieces = [
        dict(_fields(value)) for field_number, value in fields if field_number == _PIECE
    ]
    trainer, normaliser, denormaliser = (
        dict(
            _fields(
                b"".join(
                    value
                    for field_number, value in fields
                    if field_number == spec_field
                )
            )
        )
        for spec_field in (_TRAINER, _NORMALISER, _DENORMALISER)
    )
    names = [piece[1] for piece in pieces]
    kinds = [piece.get(3, NORMAL) for piece in pieces]
    unsupported = {
        "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "has user-defined or unused pieces": not {
            NORMAL,
            UNKNOWN,
            CONTROL,
            BYTE,
        }.issuperset(kinds),
        "rewrites characters": normaliser.get(_CHARACTER_MAP)
        or denormaliser.get(_CHARACTER_MAP),
        "removes spaces": normaliser.get(_SQUEEZE_SPACES, True),
        "does not mark spaces at the front": trainer.get(_SPACE_AS_SUFFIX)
        or not normaliser.get(_ESCAPE_SPACES, True),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(
            f"cannot encode exactly with a model that {' and '.join(reasons)}"
        )

    def decode_piece(name: bytes, kind: int) -> bytes:
        if kind == BYTE:
            return bytes([int(name[1:-1], 16)])
        if kind == UNKNOWN:
            return trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        return b"" if kind == CONTROL else name.replace(SPACE_SIGN.encode(), b" ")

    return PieceModel(
        surfaces=list(map(decode_piece, names, kinds)),
        kinds=kinds,
        scores=[struct.unpack("<f", piece.get(2, bytes(4)))[0] for piece in pieces],
        begin_id=names.index(trainer.get(_BEGIN_PIECE, b"<s>")),
        end_id=names.index(trainer.get(_END_PIECE, b"</s>")),
        dummy_prefix=bool(normaliser.get(_DUMMY_PREFIX, True)),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            length, position = (
                _read_varint(message, position)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], position)
            )
            value = message[position : position + length]
            position = position + length
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value = value | (message[position] & 0x7F) << shift
        shift = shift + 7
        position = position + 1
    return value | message[position] << shift, position + 1
