"""Read the pieces and log scores from a SentencePiece model file."""

import math
import struct
from collections.abc import Iterator
from enum import IntEnum
from pathlib import Path
from typing import NamedTuple

# Represents a space within a piece.
SPACE_MARKER = "▁"

# Protobuf field numbers in a model file, and the enum value for the unigram model type.
_MODEL_PIECE, _MODEL_TRAINER, _MODEL_NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_TRAINER_MODEL_TYPE, _UNIGRAM = 3, 1
_NORMALIZER_ADDS_PREFIX = 3


class PieceKind(IntEnum):
    """Piece types, with the enum values used in a model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    log_score: float
    kind: PieceKind = PieceKind.NORMAL


class Vocabulary(NamedTuple):
    """Pieces indexed by id, and whether encoding prepends a space to the text."""

    pieces: list[Piece]
    adds_prefix: bool = True


def read_vocabulary(model_path: str | Path) -> Vocabulary:
    """Read the vocabulary from a `.model` file.

    Unigram scores are log probabilities and are used unchanged. BPE scores only rank the pieces
    by frequency, so they are converted to log probabilities using Zipf's law.
    """
    pieces = []
    settings = {_MODEL_TRAINER: {}, _MODEL_NORMALIZER: {}}
    for field_number, payload in _iter_protobuf_fields(Path(model_path).read_bytes()):
        if field_number == _MODEL_PIECE:
            piece_fields = dict(_iter_protobuf_fields(payload))
            (score,) = struct.unpack("<f", piece_fields.get(_PIECE_SCORE, bytes(4)))
            kind = PieceKind(piece_fields.get(_PIECE_KIND, PieceKind.NORMAL))
            pieces.append(Piece(piece_fields[_PIECE_TEXT].decode(), score, kind))
        elif field_number in settings:
            settings[field_number] = dict(_iter_protobuf_fields(payload))
    if settings[_MODEL_TRAINER].get(_TRAINER_MODEL_TYPE, _UNIGRAM) != _UNIGRAM:
        pieces = _with_zipf_scores(pieces)
    return Vocabulary(
        pieces, bool(settings[_MODEL_NORMALIZER].get(_NORMALIZER_ADDS_PREFIX, True))
    )


def _with_zipf_scores(pieces: list[Piece]) -> list[Piece]:
    normal_pieces = [piece for piece in pieces if piece.kind == PieceKind.NORMAL]
    normal_pieces.sort(key=lambda piece: -piece.log_score)
    ranks = {piece: rank for rank, piece in enumerate(normal_pieces, 1)}
    harmonic_sum = math.fsum(1 / rank for rank in ranks.values())
    return [
        (
            piece._replace(log_score=-math.log(ranks[piece] * harmonic_sum))
            if piece in ranks
            else piece
        )
        for piece in pieces
    ]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) from a protobuf message: ints for varints, otherwise bytes."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value, shift = 0, 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[pos : pos + size]
            pos += size
