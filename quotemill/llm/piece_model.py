"""Load a SentencePiece model file into the vocabulary format used by the tokenization lattice."""

from __future__ import annotations

import struct
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

SPACE_MARK = "▁"
UNKNOWN_SURFACE = " ⁇ ".encode()

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_COLLAPSE_SPACES = 4
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BYTE_PAIR = 1, 2

# Subtracted from the lowest piece score to score out-of-vocabulary characters.
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary with byte fallback, so any text can be encoded.

    ``pieces`` maps each piece (with literal spaces) to its id, its score and, for BPE models (``merges=True``), the
    length of the right-hand piece in its final merge. ``surfaces`` holds the decoded bytes for each id.
    """

    pieces: dict[str, tuple[int, float, int]]
    surfaces: tuple[bytes, ...]
    byte_ids: tuple[int, ...]
    merges: bool
    dummy_prefix: bool
    unknown_score: float

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a local unigram or BPE model. It must have byte fallback and must not normalise text."""
        fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
        trainer_spec, normalizer_spec = (
            dict(_iter_protobuf_fields(dict(fields).get(number, b"")))
            for number in (_TRAINER, _NORMALIZER)
        )
        entries = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECES
        ]
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BYTE_PAIR) or trainer_spec.get(
            _SPACE_AS_SUFFIX
        ):
            raise ValueError(
                f"{path} is not a unigram or byte-pair model with leading spaces"
            )
        if normalizer_spec.get(_CHARACTER_MAP) or normalizer_spec.get(
            _COLLAPSE_SPACES, True
        ):
            raise ValueError(
                f"{path} normalises its input, so its encoding could not be reversed"
            )

        surfaces, scores, byte_ids = [], {}, {}
        for piece_id, entry in enumerate(entries):
            text = entry[_TEXT].decode()
            piece_type = entry.get(_TYPE, _NORMAL)
            if piece_type == _NORMAL:
                surfaces.append(text.replace(SPACE_MARK, " ").encode())
                scores[piece_id] = struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0]
            elif piece_type == _BYTE:
                surfaces.append(bytes.fromhex(text[3:5]))
                byte_ids[surfaces[-1]] = piece_id
            elif piece_type in (_UNKNOWN, _CONTROL):
                surfaces.append(UNKNOWN_SURFACE if piece_type == _UNKNOWN else b"")
            else:
                raise ValueError(
                    f"{path} has user-defined or unused pieces, which are not supported"
                )
        if len(byte_ids) != 256:
            raise ValueError(
                f"{path} has no byte fallback, so its encoding could not be reversed"
            )
        ordered_byte_ids = [piece_id for _, piece_id in sorted(byte_ids.items())]
        return cls.of(
            surfaces,
            scores,
            ordered_byte_ids,
            model_type == _BYTE_PAIR,
            bool(normalizer_spec.get(_DUMMY_PREFIX, True)),
        )

    @classmethod
    def of(
        cls,
        surfaces: Sequence[bytes],
        scores: Mapping[int, float],
        byte_ids: Sequence[int],
        merges: bool = False,
        dummy_prefix: bool = True,
    ) -> PieceModel:
        """Build a model from each id's decoded bytes, the scores of the normal pieces, and the byte fallback ids."""
        scores_by_text = {
            surfaces[piece_id].decode(): score for piece_id, score in scores.items()
        }
        pieces = {}
        for piece_id, score in scores.items():
            text = surfaces[piece_id].decode()
            right_length = _last_merge_length(text, scores_by_text) if merges else 0
            if right_length is not None:
                pieces[text] = (piece_id, score, right_length)
        unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        return cls(
            pieces,
            tuple(surfaces),
            tuple(byte_ids),
            merges,
            dummy_prefix,
            unknown_score,
        )


def _last_merge_length(piece: str, scores: Mapping[str, float]) -> int | None:
    """Return the right-hand length of a piece's final BPE merge: 0 for a single character, None if unreachable."""
    symbols = list(piece)
    right_length = 0
    previous_score = float("inf")
    while len(symbols) > 1:
        merge_scores = {
            i: scores[a + b]
            for i, (a, b) in enumerate(pairwise(symbols))
            if a + b in scores
        }
        if not merge_scores:
            return None
        best_index = max(merge_scores, key=merge_scores.get)
        if merge_scores[best_index] > previous_score:
            raise ValueError(f"the piece {piece!r} outranks one of its own parts")
        right_length = len(symbols[best_index + 1])
        previous_score = merge_scores[best_index]
        symbols[best_index : best_index + 2] = [
            symbols[best_index] + symbols[best_index + 1]
        ]
    return right_length


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] > 127:
        value = value | (message[offset] & 127) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
