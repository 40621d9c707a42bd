"""Read two SentencePiece model settings that the library does not expose."""

from __future__ import annotations

from io import BytesIO
from itertools import count
from typing import NamedTuple

# Field numbers in the model's protobuf, and the enum value for the BPE model type.
_TRAINER, _MODEL_TYPE, _BPE = 2, 3, 2
_NORMALISER = 3
_CHARACTER_MAP = 2
_SQUEEZES_SPACES = 4


def _read_varint(stream: BytesIO) -> int:
    value = 0
    for shift in count(0, 7):
        (byte,) = stream.read(1)
        value |= (byte & 0x7F) << shift
        if byte < 0x80:
            return value


def _parse_protobuf_fields(message: bytes) -> dict[int, int | bytes]:
    """Parse a protobuf message into a mapping from field number to its last value."""
    stream, fields = BytesIO(message), {}
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            fields[field_number] = _read_varint(stream)
        else:
            fields[field_number] = stream.read(
                {1: 8, 5: 4}.get(wire_type) or _read_varint(stream)
            )
    return fields


class ModelSettings(NamedTuple):
    """Whether a model uses BPE, and whether it normalises text beyond escaping whitespace."""

    is_bpe: bool
    changes_texts: bool

    @classmethod
    def of(cls, model_bytes: bytes) -> ModelSettings:
        """Parse the settings from a serialised model."""
        fields = _parse_protobuf_fields(model_bytes)
        trainer_spec, normaliser_spec = (
            _parse_protobuf_fields(fields.get(field, b""))
            for field in (_TRAINER, _NORMALISER)
        )
        normalises_text = normaliser_spec.get(_CHARACTER_MAP) or normaliser_spec.get(
            _SQUEEZES_SPACES, True
        )
        return cls(trainer_spec.get(_MODEL_TYPE) == _BPE, bool(normalises_text))
