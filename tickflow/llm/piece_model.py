"""Parse the pieces, scores and normaliser settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

SPACE_MARK = "▁"

# Enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_UNIGRAM, _BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model. ``texts``, ``scores`` and ``kinds`` are indexed by piece id."""

    texts: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    is_bpe: bool
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool
    unknown_surface: str

    @classmethod
    def read(cls, model_file: str) -> "PieceModel":
        """Read a unigram or BPE model. Raise ``ValueError`` if it uses features the transducer does not support."""
        fields = list(_iter_protobuf_fields(Path(model_file).read_bytes()))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == 1
        ]
        trainer, normaliser, denormaliser = (
            dict(
                _iter_protobuf_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (2, 3, 5)
        )
        kinds = tuple(piece.get(3, NORMAL) for piece in pieces)
        model_type = trainer.get(3, _UNIGRAM)
        feature_checks = {
            "a type other than unigram or BPE": model_type not in (_UNIGRAM, _BPE),
            "a character map for decoding": denormaliser.get(2),
            "unescaped or trailing space marks": not normaliser.get(5, True)
            or trainer.get(24),
            "user-defined or unused pieces": USER_DEFINED in kinds or UNUSED in kinds,
        }
        if unsupported := [
            feature for feature, present in feature_checks.items() if present
        ]:
            raise ValueError(
                f"{model_file} has {' and '.join(unsupported)}, which is not supported"
            )
        return cls(
            texts=tuple(piece[1].decode() for piece in pieces),
            scores=tuple(
                struct.unpack("<f", piece.get(2, bytes(4)))[0] for piece in pieces
            ),
            kinds=kinds,
            is_bpe=model_type == _BPE,
            character_map=normaliser.get(2, b""),
            adds_prefix=bool(normaliser.get(3, True)),
            squeezes_spaces=bool(normaliser.get(4, True)),
            unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
        )

    def surface(self, piece_id: int) -> bytes:
        """Return the bytes that a piece decodes to."""
        text = self.texts[piece_id]
        kind = self.kinds[piece_id]
        if kind == BYTE:
            return bytes.fromhex(text.removeprefix("<0x").removesuffix(">"))
        return (
            {CONTROL: "", UNKNOWN: self.unknown_surface}
            .get(kind, text.replace(SPACE_MARK, " "))
            .encode()
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += length
            yield field_number, message[offset - length : offset]
