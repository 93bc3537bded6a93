"""Load a SentencePiece BPE model into the lookup arrays that tasks use for encoding and decoding."""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache
from io import BytesIO

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from starwright.llm.agenda import BpeMergeTable
from starwright.llm.arrays import get_bytes_and_offsets

SPACE_MARKER = "▁"

# Protobuf field numbers and enum values used in the model file.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_PIECE_TYPE = 3
_NORMAL = 1
_UNKNOWN = 2
_CONTROL = 3
_BYTE = 6
_MODEL_TYPE, _MERGE_TYPE = 3, 2
_RULES, _ADD_PREFIX, _TRIM_SPACES = 2, 3, 4
# Appending this to a serialized model overrides its normalizer: no rules, no dummy prefix and no whitespace trimming.
_IDENTITY_NORMALIZER_SPEC = bytes(
    [
        _NORMALIZER << 3 | 2,
        6,
        _RULES << 3 | 2,
        0,
        _ADD_PREFIX << 3,
        0,
        _TRIM_SPACES << 3,
        0,
    ]
)


class SentencePieceModel:
    """Lookup tables built from a serialized SentencePiece model.

    Attributes:
        library: The ``SentencePieceProcessor`` for the model.
        word_library: A processor with normalization disabled, for text that is already normalized.
        merges: The BPE merge rules and their priorities.
        inseparable: Whether a piece or character can span a byte pair, indexed by the pair as a little-endian uint16.
        byte_ids: The token id for each byte value, or None if the model has no byte fallback.
        surfaces: The decoded bytes for each token id, followed by each id's variant for the start of a text.
        opens: Whether each token id ends start-of-text handling, so that later tokens keep their leading space.
    """

    def __init__(self, content: bytes) -> None:
        self.library = SentencePieceProcessor(model_proto=content)
        model_fields = _fields(content)
        self.kinds = piece_types = np.array(
            [
                _get_proto_field(piece, _PIECE_TYPE, _NORMAL)
                for piece in model_fields[_PIECES]
            ]
        )
        if (
            _get_proto_field(b"".join(model_fields[_TRAINER]), _MODEL_TYPE, None)
            != _MERGE_TYPE
        ):
            raise ValueError("the model isn't of the merge type (BPE)")
        denormalizer_rules = _get_proto_field(
            b"".join(model_fields[_DENORMALIZER]), _RULES, b""
        )
        if denormalizer_rules or not set(piece_types) <= {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise ValueError(
                "models with user-defined pieces, unused pieces or denormalization aren't supported"
            )
        self.word_library = SentencePieceProcessor(
            model_proto=content + _IDENTITY_NORMALIZER_SPEC
        )
        self.is_byte = piece_types == _BYTE
        self.is_control = piece_types == _CONTROL

        pieces = self.library.id_to_piece(list(range(len(piece_types))))
        normal_vocab = {
            pieces[token_id]: token_id
            for token_id in np.flatnonzero(piece_types == _NORMAL).tolist()
        }
        self.merges = BpeMergeTable(
            normal_vocab, self.library.get_score(list(range(len(piece_types))))
        )
        byte_ids = self.library.piece_to_id(
            [f"<0x{value:02X}>" for value in range(256)]
        )
        self.byte_ids = np.array(byte_ids, np.int32) if self.is_byte.any() else None

        data, offsets = get_bytes_and_offsets(pa.array(list(normal_vocab), pa.string()))
        self.inseparable = np.arange(2**16) >> 14 == 0b10
        self.inseparable[np.delete(byte_pairs(data), offsets[1:-1] - 1)] = True

        regular_surfaces = [
            piece.replace(SPACE_MARKER, " ").encode() for piece in pieces
        ]
        decoded_pieces = self.library.decode(
            [[token_id] for token_id in range(len(piece_types))], num_threads=1
        )
        initial_surfaces = [text.encode() for text in decoded_pieces]
        for token_id in np.flatnonzero(piece_types != _NORMAL):
            surface = (
                bytes.fromhex(pieces[token_id][3:5])
                if self.is_byte[token_id]
                else initial_surfaces[token_id]
            )
            initial_surfaces[token_id] = regular_surfaces[token_id] = surface
        self.surfaces = pa.array(regular_surfaces + initial_surfaces, pa.large_binary())
        trims_spaces = _get_proto_field(
            b"".join(model_fields[_NORMALIZER]), _TRIM_SPACES, True
        )
        self.opens = (
            np.array([bool(surface) for surface in initial_surfaces])
            if trims_spaces
            else ~self.is_control
        )

    def __len__(self) -> int:
        return len(self.kinds)


@lru_cache(maxsize=1)
def load_model(content: bytes) -> SentencePieceModel:
    """Load a model from its serialized bytes, caching it per worker."""
    return SentencePieceModel(content)


def byte_pairs(data: np.ndarray) -> np.ndarray:
    """Return every pair of adjacent bytes as a little-endian uint16."""
    return np.ndarray(
        max(len(data) - 1, 0), "<u2", np.append(data, np.uint8([0, 0])), strides=(1,)
    )


def _get_proto_field(message: bytes, field_number: int, default: object) -> object:
    return (_fields(message)[field_number] or [default])[-1]


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of values by field number. Varints become ints; the rest stay as bytes."""
    stream = BytesIO(message)
    fields = defaultdict(list)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        fields[field_number].append(
            stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
            if wire_type
            else read_varint()
        )
    return fields
