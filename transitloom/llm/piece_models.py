"""Parse a SentencePiece model file and convert it to a Hugging Face ``tokenizers`` tokenizer."""

from __future__ import annotations

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from transitloom.llm.tasks.pieces import SPACE_MARKER

# Later protobuf fields override earlier ones, so appending this disables a model's dummy prefix.
NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"


class Algorithm(IntEnum):
    """Model types, numbered as in the SentencePiece protobuf schema."""

    UNIGRAM = 1
    BPE = 2
    WORD = 3
    CHAR = 4


class PieceKind(IntEnum):
    """Piece types, numbered as in the SentencePiece protobuf schema."""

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
    kind: PieceKind


@dataclass(frozen=True)
class SentencePieceModel:
    """The vocabulary and the encoding and decoding settings of a SentencePiece model."""

    algorithm: Algorithm
    pieces: list[Piece]
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> SentencePieceModel:
        """Parse a serialized model. Field numbers and defaults follow the public protobuf schema.

        Raises:
            ValueError: The model uses a feature that can't be converted with identical results.
        """
        root = _parse_fields(content)
        trainer, normalizer = (
            _parse_scalar_fields(b"".join(root[field_number]))
            for field_number in (2, 3)
        )
        model = cls(
            algorithm=Algorithm(trainer.get(3, 1)),
            pieces=[_parse_piece(_parse_scalar_fields(entry)) for entry in root[1]],
            byte_fallback=bool(trainer.get(35, False)),
            unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
            character_map=normalizer.get(2, b""),
            adds_prefix=bool(normalizer.get(3, True)),
            squeezes_spaces=bool(normalizer.get(4, True)),
        )
        if model.algorithm not in (Algorithm.UNIGRAM, Algorithm.BPE):
            raise ValueError(f"{model.algorithm.name} models are not supported.")
        if trainer.get(24, False) or not normalizer.get(5, True):
            raise ValueError(
                "Only models that mark spaces at the start of pieces are supported."
            )
        if any(
            piece.kind in (PieceKind.USER_DEFINED, PieceKind.UNUSED)
            for piece in model.pieces
        ):
            raise ValueError("User-defined and unused pieces are not supported.")
        return model

    def word_separator(self) -> str | None:
        """Return a control character that no piece contains, if words can be encoded separately.

        That requires a model with no normalization, with byte fallback, and with no piece that
        spans a word boundary. Otherwise, return None.
        """
        spans_words = any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )
        if (
            spans_words
            or self.character_map
            or self.squeezes_spaces
            or not self.byte_fallback
        ):
            return None
        used_chars = set("".join(piece.text for piece in self.pieces))
        return min(set(map(chr, range(1, 32))) - used_chars, default=None)

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""
        decoder_by_kind = {
            PieceKind.NORMAL: lambda text: text.replace(SPACE_MARKER, " ").encode(),
            PieceKind.UNKNOWN: lambda _: self.unknown_surface.encode(),
            PieceKind.CONTROL: lambda _: b"",
            PieceKind.BYTE: lambda text: bytes([int(text[1:-1], 16)]),
        }
        return [decoder_by_kind[piece.kind](piece.text) for piece in self.pieces]

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that produces the same token ids, for direct use or for export."""
        tokenizer = Tokenizer(self._segmenter())
        prefix = [normalizers.Prepend(" ")] if self.adds_prefix else []
        tokenizer.normalizer = normalizers.Sequence([*self._cleaning(), *prefix])
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            SPACE_MARKER, "never", split=False
        )
        tokenizer.decoder = decoders.Sequence(
            [
                decoders.Replace(SPACE_MARKER, " "),
                decoders.ByteFallback(),
                decoders.Fuse(),
                decoders.Strip(" ", left=int(self.adds_prefix)),
            ]
        )
        return tokenizer

    def _cleaning(self) -> list[normalizers.Normalizer]:
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeezes_spaces:
            steps.append(normalizers.Replace(Regex(" {2,}"), " "))
            steps.append(normalizers.Replace(Regex(rf"\A |[ {SPACE_MARKER}]+\z"), ""))
        return steps

    def _segmenter(self) -> models.Model:
        unk_id = [piece.kind for piece in self.pieces].index(PieceKind.UNKNOWN)
        if self.algorithm is Algorithm.UNIGRAM:
            # Pre-tokenized text has no spaces, so a leading space stops special pieces matching it.
            is_special = (PieceKind.UNKNOWN, PieceKind.CONTROL).__contains__
            vocab = [
                (" " * is_special(piece.kind) + piece.text, piece.score)
                for piece in self.pieces
            ]
            return models.Unigram(vocab, unk_id, self.byte_fallback)
        return models.BPE(
            {piece.text: token_id for token_id, piece in enumerate(self.pieces)},
            self._merges(),
            unk_token=self.pieces[unk_id].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )

    def _merges(self) -> list[tuple[str, str]]:
        """Return the BPE merges: all pairs of pieces that form another, highest score first.

        SentencePiece breaks ties by position, so the leftmost piece keeps growing. Ranking longer
        left parts first reproduces that behaviour for runs of spaces, where scores tie.
        """
        scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind is PieceKind.NORMAL
        }
        ranked = sorted(
            (-score, -split, text[:split], text[split:])
            for text, score in scores.items()
            for split in range(1, len(text))
            if text[:split] in scores and text[split:] in scores
        )
        return [(left, right) for _, _, left, right in ranked]


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(2, bytes(4)))
    return Piece(fields[1].decode(), score, PieceKind(fields.get(3, 1)))


def _parse_scalar_fields(message: bytes) -> dict:
    return {
        field_number: values[-1]
        for field_number, values in _parse_fields(message).items()
    }


def _parse_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: varints as ints, the rest as bytes."""
    stream = BytesIO(message)
    fields = defaultdict(list)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            fields[field_number].append(_read_varint(stream))
        elif wire_type in (1, 2, 5):
            fields[field_number].append(
                stream.read({1: 8, 5: 4}.get(wire_type) or _read_varint(stream))
            )
        else:
            raise ValueError("This is not a SentencePiece model.")
    return fields


def _read_varint(stream: BytesIO) -> int:
    value = shift = 0
    while byte := stream.read(1):
        value |= (byte[0] & 0x7F) << shift
        shift += 7
        if byte[0] < 0x80:
            return value
    raise ValueError("The SentencePiece model is cut off.")
