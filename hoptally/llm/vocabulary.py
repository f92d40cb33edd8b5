"""The pieces and scores of a public SentencePiece vocabulary."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from hoptally.llm.batches import Fragments, split_texts, look_up_pairs

SPACE_MARKER = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces and their scores, with the space marker replaced by a plain space.

    With ``byte_fallback``, out-of-vocabulary characters are encoded as bytes. Without it, a run of
    such characters becomes a single unknown token.
    """

    scores: dict[str, float]
    byte_fallback: bool = True

    @classmethod
    def from_sentencepiece(cls, path: str) -> Vocabulary:
        """Load the regular pieces from a model file. Control symbols never match text."""
        model = SentencePieceProcessor(model_file=path)
        piece_ids = range(model.get_piece_size())
        special_token_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(piece_id).replace(SPACE_MARKER, " "): model.get_score(
                piece_id
            )
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_token_checks)
        }
        return cls(scores, any(map(model.is_byte, piece_ids)))

    @cached_property
    def _never_joined(self) -> np.ndarray:
        is_boundary = np.zeros((256, 256), bool)
        if self.byte_fallback:
            is_boundary[:, :0x80] = is_boundary[:, 0xC0:] = True
        else:
            is_boundary[
                :, [byte for byte in range(0x80) if chr(byte) in self.scores]
            ] = True
        piece_bytes = np.frombuffer(
            b"\xff".join(map(str.encode, self.scores)), np.uint8
        )
        is_boundary[piece_bytes[:-1], piece_bytes[1:]] = False
        return is_boundary

    def fragments(self, texts: pa.Array, max_length: int | None = None) -> Fragments:
        """Split texts at boundaries that no token can span, which all segmentations share."""
        return split_texts(
            texts, lambda data: look_up_pairs(self._never_joined, data), max_length
        )
