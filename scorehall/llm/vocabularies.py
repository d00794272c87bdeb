"""Load public tokenizer files. The files are only required on the driver."""

import os
from pathlib import Path
from typing import NamedTuple

import sentencepiece

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# SentencePiece encodes spaces as this character.
_SPACE_MARK = "\u2581"
# Used to detect normalisation: every SentencePiece normalisation rule changes this text.
_NORMALIZATION_PROBE = "  A\ufb01 \t"


class PieceVocabulary(NamedTuple):
    """A SentencePiece vocabulary, with the whitespace marker replaced by a plain space.

    Attributes:
        size: Vocabulary size, including byte and control tokens.
        ids: Mapping from text piece to token id.
        scores: Score of each token id. Pieces with higher scores are merged first.
        byte_ids: Byte fallback token ids for bytes 0 to 255, or empty if the model has none.
        keeps_text: Whether normalisation leaves text unchanged apart from prepending a space.
    """

    size: int
    ids: dict[str, int]
    scores: list[float]
    byte_ids: list[int]
    keeps_text: bool


def resolve_tokenizer_path(path: str | None, default_name: str) -> Path:
    """Return `path` if given, otherwise `default_name` under the TOKENIZER_DIR directory."""
    if path:
        return Path(path)
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of {default_name}, or set TOKENIZER_DIR to its folder"
        )
    return Path(os.environ["TOKENIZER_DIR"], default_name)


def load_piece_vocabulary(model_path: str | None = None) -> PieceVocabulary:
    """Load the vocabulary from a SentencePiece model file."""
    model = sentencepiece.SentencePieceProcessor(
        str(resolve_tokenizer_path(model_path, PIECE_MODEL))
    )
    token_ids = range(model.get_piece_size())
    special_token_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    piece_to_id = {
        model.id_to_piece(token_id).replace(_SPACE_MARK, " "): token_id
        for token_id in token_ids
        if not any(is_special(token_id) for is_special in special_token_checks)
    }
    return PieceVocabulary(
        size=len(token_ids),
        ids=piece_to_id,
        scores=[model.get_score(token_id) for token_id in token_ids],
        byte_ids=sorted(filter(model.is_byte, token_ids), key=model.id_to_piece),
        keeps_text=model.normalize(_NORMALIZATION_PROBE).replace(_SPACE_MARK, " ")
        == f" {_NORMALIZATION_PROBE}",
    )
