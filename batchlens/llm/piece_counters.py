"""Token counters for tokenizers that encode each pre-token independently, so counts are additive."""

from __future__ import annotations

import re
from typing import Protocol

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from batchlens.llm.byte_bpe import ByteLevelBpe
from batchlens.llm.text import CodePoints, Tokens, split_on_whitespace

# Irregular whitespace and a full-width letter, to detect how a tokenizer normalises its input.
_PROBE_TEXT = " One  \N{FULLWIDTH LATIN CAPITAL LETTER T}wo,\tthree \n four "


class PieceCounter(Protocol):
    def pre_tokens(self, texts: pa.Array) -> Tokens:
        """Split texts at boundaries that no piece can span."""

    def count_pieces(self, pre_tokens: list[str]) -> list[int]:
        """Return the number of ids the underlying tokenizer produces for each pre-token."""


def load_piece_counter(tokenizer_file: str) -> PieceCounter:
    """Load a counter from a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file."""
    if str(tokenizer_file).endswith(".model"):
        return _SentencePieceCounter(
            SentencePieceProcessor(model_file=str(tokenizer_file))
        )
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    if isinstance(tokenizer.pre_tokenizer, ByteLevel):
        return ByteLevelBpe(tokenizer_file)
    return _WhitespacePieceCounter(tokenizer)


class _SentencePieceCounter:
    """Counts pieces per word, including leading spaces. The model prepends a space to each text."""

    def __init__(self, model: SentencePieceProcessor):
        pieces = map(model.id_to_piece, range(model.vocab_size()))
        spans_words = any(re.search("[^▁]▁", piece) for piece in pieces)
        if spans_words or model.normalize(_PROBE_TEXT) != f" {_PROBE_TEXT}".replace(
            " ", "▁"
        ):
            raise ValueError(
                "this model normalises texts or has pieces that span words"
            )
        self._model = model

    def pre_tokens(self, texts: pa.Array) -> Tokens:
        code_points = CodePoints([text and f" {text}" for text in texts.to_pylist()])
        is_space = np.isin(code_points.points, [ord(" "), ord("▁")])
        word_ends = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
        return code_points.cut(np.union1d(word_ends, code_points.bounds))

    def count_pieces(self, pre_tokens: list[str]) -> list[int]:
        return [
            max(len(self._model.encode(pre_token[1:])), 1) for pre_token in pre_tokens
        ]


class _WhitespacePieceCounter:
    """Counts pieces for tokenizers that discard whitespace between words."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        if self._ids(_PROBE_TEXT) != [
            token for word in _PROBE_TEXT.split() for token in self._ids(word)
        ]:
            raise ValueError("this tokenizer doesn't encode each word on its own")

    def pre_tokens(self, texts: pa.Array) -> Tokens:
        return split_on_whitespace(texts)

    def count_pieces(self, pre_tokens: list[str]) -> list[int]:
        return [len(self._ids(pre_token)) for pre_token in pre_tokens]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids
