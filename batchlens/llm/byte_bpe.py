"""A byte-level BPE tokenizer that encodes each distinct pre-token once.

Byte-level BPE first splits text into *pre-tokens* (a word with its leading space, a number, a run
of punctuation or whitespace) and then merges bytes within each. A corpus has far fewer distinct
pre-tokens than words, so this module pre-tokenizes texts in batches and calls the ``tokenizers``
library only for the distinct pre-tokens.
"""

from __future__ import annotations

import re
from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from batchlens.llm.arrays import get_bytes_and_offsets
from batchlens.llm.text import CharacterClassTable, CodePoints, Tokens

_LETTER, _NUMBER, _MARK, _BLANK = 1, 2, 3, 4

# English contraction suffixes that the byte-level pre-tokenizer keeps with their apostrophe.
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")

# Size limit of the per-task cache mapping pre-tokens to token ids.
_MAX_CACHE_SIZE = 500_000


class ByteLevelBpe:
    """Tokenizer loaded from a ``tokenizers`` JSON file, serialized with the tasks that use it."""

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(str(tokenizer_file))
        if not _is_plain_byte_level(self._tokenizer):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer"
            )
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._added_ids = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        self._byte_symbols = _byte_symbols()
        longest_first = sorted(self._added_ids, key=len, reverse=True)
        self._added_token = re.compile(
            "|".join(map(re.escape, longest_first)) or r"\A(?!)"
        )
        self._kinds = CharacterClassTable(self._kind_of)
        self._known_ids: dict[str, bytes] = {}

    def pre_tokens(self, texts: pa.Array) -> Tokens:
        """Pre-tokenize texts exactly as ``tokenizers`` does. Each added token is one pre-token."""
        characters = CodePoints(texts.to_pylist())
        char_classes = self._kinds.of(characters.points)
        added_spans = [
            match.span()
            for start, end in pairwise(characters.bounds.tolist())
            for match in self._added_token.finditer(characters.text, start, end)
        ]
        # Split rules never apply across the boundary of a text or an added token.
        is_hard_boundary = np.zeros(len(char_classes) + 1, bool)
        is_hard_boundary[characters.bounds] = True
        is_hard_boundary[np.array(added_spans, np.int64)] = True

        is_split = is_hard_boundary.copy()
        class_changes = char_classes[1:] != char_classes[:-1]
        is_split[1:-1] |= class_changes & (characters.points[:-1] != ord(" "))
        # Split off the last character of a whitespace run when non-whitespace follows.
        is_split[:-2] |= (
            class_changes & (char_classes[:-1] == _BLANK) & ~is_hard_boundary[1:-1]
        )
        for match in _CONTRACTION.finditer(characters.text):
            start, end = match.span()
            if is_split[start] and not is_hard_boundary[start + 1 : end].any():
                is_split[start + 1], is_split[end] = False, True
        for start, end in added_spans:
            is_split[start + 1 : end] = False
        return characters.cut(np.flatnonzero(is_split))

    def ids_of(self, pre_tokens: list[str]) -> list[bytes]:
        """Return the token ids of each pre-token, packed as unsigned 32-bit integers."""
        tokenize = self._tokenizer.model.tokenize
        packed = []
        for pre_token in pre_tokens:
            if pre_token in self._added_ids:
                ids = [self._added_ids[pre_token]]
            else:
                symbols = (
                    pre_token.encode().decode("latin-1").translate(self._byte_symbols)
                )
                ids = [token.id for token in tokenize(symbols)]
            packed.append(array("I", ids).tobytes())
        return packed

    def count_pieces(self, pre_tokens: list[str]) -> list[int]:
        return [len(ids) // 4 for ids in self.ids_of(pre_tokens)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text's ids."""
        pre_tokens = self.pre_tokens(texts)
        distinct, inverse_indices = pre_tokens.distinct()
        distinct = distinct.to_numpy(zero_copy_only=False)
        if len(self._known_ids) > _MAX_CACHE_SIZE:
            self._known_ids.clear()
        cache_misses = [
            pre_token for pre_token in distinct if pre_token not in self._known_ids
        ]
        self._known_ids.update(zip(cache_misses, self.ids_of(cache_misses)))
        packed = pa.array(list(map(self._known_ids.get, distinct)), pa.large_binary())
        data, offsets = get_bytes_and_offsets(packed.take(inverse_indices))
        return data.view(np.uint32), offsets[pre_tokens.bounds] // 4

    def _kind_of(self, character: str) -> int:
        """Classify a character via ``tokenizers``, as its Unicode tables may not match Python's."""
        for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_MARK, "!")):
            if (
                len(self._tokenizer.pre_tokenizer.pre_tokenize_str(example + character))
                == 1
            ):
                return char_class
        return _BLANK


def _byte_symbols() -> list[str]:
    """Build the byte-to-Unicode table: printable bytes map to themselves, others to substitutes."""
    alphabet = set(ByteLevel.alphabet())
    substitutes = iter(sorted(symbol for symbol in alphabet if ord(symbol) > 255))
    return [
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    ]


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not getattr(tokenizer.model, "dropout", None)
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )
