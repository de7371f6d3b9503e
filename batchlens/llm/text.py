"""Size-bounded text batching and vectorized tokenization."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct

from batchlens.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    get_list_offsets,
    get_run_offsets,
)

# Limits task memory: intermediate arrays are tens of times larger than the input text slice.
SLICE_BYTES = 2 << 20

_WORD, _MARK, _BLANK = 1, 2, 3


def sanitize_text(column: str = "text") -> Column:
    """Return ``column`` as valid UTF-8 aliased to ``text``, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias("text")


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with roughly ``SLICE_BYTES`` of ``text`` each."""
    for batch in batches:
        offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        for start, end in pairwise(get_run_offsets(offsets // SLICE_BYTES)):
            yield batch.slice(start, end - start)


def map_texts(
    func: Callable[[pa.RecordBatch], pa.Array], result_type: str, *columns: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to each slice of ``columns``, which must include ``text``."""

    @arrow_udf(result_type)
    def map_slices(rows: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, slice_batches(map(pa.RecordBatch.from_struct_array, rows)))

    return map_slices(struct(*columns))


def xxh64(values: pa.Array, seed: int = 0) -> np.ndarray:
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(seed)), np.uint64, len(values)
    )


class Tokens(NamedTuple):
    """A flat array of tokens for a batch of texts, with the offsets that delimit each text."""

    values: pa.Array
    bounds: np.ndarray

    def where(self, mask: np.ndarray) -> Tokens:
        return Tokens(
            self.values.filter(mask), np.searchsorted(np.flatnonzero(mask), self.bounds)
        )

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the tokens, returning the distinct values and each token's index."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        dictionary, indices = self.distinct()
        return xxh64(dictionary)[indices]


class CodePoints:
    """A batch of texts concatenated into a single array of code points."""

    def __init__(self, texts: list[str]):
        self.text = "".join(texts)
        self.bounds = sizes_to_offsets([len(text) for text in texts])
        self.points = np.frombuffer(self.text.encode("utf-32-le"), "<u4")

    def cut(self, offsets: np.ndarray) -> Tokens:
        """Split into tokens at ascending ``offsets``, which must include every text boundary."""
        data = self.text.encode()
        is_first_byte = np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80
        values = to_binary_array(data, np.flatnonzero(is_first_byte)[offsets]).view(
            pa.large_string()
        )
        return Tokens(values, np.searchsorted(offsets, self.bounds))


class CharacterClassTable:
    """A lazily populated lookup table from code points to small positive class ids."""

    def __init__(self, classify: Callable[[str], int]):
        self._kind_of = classify
        self._table: np.ndarray | None = None

    def of(self, code_points: np.ndarray) -> np.ndarray:
        if self._table is None:
            self._table = np.zeros(sys.maxunicode + 1, np.uint8)
        classes = self._table.take(code_points)
        if classes.all():
            return classes
        for code_point in np.flatnonzero(np.bincount(code_points[classes == 0])):
            self._table[code_point] = self._kind_of(chr(code_point))
        return self._table.take(code_points)


def split_on_whitespace(texts: pa.Array) -> Tokens:
    """Split texts on ASCII whitespace into non-empty tokens, without normalizing them."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = Tokens(word_lists.flatten(), get_list_offsets(word_lists))
    return words.where(pc.binary_length(words.values).to_numpy() > 0)


class TermSplitter:
    """Splits texts into alphanumeric runs and, optionally, runs of punctuation and symbols."""

    def __init__(self, keep_marks: bool):
        self._last_kept = _MARK if keep_marks else _WORD
        self._kinds = CharacterClassTable(_classify_character)

    def split(self, texts: list[str]) -> Tokens:
        characters = CodePoints(texts)
        classes = self._kinds.of(characters.points)
        is_boundary = np.zeros(len(classes) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[characters.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        return characters.cut(offsets).where(classes[offsets[:-1]] <= self._last_kept)


def _classify_character(character: str) -> int:
    if character.isspace():
        return _BLANK
    return _WORD if unicodedata.category(character)[0] in "LMN" else _MARK
