"""Simple-8b word-aligned encoding of unsigned integers (Anh and Moffat, 2010).

The top 4 bits of each 64-bit word are a selector that determines how many values are packed into
the other 60, starting from the least significant bit. Values are encoded in word-aligned blocks, so
each block can be decoded independently. A value too large for the stream's typical bit width is
*escaped*: its slot holds a marker and the value is stored in a separate array, so it doesn't force
neighbouring values into wider slots.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from batchlens.llm.arrays import sizes_to_offsets

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

BLOCK_VALUES = 2048

_SELECTOR_SHIFT = np.uint64(60)
_HEADER_WORDS = 4


@dataclass(frozen=True)
class PackedIntegers:
    """An encoded stream. The offset arrays locate each block's first word and first escape."""

    size: int
    block_values: int
    marker: int
    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray

    def decode(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Decode the values in ``[start, end)``, reading only the blocks that contain them."""
        end = self.size if end is None else end
        start_block = start // self.block_values
        end_block = -(-end // self.block_values)
        values = _unpack_words(
            self.words[self.word_offsets[start_block] : self.word_offsets[end_block]]
        )
        escapes = self.escapes[
            self.escape_offsets[start_block] : self.escape_offsets[end_block]
        ]
        values[values == self.marker] = escapes
        return values[start - start_block * self.block_values :][: end - start]

    def to_bytes(self) -> bytes:
        """Serialize the header, offsets and packed data as little-endian 64-bit words.

        The header holds the size, block size, marker and bytes per escape. Escaped values are
        appended at their own byte width.
        """
        header = [self.size, self.block_values, self.marker, self.escapes.itemsize]
        sections = (header, self.word_offsets, self.escape_offsets, self.words)
        escapes = self.escapes.astype(f"<u{self.escapes.itemsize}").tobytes()
        return (
            b"".join(np.asarray(section, "<u8").tobytes() for section in sections)
            + escapes
        )

    @classmethod
    def from_bytes(cls, data: bytes | memoryview) -> PackedIntegers:
        words = np.frombuffer(data, "<u8", len(data) // 8)
        size, block_values, marker, escape_bytes = words[:_HEADER_WORDS].tolist()
        codes_start = _HEADER_WORDS + 2 * (-(-size // block_values) + 1)
        word_offsets, escape_offsets = (
            words[_HEADER_WORDS:codes_start].astype(np.int64).reshape(2, -1)
        )
        escapes_start = codes_start + word_offsets[-1]
        escapes = np.frombuffer(
            data, f"<u{escape_bytes}", escape_offsets[-1], 8 * escapes_start
        )
        codes = words[codes_start:escapes_start]
        return cls(
            size, block_values, marker, word_offsets, escape_offsets, codes, escapes
        )


def pack(values: np.ndarray, block_values: int = BLOCK_VALUES) -> PackedIntegers:
    """Encode an array of unsigned integers of up to 64 bits."""
    escape_type = np.min_scalar_type(values.max(initial=0))
    marker = _choose_escape_marker(values, escape_type.itemsize)
    escape_indices = np.flatnonzero(values >= marker)
    slots = values.copy()
    if len(escape_indices):
        slots[escape_indices] = marker

    selectors = _choose_selectors(slots, block_values)
    block_offsets = np.append(np.arange(0, len(values), block_values), len(values))
    starts = _find_word_starts(selectors, block_offsets)
    return PackedIntegers(
        size=len(values),
        block_values=block_values,
        marker=marker,
        word_offsets=np.searchsorted(starts, block_offsets),
        escape_offsets=np.searchsorted(escape_indices, block_offsets),
        words=_pack_words(slots, starts, selectors[starts]),
        escapes=values[escape_indices].astype(escape_type),
    )


def _choose_escape_marker(values: np.ndarray, escape_bytes: int) -> int:
    """Choose the marker that minimizes the estimated encoded size.

    The candidates are the maximum values of the four widest slots.
    """
    sizes = {}
    for count, width in zip(COUNTS[-4:].tolist(), WIDTHS[-4:].tolist()):
        marker = (1 << width) - 1
        sizes[marker] = 8 * len(values) / count + escape_bytes * np.count_nonzero(
            values >= marker
        )
    return min(sizes, key=sizes.get)


def _choose_selectors(values: np.ndarray, block_values: int) -> np.ndarray:
    """For each start position, choose the selector that packs the most values within the block."""
    n_blocks = -(-len(values) // block_values)
    # Find the densest selector for each value alone. Words must not extend into block padding.
    densest = np.full(n_blocks * block_values, len(COUNTS), np.uint8)
    densest[: len(values)] = 0
    for width in WIDTHS[:-1].tolist():
        densest[: len(values)] += values >= 1 << width
    padding = ((0, 0), (0, COUNTS[0]))
    densest = np.pad(
        densest.reshape(n_blocks, block_values), padding, constant_values=len(COUNTS)
    )

    selectors = np.full((n_blocks, block_values), len(COUNTS) - 1, np.uint8)
    widest = densest[:, :block_values].copy()
    for selector in reversed(range(len(COUNTS) - 1)):
        for lookahead in range(COUNTS[selector + 1], COUNTS[selector]):
            np.maximum(
                widest, densest[:, lookahead : lookahead + block_values], out=widest
            )
        fits = widest <= selector
        if not fits.any():
            break
        selectors -= fits
    return selectors.ravel()[: len(values)]


def _find_word_starts(selectors: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Find the start index of each greedily packed word, vectorized across blocks."""
    is_start = np.zeros(len(selectors), bool)
    positions = block_offsets[:-1]
    ends = block_offsets[1:]
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        positions, ends = positions[positions < ends], ends[positions < ends]
    return np.flatnonzero(is_start)


def _pack_words(
    values: np.ndarray, starts: np.ndarray, selectors: np.ndarray
) -> np.ndarray:
    words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        offsets = starts[word_indices]
        packed = words[word_indices]
        for slot in range(COUNTS[selector]):
            packed |= values[offsets + slot].astype(np.uint64) << np.uint64(
                slot * WIDTHS[selector]
            )
        words[word_indices] = packed
    return words


def _unpack_words(words: np.ndarray) -> np.ndarray:
    selectors = (words >> _SELECTOR_SHIFT).astype(np.int64)
    offsets = sizes_to_offsets(COUNTS[selectors])
    values = np.empty(offsets[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        starts = offsets[word_indices]
        payload = words[word_indices]
        width = int(WIDTHS[selector])
        for slot in range(COUNTS[selector]):
            values[starts + slot] = (payload >> np.uint64(slot * width)) & np.uint64(
                2**width - 1
            )
    return values
