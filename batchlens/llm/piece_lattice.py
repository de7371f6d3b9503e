"""A SentencePiece vocabulary as a lattice to draw segmentations from (Kudo, 2018)."""

from __future__ import annotations

from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from batchlens.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_bytes_and_offsets,
    get_list_offsets,
    offsets_to_row_indices,
    get_run_offsets,
    splitmix64,
)
from batchlens.llm.text import Tokens

# How SentencePiece writes a space inside a piece.
_SPACE_SIGN = "▁"

# The log weight of a fallback byte: so low that one is drawn only where no pieces would do.
_FALLBACK_WEIGHT = -1000.0

# A run like "aaaa…" that pieces could span without end is cut after every so many bytes.
MAX_SEGMENT_BYTES = 4096


class _Lattice(NamedTuple):
    """The pieces that can end at each node. Node ``i`` follows byte ``i - 1``; 0 is any start."""

    first_edge: np.ndarray
    source: np.ndarray
    piece: np.ndarray
    length: np.ndarray
    chance: np.ndarray


class PieceVocabulary:
    """The pieces of a SentencePiece model with byte fallback, as arrays that travel with tasks.

    A unigram model's scores are log probabilities. A BPE model has only ranks, which Zipf's law
    turns into probabilities. Texts are not normalised, so that decoding gives them back exactly.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=str(model_file))
        ids = range(model.vocab_size())
        self._is_fallback = np.array([model.is_byte(i) for i in ids])
        if self._is_fallback.sum() != 256:
            raise ValueError(
                f"{model_file} has no byte fallback, so it can't encode every text"
            )
        special = [
            model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
            for i in ids
        ]
        ordinary = np.flatnonzero(~(self._is_fallback | special))
        surfaces = [_piece_to_bytes(model, i) for i in ids]

        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._unknown_id = model.unk_id()
        self._adds_space = model.encode("a", out_type=str)[0].startswith(_SPACE_SIGN)
        self.log_probabilities = np.zeros(len(ids))
        scores = np.array([model.get_score(i) for i in ordinary.tolist()])
        self.log_probabilities[ordinary] = _as_log_probabilities(scores)
        usable = [*np.flatnonzero(self._is_fallback), *ordinary]
        self._build_trie({surfaces[i]: i for i in usable})

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.ListArray:
        """One segmentation per text, drawn in proportion to its probability to the power ``alpha``.

        The lattice falls apart wherever no piece holds both neighbouring bytes. Forward sums are
        computed once per distinct stretch between such places; every occurrence is then sampled
        backwards on its own, with random numbers that depend only on the seed and the position.
        """
        data, bounds = get_bytes_and_offsets(texts)
        if self._adds_space:
            starts = bounds[:-1][np.diff(bounds) > 0]
            data = np.insert(data, starts, ord(" "))
            bounds = bounds + np.searchsorted(starts, bounds)
        is_cut = np.ones(len(data) + 1, bool)
        is_cut[1:-1] = ~self._joinable.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_cut[bounds] = True
        cuts = _add_forced_splits(np.flatnonzero(is_cut))
        stretches = Tokens(to_binary_array(data, cuts), np.searchsorted(cuts, bounds))
        distinct, places = stretches.distinct()
        distinct_data, distinct_bounds = get_bytes_and_offsets(distinct)

        ending_at = np.full(len(data) + 1, -1, np.int32)
        if len(data):
            lattice = self._filter_forward(distinct_data, distinct_bounds, alpha)
            streams = (seeds - bounds[:-1])[offsets_to_row_indices(stretches.bounds)]
            _sample_backward(
                lattice, distinct_bounds[1:][places], cuts[1:], streams, ending_at
            )
        ends = np.flatnonzero(ending_at >= 0)
        return to_list_array(
            ending_at[ends], np.searchsorted(ends, bounds, side="right")
        )

    def decode(self, lists: pa.Array) -> pa.LargeBinaryArray:
        """The UTF-8 bytes that each list of ids spells. Null and foreign ids are unknown pieces."""
        ids = lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        data, bounds = get_bytes_and_offsets(self._surfaces.take(ids))
        bounds = bounds[get_list_offsets(lists)]
        if self._adds_space:
            starts = bounds[:-1][np.diff(bounds) > 0]
            starts = starts[data[starts] == ord(" ")]
            data = np.delete(data, starts)
            bounds = bounds - np.searchsorted(starts, bounds)
        return to_binary_array(data, bounds)

    def _build_trie(self, pieces: dict[bytes, int]) -> None:
        """Trie node ``i + 1`` is reached by step ``i``, which is its parent * 256 + a byte."""
        prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._steps = np.array(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        self._piece_at = np.array(
            [pieces.get(prefix, -1) for prefix in prefixes], np.int32
        )
        self._joinable = np.zeros(1 << 16, bool)
        self._joinable[[p[-2] << 8 | p[-1] for p in prefixes if len(p) > 1]] = True

    def _matches(self, data: np.ndarray, limits: np.ndarray) -> list[np.ndarray]:
        """End, length and id of every piece that starts at a byte and ends by its limit."""
        found = []
        at = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        for length in count(1):
            if not len(at):
                return [np.concatenate(column) for column in zip(*reversed(found))]
            wanted = node << 8 | data[at]
            step = np.minimum(
                np.searchsorted(self._steps, wanted), len(self._steps) - 1
            )
            exists = self._steps[step] == wanted
            at, node = at[exists] + 1, step[exists] + 1
            is_piece = self._piece_at[node] >= 0
            lengths = np.full(is_piece.sum(), length, np.int16)
            found.append((at[is_piece], lengths, self._piece_at[node[is_piece]]))
            goes_on = at < limits[at - 1]
            at, node = at[goes_on], node[goes_on]

    def _filter_forward(
        self, data: np.ndarray, bounds: np.ndarray, alpha: float
    ) -> _Lattice:
        """Sum over all paths to each node, for all stretches side by side."""
        owners = offsets_to_row_indices(bounds)
        end, length, piece = self._matches(data, bounds[1:][owners])
        depth = end - bounds[owners[end - 1]]
        order = np.argsort(depth * (len(data) + 1) + end, kind="stable")
        end = end[order]
        length = length[order]
        piece = piece[order]
        depth = depth[order]
        source = np.where(length == depth, 0, end - length)

        weights = np.where(
            self._is_fallback, _FALLBACK_WEIGHT, alpha * self.log_probabilities
        )
        through = weights[piece]
        edges = get_run_offsets(end)
        nodes = end[edges[:-1]]
        forward = np.zeros(len(data) + 1)
        for first, last in pairwise(get_run_offsets(depth[edges[:-1]]).tolist()):
            level = slice(edges[first], edges[last])
            through[level] += forward[source[level]]
            sums = np.logaddexp.reduceat(
                through[level], edges[first:last] - edges[first]
            )
            forward[nodes[first:last]] = sums

        chance = np.exp(through - forward[end])
        # A node's last edge takes whatever rounding leaves over.
        chance[edges[1:] - 1] = np.inf
        first_edge = np.zeros(len(data) + 1, np.int64)
        first_edge[nodes] = edges[:-1]
        return _Lattice(first_edge, source, piece, length, chance)


def _add_forced_splits(cuts: np.ndarray) -> np.ndarray:
    long = np.flatnonzero(np.diff(cuts) > MAX_SEGMENT_BYTES)
    forced = [np.arange(cuts[at], cuts[at + 1], MAX_SEGMENT_BYTES)[1:] for at in long]
    return np.sort(np.concatenate([cuts, *forced])) if forced else cuts


def _sample_backward(
    lattice: _Lattice,
    node: np.ndarray,
    at: np.ndarray,
    stream: np.ndarray,
    ending_at: np.ndarray,
) -> None:
    """Walk all stretches from their last ``node``, and note each piece where it ends."""
    while len(node):
        edge = lattice.first_edge[node]
        rest = (splitmix64(stream + at) >> np.uint64(11)) * 2.0**-53 - lattice.chance[
            edge
        ]
        undecided = np.flatnonzero(rest >= 0)
        while len(undecided):
            edge[undecided] += 1
            rest[undecided] -= lattice.chance[edge[undecided]]
            undecided = undecided[rest[undecided] >= 0]
        ending_at[at] = lattice.piece[edge]
        node = lattice.source[edge]
        inside = np.flatnonzero(node)
        node = node[inside]
        at = (at - lattice.length[edge])[inside]
        stream = stream[inside]


def _piece_to_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes([int(piece[1:-1], 16)])
    if model.is_control(piece_id) or model.is_unknown(piece_id):
        return model.decode([piece_id]).encode()
    return piece.replace(_SPACE_SIGN, " ").encode()


def _as_log_probabilities(scores: np.ndarray) -> np.ndarray:
    if (scores != np.round(scores)).any():
        return scores
    frequencies = 1 / np.arange(1, len(scores) + 1)
    return np.log(frequencies / frequencies.sum())
