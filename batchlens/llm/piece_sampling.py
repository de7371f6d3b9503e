"""Sampling and decoding of SentencePiece segmentations for subword regularisation."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    size,
    when,
    xxhash64,
)

from batchlens.llm.piece_lattice import PieceVocabulary
from batchlens.llm.text import map_texts, sanitize_text


def sample_pieces(
    docs: DataFrame, model_file: str, alpha: float = 0.5, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``piece_ids``, ``n_pieces`` and ``lossless`` per row, without a shuffle.

    Ids are sampled from all segmentations of the text by forward filtering and backward sampling.
    Piece boundaries are only forced in unbroken runs of over 4,096 bytes. An ``alpha`` of 0 samples
    uniformly, and large values approach the most likely segmentation. The sample depends only on
    ``seed``, ``doc_id`` and the text, so it is deterministic across repartitioning and retries; use
    a new seed for each epoch. ``lossless`` indicates whether decoding the ids reproduced the text
    byte for byte.

    Empty texts have no pieces. Duplicate rows get identical ids, and a null ``doc_id`` is seeded
    like any other value.
    """
    if not 0 <= alpha <= 20:
        raise ValueError("alpha must lie between 0 and 20")
    vocabulary = PieceVocabulary(model_file)

    def encode(batch: pa.RecordBatch) -> pa.Array:
        ids = vocabulary.sample(batch["text"], batch["seed"].to_numpy(), alpha)
        lossless = pc.equal(
            vocabulary.decode(ids), batch["text"].cast(pa.large_binary())
        )
        return pa.StructArray.from_arrays([ids, lossless], ["piece_ids", "lossless"])

    row_seed = xxhash64(lit(seed).cast("long"), col("doc_id").cast("long")).alias(
        "seed"
    )
    sampled = map_texts(
        encode, "piece_ids array<int>, lossless boolean", sanitize_text(), row_seed
    )
    n_pieces = size("drawn.piece_ids").cast("long").alias("n_pieces")
    encoded_df = docs.select("doc_id", sampled.alias("drawn"))
    return encoded_df.select("doc_id", "drawn.piece_ids", n_pieces, "drawn.lossless")


def decode_pieces(piece_ids: Column, model_file: str) -> Column:
    """Decode an array of piece ids to text, returning null for a null array.

    Control pieces decode to an empty string. Null and out-of-vocabulary ids decode to the unknown
    piece, and fallback bytes that are not valid UTF-8 become U+FFFD.
    """
    vocabulary = PieceVocabulary(model_file)

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists).cast(pa.binary())

    return when(
        piece_ids.isNotNull(), make_valid_utf8(decode(piece_ids).cast("string"))
    )
