"""Test the distribution, reproducibility and round-trip decoding of sampled segmentations."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from batchlens.llm import queries
from batchlens.llm.piece_lattice import PieceVocabulary
from batchlens.llm.piece_sampling import decode_pieces, sample_pieces
from tests.llm.corpus import generate_edge_case_documents, generate_text, table
from tests.support import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def model_file() -> str:
    return queries.tokenizer_path(queries.SENTENCEPIECE_FILE)


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def vocabulary(model_file) -> PieceVocabulary:
    return PieceVocabulary(model_file)


def enumerate_segmentations(
    processor: SentencePieceProcessor, text: str
) -> Iterator[tuple[int, ...]]:
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if (piece_id := processor.piece_to_id(text[:end])) != processor.unk_id():
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(processor, text[end:])
            )


@pytest.mark.parametrize("alpha", [0.0, 0.2, 0.5])
def test_samples_match_enumerated_distribution(vocabulary, library, alpha):
    paths = list(enumerate_segmentations(library, "▁rain▁rain"))
    weights = np.exp(
        [alpha * vocabulary.log_probabilities[list(path)].sum() for path in paths]
    )
    num_samples = 40_000
    samples = vocabulary.sample(
        pa.array(["rain rain"] * num_samples), np.arange(num_samples) << 20, alpha
    )
    counts = Counter(map(tuple, samples.to_pylist()))
    assert set(counts) <= set(paths)
    for path, expected in zip(paths, num_samples * weights / weights.sum()):
        assert abs(counts[path] - expected) <= 5 * np.sqrt(expected) + 3


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text(max_size=15) | st.text(" ▁a\n中", max_size=20), min_size=1, max_size=5
    )
)
def test_sampling_round_trips_and_is_independent_of_other_rows(
    vocabulary, library, texts
):
    seeds = np.arange(len(texts)) << 32
    ids = vocabulary.sample(pa.array(texts), seeds, 0.1)
    assert [data.decode() for data in vocabulary.decode(ids).to_pylist()] == texts
    assert [library.decode(row) for row in ids.to_pylist()] == texts
    assert vocabulary.sample(pa.array(texts[-1:]), seeds[-1:], 0.1)[0] == ids[-1]


def test_edge_case_rows_round_trip(spark, model_file):
    docs = [
        *generate_edge_case_documents(long_words=450_000),
        (60, " " * 2_000_000 + "x" * 2_000_000),
    ]
    encoded_df = sample_pieces(table(spark, docs), model_file)
    decoded_df = encoded_df.select(
        "doc_id", decode_pieces(col("piece_ids"), model_file), "lossless"
    )
    assert_same_rows(decoded_df, [(doc_id, text or "", True) for doc_id, text in docs])


def test_sampling_depends_only_on_key_and_seed(spark, model_file):
    docs_df = table(spark, [(doc_id, generate_text(0, 200)) for doc_id in range(6)])
    baseline = rows_of(sample_pieces(docs_df, model_file))
    assert_same_rows(sample_pieces(docs_df.repartition(1), model_file), baseline)
    reseeded = rows_of(sample_pieces(docs_df, model_file, seed=1))
    assert len({tuple(row[1]) for row in baseline + reseeded}) == 12


def test_decode_handles_nulls_special_tokens_and_invalid_utf8(
    spark, model_file, library
):
    word_id = library.piece_to_id("▁rain")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [library.bos_id(), word_id, library.eos_id()],
        [word_id, None],
        [lead_byte_id],
    ]
    df = spark.createDataFrame(
        pa.table({"ids": pa.array(id_lists, pa.list_(pa.int32()))})
    )
    decoded = [
        text for (text,) in rows_of(df.select(decode_pieces(col("ids"), model_file)))
    ]
    assert decoded == [None, "", "rain", "rain ⁇ ", "\ufffd"]
