"""Test token counts and token files against the tokenizers library."""

from __future__ import annotations

import zlib
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from batchlens.llm import queries
from batchlens.llm.byte_bpe import ByteLevelBpe
from batchlens.llm.simple8b import COUNTS, WIDTHS, PackedIntegers, pack
from batchlens.llm.token_counts import count_tokens
from batchlens.llm.token_files import Shard, read_token_files, write_token_files
from tests.llm.corpus import (
    generate_edge_case_documents,
    generate_text,
    read_table_rows,
    table,
)
from tests.support import assert_same_rows, rows_of

FRAGMENTS = [
    *" \n\t'sdtrevlm1!é中\u00a0\u0085\x1c٣",
    "<|endoftext|>",
    "<|",
    "  ",
    "'ll",
]
FRAGMENTS.append("\N{TANGSA DIGIT ZERO}")
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(
    max_size=12
)


@pytest.fixture(scope="module")
def bpe_file() -> str:
    return queries.tokenizer_path(queries.BYTE_BPE_FILE)


@pytest.fixture(scope="module")
def bpe(bpe_file) -> ByteLevelBpe:
    return ByteLevelBpe(bpe_file)


@pytest.fixture(scope="module")
def library_ids(bpe_file):
    tokenizer = Tokenizer.from_file(bpe_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=600, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_pre_token_encoding_matches_tokenizers_library(bpe, library_ids, texts):
    ids, offsets = bpe.encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(library_ids, texts)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        ByteLevelBpe(queries.tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize("broadcast_bytes", [0, 2000, 1 << 24])
def test_token_counts_are_independent_of_broadcast_size(
    spark, bpe_file, library_ids, broadcast_bytes
):
    docs = generate_edge_case_documents()
    expected = [
        (i, len((text or "").encode()), len(library_ids(text))) for i, text in docs
    ]
    assert_same_rows(
        count_tokens(table(spark, docs), bpe_file, broadcast_bytes), expected
    )


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "word_bpe_49k.json"])
def test_count_tokens_supports_other_tokenizer_types(spark, name):
    path = queries.tokenizer_path(name)
    docs = generate_edge_case_documents()
    if name.endswith(".model"):
        encode = SentencePieceProcessor(model_file=path).encode
    else:
        encode = partial(Tokenizer.from_file(path).encode, add_special_tokens=False)
    expected = [(doc_id, len(encode(text or ""))) for doc_id, text in docs]
    assert_same_rows(
        count_tokens(table(spark, docs), path, 2000).drop("n_bytes"), expected
    )


def test_token_counts_query_matches_library_on_sample_data(
    spark, small_dir, library_ids
):
    docs = read_table_rows(small_dir, "documents", "doc_id", "text")
    counts = [(i, len(text.encode()), len(library_ids(text))) for i, text in docs]
    expected = [(*row, row[2] > 512) for row in counts]
    assert_same_rows(queries.token_counts(spark, small_dir), expected)


@pytest.mark.parametrize("selector", range(13))
def test_each_narrow_selector_fills_one_word(selector):
    count = int(COUNTS[selector])
    width = int(WIDTHS[selector])
    packed = pack(np.full(count, (1 << width) // 2, np.uint32))
    assert (packed.words >> np.uint64(60)).tolist() == [selector]


def test_outlier_is_escaped_without_increasing_bit_width():
    packed = pack(np.array([20000, 50256, 3, 4], np.uint32))
    assert packed.words.tolist() == [
        12 << 60 | 4 << 45 | 3 << 30 | 0x7FFF << 15 | 20000
    ]
    assert packed.escapes.tolist() == [50256]


RUNS = st.tuples(st.integers(0, 64), st.integers(1, 300), st.booleans())


@settings(max_examples=200, deadline=None)
@given(st.lists(RUNS, max_size=6), st.sampled_from([1, 7, 256, 2048]), st.data())
def test_packing_round_trips_and_supports_range_decoding(runs, block_size, data):
    rng = np.random.default_rng(0)
    parts = [
        rng.integers((2**bits - 1) * use_max_value, 2**bits, size, np.uint64)
        for bits, size, use_max_value in runs
    ]
    values = np.concatenate([np.zeros(0, np.uint64), *parts])
    packed = PackedIntegers.from_bytes(pack(values, block_size).to_bytes())
    assert packed.decode().tolist() == values.tolist()
    start, end = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert packed.decode(start, end).tolist() == values[start:end].tolist()


def test_token_files_contain_all_rows_in_order(spark, tmp_path, bpe_file, library_ids):
    docs = [
        *generate_edge_case_documents(long_words=450_000),
        *((i, generate_text(i, 9)) for i in range(100, 160)),
    ]
    write_token_files(
        table(spark, docs), str(tmp_path), bpe_file, end_id=7, shard_tokens=1000
    )

    expected, start = [], 0
    for doc_id, text in sorted(
        docs, key=lambda d: (d[0] is not None, d[0] or 0, d[1] or "")
    ):
        ids = [*library_ids(text), 7]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    assert (
        rows_of(read_token_files(spark, str(tmp_path)).toArrow().sort_by("start"))
        == expected
    )

    shards = [
        Shard.from_bytes(path.read_bytes())
        for path in sorted(tmp_path.glob("shards/*"))
    ]
    assert [i for shard in shards for i in shard.doc_ids.to_pylist()] == [
        r[0] for r in expected
    ]
    assert any(tmp_path.glob("shards/*-00001.s8b"))
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, docs), str(tmp_path), bpe_file, end_id=7)


def test_rejects_corrupt_shard():
    data = Shard(
        pa.array([1]), np.array([0, 2]), pack(np.array([5, 0], np.uint32))
    ).to_bytes()
    with pytest.raises(ValueError, match="damaged"):
        Shard.from_bytes(data[:-1] + bytes([data[-1] ^ 1]))


def test_token_files_query_matches_library_on_sample_data(
    spark, small_dir, library_ids
):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_table_rows(small_dir, "documents", "doc_id", "text")
    ):
        ids = np.array([*library_ids(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.token_files(spark, small_dir), expected)
