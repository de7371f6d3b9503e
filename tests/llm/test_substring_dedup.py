"""Test substring deduplication against a brute-force index of all word windows."""

from __future__ import annotations

import random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from batchlens.llm import queries, substring_dedup
from batchlens.llm.lempel_ziv import SuffixAutomaton
from batchlens.llm.substring_dedup import find_repeated_spans, remove_repeated_spans
from tests.llm.brute_force import WORD, repeated_words
from tests.llm.corpus import (
    generate_words,
    generate_edge_case_documents,
    generate_text,
    table,
)
from tests.support import assert_same_rows, rows_of


def assert_matches_brute_force(spark, docs: list[tuple], width: int) -> None:
    expected = [
        (
            doc_id,
            sorted(removed),
            [w for i, w in enumerate(WORD.findall(text or "")) if i not in removed],
        )
        for (doc_id, text), removed in zip(docs, repeated_words(docs, width))
    ]
    actual = []
    for doc_id, spans, remaining_text in rows_of(
        find_repeated_spans(table(spark, docs), width)
    ):
        positions = [
            span["first_word"] + k for span in spans for k in range(span["n_words"])
        ]
        actual.append((doc_id, positions, WORD.findall(remaining_text or "")))
    assert_same_rows(actual, expected)
    assert any(positions for _, positions, _ in expected)


@given(
    st.lists(st.text("ab", max_size=12), max_size=3),
    st.text("abc", max_size=25),
    st.integers(1, 5),
)
def test_factors_cover_exactly_the_shared_windows(blocks, words, width):
    factors = list(SuffixAutomaton(blocks).long_factors(words, width))
    assert all(
        any(words[start:end] in block for block in blocks) for start, end in factors
    )
    starts = {i for start, end in factors for i in range(start, end - width + 1)}
    windows = range(len(words) - width + 1)
    assert starts == {
        i for i in windows if any(words[i : i + width] in b for b in blocks)
    }


def test_finds_match_spanning_two_short_factors():
    assert list(SuffixAutomaton(["abcd", "cdefg"]).long_factors("abcdefg", 5)) == [
        (2, 7)
    ]


def test_handles_edge_case_documents_and_common_passage(strained_spark):
    shared_passage = generate_text(7, 150)
    docs = [
        (i, f"{generate_text(i, i % 70)}\n{shared_passage} {generate_text(-i, 5)}")
        for i in range(100, 220)
    ]
    long_doc_excerpt = " ".join(generate_words(50, 450_000)[449_900:449_913])
    docs += [
        *generate_edge_case_documents(long_words=450_000),
        (300, long_doc_excerpt),
        (49, generate_text(50, 100)),
    ]
    assert_matches_brute_force(strained_spark, docs, 13)


def test_duplicate_rows_do_not_duplicate_reference_blocks(spark, monkeypatch):
    captured = []
    original_reference_blocks = substring_dedup._reference_blocks

    def spy_reference_blocks(*args):
        captured.append(original_reference_blocks(*args))
        return captured[-1]

    monkeypatch.setattr(substring_dedup, "_reference_blocks", spy_reference_blocks)
    assert_matches_brute_force(
        spark, [*[(1, generate_text(1, 40))] * 500, (2, generate_text(1, 40))], 13
    )
    assert [len(references) for _, references in rows_of(captured[0])] == [1]


def test_duplicate_spanning_many_buckets_does_not_emit_one_link_per_window(
    spark, monkeypatch
):
    link_count = spark.sparkContext.accumulator(0)
    original_link_bucket = substring_dedup._link_bucket

    def spy_link_bucket(entries):
        links = original_link_bucket(entries)
        link_count.add(len(links))
        return links

    monkeypatch.setattr(substring_dedup, "_link_bucket", spy_link_bucket)
    monkeypatch.setattr(substring_dedup, "_BUCKET_TEXT_BYTES", 200)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    words = generate_words(1, 5_000)
    assert_matches_brute_force(
        session, [(1, " ".join(words)), (2, " ".join(words[7:]))], 13
    )
    assert 0 < link_count.value < len(words) / 3


def test_boilerplate_causes_no_bucket_skew_or_missed_duplicates(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_CROWDED_WINDOWS", 100)
    monkeypatch.setattr(substring_dedup, "_PROBED_SHARE", 0.2)
    words_by_doc = [[f"w{i % 1_500}-{k}" for k in range(10)] for i in range(2_000)]
    texts = [
        " ".join([*words[:5], *generate_words(0, 11), *words[5:]])
        for words in words_by_doc
    ]
    docs = list(enumerate(texts))
    batch = pa.record_batch({"doc_id": np.arange(len(texts)), "text": texts})

    def compute_skew_ratio(skewed_minimizers: pa.Array) -> float:
        [entries] = substring_dedup._index_slices([batch], 13, 50, skewed_minimizers)
        sizes = entries["hashes"].value_lengths().to_numpy()
        return sizes.max() / sizes.mean()

    assert compute_skew_ratio(pa.array([], pa.int64())) > 5
    assert (
        compute_skew_ratio(
            substring_dedup._find_skewed_minimizers(table(spark, docs), 13)
        )
        < 2
    )
    assert_matches_brute_force(spark, docs, 13)


@pytest.mark.parametrize("width", [1, 13, 70])
def test_matches_brute_force_with_two_word_vocabulary(spark, width):
    rng = random.Random(width)
    weights = [1, 1 if width < 20 else 30]
    texts = [
        " ".join(rng.choices("ab", weights, k=rng.randint(0, 300))) for _ in range(40)
    ]
    assert_matches_brute_force(
        spark, [(rng.randint(0, 30), text) for text in texts], width
    )


def test_removes_repeated_spans_of_at_least_thirteen_words(spark):
    words = [f"w{i}" for i in range(13)]
    full_span = " ".join(words)
    short_span = " ".join(words[:12])
    rows = [
        (1, f"{full_span} and again {full_span}"),
        (2, f" Before,\n{full_span}\t after.\n"),
        (3, f"{short_span}  stays "),
        (4, "\n".join(words)),
        (5, full_span.upper()),
        (6, f"Last: {full_span}"),
        (7, None),
    ]
    docs_df = table(spark, rows)
    deduplicated_df = remove_repeated_spans(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        rows[0],
        (2, " Before,\nafter.\n"),
        rows[2],
        rows[4],
        (6, "Last:"),
        rows[6],
    ]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_substring_dedup_query_matches_sql_on_sample_data(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{medium_dir}/documents.parquet")
        )
        expected = connection.sql(queries.REPEATED_WINDOWS_SQL).fetchall()
    assert_same_rows(queries.substring_dedup(spark, medium_dir), expected)
