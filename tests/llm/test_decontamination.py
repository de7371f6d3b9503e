"""Test retrieval against exhaustive scoring, and leak detection on synthetic benchmark items."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from batchlens.llm import queries
from batchlens.llm.bm25 import BlockMaxIndex, build_bm25_postings
from batchlens.llm.decontamination import (
    LeakRule,
    to_question_answer_items,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpus import (
    generate_words,
    generate_edge_case_documents,
    generate_text,
    read_table_rows,
    table,
)
from tests.support import assert_same_rows, rows_of


def reference_bm25(items: list[list[int]], item: list[int], term: int) -> float:
    doc_freq = sum(term in other for other in items)
    term_freq = item.count(term)
    relative_length = len(item) * len(items) / sum(map(len, items))
    idf = math.log(1 + (len(items) - doc_freq + 0.5) / (doc_freq + 0.5))
    return idf * term_freq * 2.2 / (term_freq + 1.2 * (0.25 + 0.75 * relative_length))


@pytest.mark.parametrize("seed", range(4))
def test_block_max_wand_matches_exhaustive_scoring(seed):
    rng = np.random.default_rng(seed)
    items = [
        rng.zipf(1.3, rng.integers(0, 25)).clip(max=90).tolist() for _ in range(150)
    ]
    passages = [set(rng.zipf(1.2, rng.integers(1, 40)).tolist()) for _ in range(120)]
    thresholds = rng.uniform(2, 9, len(items))
    weights = [
        {term: reference_bm25(items, item, term) for term in item} for item in items
    ]
    expected = [
        (query, item, score)
        for query, terms in enumerate(passages)
        for item, item_weights in enumerate(weights)
        if (score := sum(item_weights.get(term, 0) for term in terms))
        >= thresholds[item]
    ]

    item_ids, terms = np.array(
        [(i, term) for i, item in enumerate(items) for term in item]
    ).T
    index = BlockMaxIndex(build_bm25_postings(terms, item_ids, len(items)), thresholds)
    query_ids, query_terms = np.array(
        [(q, term) for q, terms in enumerate(passages) for term in terms]
    ).T
    list_ids = index.lists_of(query_terms)
    assert_same_rows(
        index.search(query_ids[list_ids >= 0], list_ids[list_ids >= 0]), expected
    )
    assert 0 < len(expected) < len(items) * len(passages) / 2


@settings(max_examples=500)
@given(*(st.text("abc", max_size=size).map(list) for size in (20, 6, 80)))
def test_every_leak_meets_retrieval_bigram_threshold(question, answer, text):
    rule, item = LeakRule(), question + answer
    text = [*text[:40], *question[1:], "x", *answer, *text[40:]]
    if len(item) >= rule.match_words and rule.overlaps(item, len(question), text):
        num_shared = sum(
            bigram in set(zip(text, text[1:])) for bigram in zip(item, item[1:])
        )
        assert num_shared >= rule.fewest_pairs(len(question), len(answer))


@pytest.mark.parametrize("index_bytes", [1 << 20, 700])
def test_finds_injected_leaks_and_ignores_near_misses(spark, index_bytes):
    words = generate_words(900, 40)
    essay = generate_words(901, 300)
    question = " ".join(words[:30])
    answer = " ".join(words[30:])
    items = [
        (1, question, answer),
        (1, question, answer),
        (2, "Which moon of Zorblat is largest?", "Quenn Minor"),
        (3, " ".join(essay), None),
        (4, "of the", None),
        (None, None, None),
    ]
    edited = [
        "edit" if position % 9 == 8 else word for position, word in enumerate(essay)
    ]
    cases = [
        (f"{generate_text(1, 450_000)} {question}\n{answer}", [(1, 1.0, 1.0)]),
        (
            f"{generate_text(2, 50)} {question.upper().replace(' ', ', ')} {generate_text(3, 70)}",
            [(1, 1.0, 0.0)],
        ),
        (f"{generate_text(4, 57)} {' '.join(words[3:16])} zzz", [(1, 13 / 30, 0.0)]),
        (f"zzz {' '.join(words[3:15])} zzz", []),
        (" ".join(random.Random(0).sample(words, 40)), []),
        (" ".join(edited), [(3, 264 / 300, None)]),
        (
            "Which moon of Zorblat is largest? Surely it is Quenn Minor.",
            [(2, 1.0, 1.0)],
        ),
        ("Which moon of Zorblat is largest? Nobody knows.", []),
    ]
    docs = [(100 + i, text) for i, (text, _) in enumerate(cases)]
    df = table(
        spark, [*docs, (None, docs[6][1]), docs[6], *generate_edge_case_documents()]
    )
    expected = [(100 + i, leaks) for i, (_, leaks) in enumerate(cases)]
    expected += [
        (None, cases[6][1]),
        expected[6],
        *((i, []) for i, _ in generate_edge_case_documents()),
    ]
    actual = [
        (
            i,
            [
                (leak["item_id"], leak["question_overlap"], leak["answer_overlap"])
                for leak in leaks
            ],
        )
        for i, leaks in rows_of(
            find_leaks(df, table(spark, items, "items"), None, index_bytes)
        )
    ]
    assert_same_rows(actual, expected)


def test_drops_only_contaminated_row_for_duplicate_id(spark):
    items_df = table(spark, [(1, generate_text(52, 30), None)], "items")
    docs_df = table(spark, generate_edge_case_documents())
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    expected = [
        row
        for row in generate_edge_case_documents()
        if row != (52, generate_text(52, 30))
    ]
    assert_same_rows(clean_df.select("doc_id", "text"), expected)
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == docs_df.count()


def test_uses_last_sentence_as_answer(spark):
    df = table(
        spark, [(1, "One. Two? Three."), (2, "Only this. "), (3, None)], "benchmark"
    )
    expected = [(1, "One. Two? ", "Three."), (2, "Only this. ", ""), (3, "", "")]
    assert_same_rows(to_question_answer_items(df), expected)


def test_benchmark_leaks_query_flags_contaminated_sample_documents(spark, medium_dir):
    items = [
        text.casefold() for (text,) in read_table_rows(medium_dir, "benchmark", "text")
    ]
    docs = read_table_rows(medium_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, any(item in text.casefold() for item in items))
        for doc_id, text in docs
    ]
    assert_same_rows(queries.benchmark_leaks(spark, medium_dir).drop("leaks"), expected)
    assert any(is_contaminated for _, is_contaminated in expected)
