"""Test the corpus pipeline end to end, and every query on empty tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from batchlens.llm import queries
from tests.llm.corpus import (
    generate_edge_case_documents,
    generate_text,
    table,
    write_corpus,
)
from tests.support import rows_of

QUERIES = [
    queries.token_counts,
    queries.sampled_pieces,
    queries.token_files,
    queries.embedding_dedup,
    queries.license_scan,
    queries.substring_dedup,
    queries.quality_scores,
    queries.simhash_dedup,
    queries.benchmark_leaks,
    queries.page_texts,
    corpus_pipeline.run,
]

CLEAN_DOCS = {
    doc_id: generate_text(1000 + doc_id, 20 + 9 * doc_id) for doc_id in range(40)
}
# Synthetic low-quality text, a case-variant duplicate, a copied passage and a benchmark leak.
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 80).replace(" ", "$$$ ") for doc_id in range(100, 120)
}
BENCHMARK_ITEM = generate_text(777, 30)
INJECTED_DOCS = {
    200: CLEAN_DOCS[30].replace("the", "The"),
    201: f"{generate_text(201, 70)}\n{generate_text(1035, 60)}",
    202: f"{generate_text(202, 90)} {BENCHMARK_ITEM} {generate_text(203, 20)}",
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items(),
        labels=[
            (doc_id, int(doc_id in CLEAN_DOCS))
            for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
            if doc_id % 5
        ],
        benchmark=[(1, BENCHMARK_ITEM)],
    )


def test_each_stage_removes_expected_content(spark, corpus_dir, tmp_path):
    encoded = rows_of(corpus_pipeline.run(spark, corpus_dir, str(tmp_path)))
    remaining_ids_by_stage = [
        set(pq.read_table(tmp_path / name)["doc_id"].to_pylist()) - set(CLEAN_DOCS)
        for name, _ in corpus_pipeline.STAGES
    ]
    assert remaining_ids_by_stage == [
        {200, 201, 202},
        {201, 202},
        {201, 202},
        {201},
        {201},
    ]
    processor = SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.SENTENCEPIECE_FILE)
    )
    decoded = {doc_id: processor.decode(ids) for doc_id, ids, _, _ in encoded}
    assert decoded == CLEAN_DOCS | {201: generate_text(201, 70)}


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_handles_edge_case_rows_and_preserves_schema(spark, corpus_dir, name):
    docs_df = table(
        spark,
        [*generate_edge_case_documents(), (60, f"Own words. {generate_text(51, 40)}")],
    )
    docs_df = docs_df.withColumn("n_chars", length("text").cast("long"))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus_dir)
    assert result_df.dtypes == docs_df.dtypes
    rows = result_df.toArrow().to_pylist()
    assert rows and all(row["score"] == row["document"] == "extra" for row in rows)
    assert all(
        row["n_chars"] == len(row["text"]) for row in rows if row["text"] is not None
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
