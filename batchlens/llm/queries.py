"""Queries that run each corpus operator on Parquet tables with its production parameters.

``table_dir`` contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url, html).
Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sha2,
    size,
)

from batchlens.llm.decontamination import to_question_answer_items, find_leaks
from batchlens.llm.embedding_dedup import find_embedding_groups
from batchlens.llm.html_extraction import extract_main_text, fit_block_weights
from batchlens.llm.licenses import scan_licenses
from batchlens.llm.piece_sampling import sample_pieces
from batchlens.llm.quality import MIN_SCORE, QualityModel, train_quality_model
from batchlens.llm.simhash import find_near_duplicate_groups
from batchlens.llm.substring_dedup import find_repeated_spans
from batchlens.llm.tables import read_table
from batchlens.llm.text import sanitize_text
from batchlens.llm.token_counts import count_tokens
from batchlens.llm.token_files import read_token_files, write_token_files
from batchlens.runtime import output_folder

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 512
END_ID = 0

# DuckDB reference implementation of substring_dedup. Not designed to scale.
REPEATED_WINDOWS_SQL = r"""
WITH split AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents),
windows AS (
  SELECT doc_id, first, array_to_string(words[first:first + 12], ' ') AS run
  FROM (SELECT doc_id, words, unnest(range(1, len(words) - 11)) AS first FROM split)),
removed AS (
  SELECT DISTINCT doc_id, unnest(range(first, first + 13)) AS place, true AS gone
  FROM (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run))),
placed AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), ''))
         AS kept_sha256
FROM documents LEFT JOIN placed USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "pass tokenizer_dir, or set the environment variable TOKENIZER_DIR"
        )
    return os.path.join(directory, name)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% split held out for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def quality_model(spark: SparkSession, table_dir: str) -> QualityModel:
    """Train the document quality classifier, excluding the held-out labels."""
    labels = read_table(spark, table_dir, "labels").where(~is_held_out())
    return train_quality_model(read_table(spark, table_dir, "documents"), labels)


def token_counts(
    spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over the 512-token context limit."""
    docs = read_table(spark, table_dir, "documents")
    counts = count_tokens(docs, tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def sampled_pieces(
    spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a reproducible SentencePiece segmentation per document and decode it as a check."""
    docs = read_table(spark, table_dir, "documents")
    return sample_pieces(docs, tokenizer_path(SENTENCEPIECE_FILE, tokenizer_dir))


def token_files(
    spark: SparkSession,
    table_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to Simple-8b files, then read them back and summarize each document."""
    docs = read_table(spark, table_dir, "documents")
    target_dir = output_folder(spark, output_dir)
    write_token_files(
        docs, target_dir, tokenizer_path(BYTE_BPE_FILE, tokenizer_dir), END_ID
    )
    stored = read_token_files(spark, target_dir, as_bytes=True)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def embedding_dedup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Group each label's vectors at cosine similarity >= 0.93, keeping one vector per group."""
    return find_embedding_groups(read_table(spark, table_dir, "embeddings"))


def license_scan(spark: SparkSession, table_dir: str) -> DataFrame:
    """Detect license texts and license declarations in each document."""
    return scan_licenses(read_table(spark, table_dir, "documents"))


def substring_dedup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents; return word counts and a digest of the rest."""
    deduped = find_repeated_spans(read_table(spark, table_dir, "documents"))
    n_removed = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span["n_words"]
    )
    kept_words = regexp_extract_all(
        sanitize_text("kept_text"), lit(r"[^\x20\x09-\x0D]+"), 0
    )
    return deduped.select(
        "doc_id", n_removed.alias("n_removed"), kept_words.alias("kept")
    ).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score each document's probability of being high quality and classify at a 0.7 threshold."""
    score = quality_model(spark, table_dir).score().alias("score")
    docs = read_table(spark, table_dir, "documents")
    scored = docs.select("doc_id", is_held_out().alias("held_out"), score)
    return scored.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def simhash_dedup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each document's SimHash and its connected component at Hamming distance <= 3."""
    groups = find_near_duplicate_groups(read_table(spark, table_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def benchmark_leaks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items, with the evidence for each match."""
    items = to_question_answer_items(read_table(spark, table_dir, "benchmark"))
    doc_leaks = find_leaks(read_table(spark, table_dir, "documents"), items)
    return doc_leaks.select(
        "doc_id", (size("leaks") > 0).alias("contaminated"), "leaks"
    )


def page_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = read_table(spark, table_dir, "pages")
    texts = extract_main_text(pages, fit_block_weights(pages))
    return texts.withColumn("n_chars", length("text").cast("long"))
