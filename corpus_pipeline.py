"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All but the last preserve their input columns,
including any extras. Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from batchlens.llm.decontamination import to_question_answer_items, drop_contaminated
from batchlens.llm.piece_sampling import sample_pieces
from batchlens.llm.queries import SENTENCEPIECE_FILE, quality_model, tokenizer_path
from batchlens.llm.simhash import drop_near_duplicates
from batchlens.llm.substring_dedup import remove_repeated_spans
from batchlens.llm.tables import read_table
from batchlens.runtime import output_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a classifier trained on the labelled documents in ``sf_dir``, ignoring ids."""
    return quality_model(spark, sf_dir).keep_good(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row per SimHash cluster: the smallest id, even if that row is duplicated."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 13-word spans found in a document with a smaller id, and drop documents left empty.

    Equal or null ids aren't deduplicated against each other. ``n_chars`` is recomputed if present.
    """
    deduped = remove_repeated_spans(docs, min_words=13)
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item, regardless of id."""
    return drop_contaminated(
        docs, to_question_answer_items(read_table(spark, sf_dir, "benchmark"))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample SentencePiece token ids, seeded by document id, and verify that they decode."""
    return sample_pieces(docs, tokenizer_path(SENTENCEPIECE_FILE))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", dedup_documents),
    ("substring_dedup", dedup_passages),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet under the stage's name."""
    output_root = output_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs
