"""A document quality classifier that uses only text features."""

from __future__ import annotations

import io
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from batchlens.llm.arrays import to_list_array, flatten_to_numpy
from batchlens.llm.network import Network, fit_network
from batchlens.llm.text import map_texts, sanitize_text
from batchlens.llm.word_vectors import WordVectors, learn_word_vectors
from batchlens.sources.folders import Folder

MIN_SCORE = 0.7

_MODEL_FILE = "quality_model.npz"


@dataclass(frozen=True)
class QualityModel:
    """Word vectors (8 MiB by default) and a network, both serialised with the scoring tasks."""

    words: WordVectors
    network: Network

    def score(self, text_column: str = "text") -> Column:
        """Return the calibrated probability of high quality. Empty texts pool to a zero vector."""

        def predict_proba(batch: pa.RecordBatch) -> pa.Array:
            return pa.array(
                self.network.probabilities(self.words.pool(batch["text"].to_pylist()))
            )

        return map_texts(predict_proba, "double", sanitize_text(text_column))

    def keep_good(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Return the rows scoring at least ``min_score``, unchanged and regardless of their ids."""
        return docs.where(self.score() >= min_score)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder``, which must not already contain one."""
        buffer = io.BytesIO()
        np.savez(buffer, vectors=self.words.vectors, **asdict(self.network))
        Folder(spark, folder).write(_MODEL_FILE, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> QualityModel:
        arrays = dict(np.load(io.BytesIO(Folder(spark, folder).read(_MODEL_FILE))))
        return cls(WordVectors(arrays.pop("vectors")), Network(**arrays))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    hidden_units: int = 32,
    seed: int = 0,
) -> QualityModel:
    """Train word vectors on all ``docs`` and a classifier on the ``quality`` column of ``labels``.

    The network is fitted on at most ``max_training_rows`` labelled documents, sampled by a hash of
    their id. Their pooled vectors are collected to the driver, but their texts are not.

    A label is ignored if its id is null or matches no document, if it is neither 0 nor 1, or if the
    id has conflicting labels. Duplicate labels count once. If several texts share an id, the
    lexicographically smallest is used. With no labels, the model accepts every document.
    """
    vectors = learn_word_vectors(docs)
    sampled_labels_df = (
        labels.select("doc_id", col("quality").cast("int"))
        .where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .where(col("quality").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64(lit(seed), "doc_id"))
        .limit(max_training_rows)
    )

    def pool(batch: pa.RecordBatch) -> pa.Array:
        pooled = vectors.pool(batch["text"].to_pylist())
        return to_list_array(
            pooled.ravel(), np.arange(len(pooled) + 1) * pooled.shape[1]
        )

    examples = (
        docs.select("doc_id", sanitize_text())
        .join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min("text").alias("text"))
        .select(
            "doc_id",
            "quality",
            map_texts(pool, "array<float>", col("text")).alias("pooled"),
        )
        .toArrow()
        .sort_by("doc_id")
    )
    features = flatten_to_numpy(examples["pooled"]).reshape(
        len(examples), len(vectors.emphasis)
    )
    targets = examples["quality"].to_numpy()
    return QualityModel(
        vectors, fit_network(features, targets, hidden_units, seed, vectors.emphasis)
    )
