"""Tests for the quality classifier on held-out rows. The low-quality texts are synthetic."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from batchlens.llm import queries
from batchlens.llm.network import fit_network, fit_temperature, sigmoid
from batchlens.llm.quality import QualityModel, train_quality_model
from batchlens.llm.word_vectors import learn_word_vectors
from tests.llm.corpus import (
    to_arrow_table,
    generate_words,
    generate_edge_case_documents,
    generate_text,
    read_table_rows,
    table,
    write_corpus,
)
from tests.support import assert_same_rows, rows_of


def make_low_quality_text(seed: int) -> str:
    words = generate_words(seed, 60)
    return [" | ".join(words), "### ".join(words), " ".join(sorted(words[:3] * 20))][
        seed % 3
    ]


def test_word_vectors_capture_context_similarity_regardless_of_partitioning(spark):
    lines = [
        "feed the cat daily",
        "feed the dog daily",
        "sum of integers grows",
        generate_text(0, 300),
    ]
    docs_df = table(spark, enumerate(lines * 5))
    vectors = learn_word_vectors(docs_df, slots=4096, dimensions=256)
    assert (
        vectors.of("cat") @ vectors.of("dog")
        > 0.3
        > abs(vectors.of("cat") @ vectors.of("integers"))
    )
    repartitioned = learn_word_vectors(
        docs_df.repartition(1), slots=4096, dimensions=256
    )
    assert np.array_equal(repartitioned.vectors, vectors.vectors)


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).standard_normal((1200, 2))
    labels = (points.prod(axis=1) > 0) * 1.0
    network = fit_network(points[:800], labels[:800], hidden_units=16, seed=0)
    assert ((network.probabilities(points[800:]) > 0.5) == labels[800:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)) * 1.0
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "quality"))
    scored = rows_of(queries.quality_scores(spark, medium_dir))
    held_out_ids = {i for i, *_ in scored if zlib.crc32(str(i).encode()) % 4 == 2}
    assert {i for i, is_held_out, _, _ in scored if is_held_out} == held_out_ids
    assert all(pred == (score >= 0.7) for _, _, score, pred in scored)
    for label in (0, 1):
        predictions = [
            pred
            for i, is_held_out, _, pred in scored
            if is_held_out and labels.get(i) == label
        ]
        assert np.mean(np.array(predictions) == label) >= 0.9

    flipped_labels = [
        (i, 1 - label if i in held_out_ids else label) for i, label in labels.items()
    ]
    documents = read_table_rows(medium_dir, "documents", "doc_id", "text")
    flipped_dir = write_corpus(tmp_path, documents=documents, labels=flipped_labels)
    assert_same_rows(queries.quality_scores(spark, flipped_dir), scored)


def test_handles_edge_case_documents_and_invalid_labels(spark, tmp_path):
    good_ids = range(100, 160)
    bad_ids = range(200, 260)
    docs = [
        *((i, generate_text(i, i - 80)) for i in good_ids),
        *((i, make_low_quality_text(i)) for i in bad_ids),
        *generate_edge_case_documents(),
    ]
    labels = [*((i, 1) for i in good_ids), *((i, 0) for i in bad_ids)]
    labels += [
        (100, 1),
        (101, 0),
        (None, 1),
        (102, None),
        (103, 7),
        (999, 0),
        (52, 1),
        (0, 1),
    ]
    labels_df = spark.createDataFrame(to_arrow_table(labels, "labels"))
    model = train_quality_model(table(spark, docs), labels_df, max_training_rows=100)

    scores = [score for (score,) in rows_of(table(spark, docs).select(model.score()))]
    assert len(scores) == len(docs) and all(0 <= score <= 1 for score in scores)
    unseen_df = table(
        spark,
        [
            (None, generate_text(1, 50)),
            *((i, make_low_quality_text(i)) for i in range(3)),
        ],
    )
    model.save(spark, str(tmp_path))
    filtered_df = QualityModel.load(spark, str(tmp_path)).keep_good(unseen_df)
    assert filtered_df.columns == unseen_df.columns
    assert rows_of(filtered_df.select("doc_id")) == [(None,)]


@pytest.mark.parametrize(
    ("labels", "accepted"), [([], True), ([1] * 3, True), ([0] * 3, False)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(labels, accepted):
    network = fit_network(np.ones((len(labels), 4)), np.array(labels, float), 8, seed=0)
    assert ((network.probabilities(np.eye(4)) >= 0.7) == accepted).all()
