import zlib

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_unchanged,
    documents,
    generate_text,
    read_table_rows,
)
from wakeline.llm import network, quality, queries

LABEL_SCHEMA = "doc_id long, quality int"


def make_synthetic_text(seed: int) -> str:
    """Return clean text for odd seeds and deliberately corrupted text for even seeds."""
    return (
        generate_text(seed, 60)
        if seed % 2
        else generate_text(seed, 60).upper().replace(" ", "?! ")
    )


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(1).normal(size=(2000, 2))
    labels = (features[:, 0] * features[:, 1] > 0).astype(float)
    model = network.train(features[:1500], labels[:1500])
    assert np.mean((model.probabilities(features[1500:]) > 0.5) == labels[1500:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < network.sigmoid(logits)
    assert network.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_predicts_held_out_labels(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    rows = queries.document_quality(spark, sample_dir).collect()
    assert len(rows) == len(read_table_rows(sample_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_handles_edge_case_rows_and_labels(spark):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *((doc_id, make_synthetic_text(doc_id)) for doc_id in range(120)),
        ],
    )
    labels = [(doc_id, doc_id % 2) for doc_id in range(80)]
    labels += [(None, 1), (5, None), (6, 7), (906, 0), (906, 1), (-4, 0)]
    model = quality.fit(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), max_examples=60
    )
    assert np.array_equal(
        model.vectors, quality.train_word_vectors(docs_df.repartition(1))
    )
    rows = quality.score(docs_df, model).collect()
    assert len(rows) == 120 + len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    retained_ids = {
        row.doc_id
        for row in assert_columns_unchanged(
            quality.drop_low_quality(docs_df, model), docs_df
        )
    }
    assert retained_ids & set(range(120)) == set(range(1, 120, 2))


def test_scores_default_to_one_half_without_training_data(spark):
    model = quality.fit(documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA))
    assert {
        row.score
        for row in quality.score(documents(spark, EDGE_CASE_ROWS), model).collect()
    } == {0.5}
