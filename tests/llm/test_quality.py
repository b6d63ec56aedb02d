"""The spam lines here are synthetic test data."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col

from reeltally.llm.crf import LinearChainCRF, fit_crf
from reeltally.llm.quality import (
    fit_quality_model,
    filter_quality_documents,
    line_quality,
    quality_score,
)
from reeltally.llm.queries import document_quality
from reeltally.llm.tables import SCHEMAS, read_table
from tests.llm.support import (
    make_document,
    make_documents_df,
    extra_columns_unchanged,
    read_sample_rows,
    write_corpus,
)
from tests.support import make_df, sample_dir, values

PROSE = "The ferry left at dawn, and by noon it was a speck on the water. It came back in the evening with the mail."
SPAM_TEXT = "BUY!! NOW!! CHEAP!! BEST!! OFFER!! CLICK!! HERE!! WIN!! FREE!! PRIZE!! TODAY!! ONLY!! HURRY!! DEAL!! SALE!!"


def enumerate_label_sequences(model, features):
    """Return all possible label sequences for one chain, along with their probabilities."""
    emission_scores = features @ model.weights + model.bias
    sequences = np.array(list(product((0, 1), repeat=len(features))))
    potentials = np.exp(
        [
            emission_scores @ labels
            + sum(model.transitions[pair] for pair in pairwise(labels))
            for labels in sequences
        ]
    )
    return sequences, potentials / potentials.sum()


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(
        *(
            read_table(spark, sample_dir("sf0.01"), name)
            for name in ("documents", "labels")
        )
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(7)
    model = LinearChainCRF(rng.normal(size=3), 0.3, rng.normal(size=(2, 2)))
    chains = [rng.normal(size=(length, 3)) for length in (4, 1, 0, 7)]
    expected = [
        probabilities @ sequences
        for sequences, probabilities in (
            enumerate_label_sequences(model, chain) for chain in chains
        )
    ]
    assert model.marginals(np.vstack(chains), np.array([4, 1, 0, 7])) == pytest.approx(
        np.concatenate(expected)
    )


def test_fit_maximises_regularised_log_likelihood():
    rng = np.random.default_rng(8)
    features = rng.normal(size=(10, 4, 2))
    labels = rng.integers(0, 2, (10, 4))

    def objective(parameters):
        model = LinearChainCRF(
            parameters[:2], parameters[2], parameters[3:].reshape(2, 2)
        )
        likelihoods = [
            enumerate_label_sequences(model, chain)[1][int("".join(map(str, y)), 2)]
            for chain, y in zip(features, labels)
        ]
        return np.log(likelihoods).sum() - 0.5 * parameters @ parameters / 2

    fitted_model = fit_crf(
        features.reshape(-1, 2), labels.ravel(), np.full(10, 4), penalty=0.5
    )
    optimum = np.array(
        [*fitted_model.weights, fitted_model.bias, *fitted_model.transitions.ravel()]
    )
    assert all(
        objective(optimum + delta) < objective(optimum)
        for delta in 0.05 * np.vstack([np.eye(7), -np.eye(7)])
    )


def test_held_out_predictions_are_accurate_without_label_leakage(spark, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    labels = read_sample_rows("labels", "sf0.01")
    baseline_rows = values(document_quality(spark, sample_dir("sf0.01")))
    for doc_id, held_out, score, prediction in baseline_rows:
        assert (
            held_out == is_held_out(doc_id)
            and 0 <= score <= 1
            and prediction == (score >= 0.5)
        )
    predictions = {
        doc_id: prediction
        for doc_id, held_out, _, prediction in baseline_rows
        if held_out
    }
    for quality in (0, 1):
        class_doc_ids = predictions.keys() & {
            row["doc_id"] for row in labels if row["quality"] == quality
        }
        assert (
            np.mean([predictions[doc_id] == quality for doc_id in class_doc_ids]) >= 0.9
        )

    flipped_labels = [
        row | {"quality": row["quality"] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    docs_without_metadata = [
        row | {"lang": None, "source": None}
        for row in reversed(read_sample_rows("documents", "sf0.01"))
    ]
    rerun_rows = values(
        document_quality(
            spark,
            write_corpus(
                tmp_path, documents=docs_without_metadata, labels=flipped_labels
            ),
        )
    )
    assert [row[2] for row in rerun_rows] == pytest.approx(
        [row[2] for row in baseline_rows], abs=1e-9
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    lines = [
        "It had rained for a week, and the path to the mill was soft.",
        PROSE,
        SPAM_TEXT,
        SPAM_TEXT + " MORE!!",
    ]
    documents_df = make_documents_df(spark, [make_document(1, "\n\n".join(lines))])
    score, probabilities = documents_df.select(
        quality_score(col("text"), model), line_quality(col("text"), model)
    ).first()
    assert [probability > 0.5 for probability in probabilities] == [
        True,
        True,
        False,
        False,
    ]
    assert score == pytest.approx(
        np.average(probabilities, weights=[len(line) for line in lines])
    )


def test_edge_case_rows_are_scored_independently(spark, model):
    long_text = "\n".join(
        dict.fromkeys(row["text"] for row in read_sample_rows("documents", "sf0.01"))
    )
    rows = [
        make_document(1, PROSE),
        make_document(1, PROSE),
        make_document(None, PROSE, None),
        make_document(2, SPAM_TEXT),
    ]
    rows += [
        make_document(3, None),
        make_document(4, ""),
        make_document(5, " \n "),
        make_document(6, long_text),
    ]
    filtered_df = filter_quality_documents(make_documents_df(spark, rows), model)
    assert values(filtered_df, "doc_id") == [(None,), (1,), (1,), (6,)]
    assert extra_columns_unchanged(filtered_df)


def test_scores_are_neutral_without_valid_labels(spark):
    labels = [
        {"doc_id": 1, "quality": 0},
        {"doc_id": 1, "quality": 1},
        {"doc_id": 2},
        {"quality": 1},
    ]
    documents_df = make_documents_df(
        spark,
        [
            make_document(1, PROSE),
            make_document(2, SPAM_TEXT),
            make_document(None, SPAM_TEXT),
        ],
    )
    untrained_model = fit_quality_model(
        documents_df, make_df(spark, labels, SCHEMAS["labels"])
    )
    assert (
        values(
            documents_df.select(
                quality_score(col("text"), untrained_model).alias("score")
            )
        )
        == [(0.5,)] * 3
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert document_quality(spark, write_corpus(tmp_path)).isEmpty()
