"""Score document quality line by line with a conditional random field (CRF).

Each non-blank line is classified as good or bad from its own features and those of its neighbours, and adjacent
labels tend to agree. A document's score is the length-weighted mean of its lines' probabilities of being good,
i.e. the expected fraction of its text that is good.

The model is fitted in a single process on a bounded sample. Scoring covers every line and requires no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, xxhash64

from reeltally.llm.batches import (
    iter_bounded_batches,
    iter_bounded_slices,
    lengths_to_offsets,
)
from reeltally.llm.columns import select_id_and_text, text_or_empty
from reeltally.llm.crf import LinearChainCRF, fit_crf
from reeltally.llm.line_features import (
    LineFeatures,
    extract_line_features,
    add_neighbour_features,
)
from reeltally.sources.scratch import materialize

MAX_TRAINING_DOCUMENTS = 6_000
MAX_TRAINING_LINES = 80_000
QUALITY_THRESHOLD = 0.5

_LINES_PER_RUN = 8


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_lines: int = MAX_TRAINING_LINES,
    penalty: float = 0.3,
) -> LinearChainCRF:
    """Fit the CRF on ``labels`` with columns ``doc_id`` and ``quality`` (0 or 1). Features come from the text only.

    The training sample is the ``max_documents`` labelled documents with the smallest id hashes, capped at
    ``max_lines`` lines in total. Lines inherit their document's label. Each training sequence concatenates two
    short runs of lines from different parts of the sample, so the model also sees transitions between labels.

    Null ids, invalid labels and ids with conflicting labels are ignored, and duplicate rows count once. With no
    training data, the model assigns every line a probability of 0.5.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").selectExpr(
        "bigint(doc_id)", "int(quality)"
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter("quality IN (0, 1)")
    )
    texts = select_id_and_text(documents)
    sample_order = [xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        consistent_labels.join(texts.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(max_documents)
    )
    sample = texts.join(broadcast(sampled_labels), "doc_id").distinct()

    schema = "doc_id BIGINT, line BIGINT, quality DOUBLE, traits ARRAY<FLOAT>"
    lines = materialize(sample.mapInArrow(_featurise_labelled_batches, schema))
    table = lines.orderBy(*sample_order, "line", "traits").limit(max_lines).toArrow()

    run_ids = np.arange(len(table)) // _LINES_PER_RUN
    table = table.take(
        np.argsort(
            np.random.default_rng(0).permutation(len(table))[run_ids], kind="stable"
        )
    )
    feature_count = extract_line_features(pa.array([], pa.string())).traits.shape[1]
    features = (
        table["traits"].combine_chunks().flatten().to_numpy().reshape(-1, feature_count)
    )
    sequence_ids = run_ids // 2
    return fit_crf(
        add_neighbour_features(features, sequence_ids),
        table["quality"].to_numpy(),
        np.bincount(sequence_ids),
        penalty,
    )


def quality_score(text: Column, model: LinearChainCRF) -> Column:
    """Return a quality score from 0 to 1. Null, empty or blank text scores 0."""

    @arrow_udf("DOUBLE")
    def quality_score_udf(texts: pa.Array) -> pa.Array:
        chunks = [np.empty(0)]
        for lines, line_counts, good_probs in _score_lines(texts, model):
            total_length, expected_good_length = (
                np.bincount(lines.text, lines.length * weight, len(line_counts))
                for weight in (1, good_probs)
            )
            chunks.append(
                np.minimum(expected_good_length / np.maximum(total_length, 1), 1)
            )
        return pa.array(np.concatenate(chunks))

    return quality_score_udf(text)


def line_quality(text: Column, model: LinearChainCRF) -> Column:
    """Return the probability that each non-blank line is good. Null text yields an empty array."""

    @arrow_udf("ARRAY<DOUBLE>")
    def line_quality_udf(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.ListArray.from_arrays(lengths_to_offsets(line_counts), good_probs)
            for _, line_counts, good_probs in _score_lines(texts, model)
        ]
        return pa.chunked_array(chunks, pa.list_(pa.float64())).combine_chunks()

    return line_quality_udf(text)


def filter_quality_documents(
    documents: DataFrame, model: LinearChainCRF, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose ``text`` scores at least ``threshold``, preserving all columns. Rows are scored independently."""
    return documents.filter(quality_score(text_or_empty(), model) >= threshold)


def _score_lines(
    texts: pa.Array, model: LinearChainCRF
) -> Iterator[tuple[LineFeatures, np.ndarray, np.ndarray]]:
    for row_slice in iter_bounded_slices(texts):
        lines = extract_line_features(texts[row_slice])
        line_counts = np.bincount(
            lines.text, minlength=row_slice.stop - row_slice.start
        )
        yield lines, line_counts, model.marginals(
            add_neighbour_features(lines.traits, lines.text), line_counts
        )


def _featurise_labelled_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in iter_bounded_batches(batches, "text"):
        lines = extract_line_features(batch["text"])
        line_count, feature_count = lines.traits.shape
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(lines.text),
                "line": np.arange(line_count) - np.searchsorted(lines.text, lines.text),
                "quality": batch["quality"].take(lines.text),
                "traits": pa.ListArray.from_arrays(
                    np.arange(line_count + 1) * feature_count, lines.traits.ravel()
                ),
            }
        )
