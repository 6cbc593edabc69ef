"""A document quality classifier based on random-indexing word vectors.

Each word has a sparse random index vector, and its context vector is the sum of its neighbours' index vectors across
the corpus. Word vectors are pooled per document and scored by a small calibrated network. Case is preserved and runs
of symbols count as words, since both signal low-quality text. Words are hashed into a fixed number of slots, so model
size is independent of the corpus.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from wakeline.llm.arrays import (
    to_binary_column,
    to_ragged_bytes,
    mix64,
    lengths_to_row_indices,
    runs,
)
from wakeline.llm.network import MLPClassifier, train
from wakeline.llm.texts import (
    ALPHANUMERIC_OR_SYMBOLS,
    sliced_udf,
    split_words,
    iter_text_slices,
    sanitize_text,
)

SLOTS, DIMENSIONS = 1 << 15, 64
THRESHOLD = 0.5

_NUM_NONZEROS = 4
_NUM_FEATURES = 2 * DIMENSIONS + 2
_AXIS_COLUMNS = [f"axis_{axis}" for axis in range(DIMENSIONS)]


def _word_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slot and document index of each word."""
    words = split_words(texts, ALPHANUMERIC_OR_SYMBOLS)
    return (words.hashes() & (SLOTS - 1)).view(np.int64), lengths_to_row_indices(
        np.diff(words.offsets)
    )


def _index_entries() -> list[tuple[np.ndarray, int]]:
    """Return an (axis per slot, sign) pair for each nonzero entry of the sparse index vectors."""
    hashes = mix64(np.arange(_NUM_NONZEROS * SLOTS)).reshape(_NUM_NONZEROS, SLOTS)
    return [
        ((row % DIMENSIONS).astype(np.uint8), (-1) ** i) for i, row in enumerate(hashes)
    ]


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(SLOTS * DIMENSIONS, np.int64)
    entries = _index_entries()
    for batch in iter_text_slices(batches):
        slot, doc_indices = _word_slots(batch["text"])
        adjacent = np.flatnonzero(doc_indices[1:] == doc_indices[:-1])
        left, right = slot[adjacent], slot[adjacent + 1]
        pairs = np.concatenate([left * SLOTS + right, right * SLOTS + left]).astype(
            np.int32
        )
        pairs, counts = np.unique(pairs, return_counts=True)
        word, neighbour = np.divmod(pairs, SLOTS)
        for axis, sign in entries:
            np.add.at(sums, word * DIMENSIONS + axis[neighbour], sign * counts)
    sums = sums.reshape(SLOTS, DIMENSIONS)
    nonzero_slots = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        [nonzero_slots, *np.ascontiguousarray(sums[nonzero_slots].T)],
        ["slot", *_AXIS_COLUMNS],
    )


def _normalise(vectors: np.ndarray) -> None:
    vectors /= np.maximum(
        np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=float)), 1e-12
    )[:, None]


def train_word_vectors(docs: DataFrame) -> np.ndarray:
    """Train one vector per hash slot from all words in ``text``. Integer sums make this independent of partitioning.

    Context vectors are mean-centred, then each word's own index vector is added so that words with identical
    contexts remain distinguishable.
    """
    schema = ", ".join(f"{name} long" for name in ("slot", *_AXIS_COLUMNS))
    by_slot = (
        docs.select(sanitize_text()).mapInArrow(_context_sums, schema).groupBy("slot")
    )
    totals = by_slot.agg(
        *(F.sum(axis).cast("float") for axis in _AXIS_COLUMNS)
    ).toArrow()
    vectors = np.zeros((SLOTS, DIMENSIONS), np.float32)
    slot = totals["slot"].to_numpy()
    for axis, column in enumerate(totals.columns[1:]):
        vectors[slot, axis] = column.to_numpy()
    _normalise(vectors)
    vectors -= vectors.mean(axis=0)
    _normalise(vectors)
    for axis, sign in _index_entries():
        vectors[np.arange(SLOTS), axis] += sign / _NUM_NONZEROS**0.5
    _normalise(vectors)
    return vectors


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return features per text: word vector mean and standard deviation, L2 norm of the mean, and log word count."""
    slot, doc_indices = _word_slots(texts)
    keys, counts = np.unique(doc_indices * SLOTS + slot, return_counts=True)
    doc_indices, slot = np.divmod(keys, SLOTS)
    word_counts = np.bincount(doc_indices, counts, len(texts))
    term_freqs = (counts / word_counts[doc_indices]).astype(np.float32)
    means, mean_squares = np.zeros((2, len(texts), DIMENSIONS))
    for start, length in zip(*runs(doc_indices)):
        doc_vectors = vectors[slot[start : start + length]]
        tf = term_freqs[start : start + length]
        means[doc_indices[start]], mean_squares[doc_indices[start]] = (
            tf @ doc_vectors,
            tf @ (doc_vectors * doc_vectors),
        )
    stds = np.sqrt(np.maximum(mean_squares - means**2, 0))
    return np.column_stack(
        [means, stds, np.linalg.norm(means, axis=1), np.log1p(word_counts)]
    )


class QualityModel(NamedTuple):
    """Word vectors (8 MB in total) and the classifier that scores the pooled features."""

    vectors: np.ndarray
    network: MLPClassifier


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000) -> QualityModel:
    """Train word vectors on all ``docs``, and the classifier on those with a ``quality`` of 0 or 1 in ``labels``.

    The classifier is trained on at most ``max_examples`` labelled documents, sampled by a hash of their id. Other
    label values and null ids are ignored, and conflicting labels are averaged. With no examples, every score is 0.5.
    """
    vectors = train_word_vectors(docs)
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    sample_key = xxhash64("doc_id").alias("draw")
    sampled_labels = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(sample_key)
        .limit(max_examples)
    )

    def extract_features(texts: pa.Array) -> pa.Array:
        return to_binary_column(
            pool(texts, vectors).astype(np.float16).ravel(),
            _NUM_FEATURES * np.arange(len(texts) + 1),
        )

    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            sample_key,
            "label",
            sliced_udf(extract_features, "binary")(sanitize_text()).alias("features"),
        )
        .groupBy("draw", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("draw")
    )
    features = (
        to_ragged_bytes(examples["features"].combine_chunks())[0]
        .view(np.float16)
        .reshape(-1, _NUM_FEATURES)
    )
    return QualityModel(vectors, train(features, examples["label"].to_numpy()))


def _predict_probability(model: QualityModel) -> Column:
    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.network.probabilities(pool(texts, model.vectors)))

    return sliced_udf(predict_batch, "double")(sanitize_text())


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is high quality, and ``predicted``, 1 if score >= 0.5.

    Null or empty text is scored as having no words. Duplicate rows are preserved, and existing ``score`` and
    ``predicted`` columns are replaced.
    """
    scored = docs.withColumn("score", _predict_probability(model))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that :func:`score` classifies as high quality, with their columns unchanged."""
    return docs.filter(_predict_probability(model) >= THRESHOLD)
