"""Toxicity scores from a logistic regression over hashed words, stems, word pairs and skip-grams.

The model is fitted by FTRL-proximal: every weight has its own learning rate, and an L1
penalty keeps all but the telling features at exactly 0, so the fitted weights are a
short list that every task can hold.  A text is scored on the features it contains,
however often and however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropscope.llm.words import distinct_sorted, multipliers, text_slices, texts_of, word_forms, word_windows

#: Features are hashed into this many bits, which bounds the model's size.
FEATURE_BITS = 20
#: Most labelled texts the model is fitted on: those whose id hashes lowest.
TRAINING_TEXTS = 10_000
PASSES = 6
#: Leading bytes of a word that make its stems, so that unseen inflections still count.
STEM_BYTES = (4, 6, 8)
#: Learning rate, its smoothing, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 4.0, 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by feature, and the log-odds of a text without any of them."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of one slice of texts, with the text each belongs to; repeats included."""
    forms, offsets = word_forms(texts, STEM_BYTES)
    hashes = forms[0]
    shift = np.uint64(64 - FEATURE_BITS)
    pairs, at = word_windows(hashes, offsets, 2)
    threes = np.flatnonzero(np.arange(2, len(hashes)) < np.repeat(offsets[1:], np.diff(offsets))[: max(len(hashes) - 2, 0)])
    near, far = multipliers(2, seed=3)
    skips = hashes[threes] * near + hashes[threes + 2] * far
    numbers = np.concatenate([*forms, pairs, skips]) >> shift
    places = np.concatenate([*[np.arange(len(hashes))] * len(forms), at, threes])
    return numbers.astype(np.int64), texts_of(places, offsets)


def _distinct_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(place, label, features): each labelled text as its distinct feature numbers."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            numbers, owner = text_features(part.column("text"))
            keys = distinct_sorted((owner << FEATURE_BITS) | numbers)
            offsets = np.searchsorted(keys, np.arange(part.num_rows + 1) << FEATURE_BITS)
            lists = pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.array(keys & ((1 << FEATURE_BITS) - 1), pa.int32())
            )
            yield pa.record_batch({"place": part.column("place"), "label": part.column("label"), "features": lists})


def fit_weights(labels: np.ndarray, rows: list[np.ndarray]) -> ToxicityModel:
    """FTRL-proximal over texts given as arrays of distinct feature numbers, in the given order."""
    size = 1 << FEATURE_BITS
    pull, seen = np.zeros(size + 1), np.zeros(size + 1)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n)) / ALPHA + L2)

    for _ in range(PASSES):
        for label, features in zip(labels, rows):
            at = np.append(features, size)
            z, n = pull[at], seen[at]
            w = weights(z, n)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            rate = (np.sqrt(n + error * error) - np.sqrt(n)) / ALPHA
            pull[at] = z + error - rate * w
            seen[at] = n + error * error
    fitted = weights(pull, seen)
    kept = np.flatnonzero(fitted[:size])
    return ToxicityModel(kept, fitted[kept], float(fitted[size]))


def _fit_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The one learner: reads the sample's features, yields the weights (feature -1 is the bias)."""
    held = [batch for batch in batches if batch.num_rows]
    if held:
        table = pa.Table.from_batches(held).sort_by("place")
        lists = table.column("features").combine_chunks()
        rows = np.split(np.asarray(lists.flatten()), np.cumsum(lists.value_lengths())[:-1])
        model = fit_weights(np.asarray(table.column("label")), rows)
        yield pa.record_batch(
            {"feature": np.append(model.features, -1), "weight": np.append(model.weights, model.bias)}
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic"
) -> ToxicityModel:
    """Fit on the labelled texts of ``docs``; ``labels`` holds the id and a 0/1 label.

    At most ``TRAINING_TEXTS`` texts are used, chosen by a hash of their ids, so the one
    task that learns has bounded work.  Rows with a null id or label teach nothing.
    Without any labelled text the model finds nothing toxic.
    """
    wanted = (
        labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label"))
        .dropna()
        .withColumn("place", F.xxhash64("id"))
        .orderBy("place", "id", "label")
        .limit(TRAINING_TEXTS)
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    features = texts.join(F.broadcast(wanted), "id").select("place", "label", "text")
    fitted = (
        features.mapInArrow(_distinct_features, "place long, label double, features array<int>")
        .repartition(1)
        .mapInArrow(_fit_task, "feature long, weight double")
        .toArrow()
    )
    if not fitted.num_rows:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), -20.0)
    numbers, weights = np.asarray(fitted["feature"]), np.asarray(fitted["weight"])
    found = numbers >= 0
    return ToxicityModel(numbers[found], weights[found], float(weights[~found][0]))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The probability, from 0 to 1, that a text is toxic.

    Null and empty texts score like a text without any telling feature.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        known, scores = shared.value, [np.empty(0)]
        weights = np.zeros(1 << FEATURE_BITS)
        weights[known.features] = known.weights
        for part in text_slices(pa.record_batch({"text": texts}), "text"):
            numbers, owner = text_features(part.column("text"))
            telling = np.flatnonzero(weights[numbers])
            keys = distinct_sorted((owner[telling] << FEATURE_BITS) | numbers[telling])
            sums = np.bincount(
                keys >> FEATURE_BITS, weights[keys & ((1 << FEATURE_BITS) - 1)], minlength=part.num_rows
            )
            scores.append(1 / (1 + np.exp(-np.clip(sums + known.bias, -30, 30))))
        return pa.array(np.concatenate(scores))

    return score(text)
