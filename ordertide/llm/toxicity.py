"""Severity of toxic language by cumulative-link ordinal regression.

One weight per text feature shifts a document along a single severity scale;
ordered thresholds cut the scale into grades, so all grades share the
weights.  Features are words and word beginnings, present or not.  Few of
them tell grades apart: those whose documents' mean grade is no more extreme
than chance are left out, and an L1 penalty thins the rest, so long harmless
documents do not add up small weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.tables import read_corpus
from ordertide.llm.texts import Words, letter_words, mix, prefix_hash, slices, span_hash

#: Labelled documents that the model is fitted on, at most.
TRAINING_DOCUMENTS = 20_000
FEATURE_BITS = 20
PREFIX_BYTES = 7
#: Standard errors by which a feature's mean grade must differ from the overall mean.
SCREEN = 4.5
PENALTY = 2e-4
STEPS = 400


def features(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature ids and document numbers of all words and word beginnings, with repeats."""
    sums, undo = prefix_hash(found.data)
    longer = found.end - found.start > PREFIX_BYTES
    whole = mix(span_hash(sums, undo, found.start, found.end))
    begin = mix(span_hash(sums, undo, found.start[longer], found.start[longer] + PREFIX_BYTES) + np.uint64(1))
    document = found.document()
    return ((np.concatenate([whole, begin]) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64),
            np.concatenate([document, document[longer]]))


@dataclass
class SeverityModel:
    """Grades in order, the thresholds between them and a weight per feature."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def at_most(self, position: np.ndarray) -> np.ndarray:
        """Probability of each grade or a lower one, for positions on the scale."""
        below = 1 / (1 + np.exp(np.clip(position[:, None] - self.thresholds, -40, 40)))
        return np.concatenate([below, np.ones((len(position), 1))], 1)

    def position(self, found: Words) -> np.ndarray:
        feature, document = features(found)
        telling = self.weights[feature] != 0
        pair = np.unique(document[telling] << FEATURE_BITS | feature[telling])
        return np.bincount(pair >> FEATURE_BITS, self.weights[pair & (1 << FEATURE_BITS) - 1],
                           minlength=len(found.first) - 1)


def fit_severity(feature: np.ndarray, document: np.ndarray, grade: np.ndarray) -> SeverityModel:
    """Fit the model to distinct (document, feature) pairs and one grade per document."""
    grades, y = np.unique(grade, return_inverse=True)
    weights = np.zeros(1 << FEATURE_BITS)
    if len(grades) < 2:
        return SeverityModel(grades, np.zeros(0), weights)
    n = len(y)
    seen = np.bincount(feature, minlength=len(weights))
    excess = np.bincount(feature, (y - y.mean())[document], minlength=len(weights))
    kept = np.flatnonzero((seen >= 5) & (np.abs(excess) > SCREEN * y.std() * np.sqrt(np.maximum(seen, 1))))
    column = np.full(len(weights), -1)
    column[kept] = np.arange(len(kept))
    use = column[feature] >= 0
    column, document = column[feature[use]], document[use]
    share = np.cumsum(np.bincount(y))[:-1] / n
    thresholds = np.log(share / (1 - share))
    w, ahead, momentum = np.zeros(len(kept)), np.zeros(len(kept)), 1.0
    # The largest eigenvalue of the feature matrix bounds the curvature.
    v = np.ones(len(kept))
    for _ in range(20):
        v = np.bincount(column, np.bincount(document, v[column], minlength=n)[document], minlength=len(kept))
        size = np.linalg.norm(v) or 1.0
        v = v / size
    rate = 4 * n / max(size, 1.0)
    for _ in range(STEPS):
        model = SeverityModel(grades, thresholds, weights)
        upto = np.concatenate([np.zeros((n, 1)), model.at_most(np.bincount(document, ahead[column], minlength=n))], 1)
        high, low = upto[np.arange(n), y + 1], upto[np.arange(n), y]
        slope = 1 - high - low
        step = w
        w = ahead - rate * np.bincount(column, slope[document], minlength=len(kept)) / n
        w = np.sign(w) * np.maximum(np.abs(w) - rate * PENALTY, 0)
        faster = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, momentum = w + (momentum - 1) / faster * (w - step), faster
        chance = np.maximum(high - low, 1e-9)
        for k in range(len(thresholds)):
            density = upto[:, k + 1] * (1 - upto[:, k + 1])
            pull = np.where(y == k, density / chance, 0) - np.where(y == k + 1, density / chance, 0)
            thresholds[k] += np.clip(pull.mean() / max(density.mean(), 0.02), -0.5, 0.5)
            thresholds[k] = max(thresholds[k], thresholds[k - 1] + 0.01 if k else -np.inf)
    weights[kept] = w
    return SeverityModel(grades, thresholds, weights)


def learn_severity(documents: DataFrame, labels: DataFrame, grade: str = "toxic",
                   limit: int = TRAINING_DOCUMENTS) -> SeverityModel:
    """Fit on at most ``limit`` labelled documents, chosen by a hash of the id.

    Labels without a grade are skipped.  With fewer than two grades, every
    document gets the one there is, or 0.
    """
    # At most ``limit`` rows of two numbers, so the join needs no shuffle of texts.
    sample = (labels.where(F.col(grade).isNotNull())
              .select("doc_id", F.col(grade).cast("double").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(limit))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            feature, document = features(letter_words(part.column("text")))
            pair = np.unique(document << FEATURE_BITS | feature)
            first = np.searchsorted(pair >> FEATURE_BITS, np.arange(part.num_rows + 1))
            ids = pa.array((pair & (1 << FEATURE_BITS) - 1).astype(np.int32))
            yield pa.RecordBatch.from_pydict({
                "grade": part.column("grade"), "features": pa.ListArray.from_arrays(pa.array(first, pa.int32()), ids)})

    rows = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "grade")
            .mapInArrow(extract, "grade double, features array<int>").toArrow())
    found = rows.column("features").combine_chunks()
    size = np.diff(found.offsets.to_numpy()) if len(found) else np.zeros(0, int)
    grade = rows.column("grade").to_numpy() if len(found) else np.zeros(1)
    return fit_severity(found.flatten().to_numpy(zero_copy_only=False).astype(np.int64),
                        np.repeat(np.arange(len(size)), size), grade)


def rate_severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Expected severity of every text: ``doc_id, severity, grade, toxic``.

    ``severity`` is the mean grade under the model, ``grade`` the most likely
    one, and ``toxic`` whether a grade above the lowest is at least as likely
    as the lowest.  A NULL or empty text is rated by the thresholds alone.  One
    result row per input row.
    """
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            chance = np.diff(model.at_most(model.position(letter_words(part.column("text")))), axis=1, prepend=0)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "severity": chance @ model.grades,
                "grade": model.grades[chance.argmax(1)], "toxic": chance[:, 0] <= 0.5})

    return documents.select("doc_id", "text").mapInArrow(
        rate, "doc_id long, severity double, grade double, toxic boolean")


def severity_of_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity of all documents, learned from the labelled ones."""
    documents = read_corpus(spark, data_dir, "documents")
    return rate_severity(documents, learn_severity(documents, read_corpus(spark, data_dir, "labels")))
