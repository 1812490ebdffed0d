"""Quality of texts by logistic regression on hashed word n-grams.

Words, and the signs between them, are read in order.  A word that repeats one of
the two before it counts as a repetition, whatever the word, so repetitive texts
look alike.  Single words and pairs are hashed to feature numbers; a text's value
for a feature is the share of its n-grams that have it, so length has no weight.

The model is trained online by follow-the-regularised-leader updates: each feature
has its own learning rate, and features with little evidence keep weight zero.
Texts are scored as sparse dot products with the few weights that are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.tables import read_corpus
from ordertide.llm.texts import Words, mix, slices, utf8

#: Labelled documents that the model is trained on, at most.
TRAINING_DOCUMENTS = 10_000
FEATURE_BITS = 20
#: Feature that every text has in full; its weight scores texts without words.
BIAS = 1 << FEATURE_BITS
#: Learning rate, its start, and the penalties on a weight's size and square.
RATE, START, SPARSITY, SHRINKAGE = 8.0, 0.1, 0.02, 1e-3
GOOD = 0.7

_KIND = np.full(256, 2, np.int8)  # signs
_KIND[[32, 9, 10, 11, 12, 13]] = 0
_KIND[48:58] = _KIND[65:91] = _KIND[97:123] = _KIND[128:] = 1


def split_words(texts: pa.Array) -> Words:
    """Runs of letters and digits, and runs of signs, of a text column."""
    data, offsets = utf8(texts)
    kind = _KIND[data]
    starts = np.diff(kind, prepend=-1) != 0
    starts[offsets[:-1][offsets[:-1] < len(data)]] = True
    start = np.flatnonzero(starts)
    end = np.append(start[1:], len(data)).astype(np.int64)
    solid = kind[start] > 0
    start, end = start[solid], end[solid]
    return Words(data, start, end, np.searchsorted(start, offsets))


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words and pairs, with repeats, and the document of each."""
    found = split_words(texts)
    word, document = found.hashes(), found.document()
    marked = word.copy()
    for back in (2, 1):
        again = (word[back:] == word[:-back]) & (document[back:] == document[:-back])
        marked[back:][again] = back
    inside = document[1:] == document[:-1]
    pair = mix(marked[:-1] * np.uint64(3) + marked[1:])[inside]
    hashed = np.concatenate([mix(marked), pair]) >> np.uint64(64 - FEATURE_BITS)
    return hashed.astype(np.int64), np.concatenate([document, document[1:][inside]])


class FollowTheLeader:
    """Online logistic regression with one adaptive learning rate per feature."""

    def __init__(self) -> None:
        self.pull = np.zeros(BIAS + 1)
        self.energy = np.zeros(BIAS + 1)

    def weights(self, feature: np.ndarray | slice) -> np.ndarray:
        pull, energy = self.pull[feature], self.energy[feature]
        slack = np.maximum(np.abs(pull) - SPARSITY, 0)
        return -np.sign(pull) * slack / ((START + np.sqrt(energy)) / RATE + SHRINKAGE)

    def learn(self, feature: np.ndarray, value: np.ndarray, good: bool) -> None:
        """Update on one text with distinct features."""
        weight = self.weights(feature)
        gradient = (1 / (1 + np.exp(-np.clip(weight @ value, -40, 40))) - good) * value
        energy = self.energy[feature]
        more = energy + gradient**2
        self.pull[feature] += gradient - (np.sqrt(more) - np.sqrt(energy)) / RATE * weight
        self.energy[feature] = more


def learn_quality(documents: DataFrame, labels: DataFrame, label: str = "quality",
                  limit: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """One weight per feature, from at most ``limit`` labelled documents chosen by a hash of the id.

    The label is 1 for good texts and 0 for others; rows without a label are
    skipped.  Without any labelled text all weights are zero.  A single task
    reads the chosen texts' features once, in a fixed order, so the same rows
    give the same model.
    """
    # At most ``limit`` rows of two numbers, so the join needs no shuffle of texts.
    sample = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", (F.col(label) > 0).alias("good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(limit))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            feature, document = features(part.column("text"))
            pair, count = np.unique(document << FEATURE_BITS | feature, return_counts=True)
            first = pa.array(np.searchsorted(pair >> FEATURE_BITS, np.arange(part.num_rows + 1)), pa.int32())
            numbers = pa.array((pair & BIAS - 1).astype(np.int32))
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "good": part.column("good"),
                "feature": pa.ListArray.from_arrays(first, numbers),
                "count": pa.ListArray.from_arrays(first, pa.array(count.astype(np.int32)))})

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = FollowTheLeader()
        for batch in batches:
            for good, feature, count in zip(*(batch.column(c) for c in ("good", "feature", "count"))):
                count = count.values.to_numpy()
                model.learn(np.append(feature.values.to_numpy(), BIAS),
                            np.append(count / max(count.sum(), 1), 1.0), good.as_py())
        weights = model.weights(slice(None))
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_pydict({"feature": used, "weight": weights[used]})

    # At most one row per feature reaches the driver.
    fitted = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
              .mapInArrow(extract, "doc_id long, good boolean, feature array<int>, count array<int>")
              .repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "good", "feature", "count")
              .mapInArrow(train, "feature long, weight double").toArrow())
    weights = np.zeros(BIAS + 1)
    weights[fitted.column("feature").to_numpy()] = fitted.column("weight").to_numpy()
    return weights


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Probability that each text is good: ``doc_id, score, predicted``.

    ``predicted`` is 1 from a score of 0.7 on.  A NULL text, or one without
    words, is scored by the bias alone.  One result row per input row; columns
    other than ``doc_id`` and ``text`` are not read.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            feature, document = features(part.column("text"))
            total = np.bincount(document, weights[feature], minlength=part.num_rows)
            size = np.bincount(document, minlength=part.num_rows)
            chance = 1 / (1 + np.exp(-np.clip(total / np.maximum(size, 1) + weights[BIAS], -40, 40)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "score": chance, "predicted": (chance >= GOOD).astype(np.int32)})

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")


def held_out_rows(doc_id: Column) -> Column:
    """A quarter of all ids, by their checksum, kept from training; never a NULL id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def quality_of_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learned from the labelled ones that are not held out."""
    documents = read_corpus(spark, data_dir, "documents")
    labels = read_corpus(spark, data_dir, "labels").where(~held_out_rows(F.col("doc_id")))
    scored = score_quality(documents, learn_quality(documents, labels))
    return scored.select("doc_id", held_out_rows(F.col("doc_id")).alias("held_out"), "score", "predicted")
