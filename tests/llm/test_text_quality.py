"""The quality classifier: held-out accuracy, repeatability and odd rows."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordertide.llm import text_quality

WORDS = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400)]


def made_up_texts():
    """Invented prose, and the same kind of prose spoilt by signs, capitals or one repeated word."""
    rng = np.random.default_rng(11)
    for i in range(900):
        words = rng.choice(WORDS, int(rng.integers(20, 150)))
        spoilt = (lambda w: w, lambda w: w + "%%%", lambda w: w.upper() + "!!", lambda w: words[0])[max(i % 9 - 5, 0)]
        yield i, " ".join(map(spoilt, words)), int(i % 9 <= 5)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = spark.createDataFrame(list(made_up_texts()), "doc_id long, text string, quality int").repartition(5)
    return rows.drop("quality"), rows.drop("text")


def test_held_out_texts_are_told_apart(labelled):
    documents, labels = labelled
    held_out = text_quality.held_out_rows(F.col("doc_id"))
    weights = text_quality.learn_quality(documents, labels.where(~held_out))
    assert np.array_equal(weights, text_quality.learn_quality(documents.repartition(3), labels.where(~held_out)))
    found = text_quality.score_quality(documents, weights).join(labels.where(held_out), "doc_id").collect()
    assert len(found) > 150 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found)
    assert np.mean([r.predicted == r.quality for r in found]) > 0.97


def test_texts_without_words_and_tables_without_rows(spark, labelled):
    documents, labels = labelled
    weights = text_quality.learn_quality(documents, labels)
    odd = spark.createDataFrame([(1, None, 7), (2, "", 7), (3, " \n", 7), (3, " \n", 7), (None, "%%% " * 300_000, 7)],
                                "doc_id long, text string, score int")
    found = text_quality.score_quality(odd, weights).collect()
    assert [r.doc_id for r in found] == [1, 2, 3, 3, None]
    assert len({r.score for r in found[:4]}) == 1 and found[4].predicted == 0
    none = text_quality.learn_quality(documents, labels.withColumn("quality", F.lit(None).cast("int")))
    assert not none.any() and {r.score for r in text_quality.score_quality(odd, none).collect()} == {0.5}
    assert text_quality.score_quality(odd.limit(0), weights).count() == 0


def test_repetitions_look_alike_in_any_words():
    feature, document = text_quality.features(pa.array(["same same same same", "other other other other", None, "a b"]))
    first, second = (set(feature[document == i]) for i in (0, 1))
    assert len(first & second) == len(first) - 2 == 2 and not (document == 2).any() and (document == 3).sum() == 3
