"""Word counts behind the language model against a plain count."""

import re
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordertide.llm import gated_model


@pytest.mark.parametrize("table_words", [1 << 20, 40])
def test_base_score_equals_a_plain_count(spark, monkeypatch, table_words):
    """Made-up texts; with a small table most words are looked up by the join."""
    monkeypatch.setattr(gated_model, "TABLE_WORDS", table_words)
    rng = np.random.default_rng(4)
    texts = {i: " ".join(f"W{int(w)}" for w in rng.zipf(1.4, int(rng.integers(1, 60))) % 500) for i in range(120)}
    texts |= {200: None, 201: " \t", 202: "Été x\x0bÉté unseen", 203: "w1 " * 3000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")

    def tokens(text):
        return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]

    counts = Counter(t for i, text in texts.items() if i % 3 for t in tokens(text))
    total, distinct = counts.total(), len(counts)
    found = gated_model.score_documents(docs, gated_model.learn_model(docs.where(F.col("doc_id") % 3 > 0))).collect()
    assert len(found) == len(texts)
    for r in found:
        own = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(sum(log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in own))
        assert r.score < 0


def test_groups_grow_with_the_vocabulary():
    sizes = [gated_model.group_count(n) for n in (0, 10**4, 10**6, 10**9)]
    assert sizes == [16, 16, 50, 500]
