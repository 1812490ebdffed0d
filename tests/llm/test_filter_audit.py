"""The filter audit against a version that walks every document through every order."""

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from ordertide.llm import filter_audit


def walked(documents, labels):
    """Counts by part, order and step, from single documents."""
    marks = defaultdict(lambda: [False, False])
    for i, quality, toxic in (row for row in labels if row[0] is not None):
        marks[i] = [marks[i][0] or quality == 1, marks[i][1] or toxic == 1]
    earliest = {}
    for i, text, *_ in documents:
        if i is not None:
            earliest[text or ""] = min(i, earliest.get(text or "", i))
    steps, alone = defaultdict(Counter), Counter()
    for i, text, source, *_ in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {letter for letter, failed in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": re.search("[#$%&*|]", text),
            "E": i is not None and i > earliest[text]}.items() if failed}
        for order in permutations("ABCDE"):
            open_ = True
            for step, letter in enumerate(order, 1):
                here, count = letter in fails, steps[source or "", "".join(order), step]
                count.update(kept=open_ and not here, removed=open_ and here, redundant=here and not open_,
                             unique_fails=fails == {letter}, good_lost=open_ and here and marks[i][0],
                             toxic_lost=open_ and here and marks[i][1])
                alone[source or "", letter] += open_ and here
                open_ = open_ and not here
    return {key: (*[count[c] for c in filter_audit.COUNTS], alone[key[0], key[1][key[2] - 1]])
            for key, count in steps.items()}


def test_audit_equals_walking_every_document(spark):
    rng = np.random.default_rng(8)
    words = ["plain", "words", "Of", "one", "Kind", "or", "é", "other", "a#b", "LOUD"] + [f"x{i}" for i in range(80)]
    texts = [" ".join(rng.choice(words[(i % 3 == 0) * 10:], rng.integers(1, 120))) for i in range(60)]
    texts += texts[:20] * 2 + [None, "", None, " \t", "word " * 100_000]
    documents = [(i, t, ["a", "b", None, ""][int(rng.integers(4))], "x") for i, t in enumerate(texts)]
    # Repeated rows, and rows without an id.
    documents += [documents[3], documents[3], documents[70], (None, texts[5], "a", "x"), (None, None, "c", "x")]
    labels = [(i, int(rng.integers(2)), [None, 0, 1][i % 3]) for i in range(0, 90, 2)] + [(4, 1, 1), (None, 1, 1)]
    frames = (spark.createDataFrame(documents, "doc_id long, text string, source string, kept string").repartition(4),
              spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = filter_audit.audit_filters(*frames).collect()
    assert len(found) == 600 * 4
    assert {(r.part, r.filter_order, r.step): tuple(r[3:]) for r in found} == walked(documents, labels)


@pytest.mark.parametrize("empty", ["documents", "labels"])
def test_empty_tables(spark, empty):
    documents = spark.createDataFrame([(1, "text", "a")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    if empty == "documents":
        assert filter_audit.audit_filters(documents.limit(0), labels).count() == 0
    else:
        assert filter_audit.audit_filters(documents, labels.limit(0)).where("good_lost + toxic_lost = 0").count() == 600
