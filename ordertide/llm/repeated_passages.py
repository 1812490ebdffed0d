"""Removing passages that repeat across documents.

A passage is recognised by runs of consecutive sentences, which are hashed and
grouped over the whole corpus: three sentences, or more until they have enough
words, and also two or even one if they are long enough to be no coincidence.
The first document that holds a run keeps it; everywhere else all sentences of
the run are removed, as are repeats within one document.

Only hashes and positions are shuffled to find repeats.  Counting collapses
equal runs in each task first, and the join back to their places is one that
Spark can split, so a passage on a third of all documents is no single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.tables import join_hot_keys, read_corpus
from ordertide.llm.texts import mix, prefix_hash, slices, span_hash, utf8, words
from ordertide.session import checkpoint_root

#: Sentences and words that a run has at least.
RUNS = ((3, 8), (1, 20))

_STOP = np.zeros(256, bool)
_STOP[list(b".!?")] = True


def sentences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sentences of a text column: word hashes, the word each sentence begins with
    (and one past the last), the byte it begins at, and each document's first sentence.

    A sentence ends behind a word that ends in ``.``, ``!`` or ``?``, and at a
    line end.
    """
    found = words(texts)
    n = len(found.start)
    lines = np.concatenate([[0], np.cumsum(found.data == 10)])
    opens = np.ones(n + 1, bool)
    if n:
        opens[1:n] = _STOP[found.data[found.end[:-1] - 1]] | (lines[found.start[1:]] > lines[found.end[:-1]])
        opens[found.first] = True
    first_word = np.flatnonzero(opens)
    byte = np.append(found.start, len(found.data))[first_word]
    return found.hashes(), first_word, byte, np.searchsorted(first_word, found.first)


def shortest_runs(first_word: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First sentence, and the one behind the last, of every run to compare.

    For each pair in ``RUNS`` these are the shortest runs from every sentence
    on and up to every sentence.  Both are needed: together they cover each
    sentence of a repeated passage, also short ones at its end.
    """
    n = len(first_word) - 1
    sentence = np.arange(n)
    document = np.repeat(np.arange(len(first) - 1), np.diff(first))
    found = []
    for count, least in RUNS:
        end = np.maximum(sentence + count, np.searchsorted(first_word, first_word[:-1] + least))
        begin = np.minimum(sentence + 1 - count, np.searchsorted(first_word, first_word[1:] - least, "right") - 1)
        for a, b in ((sentence, end), (begin, sentence + 1)):
            # Longer runs are those of the first pair.
            fits = (a >= first[document]) & (b <= first[document + 1]) & ((count == RUNS[0][0]) | (b - a < RUNS[0][0]))
            found.append(a[fits] * (n + 1) + b[fits])
    return np.divmod(np.unique(np.concatenate(found)), n + 1)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        ids = part.column("doc_id").to_numpy(zero_copy_only=False)
        hashes, first_word, _, first = sentences(part.column("text"))
        sums, undo = prefix_hash(hashes)
        at, end = shortest_runs(first_word, first)
        document = np.searchsorted(first, at, "right") - 1
        run = mix(span_hash(sums, undo, first_word[at], first_word[end]) + (end - at).astype(np.uint64))
        # Within a document only the first of equal runs can be the first anywhere.
        order = np.lexsort((at, run, document))
        same = np.zeros(len(at), bool)
        same[1:] = (run[order][1:] == run[order][:-1]) & (document[order][1:] == document[order][:-1])
        again = np.zeros(len(at), bool)
        again[order] = same
        yield pa.RecordBatch.from_pydict({
            "run": run.view(np.int64), "doc_id": ids[document], "sentence": (at - first[document]).astype(np.int32),
            "sentences": (end - at).astype(np.int32), "again": again})


def find_repeats(documents: DataFrame) -> DataFrame:
    """Runs of sentences that stand earlier in the corpus: ``doc_id, sentence, sentences``.

    ``sentence`` counts from 0.  The document with the smallest id is the first.
    """
    runs = documents.select("doc_id", "text").where("text is not null").mapInArrow(
        _runs, "run long, doc_id long, sentence int, sentences int, again boolean")
    checkpoint_root(documents.sparkSession)
    first = (runs.groupBy("run").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"),
                                     F.max("again").alias("again"), F.count(F.lit(1)).alias("n"))
             .where("first_id < last_id or again").select("run", "first_id", "n").checkpoint())
    return (join_hot_keys(runs, first, "run").where("again or doc_id > first_id")
            .select("doc_id", "sentence", "sentences"))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Every text without its repeated passages: ``doc_id, text, n_sentences, removed``.

    ``removed`` lists the numbers of the sentences taken out, in order.  A
    text that loses nothing stays as it is, byte for byte; a removed sentence
    takes the white space behind it along.  NULL stays NULL.  Rows that repeat
    an id are cleaned alike.
    """
    covered = (find_repeats(documents)
               .select("doc_id", F.explode(F.sequence("sentence", F.expr("sentence + sentences - 1"))).alias("number"))
               .groupBy("doc_id").agg(F.sort_array(F.collect_set("number")).alias("removed")))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = part.column("text")
            _, _, byte, first = sentences(texts)
            data, offsets = utf8(texts)
            out = texts.to_pylist()
            gone = part.column("removed").to_pylist()
            for i, numbers in enumerate(gone):
                if not numbers:
                    continue
                # ``byte`` counts a space behind each text before this one.
                border = np.append(byte[first[i]:first[i + 1]] - i, offsets[i + 1])
                stay = np.ones(len(border), bool)
                stay[numbers] = False
                out[i] = data[offsets[i]:border[0]].tobytes().decode() + b"".join(
                    data[border[k]:border[k + 1]].tobytes() for k in np.flatnonzero(stay[:-1])).decode()
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "text": pa.array(out, pa.string()),
                "n_sentences": np.diff(first).astype(np.int64),
                "removed": pa.array([x or [] for x in gone], pa.list_(pa.int32()))})

    return (documents.select("doc_id", "text").join(covered, "doc_id", "left")
            .mapInArrow(clean, "doc_id long, text string, n_sentences long, removed array<int>"))


def clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that earlier documents hold."""
    return remove_repeats(read_corpus(spark, data_dir, "documents"))
