"""Language identification as a mixture of languages per document.

Letter n-grams of labelled documents give every language a likelihood.  A
document is cut into windows of a few words; expectation-maximisation
estimates in which proportions languages produced them.  Starting from the
best single language, another one joins the document's set only if the
likelihood gains more than a penalty, so stray names do not count.

All labelled documents are counted, in Spark; the model has a fixed number of
n-gram cells per language.  Inference reads every text once and whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.tables import read_corpus
from ordertide.llm.texts import Words, letter_words, slices

CELLS = 1 << 16
WINDOW_WORDS = 8
#: Log-likelihood that one more language must gain, per unit of log(windows + 1).
PENALTY = 3.0
ROUNDS = 20
UNKNOWN = "und"


def _ngrams(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Cell of the byte trigram around each letter byte, and the bytes' positions."""
    data = found.data.astype(np.uint32)
    at = np.flatnonzero(found.data != 32)
    before = np.where(at > 0, data[at - 1], 32)  # a space ends every text, so at + 1 exists
    code = (before << np.uint32(16)) | (data[at] << np.uint32(8)) | data[at + 1]
    return (code.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(16), at


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for part in slices(batches):
        for lang in pc.unique(part.column("lang")).to_pylist():
            texts = part.column("text").filter(pc.equal(part.column("lang"), lang))
            cells, _ = _ngrams(letter_words(texts))
            counts[lang] = counts.get(lang, 0) + np.bincount(cells, minlength=CELLS)
    for lang, n in counts.items():
        cell = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(cell), pa.string()), "cell": cell, "n": n[cell]})


class LanguageModel:
    """Log-probability of every n-gram cell in every language, and mixture inference."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        self.log_p = np.log((counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * CELLS)).astype(np.float32)

    def window_scores(self, found: Words) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihood of each window per language, and each document's first window."""
        cells, at = _ngrams(found)
        per_document = np.diff(found.first)
        windows = -(-per_document // WINDOW_WORDS)
        first = np.concatenate([[0], np.cumsum(windows)])
        within = np.arange(first[-1]) - np.repeat(first[:-1], windows)
        word = np.repeat(found.first[:-1], windows) + within * WINDOW_WORDS
        begin = np.searchsorted(at, found.start[word])
        if not len(word):
            return np.zeros((0, len(self.languages))), first
        # Each letter stands in three trigrams, hence the division.
        return np.stack([np.add.reduceat(p[cells], begin, dtype=np.float64) / 3 for p in self.log_p], 1), first

    @staticmethod
    def proportions(scores: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Most likely language proportions per document, and their log-likelihood.

        ``allowed`` marks the languages each document may use; every document
        has at least one window.
        """
        sizes = np.diff(first)
        top = scores.max(1, keepdims=True)
        likely = np.exp(scores - top)
        share = allowed / allowed.sum(1, keepdims=True)
        for _ in range(ROUNDS):
            part = likely * np.repeat(share, sizes, 0) + 1e-300
            part /= part.sum(1, keepdims=True)
            share = np.add.reduceat(part, first[:-1]) / sizes[:, None] * allowed
            share /= share.sum(1, keepdims=True)
        fit = np.log((likely * np.repeat(share, sizes, 0)).sum(1) + 1e-300) + top[:, 0]
        return share, np.add.reduceat(fit, first[:-1])

    def mixture(self, found: Words) -> np.ndarray:
        """Language proportions per document, zero outside the selected set; zero rows without letters."""
        scores, first = self.window_scores(found)
        out = np.zeros((len(first) - 1, len(self.languages)))
        busy = np.flatnonzero(np.diff(first) > 0)
        if not len(busy) or not self.languages:
            return out
        sizes = np.diff(first)[busy]
        first = np.concatenate([[0], np.cumsum(sizes)])
        order, _ = self.proportions(scores, first, np.ones((len(busy), len(self.languages))))
        single = np.add.reduceat(scores, first[:-1])
        chosen = np.zeros_like(order)
        chosen[np.arange(len(busy)), single.argmax(1)] = 1
        share, fit = chosen.copy(), single.max(1)
        open_ = np.arange(len(busy))
        for _ in range(len(self.languages) - 1):
            wanted = np.where(chosen[open_] > 0, -1, order[open_]).argmax(1)
            trial = chosen[open_].copy()
            trial[np.arange(len(open_)), wanted] = 1
            rows = np.repeat(first[open_] - np.concatenate([[0], np.cumsum(sizes[open_])])[:-1], sizes[open_])
            rows = rows + np.arange(len(rows))
            own = np.concatenate([[0], np.cumsum(sizes[open_])])
            new_share, new_fit = self.proportions(scores[rows], own, trial)
            better = new_fit - fit[open_] > PENALTY * np.log(sizes[open_] + 1)
            open_, trial, new_share, new_fit = open_[better], trial[better], new_share[better], new_fit[better]
            if not len(open_):
                break
            chosen[open_], share[open_], fit[open_] = trial, new_share, new_fit
        out[busy] = share
        return out

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Proportions of the selected languages per text; all zero for a text without a letter."""
        share = self.mixture(letter_words(texts))
        share[~pc.match_substring_regex(texts.fill_null(""), r"\pL").to_numpy(zero_copy_only=False)] = 0
        return share


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Count n-grams of ``text`` per ``lang`` over all rows; rows without a language are skipped."""
    rows = (labelled.where("lang is not null").select("text", F.col("lang").cast("string").alias("lang"))
            .mapInArrow(_count, "lang string, cell long, n long")
            .groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows.lang.unique())
    counts = np.zeros((len(languages), CELLS))
    counts[np.searchsorted(languages, rows.lang), rows.cell] = rows.n
    return LanguageModel(languages, counts)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The main language of every row and the languages it mixes.

    Needs ``doc_id`` and ``text``.  Returns one row per input row: ``doc_id``,
    ``lang_pred``, its share of the text as ``score``, and ``languages``, a map
    of all selected languages to their shares.  A text that is NULL, empty or
    has no letter gets ``und`` and score 0, as does every text if the model
    has learned no language.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for part in slices(batches):
            share = model.shares(part.column("text"))
            score = share.max(1, initial=0.0)
            best = share.argmax(1) if share.shape[1] else np.zeros(len(share), int)
            row, lang = np.nonzero(share)
            mixed = pa.MapArray.from_arrays(
                pa.array(np.searchsorted(row, np.arange(len(share) + 1)), pa.int32()),
                pa.array(names[lang], pa.string()), pa.array(share[row, lang]))
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"),
                "lang_pred": pa.array(names[np.where(score > 0, best, len(names) - 1)], pa.string()),
                "score": np.minimum(score, 1.0), "languages": mixed})

    return documents.select("doc_id", "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, languages map<string,double>")


def held_out() -> Column:
    """Documents never learned from: a quarter, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def keep_identified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents that have a language, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield part.filter(pa.array(model.shares(part.column("text")).any(1)))

    return documents.mapInArrow(keep, documents.schema)


def languages_in_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of all documents, learned from the three quarters that are not held out."""
    documents = read_corpus(spark, data_dir, "documents")
    found = identify_languages(documents, learn_languages(documents.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")
