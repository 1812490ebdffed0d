"""The corpus pipeline from raw documents to token ids, on made-up documents."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from ordertide.llm import sentence_pieces

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, keep_id string, rank int, own_id int"


def made_up(rng):
    stems = {"xx": ["alto", "bremi", "cusa", "dolen", "efri"], "yy": ["wug", "zib", "kwop", "vlim", "quz"]}
    for i in range(240):
        lang = "xx" if i % 3 else "yy"
        words = [rng.choice(stems[lang]) + str(rng.choice(stems[lang])) for _ in range(int(rng.integers(30, 80)))]
        yield i, " ".join(words), lang


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = list(made_up(np.random.default_rng(6)))
    rows += [(300 + i, rows[4][1], "xx") for i in range(5)]  # copies
    rows += [(400, rows[8][1] + " alto", "xx"), (401, None, None), (402, "", "xx"), (403, " \n\t", "yy"), (404, "12 34 !", None)]
    rows += [rows[10], rows[10]]  # a row that stands three times
    path = tmp_path_factory.mktemp("documents")
    spark.createDataFrame([(i, t, lang, ["a", "b", None][i % 3], 0, 1, "x", 2, 3) for i, t, lang in rows], SCHEMA).write.parquet(
        f"{path}/documents.parquet")
    return str(path)


def test_pipeline_keeps_one_of_each_text_and_encodes_it_whole(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder).checkpoint()
        assert docs.columns == documents.columns, name
        ids = Counter(r.doc_id for r in docs.collect())
        assert set(ids) <= {r.doc_id for r in before.collect()}
        if name == "language":
            assert not {401, 402, 403, 404} & set(ids) and set(range(240)) <= set(ids)
        elif name == "copies":
            assert set(ids.values()) == {1} and len({4, *range(300, 305)} & set(ids)) == 1
        elif name == "near copies":
            assert len({8, 400} & set(ids)) == 1 and len(ids) == 240
    assert [name for name, _ in corpus_pipeline.STAGES] == ["language", "copies", "near copies", "mix", "tokens"]
    found = corpus_pipeline.run(spark, folder)
    assert Counter(r.doc_id for r in found.collect()) == ids
    texts = {r.doc_id: r.text for r in documents.collect()}
    decoded = sentence_pieces.decode_documents(found, sentence_pieces.default_model())
    assert all(r.text == texts[r.doc_id] for r in decoded.collect())


def test_empty_corpus_gives_no_tokens(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
