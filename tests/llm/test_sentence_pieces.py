"""Token ids against the SentencePiece library itself."""

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from ordertide.llm import sentence_pieces as pieces

ODD = ["", " ", "  Hello  world ü\n\tthe 日本\U0001F600", "a" * 300, "\n\n", "x" * 99 + " " * 40 + "y", "\0\r\n",
       "Ünïcödé שלום привет мир", "🏳️‍🌈 'tis 3.14"]


def test_ids_equal_the_library_and_decode_back():
    data = pieces.default_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=data)
    rng = np.random.default_rng(1)
    letters = list("aabcdeeiinorst  ,.'-\n1230éß中")
    texts = ODD + ["".join(rng.choice(letters, rng.integers(0, 60))) for _ in range(3000)]
    model = pieces.PieceModel.read(data)
    ids, first = pieces.Encoder(model).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == library.encode(texts)
    assert pieces.decode(model, ids, first) == texts


def test_unigram_takes_the_best_sum_of_scores():
    # Appending a field to the file turns the same pieces into a unigram model.
    model = pieces.PieceModel.read(pieces.default_model() + bytes([0x12, 2, 0x18, pieces.UNIGRAM]))
    scores = {p: s for p, s, k in zip(model.pieces, model.scores, model.kinds) if k == pieces.NORMAL}
    texts = ["the other day", "information theory", "nothing to see here"]
    ids, first = pieces.Encoder(model).encode(pa.array(texts))
    for text, a, b in zip(texts, first, first[1:]):
        data = f" {text}".encode()
        best = [0.0]
        for end in range(1, len(data) + 1):
            best.append(max(best[k] + scores.get(data[k:end], -np.inf) for k in range(end)))
        assert model.scores[ids[a:b]].sum() == pytest.approx(best[-1])


def test_documents_round_trip(spark):
    rows = [(i, t) for i, t in enumerate([*ODD, None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    encoded = pieces.encode_documents(docs, pieces.default_model())
    assert encoded.where("not restored").isEmpty()
    back = {r.doc_id: r.text for r in pieces.decode_documents(encoded, pieces.default_model()).collect()}
    assert back == {i: t or "" for i, t in rows}
