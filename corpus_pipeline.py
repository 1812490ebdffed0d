"""Prepares a text corpus for training: from raw documents to token ids.

The stages run in order, each over all that the one before kept:

1. language: documents without a recognisable language go;
2. copies: of texts that differ at most in white space, one stays;
3. near copies: of each group of similar texts, one stays;
4. mix: sources are brought to their target weights, by leaving documents out
   and by repeating them;
5. tokens: what is left becomes SentencePiece ids.

Each stage's result is written as Parquet to the session's shared folder and
read again by the next, so a lost executor costs at most the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.llm import exact_dedup, language_id, near_duplicates, sentence_pieces, source_mix
from ordertide.llm.tables import read_corpus
from ordertide.session import run_folder


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised by a model learned from the corpus's own labels."""
    model = language_id.learn_languages(read_corpus(spark, sf_dir, "documents").where(~language_id.held_out()))
    return language_id.keep_identified(docs, model)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The longest original of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return near_duplicates.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mix.apply_mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return sentence_pieces.encode_documents(docs, sentence_pieces.default_model())


STAGES = [
    ("language", with_language),
    ("copies", without_copies),
    ("near copies", without_near_copies),
    ("mix", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
