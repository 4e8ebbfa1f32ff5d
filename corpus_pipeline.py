"""Prepare a corpus for training: from raw documents to token ids.

Each stage takes (spark, docs, folder), works on all documents that the one before
kept, and returns a DataFrame that is written and read again for the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm import bpe, decontamination, language_id, near_duplicates, substrings
from retailflow.llm.components import without_keys
from retailflow.session import checkpoint_root


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose text is in one of the labelled languages."""
    model = language_id.fit_languages(docs)
    return language_id.tell_languages(docs, model).where("not rejected").select(docs.columns)


def one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each class of near duplicates."""
    classes = near_duplicates.near_duplicates(docs.select("doc_id", "text"))
    return without_keys(docs, classes.where("doc_id <> class_id"), "doc_id")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur before; documents of which nothing is left go."""
    kept = substrings.without_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept_text"))
    n_chars = F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.char_length("kept_text")).cast(docs.schema["n_chars"].dataType)
    return kept.withColumns({"text": text, "n_chars": n_chars}).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), bpe.tokenizer_definition()).drop("text")


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_class),
    ("repeated_passages", without_repeated_passages),
    ("benchmark", without_benchmark),
    ("encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the folder's documents; intermediate tables lie below the shared checkpoint folder."""
    target = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
