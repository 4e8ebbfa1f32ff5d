"""Jobs on the text tables of a folder: `documents`, `benchmark` and `embeddings`.

Each takes (spark, folder) and returns a DataFrame. The tokenizer file comes from
the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm import bpe, decontamination, fingerprints, language_id, language_model, near_duplicates, sharding, substrings, token_counts, whitening


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def remainder(n: int) -> Column:
    """Fixed folds of the documents: the checksum of the id's digits, modulo n."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def encoding_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-pair encoding of every document, and the text decoded from it, as digests."""
    return bpe.encoding_digests(table(spark, folder, "documents"), bpe.tokenizer_definition())


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and where to cut it for a budget of 1024 tokens."""
    return token_counts.token_budget(table(spark, folder, "documents"), bpe.tokenizer_definition())


def document_edits(spark: SparkSession, folder: str) -> DataFrame:
    """How each document's fingerprint follows an edit of half its text."""
    return fingerprints.edit_report(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the share of it found."""
    return decontamination.leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a language model learned from six of seven folds."""
    return language_model.score_texts(table(spark, folder, "documents"), remainder(7) == 2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four of five folds."""
    documents = table(spark, folder, "documents").withColumn("held_out", remainder(5) == 0)
    model = language_id.fit_languages(documents.where("not held_out"))
    return language_id.tell_languages(documents.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score", "rejected")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 20 words or more that occur before."""
    kept = substrings.without_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen contiguous shards of about equal bytes."""
    placed = sharding.sharded(table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicate documents that each belongs to."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 components of most variance of every embedding, uncorrelated and of variance one."""
    return whitening.components_of(table(spark, folder, "embeddings"))
