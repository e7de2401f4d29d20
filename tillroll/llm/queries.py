"""Entry points of the training-data operators: `fn(spark, root) -> DataFrame` over whole tables."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, language, near_duplicates, packing, quality, repeated_passages
from tillroll.llm import source_mix, token_counts, token_files, top_vectors, vector_clusters
from tillroll.llm.word_tokens import read_definition
from tillroll.session import run_dir

END_ID = 2


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _fold(column: str, folds: int) -> F.Column:
    """A document's fold: the CRC-32 of its id, as text, modulo the number of folds."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(0)) % folds


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as packed token files and digest what is read back."""
    path = run_dir(spark, "token-files")
    token_files.write_token_files(_documents(spark, root), path, read_definition(), END_ID)
    return token_files.token_digests(spark, path)


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents with byte-level BPE, decode them, and digest both."""
    return byte_bpe.round_trip_digests(_documents(spark, root), byte_bpe.read_ranks())


def top_similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors of highest inner product with every 20th vector."""
    vectors = top_vectors.whole_numbers(spark.read.parquet(f"{root}/embeddings.parquet"))
    return top_vectors.top_k(vectors, F.col("vec_id") % 20 == 0, k=20)


def unigram_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and unigram-model tokens of every document."""
    return token_counts.count_tokens(_documents(spark, root), byte_bpe.read_ranks())


def host_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and whether the rules and its host's verdict keep it."""
    return quality.judge_documents(_documents(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host_rate")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each document goes when all are packed into training sequences."""
    return packing.pack_sequences(packing.count_tokens(_documents(spark, root), read_definition()))


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from three of four folds."""
    docs = _documents(spark, root)
    held_out = _fold("doc_id", 4) == 2
    network = language.train_network(docs.where(~held_out))
    return language.identify(docs, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Class and number of links of every document under five-word similarity of 0.8 or more."""
    return near_duplicates.near_duplicates(_documents(spark, root))


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that an earlier one has."""
    return repeated_passages.removal_digests(_documents(spark, root))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix takes of every document when sources weigh 1, 2, 3, repeating."""
    sizes = source_mix.document_sizes(_documents(spark, root))
    return source_mix.mix_sources(sizes, source_mix.cyclic_weights(sizes)).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def clustered_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of the embeddings after ten rounds."""
    vectors = vector_clusters.whole_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    return vector_clusters.cluster_digests(*vector_clusters.cluster_vectors(vectors, k=8, rounds=10, seed=3))
