"""From crawled documents to packed training sequences, in five stages.

Every stage reads what its predecessor kept, from a table written in the
shared folder.  The first four return documents with their original columns.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import language, near_duplicates, packing, quality, repeated_passages
from tillroll.llm.storage import keep, settle
from tillroll.llm.text import filter_documents
from tillroll.llm.word_tokens import read_definition

# A document goes if no language reaches this mean probability over its bytes.
LANGUAGE_SCORE = 0.4


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: those without letters, and those that resemble none that is known."""
    network = language.train_network(docs)

    def known(batch) -> np.ndarray:
        languages, scores = language.predict(network, batch.column("text"))
        return (languages != language.UNDETERMINED) & (scores >= LANGUAGE_SCORE)

    return filter_documents(docs, known)


def check_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a rejected host."""
    return quality.good_documents(docs)


def join_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the first by doc_id, of every group of near duplicates.

    Rows may repeat a doc_id or have none, so they are told apart by a number.
    """
    number = "row"
    while number in docs.columns:
        number += "_"
    rows = keep(docs.withColumn(number, F.monotonically_increasing_id()), "numbered")

    def others_of_a_group() -> DataFrame:
        found = near_duplicates.near_duplicates(rows.select(F.col(number).alias("doc_id"), "text")).where("n_links > 0")
        linked = found.join(rows.select(F.col(number).alias("row"), F.col("doc_id").alias("id")), F.col("doc_id") == F.col("row"))
        first = linked.groupBy("class_id").agg(F.min(F.struct(F.isnull("id"), "id", "row")).alias("first")).select("first.row")
        return linked.select("row").join(first, "row", "left_anti").withColumnRenamed("row", number)

    return rows.join(settle(others_of_a_group, "copies"), number, "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that an earlier document has; n_chars follows the text."""
    return repeated_passages.cut_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document into a training sequence."""
    return packing.pack_sequences(packing.count_tokens(docs, read_definition()))


STAGES = [
    ("language identification", identify_language),
    ("quality rules", check_quality),
    ("near-duplicate join", join_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns where each remaining document was placed."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
