"""Token-id files: documents as packed token ids, in doc_id order.

A file is a Parquet folder whose rows are segments.  A segment holds the ids
of consecutive documents, packed with Simple-8b, the first word of every
block, and the documents' ids and lengths.  `part` and `segment` order the
segments; documents ascend by doc_id through them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import simple8b
from tillroll.llm.text import slices
from tillroll.llm.word_tokens import ENCODED_BYTES, word_tokenizer

SEGMENT_SCHEMA = (
    "part long, segment long, doc_ids array<long>, lengths binary, n_ids long, words binary, block_starts binary"
)


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Encode every whole text and write the ids to `path`.

    Null and empty texts hold the end id only.  Rows with a null doc_id come
    first; rows that repeat a doc_id stay, side by side.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = word_tokenizer(definition), TaskContext.get().partitionId()
        for number, batch in enumerate(slices(batches, ENCODED_BYTES)):
            ids, lengths = tokenizer.encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            lengths += 1
            words, starts = simple8b.encode(ids)
            yield pa.RecordBatch.from_pydict({
                "part": [part], "segment": [number],
                "doc_ids": pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("doc_id")),
                "lengths": [lengths.astype("<i8").tobytes()], "n_ids": [len(ids)],
                "words": [words.astype("<u8").tobytes()], "block_starts": [starts.astype("<i8").tobytes()],
            })

    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    ordered.mapInArrow(encode, SEGMENT_SCHEMA).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it) and its token ids."""
    return _documents(spark, path, "ids array<long>", lambda ids, lengths: pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(ids.astype(np.int64))))


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start, n_tokens and the CRC-32 of its ids as little-endian 32-bit integers."""
    def digests(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
        data, ends = ids.astype("<u4").tobytes(), np.cumsum(lengths) * 4
        view = memoryview(data)
        return pa.array([zlib.crc32(view[e - 4 * n: e]) for e, n in zip(ends.tolist(), lengths.tolist())], pa.int64())

    return _documents(spark, path, "ids_crc32 long", digests)


def _documents(spark: SparkSession, path: str, column: str, value) -> DataFrame:
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # Ids before each part from the parts' totals, then before each segment in its part.
    sizes = segments.select("part", "segment", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before_part"))
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_ids")
    starts = sizes.withColumn("inside", inside).join(before, "part").select(
        "part", "segment", (F.col("before_part") + F.col("inside")).alias("first_id"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                get = lambda name, kind: np.frombuffer(batch.column(name)[i].as_py(), kind)
                lengths = get("lengths", "<i8")
                ids = simple8b.decode(get("words", "<u8"), get("block_starts", "<i8"), batch.column("n_ids")[i].as_py())
                first = batch.column("first_id")[i].as_py() + np.cumsum(lengths) - lengths
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[i].values, pa.array(first), pa.array(lengths), value(ids, lengths)],
                    ["doc_id", "start", "n_tokens", column.split()[0]])

    return segments.join(F.broadcast(starts), ["part", "segment"]).mapInArrow(
        decode, f"doc_id long, start long, n_tokens long, {column}")
