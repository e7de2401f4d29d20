"""Documents packed into shards that ask questions of the whole corpus.

Some operators need, for every string of a certain kind in a document, a fact
about all documents.  Here a shard, some megabytes of documents in one row,
asks once for each distinct string in it.  Questions go to buckets by hash; a
bucket sees every shard's questions, and its answers come back to the shards,
in the order of the questions.  Texts stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import keep
from tillroll.llm.text import slices, text_bytes

SHARD_BYTES = 4 << 20
ANSWER_SCHEMA = "shard long, bucket long, payload binary"


def compress(data: bytes, level: int = 1) -> bytes:
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", compression_level=level).compress(data, asbytes=True)


def decompress(data: bytes) -> bytes:
    return pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


@dataclass
class Shard:
    number: int
    doc_ids: pa.Array
    offsets: np.ndarray
    data: np.ndarray
    answers: list[dict[int, bytes]]
    others: pa.RecordBatch | None

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


def pack_documents(docs: DataFrame, whole: bool = False, level: int = 1) -> DataFrame:
    """Write documents as shards.  A null text is an empty one.  `whole` keeps the other columns too.

    A higher `level` of compression takes longer and leaves less text to store and move.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for i, batch in enumerate(slices(batches, SHARD_BYTES)):
            data, offsets = text_bytes(batch.column("text"))
            # All columns, with whether it is null in place of the text.
            at = batch.schema.get_field_index("text")
            others = compress(_serialise(batch.set_column(at, "text", batch.column(at).is_null()))) if whole else None
            doc_ids = batch.column("doc_id").cast(pa.int64())
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([(part << 32) + i]), "n_bytes": pa.array([len(data)]),
                "doc_ids": pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), doc_ids),
                "offsets": [offsets.astype("<i8").tobytes()], "text": [compress(data.tobytes(), level)],
                "others": pa.array([others], pa.binary())})

    if not whole:
        docs = docs.select("doc_id", "text")
    docs = docs.withColumns({"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string")})
    return keep(docs.mapInArrow(
        pack, "shard long, n_bytes long, doc_ids array<long>, offsets binary, text binary, others binary"), "shards")


def _serialise(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    for batch in batches:
        for i in range(batch.num_rows):
            answers = []
            for k in range(sum(name.startswith("answers") for name in batch.schema.names)):
                found = batch.column(f"answers{k}")[i].as_py() or []
                answers.append({a["bucket"]: a["payload"] for a in found})
            others = batch.column("others")[i].as_py()
            yield Shard(batch.column("shard")[i].as_py(), batch.column("doc_ids")[i].values,
                        np.frombuffer(batch.column("offsets")[i].as_py(), "<i8"),
                        np.frombuffer(decompress(batch.column("text")[i].as_py()), np.uint8), answers,
                        None if others is None else pa.ipc.open_stream(decompress(others)).read_next_batch())


def with_answers(shards: DataFrame, *answers: DataFrame) -> DataFrame:
    """Give each shard the answers to its questions, one column per set of answers."""
    for k, frame in enumerate(answers):
        own = frame.groupBy("shard").agg(F.collect_list(F.struct("bucket", "payload")).alias(f"answers{k}"))
        shards = shards.join(own, "shard", "left")
    return shards


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets by the keys' upper halves; keys are evenly spread."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The stretch of each bucket in an ascending array."""
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    for a, b in zip(starts, [*starts[1:], len(buckets)]):
        yield int(buckets[a]), slice(int(a), int(b))


def rows(found: list[tuple], schema: str) -> pa.RecordBatch:
    names = [part.split()[0] for part in schema.split(", ")]
    kinds = [pa.binary() if part.endswith("binary") else pa.int64() for part in schema.split(", ")]
    columns = list(zip(*found)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
