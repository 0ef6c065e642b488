"""Token ids of documents in a packed binary format.

Each id takes the fewest bits that hold the largest id of the vocabulary.
Ids are packed in lanes: 32 ids of ``b`` bits fill ``b`` 32-bit words, so a
whole block is packed and unpacked by a few array operations, and the id at
any place is found without reading those before it.

A packed folder is a Parquet table with one row per block of documents in
ascending id order: the packed ids (``payload``), the width in bits, the
documents in the block (``doc_ids``), where each document's ids end within
the block (``ends``), the running part of the file order (``part``) and how
many ids of the part stand before the block (``before``).
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chequer.llm.word_encoder import WordEncoder
from chequer.llm.words import text_chunks

BLOCK_SCHEMA = T.StructType(
    [
        T.StructField("part", T.LongType()),
        T.StructField("before", T.LongType()),
        T.StructField("n_ids", T.LongType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("doc_ids", T.ArrayType(T.LongType())),
        T.StructField("ends", T.ArrayType(T.LongType())),
        T.StructField("payload", T.BinaryType()),
    ]
)


ENCODED_BYTES = 2 << 20  # of text in one block at most, or one longer text


def pack(ids: np.ndarray, width: int) -> bytes:
    """Pack ids below ``2 ** width``, for a width from 1 to 32."""
    lanes = np.zeros((-(-len(ids) // 32), 32), dtype=np.uint64)
    lanes.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(lanes), width + 1), dtype=np.uint64)
    for lane in range(32):
        word, shift = divmod(lane * width, 32)
        moved = lanes[:, lane] << np.uint64(shift)
        out[:, word] |= moved & np.uint64(0xFFFFFFFF)
        out[:, word + 1] |= moved >> np.uint64(32)
    return out[:, :width].astype("<u4").tobytes()


def unpack(payload: bytes, width: int, start: int, end: int) -> np.ndarray:
    """The ids at places ``start`` to ``end``; only their part of the payload is read."""
    first, last = start // 32, -(-end // 32)
    words = np.zeros((last - first, width + 1), dtype=np.uint64)
    words[:, :width] = np.frombuffer(payload, "<u4", (last - first) * width, 4 * width * first).reshape(-1, width)
    out = np.empty((last - first, 32), dtype="<u4")
    for lane in range(32):
        word, shift = divmod(lane * width, 32)
        both = words[:, word] | words[:, word + 1] << np.uint64(32)
        out[:, lane] = (both >> np.uint64(shift)) & np.uint64((1 << width) - 1)
    return out.reshape(-1)[start - 32 * first : end - 32 * first]


def write_packed_ids(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode whole texts, close each document with ``end_id`` and write the
    packed folder ``path``, in ascending order of the document id.

    A null or empty text is a document of the end id alone. Documents without
    an id come first. Documents that share an id stay, in order of their text.
    """
    source = Path(tokenizer_file).read_text(encoding="utf-8")
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(source)  # as large as the vocabulary file

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(shared.value)
        width = max(1, max(len(encoder.ends_word) - 1, end_id).bit_length())
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in text_chunks(batch, "text", ENCODED_BYTES):
                ids, starts = encoder.encode(rows.column("text"))
                closed = np.insert(ids, starts[1:], end_id)
                ends = starts[1:] + np.arange(1, rows.num_rows + 1)
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": [part],
                        "before": [before],
                        "n_ids": [len(closed)],
                        "width": pa.array([width], pa.int32()),
                        "doc_ids": pa.array([rows.column("id").to_pylist()], pa.list_(pa.int64())),
                        "ends": pa.array([ends], pa.list_(pa.int64())),
                        "payload": [pack(closed, width)],
                    }
                )
                before += len(closed)

    ordered = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(encode, BLOCK_SCHEMA).write.parquet(path)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Blocks of a packed folder, with ``start``: the ids of all documents before the block."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))  # one row per written file
    offsets = parts.withColumn("offset", F.sum("part_ids").over(Window.orderBy("part")) - F.col("part_ids"))
    return blocks.join(F.broadcast(offsets), "part").withColumn("start", F.col("offset") + F.col("before")).drop("offset", "part_ids")


def block_documents(batch: pa.RecordBatch) -> Iterator[tuple[list[int], np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of :func:`read_blocks`: the document ids, the ids of
    all documents before each, the bounds of each document's ids within the
    block, and the block's ids."""
    for block in batch.to_pylist():
        bounds = np.array([0, *block["ends"]], dtype=np.int64)
        yield block["doc_ids"], block["start"] + bounds[:-1], bounds, unpack(
            block["payload"], block["width"], 0, block["n_ids"]
        )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a packed folder: ``doc_id``, ``start`` (the ids of all
    documents before it) and ``ids``, the end id included."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, starts, bounds, ids in block_documents(batch):
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(starts), lists], ["doc_id", "start", "ids"]
                )

    return read_blocks(spark, path).mapInArrow(decode, "doc_id long, start long, ids array<int>")


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a packed folder: ``doc_id``, ``start``, ``n_tokens`` and
    ``ids_crc32``, the checksum of the ids as little-endian 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, starts, bounds, ids in block_documents(batch):
                sums = [crc32(ids[a:b]) for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(doc_ids, pa.int64()),
                        "start": starts,
                        "n_tokens": np.diff(bounds),
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                )

    return read_blocks(spark, path).mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
