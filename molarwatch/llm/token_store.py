"""Token ids in a fixed-width bit-packed store with random access.

A store is a Parquet table with one row per block.  A block holds the ids of whole documents, each
id in the fewest bits that number the vocabulary, so id ``i`` of a block lies at bit ``i * bits``
and any range unpacks with a few numpy operations.  Beside the packed bytes a block keeps its
documents' ids and where each of them ends.  Blocks are in ascending document order: files are
range partitioned on ``doc_id``, and Parquet's statistics on ``first_doc`` and ``last_doc`` let a
lookup read only the block it needs.

Positions are counted within a file's shard, so each file is written in one pass; the sum of the
shards before gives a document's place in the whole store.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from molarwatch.llm.common import texts_of
from molarwatch.llm.tokens import default_tokenizer, encode_texts, vocabulary_size

BLOCK_SCHEMA = ("shard int, block int, first_doc long, last_doc long, first_id long, n_ids long, "
                "bits int, doc_ids array<long>, ends array<long>, packed binary")


def bits_for(vocabulary: int) -> int:
    """The fewest bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` at ``bits`` bits each, lowest bits first.  Eight ids fill exactly ``bits`` bytes, so
    the work is a few operations on columns of such groups; the last group is padded with zeros."""
    groups = -(-len(ids) // 8)
    lanes = np.zeros((groups, 8), np.uint64)
    lanes.reshape(-1)[:len(ids)] = ids
    out = np.zeros((groups, bits), np.uint8)
    for lane in range(8):
        byte, shift = divmod(lane * bits, 8)
        value = lanes[:, lane] << np.uint64(shift)
        for k in range(-(-(bits + shift) // 8)):
            out[:, byte + k] |= (value >> np.uint64(8 * k)).astype(np.uint8)
    return out.tobytes()


def unpack_ids(packed: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """Ids ``start`` to ``start + count`` of a block, reading only the bytes that hold them."""
    first, last = start // 8, -(-(start + count) // 8)
    raw = np.frombuffer(packed, np.uint8, (last - first) * bits, first * bits).reshape(-1, bits)
    out = np.empty((last - first, 8), np.uint32)
    for lane in range(8):
        byte, shift = divmod(lane * bits, 8)
        value = np.zeros(last - first, np.uint64)
        for k in range(-(-(bits + shift) // 8)):
            value |= raw[:, byte + k].astype(np.uint64) << np.uint64(8 * k)
        out[:, lane] = (value >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return out.reshape(-1)[start - 8 * first:start - 8 * first + count]


def write_token_store(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 1,
                      block_ids: int = 1 << 16) -> None:
    """Encode every whole text of ``docs`` (``doc_id``, ``text``) and write a store to ``path``.

    Each document ends with ``end_id``; a null or empty text is that id alone.  A block is closed
    once it holds ``block_ids`` ids, so a longer document has a block to itself.  Rows that share a
    ``doc_id`` are kept as separate documents, null ids come first, other columns are ignored, and
    an empty table gives an empty store.
    """
    tokenizer = tokenizer or default_tokenizer()
    bits = bits_for(max(vocabulary_size(tokenizer), end_id + 1))

    def blocks(batches):
        shard, block, first_id = TaskContext.get().partitionId(), 0, 0
        doc_ids, held, size = [], [], 0

        def closed():
            ends = np.cumsum([len(x) for x in held])
            known = [d for d in doc_ids if d is not None]
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "block": block, "first_doc": min(known, default=None),
                "last_doc": max(known, default=None), "first_id": first_id, "n_ids": size, "bits": bits,
                "doc_ids": doc_ids, "ends": ends.tolist(), "packed": pack_ids(np.concatenate(held), bits),
            }], schema=arrow_schema)

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode_texts(batch["text"], tokenizer, end_id)):
                doc_ids.append(doc_id)
                held.append(ids)
                size += len(ids)
                if size >= block_ids:
                    yield closed()
                    block, first_id, doc_ids, held, size = block + 1, first_id + size, [], [], 0
        if held:
            yield closed()

    arrow_schema = pa.schema([
        ("shard", pa.int32()), ("block", pa.int32()), ("first_doc", pa.int64()), ("last_doc", pa.int64()),
        ("first_id", pa.int64()), ("n_ids", pa.int64()), ("bits", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("packed", pa.binary())])
    ordered = texts_of(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` as little-endian unsigned 32-bit integers in one binary value."""
    def unpacked(batches):
        for batch in batches:
            for row in batch.to_pylist():
                starts = [0, *row["ends"][:-1]]
                ids = unpack_ids(row["packed"], row["bits"], 0, row["n_ids"]).astype("<u4", copy=False)
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["shard"]] * len(starts), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                    pa.array([row["first_id"] + a for a in starts], pa.int64()),
                    pa.array([b - a for a, b in zip(starts, row["ends"])], pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, row["ends"])], pa.binary()),
                ], ["shard", "doc_id", "in_shard", "n_tokens", "ids"])

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file: a window over them needs no partitioning, and they fit a broadcast.
    shards = (blocks.groupBy("shard").agg(F.sum("n_ids").alias("_n"))
              .select("shard", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    rows = blocks.select("shard", "first_id", "n_ids", "bits", "doc_ids", "ends", "packed").mapInArrow(
        unpacked, "shard int, doc_id long, in_shard long, n_tokens long, ids binary")
    return rows.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("_before") + F.col("in_shard")).alias("start"), "n_tokens", "ids")


def read_ids(spark: SparkSession, path: str, doc_id: int, start: int = 0, count: int | None = None) -> np.ndarray:
    """``count`` ids of one document from its ``start``-th on, unpacked from its block alone."""
    row = (spark.read.schema(BLOCK_SCHEMA).parquet(path)
           .filter((F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id))
           .filter(F.array_contains("doc_ids", F.lit(doc_id).cast("long"))).first())
    if row is None:
        raise KeyError(doc_id)
    at = row.doc_ids.index(doc_id)
    first, end = (row.ends[at - 1] if at else 0) + start, row.ends[at]
    return unpack_ids(bytes(row.packed), row.bits, first, end - first if count is None else min(count, end - first))
