"""Token-id files with fixed-width bit packing.

A data set has a row for each block of whole documents. Every id takes as many bits as the largest id of the
vocabulary needs, lowest bit first, without gaps. A block's documents and their lengths stand beside the bits, so
any document's ids are found by arithmetic and unpacked by numpy without touching the rest:

=============  =======================================================
part           number of the file in ascending order of ``doc_id``
first          ids in the same part before this block
doc_ids        the block's documents
lengths        their numbers of ids
width          bits of an id
payload        the packed ids
=============  =======================================================

Spark writes and commits the files, so a task that is lost and run again leaves no half-written or double block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinerlens.llm.tokens import ROWS, Encoder, share_tokenizer

END = 2
BLOCKS = "part int, first long, doc_ids array<long>, lengths array<long>, width int, payload binary"
BLOCK_IDS = 1 << 18


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """``ids`` at ``width`` bits each, lowest bit first."""
    raw = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if width % 8 == 0:
        return raw[:, : width // 8].tobytes()
    return np.packbits(np.unpackbits(raw, axis=1, bitorder="little")[:, :width], bitorder="little").tobytes()


def unpack_bits(payload: bytes, width: int, start: int, count: int) -> np.ndarray:
    """Ids ``start`` to ``start + count`` of a block; only their bytes are read."""
    out = np.zeros((count, 4), np.uint8)
    if width % 8 == 0:
        size = width // 8
        out[:, :size] = np.frombuffer(payload, np.uint8, count * size, start * size).reshape(-1, size)
        return out.view("<u4").ravel()
    first, last = start * width // 8, -(-(start + count) * width // 8)
    bits = np.unpackbits(np.frombuffer(payload, np.uint8, last - first, first), bitorder="little")
    skip = start * width - first * 8
    wide = np.zeros((count, 32), np.uint8)
    wide[:, :width] = bits[skip : skip + count * width].reshape(count, width)
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


def _blocks(batches: Iterator[pa.RecordBatch], definition) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(definition.value)
    width = max(encoder.tokenizer.get_vocab_size(with_added_tokens=True) - 1, END).bit_length()
    part, first = TaskContext.get().partitionId(), 0
    ids: list[np.ndarray] = []
    keys: list[int | None] = []

    def flush() -> pa.RecordBatch:
        nonlocal first
        lengths = [len(x) for x in ids]
        row = {"part": part, "first": first, "doc_ids": keys[:], "lengths": lengths, "width": width,
               "payload": pack_bits(np.concatenate(ids), width)}
        first += sum(lengths)
        ids.clear(), keys.clear()
        return pa.RecordBatch.from_pylist([row], pa.schema([
            ("part", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
            ("lengths", pa.list_(pa.int64())), ("width", pa.int32()), ("payload", pa.binary())]))

    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            rows = batch.slice(at, ROWS)
            ids += encoder.batch(rows.column(1), END)
            keys += rows.column(0).to_pylist()
            if sum(map(len, ids)) >= BLOCK_IDS:
                yield flush()
    if ids:
        yield flush()


def write_token_files(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode every document, end it with an end id, and write the ids below ``path`` in ascending ``doc_id`` order.

    ``tokenizer`` is the path of a byte-level tokenizer. Null texts are empty; a null ``doc_id`` comes first;
    rows with the same ``doc_id`` follow each other in the order of their texts; other columns are ignored.
    """
    spark = docs.sparkSession
    definition = share_tokenizer(spark, tokenizer)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    blocks = ordered.mapInArrow(lambda batches: _blocks(batches, definition), BLOCKS)
    blocks.write.option("compression", "none").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[tuple] = []
        for block in batch.to_pylist():
            at = 0
            for doc_id, n in zip(block["doc_ids"], block["lengths"], strict=True):
                ids = unpack_bits(block["payload"], block["width"], at, n)
                rows.append((doc_id, block["part"], block["first"] + at, n, zlib.crc32(ids.tobytes())))
                at += n
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                         ["doc_id", "part", "start", "n_tokens", "ids_crc32"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each document of a data set: ids before it in the whole set, its number of ids and their CRC-32."""
    blocks = spark.read.parquet(path)
    found = blocks.mapInArrow(_documents, "doc_id long, part int, start long, n_tokens long, ids_crc32 long")
    sizes = blocks.groupBy("part").agg(F.max(F.col("first") + F.aggregate("lengths", F.lit(0).cast("long"),
                                                                          lambda a, b: a + b)).alias("size"))
    # One row per file, so a single ordered window is small.
    before = sizes.select("part", F.coalesce(F.sum("size").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return found.join(before, "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens",
                                             "ids_crc32")
