"""Removal of passages that also occur in an earlier document, with a count-min prefilter.

A window is a run of consecutive words. First pass: each task sketches how many documents have a window, and the
sketches are merged. A sketch only overestimates, so a window that two documents share always counts as repeated.
Instead of every window the sketch counts its least inner run of eight words: equal windows have equal inner runs, and
neighbouring windows mostly share theirs. Second pass: only windows estimated to repeat are dealt out by hash and
grouped exactly, which finds for each document the windows that an earlier one has.

The sketch has a fixed size, so it can be broadcast. On a corpus far larger than it, more windows pass the filter; none
is lost, and the second pass grows to all windows at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlens.llm.text import WordHashes, windows

WINDOW, INNER = 13, 8
#: Cells of each of the two rows of the sketch, and of one shard of it, as powers of two.
CELL_BITS, SHARD_BITS = 27, 21
#: Hashes gathered in a task before they are sent on.
GATHER = 3_000_000
BLOCKS = "shard int, docs binary, counts binary, hashes binary"


def inner_runs(hashes: np.ndarray) -> np.ndarray:
    """For each window the least hash among its inner runs."""
    runs = windows(hashes, INNER)
    count = len(hashes) - WINDOW + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    least = runs[:count].copy()
    for i in range(1, WINDOW - INNER + 1):
        np.minimum(least, runs[i : i + count], out=least)
    return least


def _cells(values: np.ndarray, row: int) -> np.ndarray:
    """Low and high bits are independent; minima are biased, so both are taken after a multiplication."""
    spread = values * np.uint64(0xD6E8FEB86659FD93 if row else 0xA0761D6478BD642F)
    return (spread >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def repeat_sketch(docs: DataFrame) -> np.ndarray:
    """Bits of the merged sketch: for both rows, the cells that more than one document counts in."""
    per_row = 1 << (CELL_BITS - SHARD_BITS)

    def partial(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        values = np.concatenate(held)
        for row in (0, 1):
            cells, counts = np.unique(_cells(values, row), return_counts=True)
            edges = np.searchsorted(cells, np.arange(per_row + 1) << SHARD_BITS)
            for s in range(per_row):
                own, many = cells[edges[s] : edges[s + 1]], counts[edges[s] : edges[s + 1]] > 1
                if len(own):
                    # Distances between cells are small numbers and compress well; the lowest bit says "several".
                    steps = (np.diff(own, prepend=np.int64(s) << SHARD_BITS) << 1 | many).astype("<u4")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row * per_row + s], pa.int32()), pa.array([steps.tobytes()], pa.binary())],
                        ["shard", "steps"])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, total = WordHashes(), [], 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                held.append(np.unique(inner_runs(hashes.of(text))))
                total += len(held[-1])
            if total >= GATHER:
                yield from partial(held)
                held, total = [], 0
        if total:
            yield from partial(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in batches:
            for shard, steps in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                seen = once.setdefault(shard, np.zeros(1 << SHARD_BITS, bool))
                several = twice.setdefault(shard, np.zeros(1 << SHARD_BITS, bool))
                found = np.frombuffer(steps, "<u4")
                cells = np.cumsum(found >> 1, dtype=np.int64)
                several[cells] |= seen[cells] | (found & 1).astype(bool)
                seen[cells] = True
        for shard, several in twice.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([np.packbits(several).tobytes()], pa.binary())], ["shard", "bits"])

    parts = docs.select("text").mapInArrow(sketch, "shard int, steps binary").repartition(2 * per_row, "shard")
    bits = np.zeros((2 * per_row, (1 << SHARD_BITS) // 8), np.uint8)
    for shard, found in parts.mapInArrow(merge, "shard int, bits binary").toLocalIterator():
        bits[shard] = np.frombuffer(found, np.uint8)
    return bits.reshape(2, -1)


def _estimated_repeats(runs: np.ndarray, bits: np.ndarray) -> np.ndarray:
    found = np.ones(len(runs), bool)
    for row in (0, 1):
        cells = _cells(runs, row)
        found &= (bits[row][cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)
    return found


def _blocks(group: int, docs: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """One row with the documents of a group of hashes, how many each has, and the hashes. ``docs`` is sorted."""
    own, counts = np.unique(docs, return_counts=True)
    return pa.RecordBatch.from_arrays(
        [pa.array([group], pa.int32()),
         *[pa.array([x.tobytes()], pa.binary()) for x in (own, counts.astype("<u4"), hashes)]],
        ["shard", "docs", "counts", "hashes"])


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    docs, counts, hashes = (np.concatenate([np.frombuffer(x, kind) for x in table[name].to_pylist()])
                            for name, kind in (("docs", "<i8"), ("counts", "<u4"), ("hashes", "<u8")))
    return docs, counts, hashes


def earlier_windows(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``hashes`` (64-bit numbers) of its windows that a document with a smaller ``doc_id`` has."""
    spark = docs.sparkSession
    sketch = spark.sparkContext.broadcast(repeat_sketch(docs))
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def deal(held: list[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        owner = np.repeat(np.array([d for d, _ in held], np.int64), [len(h) for _, h in held])
        hashes = np.concatenate([h for _, h in held])
        order = np.lexsort((owner, hashes))
        owner, hashes = owner[order], hashes[order]
        new = np.r_[True, hashes[1:] != hashes[:-1]]
        least = owner[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        # A hot window leaves a task once: where the task itself has an earlier document, the matter is decided.
        group = np.where(owner > least, shards, 0) + (hashes % np.uint64(shards)).astype(np.int64)
        keep = new | (owner > least)
        order = np.lexsort((owner[keep], group[keep]))
        owner, hashes, group = owner[keep][order], hashes[keep][order], group[keep][order]
        edges = np.searchsorted(group, np.arange(2 * shards + 1))
        for g in range(2 * shards):
            if edges[g] < edges[g + 1]:
                yield _blocks(g, owner[edges[g] : edges[g + 1]], hashes[edges[g] : edges[g + 1]])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, held, total, bits = WordHashes(), [], 0, sketch.value
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = words.of(text)
                chosen = np.unique(windows(found, WINDOW)[_estimated_repeats(inner_runs(found), bits)])
                if len(chosen) and doc_id is not None:
                    held.append((doc_id, chosen))
                    total += len(chosen)
            if total >= GATHER:
                yield from deal(held)
                held, total = [], 0
        if held:
            yield from deal(held)

    def decide(table: pa.Table) -> pa.Table:
        docs_, counts, hashes = _unpacked(table)
        owner = np.repeat(docs_, counts)
        if table["shard"][0].as_py() < shards:
            order = np.lexsort((owner, hashes))
            owner, hashes = owner[order], hashes[order]
            new = np.r_[True, hashes[1:] != hashes[:-1]]
            late = owner > owner[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
            owner, hashes = owner[late], hashes[late]
        bucket = owner % shards
        order = np.lexsort((owner, bucket))
        owner, hashes, edges = owner[order], hashes[order], np.searchsorted(bucket[order], np.arange(shards + 1))
        blocks = [_blocks(k, owner[edges[k] : edges[k + 1]], hashes[edges[k] : edges[k + 1]])
                  for k in np.flatnonzero(np.diff(edges)).tolist()]
        return pa.Table.from_batches(blocks, table.schema)

    def by_document(table: pa.Table) -> pa.Table:
        docs_, counts, hashes = _unpacked(table)
        owner = np.repeat(docs_, counts)
        order = np.argsort(owner, kind="stable")
        owner, hashes = owner[order], hashes[order]
        own, start = np.unique(owner, return_index=True)
        edges = [*start.tolist(), len(owner)]
        return pa.table({"doc_id": pa.array(own, pa.int64()), "hashes": pa.array(
            [hashes[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())})

    dealt = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        gather, BLOCKS)
    late = dealt.groupBy("shard").applyInArrow(decide, BLOCKS)
    return late.groupBy("shard").applyInArrow(by_document, "doc_id long, hashes binary")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (UTF-8 bytes of the kept words joined by spaces) of every row.

    A word goes if a window of 13 words that covers it also starts in a document with a smaller ``doc_id``, judged on the
    texts as they come in. Null and blank texts have no words; shorter texts keep all. Rows with the same ``doc_id`` don't
    count as earlier than each other; rows with a null ``doc_id`` keep all words and take none from others. Other columns
    are ignored.
    """
    found = earlier_windows(docs).select(F.col("doc_id").alias("late_id"), F.col("hashes").alias("late"))
    joined = docs.select(F.col("doc_id").cast("long"), "text").join(found, F.col("doc_id") == F.col("late_id"), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for doc_id, text, late in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                gone = np.zeros(len(words), bool)
                if late:
                    repeated = np.isin(windows(hashes.of(text), WINDOW), np.frombuffer(late, "<u8"))
                    depth = np.zeros(len(words) + 1, np.int64)
                    np.add.at(depth, np.flatnonzero(repeated), 1)
                    np.add.at(depth, np.flatnonzero(repeated) + WINDOW, -1)
                    gone = np.cumsum(depth)[:-1] > 0
                kept = b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g] if gone.any() else words)
                rows.append((doc_id, len(words), int(gone.sum()), kept))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                             ["doc_id", "n_words", "n_removed", "kept"])

    return joined.select("doc_id", "text", "late").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept binary")
