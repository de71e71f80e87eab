"""Packing documents into fixed-length training sequences by order-preserving dynamic programming.

The ids of consecutive documents form one stream. Windows of at most ``length`` ids cover it without gaps; they
may end after a document, after a sentence, or (in very long sentences) at a regular spot. With ``f(i)`` the least
cost of covering the stream up to cut ``i``:

    f(i) = penalty(i) + min over cuts j within ``length`` before i of  f(j) + length - (i - j)

The last term is padding and the penalty is for cutting a document. ``f(j) + j`` decides the minimum, so a
monotone queue finds it in constant time per cut. What is left at the end of a stretch is dealt out over
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from dinerlens.llm.tokens import ROWS, Encoder, share_tokenizer

END = 2
PACKED = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)
#: Costs in ids of padding: a cut after a sentence, and one inside a sentence.
SENTENCE_CUT, HARD_CUT = 8, 32
#: Ids between the spots where a long sentence may be cut, and ids packed at a time.
HARD_STEP, STRETCH = 64, 1 << 22


def cuts(stream: np.ndarray, doc_ends: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream may be cut, in ascending order from 0, and the penalty of each place."""
    sentence = np.flatnonzero(stops[stream]) + 1
    soft = np.union1d(np.concatenate([[0], sentence]), doc_ends)
    gaps = np.flatnonzero(np.diff(soft) > HARD_STEP)
    spots = (np.diff(soft)[gaps] - 1) // HARD_STEP
    nth = np.arange(spots.sum()) - np.repeat(np.cumsum(spots) - spots, spots) + 1
    places = np.union1d(soft, np.repeat(soft[gaps], spots) + nth * HARD_STEP)
    penalty = np.full(len(places), HARD_CUT)
    penalty[np.searchsorted(places, soft)] = SENTENCE_CUT
    penalty[np.searchsorted(places, np.concatenate([[0], doc_ends]))] = 0
    return places, penalty


def best_windows(places: np.ndarray, penalty: np.ndarray, length: int) -> list[int]:
    """Starts of the cheapest windows over ``places``, followed by the end of the stream."""
    at, cost = places.tolist(), penalty.tolist()
    before, keys = [0] * len(at), [0] * len(at)
    queue = deque([0])
    for i in range(1, len(at)):
        here = at[i]
        while here - at[queue[0]] > length:
            queue.popleft()
        j = before[i] = queue[0]
        key = keys[i] = keys[j] + length + cost[i]
        while queue and keys[queue[-1]] >= key:
            queue.pop()
        queue.append(i)
    chosen = [len(at) - 1]
    while chosen[-1]:
        chosen.append(before[chosen[-1]])
    return [at[i] for i in reversed(chosen)]


def window_starts(stream: np.ndarray, doc_ends: np.ndarray, stops: np.ndarray, length: int) -> np.ndarray:
    """Starts of all sequences over a stretch of the stream, followed by its end."""
    starts = best_windows(*cuts(stream, doc_ends, stops), length)
    rest, at = starts[-1] - starts[-2], starts.pop()
    tail = [1 << b for b in range(rest.bit_length()) if rest >> b & 1] if rest < length else [rest]
    for size in reversed(tail[1:]):
        starts.append(starts[-1] + size)
    return np.array([*starts, at])


def _pack(batches: Iterator[pa.RecordBatch], definition, length: int) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(definition.value)
    vocabulary = encoder.tokenizer.get_vocab()
    stops = np.zeros(max(vocabulary.values()) + 1, bool)
    stops[[i for token, i in vocabulary.items() if token.endswith("</w>") and set(token[:-4]) & set(".!?")]] = True
    next_sequence = TaskContext.get().partitionId() << 40
    held: list[np.ndarray] = []
    keys: list[int | None] = []

    def flush() -> pa.RecordBatch:
        nonlocal next_sequence
        ends = np.cumsum([len(x) for x in held])
        stream = np.concatenate(held)
        starts = window_starts(stream, ends, stops, length)
        doc_starts = ends - np.array([len(x) for x in held])
        edges = np.union1d(starts, doc_starts)
        begin, size = edges[:-1] if edges[-1] == ends[-1] else edges, np.diff(np.union1d(edges, ends[-1:]))
        doc = np.searchsorted(doc_starts, begin, side="right") - 1
        sequence = np.searchsorted(starts, begin, side="right") - 1
        crc = [zlib.crc32(stream[a : a + n].tobytes()) for a, n in zip(begin.tolist(), size.tolist(), strict=True)]
        columns = [
            pa.array([keys[i] for i in doc.tolist()], pa.int64()), begin - doc_starts[doc], size, crc,
            (ends - doc_starts)[doc], sequence + next_sequence, begin - starts[sequence],
        ]
        next_sequence += len(starts) - 1
        held.clear(), keys.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                          [c.split()[0] for c in PACKED.split(", ")])

    total = 0
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            held += encoder.batch(part.column(1), END)
            keys += part.column(0).to_pylist()
            total += sum(len(x) for x in held[-part.num_rows:])
            if total >= STRETCH:
                yield flush()
                total = 0
    if held:
        yield flush()


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 4096) -> DataFrame:
    """Pack every document's ids and an end id into sequences of at most ``length`` ids.

    ``tokenizer`` is the path of a tokenizer that drops white space. The result has a row for each piece of a
    document: where it starts in the document, its length, the CRC-32 of its ids as little-endian unsigned 32-bit
    numbers, the document's length, and its place in a sequence. Documents keep the order in which they are read,
    each task packs its own, and nothing is shuffled. Null and empty texts have the end id alone; repeated rows
    are packed each time; a null ``doc_id`` stays null; an empty table gives no rows; other columns are ignored.
    """
    definition = share_tokenizer(docs.sparkSession, tokenizer)
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _pack(batches, definition, length), PACKED)
