"""Document scoring by prediction by partial matching (PPM) over bytes.

What is scored is a text's words with A-Z lower-cased, a space between them and an end mark. Every byte is predicted from
the five before it, spaces included, so contexts cross word borders. A byte's probability comes from its longest known
context; where the byte is new there, the model pays for an escape and turns to the next shorter context, leaving out the
bytes that the longer one would have predicted (symbol exclusion), down to equal chances. Escapes are estimated by the
number of different bytes seen in a context, which takes half a count from each of them (method D).

All contexts of the training documents are counted in a table, none is pruned. Each distinct run of context and byte in
the corpus gets its code length once, and texts are joined with these. Runs that occur often are looked up inside tasks
instead, which changes no result.

A document is coded in two ways: by the trained code lengths alone, and adaptively, where its own text so far gives a
longer context of seven bytes and only a byte that is new there pays for an escape to the trained model. Its score is the
probability under an even mixture of both. Word counts over the same documents give an add-one baseline.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlens.llm.text import mixed
from dinerlens.sources.warehouse import materialize

#: Bytes of context in the trained model and in a document's own text.
ORDER, OWN_ORDER = 5, 7
#: Counts of contexts up to this order are sent to all tasks: their number is bounded by the bytes there are.
LOW_ORDER = 2
#: Places for frequent keys in tasks; bytes of text that are worked on at once; distinct keys that a task holds.
#: A key's remainder is its place. The number is a prime far from powers of two, as keys are bytes in a row.
SLOTS, CHUNK, HELD = 1_000_003, 1 << 18, 1_500_000
#: A key that no word, byte run or text has.
NO_KEY = 1 << 62
START, END = b"\n" * OWN_ORDER, b"\n"
FOLDS, HELD_OUT = 7, 2
#: Keys of words are negative, those of byte runs are the bytes themselves.
WORD_BIT = np.uint64(1 << 63)
PART_COLUMNS = {
    "row": pa.int64(), "doc_id": pa.int64(), "held_out": pa.bool_(), "tokens": pa.int64(), "known": pa.int64(),
    "logs": pa.float64(), "trained": pa.float64(), "adaptive": pa.float64(), "key": pa.int64(), "fresh": pa.bool_(),
}


def is_held_out(doc_id: int | None) -> bool:
    """The documents that the model never learns from; a null id counts as empty text."""
    return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % FOLDS == HELD_OUT


class Texts:
    """Keys of all words and byte runs of some texts, each with the text's index."""

    def __init__(self, texts: list[str | None]):
        coded = [START + b" ".join((t or "").encode("utf-8", "surrogatepass").lower().split()) + END for t in texts]
        sizes = np.array([len(c) for c in coded])
        joined = b"".join(coded)
        # The eight bytes that end at each place; places in the start mark are left out.
        every = np.ndarray(len(joined) - OWN_ORDER, ">u8", joined, 0, (1,))
        text = np.repeat(np.arange(len(texts)), sizes)
        inside = (np.arange(len(joined)) - np.repeat(np.cumsum(sizes) - sizes, sizes) >= OWN_ORDER)[OWN_ORDER:]
        self.own, self.run_text = every[inside].astype(np.uint64), text[OWN_ORDER:][inside]
        self.runs = (self.own & np.uint64((1 << 8 * (ORDER + 1)) - 1)).view(np.int64)
        # Words have no white space, so they lie between the spaces and marks. Every text has an end behind its words.
        letters = np.frombuffer(joined, np.uint8)
        borders = np.flatnonzero((letters == ord(" ")) | (letters == ord(END)))
        lengths = np.diff(borders) - 1
        ends, lengths = borders[1:][lengths > 0], lengths[lengths > 0]
        self.words = np.append(word_keys(every, ends, lengths), np.full(len(texts), WORD_BIT)).view(np.int64)
        self.word_text = np.append(text[ends], np.arange(len(texts)))
        self.n_words = np.bincount(self.word_text, minlength=len(texts))


def word_keys(every: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A key for each word from its bytes, eight at a time; ``every`` has the eight bytes from each place on."""
    if not len(ends):
        return np.empty(0, np.uint64)
    parts = (lengths + 7) // 8
    first = np.cumsum(parts) - parts
    # How far each part's first byte lies before the word's end; the part at the word's start may be shorter.
    full = 8 * (np.arange(parts.sum()) - np.repeat(first, parts) + 1)
    reach = np.minimum(full, np.repeat(lengths, parts))
    value = every[np.repeat(ends, parts) - full].astype(np.uint64)
    outside = (8 * (full - reach)).astype(np.uint64)
    value = value << outside >> outside
    return np.add.reduceat(mixed(mixed(value) + reach.astype(np.uint64)), first) | WORD_BIT


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str | None]]]:
    """Ids and texts in groups of about ``CHUNK`` characters."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            ids.append(doc_id)
            texts.append(text)
            size += len(text or "") + len(START)
            if size >= CHUNK:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts


def summed(keys: np.ndarray, *weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct keys in order and the sums of their weights."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[starts], *(np.add.reduceat(w[order], starts) if len(keys) else w for w in weights)


def occurrences(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order and how often each occurs."""
    keys = np.sort(keys)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[starts], np.diff(np.append(starts, len(keys)))


def key_counts(docs: DataFrame) -> DataFrame:
    """``key``, ``n`` (times in training documents) and ``uses`` (times in all) of every word and byte run."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0

        def merged() -> tuple[np.ndarray, ...]:
            return summed(*(np.concatenate(c) for c in zip(*parts, strict=True)))

        def out(found: tuple[np.ndarray, ...]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["key", "n", "uses"])

        for ids, texts in chunks(batches):
            found = Texts(texts)
            learned = np.array([not is_held_out(i) for i in ids])
            of_words, of_runs = learned[found.word_text], learned[found.run_text]
            keys, n = occurrences(np.concatenate([found.words[of_words], found.runs[of_runs]]))
            others, uses = occurrences(np.concatenate([found.words[~of_words], found.runs[~of_runs]]))
            parts += [(keys, n, n), (others, np.zeros_like(uses), uses)]
            size += len(keys) + len(others)
            if size > HELD:
                parts = [merged()]
                size = len(parts[0][0])
                if size > HELD // 2:
                    yield out(parts[0])
                    parts, size = [], 0
        if parts:
            yield out(merged())

    return _inputs(docs).mapInArrow(run, "key long, n long, uses long").groupBy("key").agg(
        F.sum("n").alias("n"), F.sum("uses").alias("uses"))


def _inputs(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), "text")


def _find(keys: np.ndarray, wanted: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """The values of each wanted key in sorted ``keys``; 0 where it is missing."""
    if not len(keys):
        return [np.zeros(len(wanted), np.int64) for _ in values]
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return [np.where(keys[at] == wanted, v[at], 0) for v in values]


class Level:
    """Contexts of one order: the counts of bytes behind them, and what shorter contexts leave out after an escape."""

    def __init__(self, order: int, runs: np.ndarray, counts: np.ndarray, lower: Level | None):
        self.mask = (1 << 8 * (order + 1)) - 1
        self.runs, self.counts = summed(runs & self.mask, counts)
        below = lower.count(self.runs) if lower else np.zeros(len(self.runs), np.int64)
        self.contexts, self.total, self.kinds, self.below = summed(
            self.runs >> 8, self.counts, np.ones(len(self.runs), np.int64), below)

    def count(self, runs: np.ndarray) -> np.ndarray:
        return _find(self.runs, runs & self.mask, self.counts)[0]


def levels(runs: np.ndarray, counts: np.ndarray, highest: int, lower: list[Level]) -> list[Level]:
    """``lower`` and the levels above it up to ``highest``; all runs that share a context of the first new order are needed."""
    found = list(lower)
    runs, counts = runs[counts > 0], counts[counts > 0]
    for order in range(len(lower), highest + 1):
        found.append(Level(order, runs, counts, found[-1] if found else None))
    return found


def log10_bytes(model: list[Level], runs: np.ndarray) -> np.ndarray:
    """The log10 probability of each run's last byte behind the others."""
    result = np.zeros(len(runs))
    open_, gone, gone_kinds = np.ones(len(runs), bool), np.zeros(len(runs), np.int64), np.zeros(len(runs), np.int64)
    for level in reversed(model):
        total, kinds, below = _find(level.contexts, (runs & level.mask) >> 8, level.total, level.kinds, level.below)
        n, weight = level.count(runs), 2.0 * np.maximum(total - gone, 1)
        hit, escape = open_ & (n > 0), open_ & (n == 0) & (kinds > gone_kinds)
        result[hit] += np.log10((2 * n[hit] - 1) / weight[hit])
        result[escape] += np.log10((kinds - gone_kinds)[escape] / weight[escape])
        open_ &= n == 0
        gone, gone_kinds = below, kinds
    result[open_] -= np.log10(256 - gone_kinds[open_])
    return result


def key_values(counts: DataFrame) -> DataFrame:
    """``key``, ``uses`` and ``value``: a byte run's log10 probability, or log10(n + 1) of a word."""
    runs = counts.where("key >= 0")
    low = runs.where("n > 0").groupBy(F.col("key").bitwiseAND((1 << 8 * (LOW_ORDER + 1)) - 1).alias("run")).agg(
        F.sum("n").alias("n")).toArrow()
    shared = counts.sparkSession.sparkContext.broadcast((low["run"].to_numpy(), low["n"].to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        keys, n, uses = (c.to_numpy() for c in table.columns)
        model = levels(keys, n, ORDER, levels(*shared.value, LOW_ORDER, []))
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(uses), pa.array(log10_bytes(model, keys))],
                                         ["key", "uses", "value"])

    # Runs that share the three bytes before the last one meet, so a task has all counts above the shared ones.
    context = F.shiftright("key", 8).bitwiseAND((1 << 8 * (LOW_ORDER + 1)) - 1)
    scored = runs.select("key", "n", "uses").repartition(context).mapInArrow(run, "key long, uses long, value double")
    return scored.unionByName(counts.where("key < 0").select("key", "uses", F.log10(F.col("n") + 1.0).alias("value")))


def own_steps(own: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes are new behind their seven-byte context in their text so far, and the log10 probability of that choice.

    For a byte that isn't new, this is its whole code length.
    """
    def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in order of their keys, equal keys as they come, and which of them are the first of their key."""
        # The keys are scrambled, so their upper bits nearly always tell them apart and the lower ones can hold the place.
        low = np.uint64((1 << len(keys).bit_length()) - 1)
        packed = np.sort((keys & ~low) | np.arange(len(keys), dtype=np.uint64))
        order = (packed & low).astype(np.int64)
        first = changes(keys[order])
        if (first[1:] & ((packed[1:] ^ packed[:-1]) <= low)).any():
            order = np.argsort(keys, kind="stable")
            first = changes(keys[order])
        return order, first

    def changes(values: np.ndarray) -> np.ndarray:
        return np.r_[True, values[1:] != values[:-1]][: len(values)]

    def ranks(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places = np.arange(len(first))
        starts = np.maximum.accumulate(np.where(first, places, 0))
        return starts, places - starts

    salt = mixed(text.astype(np.uint64) + np.uint64(1))
    order, first = grouped(mixed((own >> np.uint64(8)) ^ salt))
    # Most contexts occur once in their text: the byte behind them is new and there is no choice to pay for.
    again = ~(first & np.append(first[1:], True))
    order = order[again]
    starts, total = ranks(first[again])
    by_run, first = grouped(mixed(own[order] ^ salt[order]))
    n = np.empty(len(order), np.int64)
    n[by_run] = ranks(first)[1]
    kinds = np.cumsum(n == 0) - (n == 0)
    kinds -= kinds[starts]
    chance = np.where(n > 0, 2 * n - 1, np.where(total > 0, kinds, 1)) / np.where(total > 0, 2 * total, 1)
    new, logs = np.ones(len(own), bool), np.zeros(len(own))
    new[order], logs[order] = n == 0, np.log10(chance)
    return new, logs


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs`` by a model of those that aren't held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (those that training documents have),
    ``train_tokens``, ``base_score`` and ``score``: log10 probabilities of the text by add-one word counts and by the byte
    model. Null and empty texts have the end alone. Repeated rows are counted and scored each time. Other columns are
    ignored; an empty table gives no rows.
    """
    counts, _ = materialize(key_counts(docs), "byte-contexts")
    tokens, distinct = counts.where("key < 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    values, _ = materialize(key_values(counts), "code-lengths")
    # The most frequent key of each slot is looked up inside tasks, all others by a join.
    common = values.groupBy(F.pmod("key", F.lit(SLOTS)).alias("slot")).agg(
        F.max(F.struct("uses", "key", "value")).alias("top")).select("slot", "top.key", "top.value").toArrow()
    slots, *columns = (c.to_numpy() for c in common.columns)
    table = np.full(SLOTS, NO_KEY), np.zeros(SLOTS)
    for places, column in zip(table, columns, strict=True):
        places[slots] = column
    frequent = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, scores = frequent.value
        row = TaskContext.get().partitionId() << 40

        def look_up(wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            at = wanted % SLOTS
            hit = keys[at] == wanted
            return hit, np.where(hit, scores[at], 0.0)

        for ids, texts in chunks(batches):
            found, n = Texts(texts), len(ids)
            word_hit, logs = look_up(found.words)
            run_hit, trained = look_up(found.runs)
            new, own = own_steps(found.own, found.run_text)

            def total(text: np.ndarray, weights: np.ndarray) -> np.ndarray:
                return np.bincount(text, weights, n)

            rows = np.arange(row, row + n)
            row += n
            # Rows of whole texts have keys that no word or byte run has.
            whole = [rows, ids, [is_held_out(i) for i in ids], found.n_words, total(found.word_text, logs > 0).astype(np.int64),
                     total(found.word_text, logs), total(found.run_text, trained),
                     total(found.run_text, own + np.where(new, trained, 0.0)), rows + (1 << 56), np.zeros(n, bool)]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(whole, PART_COLUMNS.values(), strict=True)],
                                             list(PART_COLUMNS))
            rare = np.concatenate([found.words[~word_hit], found.runs[~run_hit]])
            of = np.concatenate([found.word_text[~word_hit], found.run_text[~run_hit]])
            fresh = np.concatenate([np.zeros((~word_hit).sum(), bool), new[~run_hit]])
            rest = {"row": rows[of], "key": rare, "fresh": fresh}
            yield pa.RecordBatch.from_arrays([pa.array(rest[c], k) if c in rest else pa.nulls(len(rare), k)
                                              for c, k in PART_COLUMNS.items()], list(PART_COLUMNS))

    parts = _inputs(docs).mapInArrow(
        run, "row long, doc_id long, held_out boolean, tokens long, known long, logs double, trained double, "
             "adaptive double, key long, fresh boolean")
    value, word = F.coalesce("value", F.lit(0.0)), F.col("key") < 0
    sums = parts.join(values.select("key", "value"), "key", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.sum("tokens").alias("n_tokens"),
        F.sum(F.coalesce("known", (word & (value > 0)).cast("long"))).alias("n_known"),
        F.sum(F.coalesce("logs", F.when(word, value).otherwise(0.0))).alias("logs"),
        F.sum(F.coalesce("trained", F.when(word, 0.0).otherwise(value))).alias("trained"),
        F.sum(F.coalesce("adaptive", F.when(F.col("fresh"), value).otherwise(0.0))).alias("adaptive"))
    mixture = F.greatest("trained", "adaptive") + F.log10(
        (1 + F.pow(F.lit(10.0), -F.abs(F.col("trained") - F.col("adaptive")))) / 2)
    return sums.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * math.log10(tokens + distinct + 1)).alias("base_score"), mixture.alias("score"))
