"""Phrases whose words occur together more often than their parts would lead one to expect.

Texts are read for windows of the greatest length only: each word with the words behind it, padded with nulls at the end
of a piece. A ROLLUP over the window's columns sums them to the counts of all shorter phrases, so no phrase length is
counted on its own.

Most windows are unique and would only be shuffled to be dropped. So runs of words are counted first, by hash: words and
pairs, then the runs of three and four words whose pairs are all frequent. A phrase is never more frequent than a run inside
it, and windows are cut short where the run gets too rare. What is left repeats, and adds up inside tasks. What is frequent
is remembered as a bitmap of fixed size: a false hit leaves a window longer than needed, which changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinerlens.llm.ppm import occurrences, summed
from dinerlens.llm.text import windows
from dinerlens.sources.warehouse import materialize

LONGEST = 4
COLUMNS = [f"w{i}" for i in range(1, LONGEST + 1)]
#: Bits of a hash that pick its place in the bitmap (16 MB). The first of them pick the shard that sums its counts.
CELL_BITS, SHARD_BITS = 27, 11
#: Bits of a hash that tell runs of one shard apart.
PART_BITS = 32
#: Words and distinct words that a task looks at together, and distinct runs that it holds before it sends counts on.
GATHER, VOCABULARY, HELD = 500_000, 300_000, 3_000_000
#: All characters that end a piece become a full stop, and a tab becomes a space.
_MARKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r\t", b"......... ")


class _Words:
    """Numbers for the words that a task has met, by language.

    Number 0 is the border between two pieces. Each language also has a number for "some rare word" (``rare``).
    """

    def __init__(self):
        self.numbers: dict[str, dict[bytes, int]] = {}
        self.words, self.langs, self.hashes, self.rare = [b""], [""], [0], [0]

    def of(self, lang: str, text: str | None) -> np.ndarray:
        if lang not in self.numbers:
            self.numbers[lang] = {b".": 0, b"": len(self.words)}
            self._add(lang, b"", 0)
        known = self.numbers[lang]
        raw = (text or "").encode("utf-8", "surrogatepass").lower().translate(_MARKS).replace(b".", b" . ")
        # Splitting bytes splits at ASCII white space only.
        found = raw.split()
        for word in set(found).difference(known):
            known[word] = len(self.words)
            self._add(lang, word, xxhash.xxh3_64_intdigest(word, xxhash.xxh32_intdigest(lang.encode("utf-8", "surrogatepass"))))
        return np.fromiter(map(known.__getitem__, found), np.int64, len(found))

    def _add(self, lang: str, word: bytes, hashed: int) -> None:
        self.words.append(word)
        self.langs.append(lang)
        self.hashes.append(hashed)
        self.rare.append(self.numbers[lang][b""])


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Words, np.ndarray]]:
    """The word numbers of many texts in a row, with borders between them."""
    words, held, total = _Words(), [np.zeros(1, np.int64)], 0
    for batch in batches:
        for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            held += [words.of(lang, text), np.zeros(1, np.int64)]
            total += len(held[-2])
            if total >= GATHER or len(words.words) >= VOCABULARY:
                yield words, np.concatenate(held)
                words, held, total = _Words(), [np.zeros(1, np.int64)], 0
    if total:
        yield words, np.concatenate(held)


def _marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cells = (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)
    return (bitmap[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)


def _runs(words: _Words, numbers: np.ndarray, longest: int, bitmap: np.ndarray, known: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``longest``: the hash of the run of words at each place, and whether it can be frequent.

    It can if it lies in one piece and all runs inside it are frequent. ``bitmap`` tells this for up to ``known`` words.
    """
    hashes, able, found = np.array(words.hashes, np.uint64)[numbers], numbers > 0, []
    for length in range(1, longest + 1):
        runs = windows(hashes, length)
        if length > 1:
            able = able[:-1] & able[1:]
        if length <= known:
            able = able & _marked(bitmap, runs)
        found.append((runs, able))
    return found


def _by_shard(parts: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Sorted parts of hashes and their counts, as one row of lists for each shard."""
    shards, sizes = occurrences(parts >> PART_BITS)
    ends = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
    lists = [pa.ListArray.from_arrays(ends, pa.array(c)) for c in (parts.astype(np.uint32).view(np.int32), counts.astype(np.int32))]
    return pa.RecordBatch.from_arrays([pa.array(shards, pa.int32()), *lists], ["shard", "parts", "counts"])


def frequent_runs(docs: DataFrame, least: int) -> np.ndarray:
    """A bitmap with the cells of all runs of up to four words that occur ``least`` times or more."""
    bitmap = np.zeros(1 << (CELL_BITS - 3), np.uint8)
    for known in range(0, LONGEST, 2):
        bitmap = bitmap | _frequent(docs, least, bitmap, known)
    return bitmap


def _frequent(docs: DataFrame, least: int, bitmap: np.ndarray, known: int) -> np.ndarray:
    """The cells of frequent runs that are one or two words longer than the ``known`` ones in ``bitmap``."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for words, numbers in _gathered(batches):
            runs = _runs(words, numbers, known + 2, shared.value, known)[known:]
            hashes = np.concatenate([h[able] for h, able in runs])
            held.append(occurrences((hashes >> np.uint64(64 - SHARD_BITS - PART_BITS)).view(np.int64)))
            size += len(held[-1][0])
            if size > HELD:
                held = [summed(*map(np.concatenate, zip(*held, strict=True)))]
                size = len(held[0][0])
                if size > HELD // 2:
                    yield _by_shard(*held[0])
                    held, size = [], 0
        if size:
            yield _by_shard(*summed(*map(np.concatenate, zip(*held, strict=True))))

    def cells(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        parts, counts = (pc.list_flatten(rows[c]).to_numpy() for c in ("parts", "counts"))
        parts, counts = summed(parts.view(np.uint32), counts.astype(np.int64))
        found = np.zeros(1 << (CELL_BITS - SHARD_BITS), bool)
        found[parts[counts >= least] >> (PART_BITS + SHARD_BITS - CELL_BITS)] = True
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "bits": [np.packbits(found, bitorder="little").tobytes()]})

    counted = docs.mapInArrow(count, "shard int, parts array<int>, counts array<int>")
    maps = counted.groupBy("shard").applyInArrow(cells, "shard int, bits binary").toArrow()
    found = np.zeros((1 << SHARD_BITS, 1 << (CELL_BITS - SHARD_BITS - 3)), np.uint8)
    for shard, bits in zip(maps["shard"].to_pylist(), maps["bits"].to_pylist(), strict=True):
        found[shard] = np.frombuffer(bits, np.uint8)
    return found.reshape(-1)


def frequent_windows(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, the words ``w1`` to ``w4`` and ``n``: for each word of the texts, the longest frequent run that starts there.

    Places whose word is rare itself count as a window without words.
    """
    bitmap = docs.sparkSession.sparkContext.broadcast(frequent_runs(docs, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, numbers in _gathered(batches):
            padded = np.append(numbers, np.zeros(LONGEST, np.int64))
            # Two words fit into one sort key; 0 pads a window that ends early.
            places, window = np.flatnonzero(numbers), []
            for k, (_, able) in enumerate(_runs(words, numbers, LONGEST, bitmap.value, LONGEST)):
                able = np.append(able, np.zeros(k, bool))[places]
                window.append(np.where(able, padded[places + k], 0 if k else np.array(words.rare)[numbers[places]]))
            first, second = window[0] << 32 | window[1], window[2] << 32 | window[3]
            order = np.lexsort((second, first))
            first, second = first[order], second[order]
            new = np.flatnonzero(np.r_[True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])]) if len(order) else order
            counts = np.diff(np.append(new, len(order)))
            table = pa.array(words.words, pa.binary())
            blank = np.array([not word for word in words.words])
            langs = pa.array(words.langs).dictionary_encode()
            for i in range(0, len(new), 50_000):
                chosen = order[new[i : i + 50_000]]
                ids = [w[chosen] for w in window]
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(ids[0])).dictionary_decode(),
                     *[table.take(pa.array(x, mask=blank[x])) for x in ids], pa.array(counts[i : i + 50_000], pa.int64())],
                    ["lang", *COLUMNS, "n"])

    counted = docs.mapInArrow(count, f"lang string, {', '.join(f'{c} binary' for c in COLUMNS)}, n long")
    return counted.groupBy("lang", *COLUMNS).agg(F.sum("n").alias("n"))


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``length`` and ``f`` of all phrases of up to four words that occur ``least`` times or more.

    One row for each language has length 0: the number of all its words.
    """
    # Equal windows are summed before the ROLLUP, which multiplies its rows.
    sums = frequent_windows(docs, least).rollup("lang", *COLUMNS).agg(F.sum("n").alias("f"), F.grouping_id().alias("level"))
    # The level has one bit for each column that is summed over. A null in the last column left is padding: that phrase is
    # counted on a shorter level. Spark drops such rows before it shuffles, as they are told by grouping columns only.
    levels = {(1 << (LONGEST - length)) - 1: length for length in range(LONGEST + 1)}
    real, size = F.col("level") == (1 << LONGEST) - 1, F.lit(0)
    for level, length in levels.items():
        if length:
            real |= (F.col("level") == level) & F.col(COLUMNS[length - 1]).isNotNull()
            size = F.when(F.col("level") == level, length).otherwise(size)
    return sums.where(real).withColumn("length", size).where((F.col("length") == 0) | (F.col("f") >= least)).select(
        "lang", F.array_join(F.transform(F.array(*COLUMNS), lambda w: w.cast("string")), " ").alias("phrase"), "length", "f")


def mine_phrases(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words for each language, best first.

    ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (counts of its two parts), ``n`` (all words of the
    language) and ``score``: 2,000,000 a / (l + r), rounded down, for the cut that gives the least, the first one if several
    do. Phrases that occur fewer than ``least`` times are no candidates. One that lies inside a longer candidate with at
    least 80 % of its count is left out, as it is mostly a part of that one.

    Texts are lower-cased in A-Z and end a piece at ``.,;:!?`` and line ends; no phrase goes beyond. A null language counts
    as ``und``. Null, empty and blank texts have no words; repeated rows count each time; other columns are ignored. An
    empty table gives no rows.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    counts, _ = materialize(phrase_counts(texts, least), "phrase-counts")
    parts = counts.where("length > 0").select("lang", "phrase", "f")
    found = counts.where("length > 1").withColumn("words", F.split("phrase", " "))

    def some(start, size):
        return F.array_join(F.slice("words", start, size), " ")

    cuts = found.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", some(F.lit(1), F.col("cut")).alias("left"),
                       some(F.col("cut") + 1, F.size("words") - F.col("cut")).alias("right"))
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"]).join(
        parts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
    score = F.expr("(cast(2000000 as decimal(20, 0)) * cast(a as decimal(18, 0))) div cast(l + r as decimal(20, 0))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    spans = [(start, size) for size in range(2, LONGEST) for start in range(1, LONGEST - size + 2)]
    inner = found.where("length > 2").select("lang", F.col("f").alias("longer"), F.explode(F.array(*[
        F.when((F.col("length") > size) & (F.col("length") >= start + size - 1), some(F.lit(start), F.lit(size)))
        for start, size in spans])).alias("phrase")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    own = scored.join(inner.where(F.col("phrase").isNotNull()), ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.lit(5).cast("decimal(38,0)") * F.col("longer") < F.lit(4).cast("decimal(38,0)") * F.col("a")))
    best_first = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), F.asc("phrase"))
    ranked = own.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    totals = counts.where("length = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
