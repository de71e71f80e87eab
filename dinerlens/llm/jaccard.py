"""Exact similarity join of documents on their sets of word shingles.

Two documents link when the Jaccard similarity of their sets reaches the threshold. The join skips work by relations
between sets:

* Equal sets are one set. Its digest stands for all documents that have it.
* Shingles are dealt out by hash, and each task finds those that several sets share and how many do. A set needs a
  shared shingle among its rarest ones (its prefix) to reach the threshold, so most sets drop out here.
* The index has a list for each prefix shingle. Lists are divided into blocks by set size, and a set meets only the
  blocks of its own size and the next; inside them the positions of the shingle bound the overlap, which skips pairs
  before any set is read.
* A list's sets are first compared with one pivot each. Sets that link to it belong together and need no comparison
  with each other. What remains are pairs of different components; for those, the known overlaps with a common pivot
  bound the pair's own overlap, and only pairs that the bounds leave open are compared.

Shingles are compared by 48 bits of their hash besides those that deal them out; two sets of 500 shingles differ from
the exact result with a chance below one in a billion.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlens.llm.text import WordHashes, windows
from dinerlens.operators.components import connected_components
from dinerlens.sources.warehouse import materialize

SHINGLE, PERCENT = 5, 80
TOKEN_BYTES = 6
#: Shingles gathered in a task before they are dealt out; rounds of comparisons with pivots.
GATHER, PIVOT_ROUNDS = 4_000_000, 3


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """Distinct shingles of a text's word hashes, ascending; a shorter text is one shingle, no words give none."""
    return np.unique(windows(hashes, min(size, len(hashes)))) if len(hashes) else np.empty(0, np.uint64)


def _set_id(found: np.ndarray) -> int:
    return int(np.array(xxhash.xxh3_64_intdigest(found.tobytes()), np.uint64).view(np.int64))


def document_sets(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_id`` (null for an empty set) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(hashes.of(x, lower=True), size) for x in batch.column(1).to_pylist()]
            ids = pa.array([_set_id(x) if len(x) else None for x in sets], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(map(len, sets), pa.int64()), ids],
                ["doc_id", "n_shingles", "set_id"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_id long")


def _dealt(docs: DataFrame, size: int, shards: int) -> DataFrame:
    """The shingles of distinct sets by ``shard``: set ids, set sizes, shingles of each set there, and the shingles."""
    def emit(sets: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys = np.array(list(sets), np.int64)
        sizes = np.array([len(x) for x in sets.values()], np.uint32)
        found, owner = np.concatenate(list(sets.values())), np.repeat(np.arange(len(keys)), sizes)
        shard = (found % np.uint64(shards)).astype(np.int32)
        order = np.argsort(shard, kind="stable")
        found, owner = (found // np.uint64(shards))[order], owner[order]
        raw = found.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :TOKEN_BYTES]
        edges = np.searchsorted(shard[order], np.arange(shards + 1))
        for s in range(shards):
            a, b = edges[s], edges[s + 1]
            if a < b:
                own, counts = np.unique(owner[a:b], return_counts=True)
                row = [[s], [keys[own].tobytes()], [sizes[own].tobytes()], [counts.astype("<u4").tobytes()], [raw[a:b].tobytes()]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row[0], pa.int32()), *[pa.array(x, pa.binary()) for x in row[1:]]],
                    ["shard", "sets", "sizes", "counts", "tokens"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, total, seen = WordHashes(), {}, 0, set()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found = shingle_set(hashes.of(text, lower=True), size)
                if len(found) and (key := _set_id(found)) not in seen:
                    seen.add(key)
                    held[key] = found
                    total += len(found)
            if total >= GATHER:
                yield from emit(held)
                held, total = {}, 0
        if held:
            yield from emit(held)

    return docs.select("text").mapInArrow(run, "shard int, sets binary, sizes binary, counts binary, tokens binary")


def _shared(table: pa.Table) -> pa.Table:
    """The shingles of one shard that several sets have: ``set_id``, ``n`` (its size), ``token`` and ``df``."""
    blocks = table.to_pydict()
    counts = np.concatenate([np.frombuffer(x, "<u4") for x in blocks["counts"]])
    sets = np.repeat(np.concatenate([np.frombuffer(x, np.int64) for x in blocks["sets"]]), counts)
    sizes = np.repeat(np.concatenate([np.frombuffer(x, np.uint32) for x in blocks["sizes"]]), counts)
    packed = np.concatenate([np.frombuffer(x, np.uint8) for x in blocks["tokens"]]).reshape(-1, TOKEN_BYTES)
    wide = np.zeros((len(packed), 8), np.uint8)
    wide[:, :TOKEN_BYTES] = packed
    tokens = wide.view("<u8").ravel()
    order = np.argsort(tokens, kind="stable")
    tokens = tokens[order]
    edges = np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1], True])
    several = np.diff(edges) > 1
    chosen = np.repeat(several, np.diff(edges))
    tokens, sets, sizes = tokens[chosen], sets[order][chosen], sizes[order][chosen]
    # The same set can come from several tasks.
    order = np.lexsort((sets, tokens))
    tokens, sets, sizes = tokens[order], sets[order], sizes[order]
    first = np.r_[True, (tokens[1:] != tokens[:-1]) | (sets[1:] != sets[:-1])][: len(tokens)]
    tokens, sets, sizes = tokens[first], sets[first], sizes[first]
    _, place, df = np.unique(tokens, return_inverse=True, return_counts=True)
    keep = df[place] > 1
    shard = np.int64(blocks["shard"][0]) << 48
    return pa.table({"set_id": sets[keep], "n": sizes[keep].astype(np.int64),
                     "token": tokens[keep].astype(np.int64) ^ shard, "df": df[place][keep].astype(np.int64)})


def candidate_sets(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Sets that can reach the threshold: ``set_id``, ``n``, ``tokens`` that others share, rarest first, ``prefix``.

    Shingles that no other set has come before all shared ones in the prefix, so it may have no room for these.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = _dealt(docs, size, shards).groupBy("shard").applyInArrow(
        _shared, "set_id long, n long, token long, df long")
    sets = shared.groupBy("set_id", "n").agg(F.array_sort(F.collect_list(F.struct("df", "token"))).alias("tokens"))
    room = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - (F.col("n") - F.size("tokens"))
    return sets.select("set_id", F.col("n"), F.col("tokens.token").alias("tokens"), room.cast("int").alias("prefix")).where(
        "prefix > 0")


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``) with both sizes and the ``overlap`` of the sets."""
    left = sets.select(F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("tokens").alias("tokens_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("n").alias("n_b"), F.col("tokens").alias("tokens_b"))
    return pairs.join(left, "a").join(right, "b").select(
        "a", "b", "n_a", "n_b", F.size(F.array_intersect("tokens_a", "tokens_b")).alias("overlap"))


def _linked(percent: int, overlap: str = "overlap"):
    return F.expr(f"100 * {overlap} >= {percent} * (n_a + n_b - {overlap})")


def linked_sets(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``set_id`` and ``component`` of all sets that links at or above the threshold connect with others."""
    spark = sets.sparkSession
    level = F.floor(F.log("n") / -math.log(percent / 100) + 1e-9)
    lists, _ = materialize(sets.select(
        "set_id", "n", level.alias("level"), (F.col("n") - F.size("tokens")).alias("unique"),
        F.posexplode(F.slice("tokens", F.lit(1), F.col("prefix")))).select(
        "set_id", "n", "level", "unique", (F.col("unique") + F.col("pos")).alias("pos"), F.col("col").alias("token")), "index-lists")
    merges = spark.createDataFrame([], "a long, b long")
    known = spark.createDataFrame([], "a long, b long, n_a long, n_b long, overlap int")
    labels = lists.select("set_id", F.col("set_id").alias("label")).distinct()
    for turn in range(PIVOT_ROUNDS):
        labelled = lists.join(labels, "set_id")
        # Edited copies resemble their source more than each other, and the source has the fewest shingles of its own.
        rank = F.col("unique") / F.col("n") if not turn else F.lit(0.0)
        order = F.struct(rank.alias("rank"), F.xxhash64("set_id", F.lit(turn)).alias("hash"), "set_id", "label")
        pivots = labelled.groupBy("token").agg(F.min(order).alias("p"), F.min("label").alias("low"), F.max("label").alias("high"))
        open_lists = pivots.where("low <> high").select("token", "p")
        pairs = labelled.join(open_lists, "token").where("label <> p.label").groupBy("set_id").agg(
            F.min("p").alias("p")).select(F.col("set_id").alias("a"), F.col("p.set_id").alias("b"))
        compared, n = materialize(_compare(pairs, sets), "pivot-overlaps")
        if not n:
            break
        known = known.unionByName(compared)
        # Equal labels mean connected sets. Where a set takes its pivot's label, the old one may live on at other sets.
        merged = _by_label(compared.where(_linked(percent)).select("a", "b"), labels)
        labels, _ = materialize(labels.join(merged.select(F.col("a").alias("set_id"), "new"), "set_id", "left").select(
            "set_id", F.coalesce("new", "label").alias("label")), "set-labels")
        if not turn:  # at first most old labels are a set's own, and no other set or merge refers to them any more
            merged = merged.join(labels.select(F.col("label").alias("old")).distinct(), "old", "left_semi")
        merges = merges.unionByName(merged.select(F.col("old").alias("a"), F.col("new").alias("b")).distinct())
    found = _by_label(_open_pairs(lists.join(labels, "set_id"), known, sets, percent), labels)
    groups = connected_components(merges.unionByName(found.select(F.col("old").alias("a"), F.col("new").alias("b")).distinct()))
    return labels.join(groups.withColumnRenamed("id", "label"), "label", "left").select(
        "set_id", F.coalesce("component", "label").alias("component"))


def _by_label(links: DataFrame, labels: DataFrame) -> DataFrame:
    """``links`` with the labels of both ends, ``old`` and ``new``."""
    return links.join(labels.select(F.col("set_id").alias("a"), F.col("label").alias("old")), "a").join(
        labels.select(F.col("set_id").alias("b"), F.col("label").alias("new")), "b")


def _open_pairs(lists: DataFrame, known: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links among all pairs of one list and different labels."""
    x = lists.select("token", *[F.col(c).alias(f"{c}_a") for c in ("set_id", "n", "level", "pos", "label")],
                     F.explode(F.array("level", F.col("level") + 1)).alias("block"))
    y = lists.select("token", *[F.col(c).alias(f"{c}_b") for c in ("set_id", "n", "pos", "label")], F.col("level").alias("block"))
    reach = F.least(F.col("n_a") - F.col("pos_a"), F.col("n_b") - F.col("pos_b"))
    ordered = (F.col("n_a") < F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("set_id_a") < F.col("set_id_b")))
    pairs = x.join(y, ["token", "block"]).where(
        (F.col("label_a") != F.col("label_b")) & ordered & (100 * F.col("n_a") >= percent * F.col("n_b"))
    ).withColumn("reach", reach).where(_linked(percent, "reach"))
    pairs = pairs.select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b"), "n_a", "n_b").distinct()
    # With a common pivot p: |a and b| <= min(|a and p|, |b and p|) + min(|a - p|, |b - p|).
    pivot = known.groupBy(F.col("a").alias("s")).agg(F.max(F.struct("overlap", F.col("b").alias("p"))).alias("k"))
    pairs = pairs.join(pivot.select(F.col("s").alias("a"), F.col("k").alias("k_a")), "a", "left").join(
        pivot.select(F.col("s").alias("b"), F.col("k").alias("k_b")), "b", "left")
    bound = F.when(F.col("k_a.p") == F.col("k_b.p"), F.least("k_a.overlap", "k_b.overlap") + F.least(
        F.col("n_a") - F.col("k_a.overlap"), F.col("n_b") - F.col("k_b.overlap"))).otherwise(F.col("n_a"))
    pairs = pairs.withColumn("bound", bound).where(_linked(percent, "bound")).select("a", "b")
    return _compare(pairs, sets).where(_linked(percent)).select("a", "b")


def near_duplicates(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the least ``doc_id`` reachable by links) of every row.

    A-Z are lower-cased before shingling; a text with fewer words than ``size`` is one shingle. Null, empty and blank
    texts have no shingles and link with nothing. Repeated rows link with each other, and each gives a row. Rows with a
    null ``doc_id`` take part in links, but only other documents' ids name a component. Other columns are ignored.
    """
    found, _ = materialize(document_sets(docs, size), "document-sets")
    sets, _ = materialize(candidate_sets(docs, size, percent), "candidate-sets")
    groups = linked_sets(sets, percent)
    classes = found.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("least")).join(
        groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    named = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    by_set = classes.join(named, "component").select("set_id", "component_id")
    return found.join(by_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
