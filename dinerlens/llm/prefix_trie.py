"""The trie of all conversations' beginnings, with totals for each node.

The sequences are never walked turn by turn. They are cut at half of their greatest length: the upper halves keep their
root, the lower ones get the name of the prefix above them as their root. All halves are cut again, upper and lower at the
same time, until each holds one turn. A node then is a turn below a root of a certain name. Totals go the other way: what
the lower half of a sequence holds is handed to every turn of its upper half, again for all cuts.

A prefix's name is the exclusive or of 128-bit hashes of its turns and their places, so parts of a long conversation are
named in different tasks and merged. The number of cuts grows with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerlens.llm.ranks import running_totals
from dinerlens.operators.skew import key_counts, salted_inner_join
from dinerlens.sources.warehouse import materialize

NAME = ["name_a", "name_b"]
ROOT = ["root_a", "root_b"]
NODE = ["depth", *NAME]
#: Conversations in one piece of a node's list of ends, as a power of two.
PIECE_BITS = 12


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` (from 1), two hashes of role, text and place, and ``n_chars`` of every turn."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), F.col("turn").alias("_turn"), role.alias("_role"), text.alias("_text")).withColumns({
            "hash_a": F.xxhash64("_role", "_text"), "hash_b": F.xxhash64(F.lit(1), "_text", "_role"),
            "n_chars": F.char_length("_text").cast("long")})
    placed = running_totals(rows, ["conv_id"], [F.asc_nulls_first("_turn"), F.col("_role"), F.col("_text")],
                            keep=["hash_a", "hash_b", "n_chars"])
    return placed.select("conv_id", F.col("total").alias("depth"), F.xxhash64("total", "hash_a").alias("hash_a"),
                         F.xxhash64("total", "hash_b").alias("hash_b"), "n_chars")


def hand_over(rows: DataFrame, height: int, columns: dict[str, str], merge: Callable[[Column], Column],
              add: Callable[[Column, Column], Column], to_lower: bool) -> DataFrame:
    """``rows`` (``conv_id``, ``depth``) with what other halves of their sequences hand to them.

    ``columns`` maps columns to the names of their results. At every cut the merged values of the upper half go to all rows
    of the lower half (``to_lower``) or the other way round. So each row gets the values of all earlier, or all later,
    rows. A level joins halves to their parents, two to one, however long a conversation is.
    """
    giver, taker = (0, 1) if to_lower else (1, 0)
    levels = [rows.withColumn("at", F.col("depth"))]
    while 1 << (len(levels) - 1) < height:
        half = F.col("at") % 2
        levels.append(levels[-1].groupBy("conv_id", F.shiftright("at", 1).alias("at")).agg(
            *[merge(F.col(c)).alias(c) for c in columns],
            *[F.coalesce(merge(F.when(half == giver, F.col(c))), F.lit(0)).alias(f"cut_{c}") for c in columns]))
    given = levels.pop().withColumns({got: F.lit(0).cast("long") for got in columns.values()})
    for level in reversed(levels):
        above = given.select("conv_id", F.col("at").alias("above"), *columns.values(),
                             *[F.col(f"cut_{c}").alias(f"from_{c}") for c in columns])
        joined = level.withColumn("above", F.shiftright("at", 1)).join(above, ["conv_id", "above"])
        given = joined.withColumns({got: F.when(F.col("at") % 2 == taker, add(F.col(got), F.col(f"from_{c}"))).otherwise(
            F.col(got)) for c, got in columns.items()}).drop("above", *[f"from_{c}" for c in columns])
    return given.drop("at")


def ends_digest(ends: DataFrame) -> DataFrame:
    """SHA-256 of the sorted, comma-joined ids of the conversations that end at each node.

    Ids are sorted over the whole cluster and packed into pieces, and a node's pieces are hashed one after the other, so no
    list of ids is ever held as a whole.
    """
    placed, _ = materialize(ends.orderBy(*NODE, "conv_id").withColumn("at", F.monotonically_increasing_id()), "ends")
    pieces = placed.groupBy(*NODE, F.shiftright("at", PIECE_BITS).alias("piece")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, done = None, None, []
        for batch in batches:
            for *found, ids in zip(*(batch[c].to_pylist() for c in [*NODE, "ids"]), strict=True):
                if found == node:
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = found, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in done], schema)
            done = []
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*node, state.hexdigest()), strict=True))], schema)

    schema = pa.schema([*[(c, pa.int64()) for c in NODE], ("ends_sha256", pa.string())])
    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece").mapInArrow(
        digest, f"{', '.join(f'{c} long' for c in NODE)}, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning (the first ``depth`` turns) of the conversations in ``turns``.

    ``conv_id`` is the least conversation that starts so and ``parent_conv_id`` that of the beginning one turn shorter (null
    for the root, depth 0). ``n_convs`` counts the conversations, ``n_children`` the next turns, ``n_leaves`` the beginnings
    below that nothing follows, the row's own included. ``saved_tokens`` is what storing each shared turn once saves, in
    characters, over all rows below and the row itself. ``ends_sha256`` identifies the conversations that end here.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns count in the order of ``turn``, null first, ties by
    role and text; repeated rows are turns of their own. Null roles and texts are empty. Rows with a null ``conv_id`` belong
    to no conversation and are left out. ``conversations`` may name further ids (``conv_id``), which have no turns and end at
    the root. Other columns are ignored. Without any conversation there are no rows.
    """
    found, _ = materialize(numbered_turns(turns), "numbered-turns")
    ids = found.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long")))
    zero = F.lit(0).cast("long")
    found = found.unionByName(ids.distinct().select(
        "conv_id", *[zero.alias(c) for c in ("depth", "hash_a", "hash_b", "n_chars")]))
    height = (found.agg(F.max("depth")).first()[0] or 0) + 1
    named = hand_over(found, height, {"hash_a": "root_a", "hash_b": "root_b"}, F.bit_xor, Column.bitwiseXOR, to_lower=True)
    steps, _ = materialize(named.select("conv_id", "depth", *ROOT, F.col("root_a").bitwiseXOR(F.col("hash_a")).alias("name_a"),
                                        F.col("root_b").bitwiseXOR(F.col("hash_b")).alias("name_b"), "n_chars"), "prefix-names")
    nodes, _ = materialize(steps.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("n_chars").alias("n_chars"),
        F.min("root_a").alias("root_a"), F.min("root_b").alias("root_b")), "trie-nodes")

    below = nodes.where("depth > 0").select((F.col("depth") - 1).alias("depth"), F.col("root_a").alias("name_a"),
                                            F.col("root_b").alias("name_b"), F.col("conv_id").alias("child"))
    children = key_counts(below, NODE)
    parents = salted_inner_join(nodes.select(*NODE, F.col("conv_id").alias("parent_conv_id")), below, NODE, counts=children)
    parents = parents.select((F.col("depth") + 1).alias("depth"), F.col("child").alias("conv_id"), "parent_conv_id")
    own, _ = materialize(
        nodes.join(children.withColumnRenamed("_rows", "n_children"), NODE, "left").join(parents, ["conv_id", "depth"], "left")
        .select(*NODE, "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"),
                ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved"),
                F.col("n_children").isNull().cast("long").alias("leaf")), "trie-links")

    # Each node's own values lie on the path of its least conversation, so every node gets them once from each below it.
    held = steps.select("conv_id", *NODE).join(own.select("conv_id", "depth", "saved", "leaf"), ["conv_id", "depth"], "left")
    held, _ = materialize(held.withColumns({c: F.coalesce(F.col(c), zero) for c in ("saved", "leaf")}), "trie-paths")
    grafted = hand_over(held, height, {"saved": "saved_below", "leaf": "leaves_below"}, F.sum, Column.__add__, to_lower=False)
    totals = grafted.groupBy(*NODE).agg(F.sum(F.col("leaf") + F.col("leaves_below")).alias("n_leaves"),
                                        F.sum(F.col("saved") + F.col("saved_below")).alias("saved_tokens"))
    ends = steps.groupBy("conv_id").agg(F.max_by(F.struct(*NODE), "depth").alias("last")).select("conv_id", "last.*")
    nothing = F.lit(hashlib.sha256().hexdigest())
    return own.join(totals, NODE).join(ends_digest(ends), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
