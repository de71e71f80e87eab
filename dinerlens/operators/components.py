"""Connected components of a graph of links, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlens.sources.warehouse import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the least id it reaches) for every id in ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node links its larger neighbours to its least one, then its
    smaller neighbours to its least one. Components become stars around their least ids after a number of rounds that
    grows with the logarithm of their size. Each round is written to the shared checkpoint folder, so a lost executor
    costs one round. Links from an id to itself are ignored; no links give no rows.
    """
    edges, total = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while total:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        edges, total = materialize(small.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").unionByName(
            least.select("a", F.col("least").alias("b"))).distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    leaves = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return leaves.unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct()
