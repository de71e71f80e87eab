"""Mixing sources to target weights: capped water-filling, then whole and fractional repetitions of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerlens.llm.ranks import running_totals
from dinerlens.sources.warehouse import materialize


def source_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """``sources`` (``source_size``, ``weight`` and any key) with ``target``: the size that each source gives to the mix.

    The budget is shared by weight. A source whose share is above ``max_epochs`` times its size is clamped there, and what
    it can't give is shared by weight among the others, until no share is above its limit. If all are clamped, the rest of
    the budget stays unused. Every round reads three sums over the sources, so their number isn't bounded.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        # The level only rises, so a source that was clamped once stays so.
        full = limit <= F.col("weight") * F.lit(level)
        count, given, weight = sources.agg(
            F.count_if(full), F.coalesce(F.sum(F.when(full, F.col("source_size"))), F.lit(0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0))).first()
        if count == clamped or not weight:
            return sources.withColumn("target", F.when(full, limit).otherwise(F.col("weight") * F.lit(level)))
        level, clamped = max(level, (budget - float(given) * max_epochs) / float(weight)), count


def mix_documents(docs: DataFrame, size: Column, weights: DataFrame, share: float = 1.0, max_epochs: float = 2.0,
                  seed: int = 0) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` (size in the mix) of every document.

    ``size`` measures a document, say in words. ``weights`` has one ``weight`` above 0 for each ``source``, null included;
    documents of other sources are left out. The mix is ``share`` times as large as all documents together. A source whose
    target is 1.4 times its size gives every document once and, in an order drawn from ``seed``, documents for the other
    0.4; only the document at the edge is cut. So each source meets its target to the word, and no document is taken more
    than ``max_epochs`` times, rounded up.

    Null and empty texts have whatever size the caller gives them, usually 0, and take nothing then. Repeated rows count
    as documents of their own. Other columns are ignored, whatever their names. An empty table gives no rows.
    """
    # A key that is never null and the same for equal sources.
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("key")
    sized, _ = materialize(docs.select("doc_id", "source", key, size.cast("long").alias("size")), "document-sizes")
    sources = sized.groupBy("key").agg(F.sum("size").alias("source_size")).join(weights.select(key, "weight"), "key")
    sources, _ = materialize(sources, "source-sizes")
    total = sized.agg(F.sum("size")).first()[0] or 0
    targets = source_targets(sources, total * share, max_epochs)
    drawn = sized.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", F.col("doc_id").isNull()))
    ordered = running_totals(drawn, ["key"], [F.col("draw"), F.col("doc_id"), F.col("size")], "size",
                             ["doc_id", "source", "size"])
    mixed = ordered.join(targets, "key")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - whole * F.col("source_size")).cast("long")
    extra = F.greatest(F.lit(0), F.least(F.col("size"), rest - (F.col("total") - F.col("size"))))
    return mixed.select("doc_id", "source", "size", "source_size", "target",
                        (whole * F.col("size") + extra).cast("long").alias("taken"))
