"""Running totals in a given order that never gather the rows of one key in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinerlens.sources.warehouse import materialize


def running_totals(rows: DataFrame, keys: list[str], order: list[Column], value: str | None = None,
                   keep: list[str] | None = None) -> DataFrame:
    """``keys``, the columns ``keep`` (default: all) and ``total``: the sum of ``value`` up to and including each row.

    Without ``value`` rows are counted, so ``total`` is the row's place. ``keys`` must not be null; without keys all rows
    count as one group. Rows are sorted over the whole cluster and written, so a key with many rows spreads over many
    parts. Each part is summed on its own and shifted by what the key's earlier parts hold, one number for each part.
    Rows that are equal in ``order`` take any order among themselves. Without rows there are no totals.
    """
    kept = [*keys, *[c for c in keep or rows.columns if c not in keys]]
    amount = F.col(value) if value else F.lit(1).cast("long")
    placed, _ = materialize(rows.orderBy(*keys, *order).select(
        *kept, amount.alias("_amount"), F.monotonically_increasing_id().alias("_at")), "in-order")
    # The upper bits of the row number tell the part of the sort that wrote it.
    placed = placed.withColumn("_part", F.shiftright("_at", 33))
    parts = placed.groupBy(*keys, "_part").agg(F.sum("_amount").alias("_held"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*keys, "_part", F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_before"))
    so_far = Window.partitionBy(*keys, "_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    return placed.withColumn("_within", F.sum("_amount").over(so_far)).join(parts, [*keys, "_part"]).select(
        *kept, (F.col("_within") + F.col("_before")).cast("long").alias("total"))
