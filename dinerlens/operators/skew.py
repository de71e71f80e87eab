"""Joins that stay balanced when one key holds a large share of the rows.

A key whose row count on the many side exceeds ``rows_per_task`` is *hot*.
Its rows are spread over ``ceil(count / rows_per_task)`` salts by a
deterministic hash of the whole row (so a retried task assigns the same
salts), and the matching rows on the other side are replicated once per
salt. Hot keys are found with a map-side-combined count; there can be at
most ``rows / rows_per_task`` of them, which bounds the broadcast that
attaches salt counts to both sides without shuffling either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_TASK = 2_000_000


def key_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per key, combined on the map side."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))


def hot_keys(df: DataFrame, keys: list[str], rows_per_task: int = DEFAULT_ROWS_PER_TASK,
             counts: DataFrame | None = None) -> DataFrame:
    """Keys with more than ``rows_per_task`` rows and the number of salts each gets.

    ``counts`` may pass in ``key_counts(df, keys)`` computed for another use.
    """
    counted = counts if counts is not None else key_counts(df, keys)
    return (
        counted.where(F.col("_rows") > F.lit(rows_per_task))
        .select(*keys, F.ceil(F.col("_rows") / F.lit(rows_per_task)).cast("int").alias("_salts"))
    )


def salted_inner_join(one: DataFrame, many: DataFrame, keys: list[str],
                      rows_per_task: int = DEFAULT_ROWS_PER_TASK, counts: DataFrame | None = None) -> DataFrame:
    """Inner equi-join of ``one`` and ``many`` on ``keys`` with hot keys split across tasks.

    The result equals ``one.join(many, keys, "inner")`` row for row.
    ``counts`` may pass in ``key_counts(many, keys)`` computed for another use.
    """
    hot = F.broadcast(hot_keys(many, keys, rows_per_task, counts))
    salts = F.col("_salts")
    many_salted = (
        many.join(hot, keys, "left")
        .withColumn(
            "_salt",
            F.when(salts.isNotNull(), F.pmod(F.xxhash64(*[F.col(c) for c in many.columns]), salts)).otherwise(
                F.lit(0).cast("long")
            ),
        )
        .drop("_salts")
    )
    one_salted = (
        one.join(hot, keys, "left")
        .withColumn(
            "_salt",
            F.explode(
                F.when(salts.isNotNull(), F.sequence(F.lit(0).cast("long"), (salts - 1).cast("long"))).otherwise(
                    F.array(F.lit(0).cast("long"))
                )
            ),
        )
        .drop("_salts")
    )
    return one_salted.join(many_salted, [*keys, "_salt"], "inner").drop("_salt")
