"""Run history: per-run status from step records and per-window invocation metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CRITICAL_STEPS = ("ingestion", "dbt_transformation")


def _plus_seconds(ts, seconds):
    """``ts`` plus a (fractional) number of seconds, to the nearest microsecond."""
    micros = F.rint(F.coalesce(seconds, F.lit(0.0)) * F.lit(1e6)).cast("long")
    return F.timestamp_micros(F.unix_micros(ts) + micros)


def run_status(steps: DataFrame) -> DataFrame:
    """One row per run: ordered steps, start, end, overall status and error.

    Exact repeated rows count once. A run is FAILED when an ingestion or
    transformation step failed (status compared case-insensitively); a
    failed quality step or a run cut short still counts as SUCCESS. A run
    ends when the last of its steps does. The
    error is the message of the lowest-numbered such failed step. A run has
    one row per step, so gathering its steps stays small.
    """
    s = steps.distinct()
    status = F.lower(F.col("status"))
    critical_failure = F.col("step").isin(*CRITICAL_STEPS) & (status == "failed")
    return s.groupBy("run_id").agg(
        F.min("runner").alias("runner"),
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("step_no").cast("int").alias("step_no"),
                    F.col("step"),
                    status.alias("status"),
                    F.col("duration").cast("double").alias("duration"),
                )
            )
        ).alias("steps"),
        F.min("started_at").alias("started_at"),
        F.max(_plus_seconds(F.col("started_at"), F.col("duration"))).alias("ended_at"),
        F.max(F.coalesce(critical_failure, F.lit(False))).alias("_failed"),
        F.min(F.when(critical_failure, F.struct(F.col("step_no"), F.col("message")))).alias("_first_failure"),
    ).select(
        "run_id",
        "runner",
        "steps",
        "started_at",
        "ended_at",
        F.when(F.col("_failed"), "FAILED").otherwise("SUCCESS").alias("overall_status"),
        F.col("_first_failure.message").alias("error"),
    )


def first_deliveries(invocations: DataFrame) -> DataFrame:
    """One row per request id: the delivery that arrived first.

    ``min_by`` reduces on the map side, so a request delivered many times
    never gathers in one task. The payload breaks ties in arrival time, so
    a recomputed task always picks the same row.
    """
    payload = F.struct("component", "ts", "failed", "duration_ms")
    return (
        invocations.groupBy("request_id")
        .agg(F.min_by(payload, F.struct(F.col("arrived_at"), payload)).alias("p"))
        .select("request_id", "p.*")
    )


def window_metrics(invocations: DataFrame, period: str = "5 minutes") -> DataFrame:
    """Per component and tumbling window of ``ts``: invocations, errors, summed duration."""
    return (
        invocations.groupBy(F.window("ts", period).alias("w"), "component")
        .agg(
            F.count(F.lit(1)).alias("invocations"),
            F.count_if(F.col("failed")).alias("errors"),
            F.sum("duration_ms").alias("duration_ms_sum"),
        )
        .select(
            "component",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "invocations",
            "errors",
            "duration_ms_sum",
        )
    )


def run_metrics(invocations: DataFrame, period: str = "5 minutes") -> DataFrame:
    """Invocation metrics per component and window, repeated deliveries counted once."""
    return window_metrics(first_deliveries(invocations), period)
