"""Invocation metrics kept up to date as log rows stream in.

Log rows arrive late (hours after their start time) and some request ids
are delivered more than once. The rule is that a request id counts once,
with the delivery that arrived first. The stream therefore keeps one state
entry per request id (a streaming aggregation): the first micro-batch
that sees an id emits its earliest delivery and remembers the id, later
deliveries are dropped. Ids may optionally be forgotten once the watermark
has passed them by ``forget_after``, which bounds the state at the price of
counting a repeat that arrives later than that, and of a Python call for
each id.

Each micro-batch's first deliveries are reduced to per-window deltas and
appended to a changelog tagged with the batch id. A replayed batch after a
restart appends the same windows again, so ``current_metrics`` takes one row
per batch, component and window: exactly-once results without deleting
anything, also where a replayed sum differs in its last digit.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dinerlens.operators.runs import window_metrics

INVOCATION_SCHEMA = (
    "request_id string, component string, ts timestamp, failed boolean, duration_ms double, arrived_at timestamp"
)

METRIC_COLUMNS = ("component", "window_start", "window_end", "invocations", "errors", "duration_ms_sum")


def _keep_first_fn(forget_ms: int):
    """The per-id state function; ``forget_ms`` bounds how long an id is remembered."""

    def keep_first(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        frames = [b for b in batches if len(b)]
        if state.exists or not frames:
            return
        rows = pd.concat(frames, ignore_index=True) if len(frames) > 1 else frames[0]
        first = rows.sort_values(["arrived_at", "ts", "component", "failed", "duration_ms"], kind="stable").head(1)
        state.update((True,))
        state.setTimeoutTimestamp(int(pd.Timestamp(first["ts"].iloc[0]).timestamp() * 1000) + forget_ms)
        yield first

    return keep_first


def first_deliveries_stream(stream: DataFrame, forget_after: str | None = None,
                            lateness: str = "4 hours 5 minutes") -> DataFrame:
    """The first delivery of every request id, as a stream: in update mode, or in append mode with ``forget_after``.

    ``current_timestamp`` is one value for each micro-batch, also when it is
    replayed. An id is new in a batch when no batch of another time saw it.
    """
    if forget_after is not None:
        forget_ms = int(pd.Timedelta(forget_after).total_seconds() * 1000)
        return stream.withWatermark("ts", lateness).groupBy("request_id").applyInPandasWithState(
            _keep_first_fn(forget_ms), INVOCATION_SCHEMA, "seen boolean", "append", GroupStateTimeout.EventTimeTimeout
        )
    delivery = F.struct("batch_at", "arrived_at", "component", "ts", "failed", "duration_ms")
    return (
        stream.withColumn("batch_at", F.current_timestamp())
        .groupBy("request_id")
        .agg(F.min(delivery).alias("first"), F.max("batch_at").alias("last_batch_at"))
        .where(F.col("first.batch_at") == F.col("last_batch_at"))
        .select("request_id", "first.component", "first.ts", "first.failed", "first.duration_ms", "first.arrived_at")
    )


def start_metrics_stream(stream: DataFrame, changelog: str, checkpoint: str, period: str = "5 minutes",
                         forget_after: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the metrics stream, appending each batch's per-window deltas to ``changelog``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        deltas = window_metrics(batch, period)
        deltas.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(changelog)

    writer = (
        first_deliveries_stream(stream, forget_after)
        .writeStream.outputMode("update" if forget_after is None else "append")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_metrics(spark: SparkSession, changelog: str) -> DataFrame:
    """Every window's totals: the sum of its deltas, one for each batch."""
    values = ("invocations", "errors", "duration_ms_sum")
    log = spark.read.parquet(changelog).groupBy("batch_id", "component", "window_start", "window_end").agg(
        F.min(F.struct(*values)).alias("delta")
    ).select("component", "window_start", "window_end", "delta.*")
    return log.groupBy("component", "window_start", "window_end").agg(
        F.sum("invocations").cast("long").alias("invocations"),
        F.sum("errors").cast("long").alias("errors"),
        F.sum("duration_ms_sum").alias("duration_ms_sum"),
    ).select(*METRIC_COLUMNS)


def read_invocation_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Landed invocation log files as a stream, oldest file first."""
    return (
        spark.readStream.schema(INVOCATION_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )
