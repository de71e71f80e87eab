"""Rebuilding staging, mart and check report whenever new snapshot files land.

The stream reads the file catalog. Each micro-batch appends the new catalog
rows to a seen-files table, then picks the latest restaurants file and the
latest reviews file among all files seen, and rebuilds the raw tables, staging,
mart and check report from them when the choice changed. A file counts whether
or not its counterpart ever lands. Every rebuild replaces the tables; nothing
accumulates, so replaying the stream or restarting from the checkpoint
ends in the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dinerlens.plans import refresh
from dinerlens.sources import snapshots

CATALOG_SCHEMA = (
    "path string, entity string, source string, extension string, modified_at timestamp, size_bytes bigint"
)


def chosen_pair(seen: DataFrame) -> tuple[str, str] | None:
    """Paths of the restaurants and reviews snapshots to load; None while an entity has no file."""
    usable = seen.where((F.col("extension") == "csv") & F.col("entity").isin(*snapshots.SNAPSHOT_ENTITIES))
    if usable.select("entity").distinct().count() < len(snapshots.SNAPSHOT_ENTITIES):
        return None
    paths = snapshots.chosen_paths(snapshots.latest_snapshot(seen))
    return paths["restaurants"], paths["reviews"]


def rebuild(spark: SparkSession, pair: tuple[str, str], restaurants: DataFrame, reviews: DataFrame, now) -> None:
    """Replace raw tables, staging, mart and check report from one snapshot pair."""
    r_path, v_path = pair
    r = snapshots.backfill_metadata(snapshots.snapshot_rows(restaurants, r_path), now)
    v = snapshots.backfill_metadata(snapshots.snapshot_rows(reviews, v_path), now)
    written = refresh.replace_tables({refresh.RAW_RESTAURANTS: r, refresh.RAW_REVIEWS: v})
    (r_table, r_rows), (v_table, v_rows) = written[refresh.RAW_RESTAURANTS], written[refresh.RAW_REVIEWS]
    t = refresh.transform(refresh.Loaded(r_table, v_table, r_rows, v_rows))
    refresh.run_checks(t, store_violations=False)


def start_refresh_stream(files: DataFrame, restaurants: str, reviews: str, seen_table: str,
                         checkpoint: str, now=None, available_now: bool = True,
                         period: str = "1 minute") -> StreamingQuery:
    """Start the refresh stream over catalog rows; ``seen_table`` keeps the files seen so far.

    ``restaurants`` and ``reviews`` are the paths of the tables. Each batch lists their files anew, so that it
    finds the rows of snapshots that landed after the stream started. Tables are replaced in the session that ``files``
    belongs to, so its readers find each new mart without more ado.
    """
    spark = files.sparkSession
    built: dict[str, tuple[str, str]] = {}

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(seen_table)
        seen = spark.read.parquet(seen_table).drop("batch_id").distinct()
        pair = chosen_pair(seen)
        if pair is not None and built.get("pair") != pair:
            run_time = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            rebuild(spark, pair, spark.read.parquet(restaurants), spark.read.parquet(reviews), run_time)
            built["pair"] = pair

    writer = files.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=period)
    return writer.start()


def read_catalog_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Landed catalog files as a stream, oldest file first."""
    return (
        spark.readStream.schema(CATALOG_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )
