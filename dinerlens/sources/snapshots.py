"""CSV snapshots: writing, reading back, choosing the latest and loading it.

A collection run lands one headed UTF-8 CSV per entity. Text may hold
commas, quotes, newlines, tabs and outer spaces, so snapshots are written
with doubled quotes as escapes, without whitespace trimming, and read back
in multi-line mode. Columns bind by header name and are cast to the
declared types; an empty field reads back as NULL.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

RESTAURANT_SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("place_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("user_ratings_total", T.LongType()),
        T.StructField("price_level", T.LongType()),
        T.StructField("formatted_address", T.StringType()),
        T.StructField("formatted_phone_number", T.StringType()),
        T.StructField("website", T.StringType()),
        T.StructField("types", T.StringType()),
        T.StructField("primary_type", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("opening_hours", T.StringType()),
        T.StructField("search_strategy", T.StringType()),
        T.StructField("expected_rating_range", T.StringType()),
        T.StructField("collected_at", T.StringType()),
        T.StructField("data_source", T.StringType()),
    ]
)

REVIEW_SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("place_id", T.StringType()),
        T.StructField("restaurant_name", T.StringType()),
        T.StructField("author_name", T.StringType()),
        T.StructField("author_url", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("profile_photo_url", T.StringType()),
        T.StructField("rating", T.LongType()),
        T.StructField("relative_time_description", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("collected_at", T.StringType()),
        T.StructField("data_source", T.StringType()),
    ]
)


def snapshot_stamp(at) -> str:
    """A run time as the ``yyyyMMdd_HHmmss`` stamp of snapshot names."""
    return at.strftime("%Y%m%d_%H%M%S")


def write_csv_snapshot(df: DataFrame, folder: str, entity: str, source: str, stamp: str,
                       partition_by: str | None = None) -> str:
    """Write ``df`` as a headed CSV snapshot named ``<entity>_<source>_<stamp>``.

    With ``partition_by`` each value (a scope) gets its own sub-folder with one file.
    Returns the snapshot's path; the write fails rather than overwrite.
    """
    path = f"{folder.rstrip('/')}/{entity}_{source}_{stamp}.csv"
    w = (df.repartition(partition_by) if partition_by else df).write.mode("errorifexists").options(**CSV_WRITE_OPTIONS)
    if partition_by:
        w = w.partitionBy(partition_by)
    w.csv(path)
    return path


def _cast(c: Column, dt: T.DataType) -> Column:
    if isinstance(dt, T.LongType):
        # Integer columns written by a float-typed writer appear as "2.0".
        return F.coalesce(c.try_cast("long"), c.try_cast("double").cast("long"))
    return c.try_cast(dt)


def read_csv_snapshot(spark: SparkSession, path: str, schema: T.StructType,
                      null_tokens: tuple[str, ...] = ()) -> DataFrame:
    """Read a headed CSV snapshot by header name and cast to ``schema``.

    Every column is read as text first, because a declared schema would bind
    by position and layouts order their columns differently. Columns the
    file lacks come back NULL; ``null_tokens`` lists extra texts to read as
    NULL.
    """
    raw = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    if any(f.dataType != T.StringType() for f in raw.schema):
        # Folder names that look like numbers or dates are texts as well.
        texts = T.StructType([T.StructField(n, T.StringType()) for n in raw.columns])
        raw = spark.read.options(**CSV_READ_OPTIONS).schema(texts).csv(path)
    present = set(raw.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            c = F.col(f"`{f.name}`")
            if null_tokens:
                c = F.when(~c.isin(*null_tokens), c)
            cols.append(_cast(c, f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    extra = [F.col(f"`{n}`") for n in raw.columns if n not in {f.name for f in schema.fields}]
    return raw.select(*cols, *extra)


SNAPSHOT_ENTITIES = ("restaurants", "reviews")


def latest_snapshot(catalog: DataFrame, priority: tuple[str, ...] = ("diverse", "google")) -> DataFrame:
    """Per entity, the CSV snapshot to load.

    Candidates are CSV files of the two entities. The first source in
    ``priority`` that has any candidate wins outright (an old sampled file
    beats a fresh standard one); within it the newest modification time
    wins, then the greatest path. The two entities are chosen
    independently. Running the result fails when either entity has no
    candidate.
    """
    rank_of = F.lit(len(priority))
    for i, src in reversed(list(enumerate(priority))):
        rank_of = F.when(F.col("source") == src, F.lit(i)).otherwise(rank_of)
    cand = catalog.where(
        (F.col("extension") == "csv")
        & F.col("entity").isin(*SNAPSHOT_ENTITIES)
        & F.col("source").isin(*priority)
    ).withColumn("_prio", rank_of)
    w = Window.partitionBy("entity").orderBy(F.asc("_prio"), F.desc("modified_at"), F.desc("path"))
    chosen = cand.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
    spark = catalog.sparkSession
    need = spark.createDataFrame([(e,) for e in SNAPSHOT_ENTITIES], "entity string")
    j = need.join(chosen, "entity", "left")
    # A filter runs whatever columns are read, so counting the result fails as well.
    missing = F.raise_error(F.concat(F.lit("no snapshot found for entity "), F.col("entity"))).cast("boolean")
    return j.where(F.when(F.col("path").isNull(), missing).otherwise(True)).select("entity", "path", "source", "modified_at")


def catalog_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """A catalog of the snapshots under ``folder``, from file metadata only.

    A snapshot written as a folder of part files, also with one sub-folder per scope, is one row with the folder's
    path, the latest modification time and the total size. Names follow ``<entity>_<source>_<stamp>.<extension>``; entity and
    source are NULL for other names (stray uploads). Contents are never read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "modificationTime", "length")
    )
    whole = F.regexp_extract("path", r"^(.*?/(?:restaurants|reviews)_[a-z]+_\d{8}_\d{6}\.(?:csv|json))/", 1)
    files = files.groupBy(F.when(whole != "", whole).otherwise(F.col("path")).alias("path")).agg(
        F.max("modificationTime").alias("modificationTime"), F.sum("length").alias("length"))
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    pattern = r"^(restaurants|reviews)_([a-z]+)_\d{8}_\d{6}\.(csv|json)$"
    entity = F.regexp_extract(name, pattern, 1)
    source = F.regexp_extract(name, pattern, 2)
    return files.select(
        F.col("path"),
        F.when(entity != "", entity).alias("entity"),
        F.when(source != "", source).alias("source"),
        F.regexp_extract(name, r"\.([A-Za-z0-9]+)$", 1).alias("extension"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
    )


def chosen_paths(latest: DataFrame) -> dict[str, str]:
    """The path picked for every entity, in one action; raises when one has none."""
    paths = {r["entity"]: r["path"] for r in latest.select("entity", "path").collect()}
    for entity in SNAPSHOT_ENTITIES:
        if paths.get(entity) is None:
            raise RuntimeError(f"no snapshot found for entity {entity}")
    return paths


def chosen_path(latest: DataFrame, entity: str) -> str:
    """The path picked for ``entity``; raises when there is none."""
    row = latest.where(F.col("entity") == entity).select("path").first()
    if row is None or row[0] is None:
        raise RuntimeError(f"no snapshot found for entity {entity}")
    return row[0]


def backfill_metadata(df: DataFrame, now, source: str = "google_places") -> DataFrame:
    """Add ``collected_at`` (``now``) and ``data_source`` when the *columns* are absent.

    A present column is never touched: its NULL values stay NULL.
    """
    add = {}
    if "collected_at" not in df.columns:
        add["collected_at"] = F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")
    if "data_source" not in df.columns:
        add["data_source"] = F.lit(source)
    return df.withColumns(add) if add else df


def snapshot_rows(table: DataFrame, path: str) -> DataFrame:
    """Rows of a landed table that came from snapshot ``path``, without the path column.

    The path is a literal, so the filter is pushed into the Parquet scan.
    """
    return table.where(F.col("snapshot") == F.lit(path)).drop("snapshot")


def freshness(catalog: DataFrame, now, hours: int = 24) -> DataFrame:
    """Snapshot files modified in the ``hours`` before ``now`` (CSV and JSON only).

    A ``now`` without a time zone is read as UTC.
    """
    if now.tzinfo is None:
        now = now.replace(tzinfo=_dt.timezone.utc)
    end = F.lit(now)
    start = end - F.expr(f"INTERVAL {int(hours)} HOURS")
    return catalog.where(
        F.col("extension").isin("csv", "json") & (F.col("modified_at") > start) & (F.col("modified_at") <= end)
    ).select("path", "entity", "modified_at")


def table_is_usable(spark: SparkSession, name: str) -> bool:
    """A catalog table exists and holds at least one row."""
    return spark.catalog.tableExists(name) and not spark.table(name).isEmpty()


def read_with_fallback(spark: SparkSession, candidates) -> tuple[str, DataFrame]:
    """The first usable source among ``candidates``: ``(label, loader)`` pairs.

    A loader returns a DataFrame or raises when its source is missing; an
    empty result also moves on to the next candidate.
    """
    errors = []
    for label, loader in candidates:
        try:
            df = loader()
        except Exception as exc:  # a missing table or folder means: try the next source
            errors.append(f"{label}: {exc.__class__.__name__}")
            continue
        if not df.isEmpty():
            return label, df
        errors.append(f"{label}: empty")
    raise RuntimeError("no usable source: " + "; ".join(errors))
