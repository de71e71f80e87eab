"""Materialising results as catalog tables.

A table is replaced by writing a new version directory and pointing the
catalog entry at it. Nothing is deleted: earlier versions stay where they
are until a retention job the operator owns removes them, so a reader that
is still scanning the previous version never loses files under it.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

WAREHOUSE_CONF = "dinerlens.warehouse.dir"


def warehouse_dir(spark: SparkSession) -> str:
    """Shared folder for materialised tables.

    ``dinerlens.warehouse.dir`` when set, else Spark's own
    ``spark.sql.warehouse.dir``.
    """
    base = spark.conf.get(WAREHOUSE_CONF, None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session (``spark.checkpoint.dir``, or the context's
    checkpoint folder). Only when the session names none, a ``_checkpoints``
    folder under the warehouse folder is used, which is shared storage
    wherever the warehouse is.
    """
    context = _context(spark)
    d = spark.conf.get("spark.checkpoint.dir", None) or (context.getCheckpointDir() if context else None)
    if not d:
        d = f"{warehouse_dir(spark)}/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", d)
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(d)
    return d.rstrip("/")


def _context(spark: SparkSession):
    """The session's SparkContext, or None where the client has none (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:  # remote sessions expose no SparkContext
        return None


def _version_tag() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


def replace_table(df: DataFrame, name: str, warehouse: str | None = None) -> tuple[DataFrame, int]:
    """Replace catalog table ``name`` in full with ``df``; return it and its row count.

    The row count is observed while writing, so no second pass is needed.
    """
    spark = df.sparkSession
    base = (warehouse or warehouse_dir(spark)).rstrip("/")
    path = f"{base}/{name}/{_version_tag()}"
    obs = Observation(f"rows_{name}_{uuid.uuid4().hex[:6]}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    rows = int(obs.get["rows"])
    if spark.catalog.tableExists(name) and spark.table(name).schema == spark.read.parquet(path).schema:
        # Readers find the old or the new version at any moment.
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
        spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name), rows


def current_table(spark: SparkSession, name: str) -> DataFrame:
    """Catalog table ``name`` as it is now.

    A session remembers where a table lay when it first read it. Streams and other sessions replace tables too, so
    readers that outlive a replacement look the place up anew.
    """
    spark.catalog.refreshTable(name)
    return spark.table(name)


def replace_tables(tables: dict[str, DataFrame], warehouse: str | None = None,
                   parallelism: int = 4) -> dict[str, tuple[DataFrame, int]]:
    """Replace several independent tables, submitting their write jobs concurrently.

    Spark runs jobs submitted from different threads side by side, so small
    writes share the cluster instead of queueing one after another.
    """
    if not tables:
        return {}
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tables)))) as pool:
        futures = {name: pool.submit(replace_table, df, name, warehouse) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def replace_view(df: DataFrame, name: str) -> DataFrame:
    """Replace a lazily evaluated view, as staging models are."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage in one job (a reliable ``checkpoint()`` computes twice
    unless cached) and observes the row count during the write.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    obs = Observation(f"rows_{label}_{uuid.uuid4().hex[:6]}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path), int(obs.get["rows"])
