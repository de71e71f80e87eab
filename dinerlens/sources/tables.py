"""Reading the warehouse's input tables by name.

A warehouse root holds one Parquet dataset per table (``<root>/<name>.parquet``).
Only the columns an operator selects are read: Catalyst prunes the scan and
pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "locations",
    "search_strategies",
    "responses",
    "restaurants",
    "reviews",
    "snapshot_files",
    "run_steps",
    "invocations",
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a warehouse root (local path or URI)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table of the warehouse at ``root``."""
    return spark.read.parquet(table_path(root, name))
