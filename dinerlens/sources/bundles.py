"""JSON bundles and publishing a run's files under a destination prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlens.sources.snapshots import CSV_WRITE_OPTIONS

PROVIDER_PREFIX = {"standard": "google_places", "sampled": "google_places_diverse", "business": "yelp"}


def json_bundle(manifest: DataFrame, venues: DataFrame, reviews: DataFrame | None = None) -> DataFrame:
    """One document per scope: the manifest as ``metadata`` and the nested venues.

    Venue records are gathered per scope; a scope holds one run's venues,
    which the run's cap bounds (60 standard, 20 business). With ``reviews``
    (business layout) the scope's reviews are nested as well.
    """
    meta = manifest.select(
        "scope",
        F.struct(*[c for c in manifest.columns if c != "scope"]).alias("metadata"),
    )
    order_col = "rank" if "rank" in venues.columns else "pick_no"
    v = venues.groupBy("scope").agg(
        F.sort_array(F.collect_list(F.struct(F.col(order_col).alias("_order"), F.struct(*venues.columns).alias("r"))))
        .alias("_v")
    ).select("scope", F.transform("_v", lambda x: x["r"]).alias("restaurants"))
    out = meta.join(v, "scope", "left")
    if reviews is not None:
        rv = reviews.groupBy("scope").agg(
            F.sort_array(
                F.collect_list(
                    F.struct(F.col("response_id"), F.col("review_pos"), F.struct(*reviews.columns).alias("r"))
                )
            ).alias("_r")
        ).select("scope", F.transform("_r", lambda x: x["r"]).alias("reviews"))
        out = out.join(rv, "scope", "left")
    return out


def write_json_bundle(bundle: DataFrame, folder: str, name: str) -> str:
    """Write one JSON document per scope, keeping NULL fields and non-ASCII text."""
    path = f"{folder.rstrip('/')}/{name}.json"
    bundle.write.mode("errorifexists").option("ignoreNullFields", "false").partitionBy("scope").json(path)
    return path


def publish_snapshot(tables: dict[str, DataFrame], destination: str | None, provider: str,
                     stamp: str) -> list[str]:
    """Write a run's outputs under ``<destination>/<provider prefix>/``.

    ``tables`` maps output names to DataFrames; names ending in ``.json``
    are written as JSON documents, the others as headed CSV. Nothing is
    written when no destination is set.
    """
    if not destination:
        return []
    prefix = f"{destination.rstrip('/')}/{PROVIDER_PREFIX.get(provider, provider)}"
    written = []
    for name, df in tables.items():
        if name.endswith(".json"):
            path = f"{prefix}/{name[:-5]}_{stamp}.json"
            df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
        else:
            path = f"{prefix}/{name}_{stamp}.csv"
            df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)
        written.append(path)
    return written


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files under ``folder`` with their size and modification time (contents not read)."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "length", "modificationTime")
    )
