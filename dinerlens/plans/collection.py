"""Collection runs: landed responses to flat venue and review snapshots.

Three runs exist, one per listing service layout:

* standard: search -> merge queries -> overlay details -> flatten;
* sampled: search -> quota sampling per strategy -> replace by details -> flatten;
* business: search -> best-rated per city -> tag reviews -> flatten.

Each scope (one city in one run) is processed independently, so all scopes
of all runs go through one distributed plan. A scope's collection time is
the moment its last response landed.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlens.operators import flatten, reports, selection
from dinerlens.sources import bundles, snapshots
from dinerlens.sources import responses as R
from dinerlens.sources.warehouse import materialize, replace_table, warehouse_dir

log = logging.getLogger(__name__)


def scope_times(responses: DataFrame) -> DataFrame:
    """Per scope: city, country and the run's collection time (last response landed)."""
    return responses.groupBy("scope").agg(
        F.min("city").alias("city"),
        F.min("country").alias("country"),
        F.max("fetched_at").alias("at"),
    )


def _with_at(df: DataFrame, times: DataFrame) -> DataFrame:
    return df.join(times.select(F.col("scope").alias("_at_scope"), F.col("at").alias("_at")),
                   df["scope"] == F.col("_at_scope"), "left").drop("_at_scope")


def strategies_of(strategies: DataFrame, preset: str) -> list[dict]:
    """The rows of one preset, in order (a small fixed configuration table)."""
    rows = strategies.where(F.col("preset") == preset).orderBy("strategy_no").collect()
    return [r.asDict() for r in rows]


def standard_hits(responses: DataFrame) -> DataFrame:
    hits = R.place_search_hits(responses, providers=("standard",))
    return hits.withColumn("hit_id", F.col("place.place_id"))


def merged_hits(responses: DataFrame, cap: int = 60) -> DataFrame:
    """Standard hits merged per scope, with the whole search record in ``place``."""
    return selection.merge_search_results(standard_hits(responses), cap=cap)


MERGED_COLUMNS = ("scope", "rank", "query_no", "page_no", "pos", "place_id", "name", "rating", "user_ratings_total")


def merged_search_results(responses: DataFrame, cap: int = 60) -> DataFrame:
    m = merged_hits(responses, cap)
    return m.select(
        "scope",
        "rank",
        "query_no",
        "page_no",
        "pos",
        F.col("place.place_id").alias("place_id"),
        F.col("place.name").alias("name"),
        F.col("place.rating").alias("rating"),
        F.col("place.user_ratings_total").alias("user_ratings_total"),
    )


def overlaid(responses: DataFrame, cap: int = 60) -> DataFrame:
    """Merged standard hits with their detail records laid over them."""
    details = R.detail_records(responses, providers=("standard",))
    return selection.overlay_details(merged_hits(responses, cap), details)


def sampled_hits(responses: DataFrame) -> DataFrame:
    hits = R.place_search_hits(responses, providers=("sampled",))
    return hits.withColumns({"hit_id": F.col("place.place_id"), "name": F.col("place.name")})


def quota_picks(responses: DataFrame, strategies: DataFrame) -> DataFrame:
    """Sampled picks per scope and strategy, with strategy tags."""
    plan = [
        (r["strategy_no"], r["quota"], r["label"], r["expected_range"])
        for r in strategies_of(strategies, "sampled")
    ]
    hits = sampled_hits(responses).select(
        "scope", "response_id", "query_no", "page_no", "pos", "hit_id", "name", F.col("place.rating").alias("rating")
    )
    return selection.quota_sample(hits, plan)


def quota_sample(responses: DataFrame, strategies: DataFrame) -> DataFrame:
    return quota_picks(responses, strategies).select(
        "scope",
        "strategy_no",
        "pick_no",
        F.col("hit_id").alias("place_id"),
        "name",
        "rating",
        "search_strategy",
        "expected_rating_range",
    )


def replaced(responses: DataFrame, strategies: DataFrame) -> DataFrame:
    """Sampled picks replaced by their detail records."""
    details = R.detail_records(responses, providers=("sampled",))
    return selection.replace_with_details(quota_picks(responses, strategies), details)


def business_limit(strategies: DataFrame) -> int:
    rows = strategies_of(strategies, "business")
    if not rows or rows[0]["quota"] is None:
        raise ValueError("the search strategies name no quota for the business preset")
    return int(rows[0]["quota"])


def top_rated(responses: DataFrame, strategies: DataFrame) -> DataFrame:
    """Best-rated businesses per business scope, with the whole record in ``business``."""
    hits = R.business_search_hits(responses).withColumns(
        {"rating": F.col("business.rating"), "business_id": F.col("business.id"), "name": F.col("business.name")}
    )
    return selection.top_rated_per_location(hits, k=business_limit(strategies))


def top_rated_per_location(responses: DataFrame, strategies: DataFrame) -> DataFrame:
    return top_rated(responses, strategies).select(
        "scope",
        "rank",
        "business_id",
        "name",
        "rating",
        F.col("business.review_count").alias("review_count"),
        "pos",
    )


def tagged_business_reviews(responses: DataFrame, strategies: DataFrame) -> DataFrame:
    return selection.tag_business_reviews(R.business_review_rows(responses), top_rated(responses, strategies))


@dataclass
class CollectionRun:
    """The flat outputs of one collection run over all its scopes, its nested venue ``records`` and its CSV ``files``.

    ``files`` maps ``restaurants`` and ``reviews`` to the snapshot's path; an entity without rows has no file.
    """

    restaurants: DataFrame
    reviews: DataFrame
    manifest: DataFrame | None = None
    scoped_reviews: DataFrame | None = None
    records: DataFrame | None = None
    files: dict[str, str] = field(default_factory=dict)


def _manifest(scopes: DataFrame, counts: DataFrame, api_source) -> DataFrame:
    """Manifest rows per scope from per-scope ``_nv`` (venues) and ``_nr`` (reviews) counts."""
    j = scopes.join(counts, "scope", "left")
    return j.select(
        "scope",
        "city",
        "country",
        F.col("at").cast("timestamp").alias("collection_date"),
        F.coalesce("_nv", F.lit(0)).cast("long").alias("total_restaurants"),
        F.coalesce("_nr", F.lit(0)).cast("long").alias("total_reviews"),
        F.lit(api_source).cast("string").alias("api_source"),
    )


def _count_per_scope(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("scope").agg(F.count(F.lit(1)).alias(name))


def _cut(df: DataFrame, label: str, materialized: bool) -> DataFrame:
    """Optionally write an intermediate once, so several outputs read it instead of re-parsing bodies."""
    return materialize(df, label)[0] if materialized else df


def standard_run(responses: DataFrame, materialized: bool = False) -> CollectionRun:
    """Standard collection over every standard scope.

    With ``materialized`` the overlaid hits are written once and venues,
    reviews and manifest all read them.
    """
    times = scope_times(responses.where(F.col("provider") == "standard"))
    o = _cut(_with_at(overlaid(responses), times), "standard-overlaid", materialized)
    at = F.col("_at")
    venues = flatten.flatten_places(o, at)
    revs = flatten.explode_place_reviews(o, at)
    review_count = F.when(F.col("reviews").isNull(), F.lit(0)).otherwise(F.size("reviews"))
    counts = o.groupBy("scope").agg(F.count(F.lit(1)).alias("_nv"), F.sum(review_count).alias("_nr"))
    manifest = _manifest(times, counts, flatten.STANDARD_SOURCE)
    return CollectionRun(venues, revs, manifest, records=o.drop("_at"))


def sampled_run(responses: DataFrame, strategies: DataFrame, materialized: bool = False) -> CollectionRun:
    """Sampled collection over every sampled scope."""
    times = scope_times(responses.where(F.col("provider") == "sampled"))
    r = _cut(_with_at(replaced(responses, strategies), times), "sampled-replaced", materialized)
    at = F.col("_at")
    return CollectionRun(flatten.flatten_sampled_places(r, at), flatten.explode_sampled_reviews(r, at))


def business_run(responses: DataFrame, strategies: DataFrame, materialized: bool = False) -> CollectionRun:
    """Business collection over every business scope."""
    times = scope_times(responses.where(F.col("provider") == "business"))
    at = F.col("_at")
    top = _cut(_with_at(top_rated(responses, strategies), times), "business-top-rated", materialized)
    tagged = _cut(
        _with_at(selection.tag_business_reviews(R.business_review_rows(responses), top), times),
        "business-tagged",
        materialized,
    )
    venues = flatten.flatten_businesses(top, at)
    revs = flatten.flatten_business_reviews(tagged, at)
    counts = _count_per_scope(top, "_nv").join(_count_per_scope(tagged, "_nr"), "scope", "full")
    manifest = _manifest(times, counts, None)
    return CollectionRun(venues, revs, manifest, tagged.drop("_at"), top.select("scope", "rank", "business.*"))


def collection_manifest(responses: DataFrame, strategies: DataFrame) -> DataFrame:
    """Run metadata per standard and business scope."""
    s = standard_run(responses).manifest
    b = business_run(responses, strategies).manifest
    return s.unionByName(b)


def _run_folder(spark, output: str | None) -> str:
    base = (output or f"{warehouse_dir(spark)}/landing").rstrip("/")
    return f"{base}/run-{uuid.uuid4().hex[:12]}"


def _write_snapshots(tables: dict[str, tuple[DataFrame, int]], folder: str, source: str, stamp: str) -> dict[str, str]:
    """Write each entity's rows as a CSV snapshot with one file for each scope; return the paths."""
    return {entity: snapshots.write_csv_snapshot(table, folder, entity, source, stamp, partition_by="scope")
            for entity, (table, rows) in tables.items() if rows}


def _stamp() -> str:
    return snapshots.snapshot_stamp(dt.datetime.now(dt.timezone.utc))


def collect_standard(responses: DataFrame, output: str | None = None,
                     destination: str | None = None) -> CollectionRun:
    """Run the standard collection and land its files.

    Rejected responses go to a quarantine table; venues and reviews are
    materialised once, then written as headed CSV snapshots per scope, with
    one JSON bundle per scope holding the manifest and the venues. With a
    ``destination`` the files are also published under its provider prefix.
    """
    spark = responses.sparkSession
    folder = _run_folder(spark, output)
    stamp = _stamp()
    replace_table(R.rejected_responses(responses), "quarantined_responses")
    run = standard_run(responses, materialized=True)
    venues, n_venues = replace_table(run.restaurants, "standard_restaurants")
    revs, n_revs = replace_table(run.reviews, "standard_reviews")
    manifest, _ = replace_table(run.manifest, "standard_manifest")
    files = _write_snapshots({"restaurants": (venues, n_venues), "reviews": (revs, n_revs)}, folder, "google", stamp)
    bundle = bundles.json_bundle(manifest, run.records)
    bundles.write_json_bundle(bundle, folder, f"places_data_{stamp}")
    bundles.publish_snapshot(
        {"restaurants": venues, "reviews": revs, "places_data.json": bundle}, destination, "standard", stamp
    )
    return CollectionRun(venues, revs, manifest, files=files)


def collect_sampled(responses: DataFrame, strategies: DataFrame, output: str | None = None) -> CollectionRun:
    """Run the sampled collection: land CSV snapshots and log the diversity analysis."""
    spark = responses.sparkSession
    folder = _run_folder(spark, output)
    stamp = _stamp()
    run = sampled_run(responses, strategies, materialized=True)
    venues, n_venues = replace_table(run.restaurants, "sampled_restaurants")
    revs, n_revs = replace_table(run.reviews, "sampled_reviews")
    files = _write_snapshots({"restaurants": (venues, n_venues), "reviews": (revs, n_revs)}, folder, "diverse", stamp)
    summary = reports.diversity_summary(venues).first()
    log.info("diversity analysis: %s", summary.asDict() if summary else {})
    return CollectionRun(venues, revs, files=files)


def collect_business(responses: DataFrame, strategies: DataFrame, output: str | None = None,
                     destination: str | None = None) -> CollectionRun:
    """Run the business collection: CSV snapshots, a JSON bundle with reviews, publishing."""
    spark = responses.sparkSession
    folder = _run_folder(spark, output)
    stamp = _stamp()
    run = business_run(responses, strategies, materialized=True)
    venues, _ = replace_table(run.restaurants, "business_restaurants")
    revs, _ = replace_table(run.reviews, "business_reviews")
    manifest, _ = replace_table(run.manifest, "business_manifest")
    snapshots.write_csv_snapshot(venues, folder, "restaurants", "business", stamp, partition_by="scope")
    snapshots.write_csv_snapshot(revs, folder, "reviews", "business", stamp)
    bundle = bundles.json_bundle(manifest, run.records, run.scoped_reviews)
    bundles.write_json_bundle(bundle, folder, f"yelp_data_{stamp}")
    bundles.publish_snapshot(
        {"restaurants": venues, "reviews": revs, "yelp_data.json": bundle}, destination, "business", stamp
    )
    return CollectionRun(venues, revs, manifest)
