"""Jobs that read a warehouse root and return one result DataFrame each.

Every function takes ``(spark, root)``: the session and the folder (or URI)
holding the input tables as ``<root>/<table>.parquet``. Results stay lazy
unless the job's purpose is to materialise a table.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinerlens.operators import (history, places, quality, reports, resume, review_texts, runs, scoring, selection,
                                 staging)
from dinerlens.plans import collection as C
from dinerlens.plans import history as lasting
from dinerlens.plans import refresh
from dinerlens.sources import bundles, snapshots
from dinerlens.sources import responses as R
from dinerlens.sources.tables import read_table
from dinerlens.sources.warehouse import checkpoint_dir, current_table, materialize, replace_table, warehouse_dir

log = logging.getLogger(__name__)

MART_TABLE = "mart_top_restaurants"
MART_STRICT_TABLE = "mart_top_restaurants_strict"
SEARCH_TEXT = "café"
SEARCH_COLUMNS = ("place_id", "restaurant_name", "rating", "quality_score", "positive_sentiment_pct", "reviews_collected",
                  "recommendation")


def _raw(spark: SparkSession, root: str):
    return read_table(spark, root, "restaurants"), read_table(spark, root, "reviews")


def _staged(spark: SparkSession, root: str, strict: bool = False):
    r, v = _raw(spark, root)
    return staging.stage_restaurants(r, strict=strict), staging.stage_reviews(v, strict=strict)


def _mart(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    r, v = _staged(spark, root, strict)
    return scoring.top_restaurants(r, v, order=False)


def _models(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    r, v = _staged(spark, root)
    return {
        quality.STG_RESTAURANTS: r,
        quality.STG_REVIEWS: v,
        quality.MART: scoring.top_restaurants(r, v, order=False),
    }


def _table_of(root: str, name: str) -> str:
    """Name of a table that belongs to the tables below ``root``."""
    return f"{name}_{zlib.crc32(root.rstrip('/').encode()):08x}"


def mart_table(root: str) -> str:
    """Name of the mart table built from the tables below ``root``."""
    return _table_of(root, MART_TABLE)


def _ordered_mart(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc("quality_score"), F.desc("rating"), F.desc("positive_sentiment_pct"))


def stage_restaurants(spark: SparkSession, root: str) -> DataFrame:
    """Lenient staging of the raw venue rows."""
    return staging.stage_restaurants(read_table(spark, root, "restaurants"))


def stage_restaurants_strict(spark: SparkSession, root: str) -> DataFrame:
    """Strict staging of the raw venue rows."""
    return staging.stage_restaurants(read_table(spark, root, "restaurants"), strict=True)


def stage_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Lenient staging of the raw review rows."""
    return staging.stage_reviews(read_table(spark, root, "reviews"))


def stage_reviews_strict(spark: SparkSession, root: str) -> DataFrame:
    """Strict staging of the raw review rows."""
    return staging.stage_reviews(read_table(spark, root, "reviews"), strict=True)


def matched_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Staged venue rows paired with their staged reviews."""
    r, v = _staged(spark, root)
    return scoring.matched_reviews(r, v)


def top_restaurants(spark: SparkSession, root: str) -> DataFrame:
    """Build the scored mart and materialise it as the mart table."""
    table, _ = replace_table(_mart(spark, root), mart_table(root))
    return _ordered_mart(table)


def top_restaurants_strict(spark: SparkSession, root: str) -> DataFrame:
    """Build the scored mart on strict staging and materialise it."""
    table, _ = replace_table(_mart(spark, root, strict=True), MART_STRICT_TABLE)
    return _ordered_mart(table)


def top_k_restaurants(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-scoring venues of the mart."""
    return reports.top_k(_mart(spark, root), 10)


def search_restaurants(spark: SparkSession, root: str, text: str = SEARCH_TEXT) -> DataFrame:
    """Venues of the mart whose name contains ``text``, also exported as CSV below the warehouse folder's ``exports``."""
    found, _ = materialize(reports.search_by_name(_mart(spark, root), text).select(*SEARCH_COLUMNS), "search-results")
    path = snapshots.write_csv_snapshot(found, f"{warehouse_dir(spark)}/exports", "restaurants", "search",
                                        uuid.uuid4().hex[:12])
    log.info("exported the venues found to %s", path)
    return _ordered_mart(found)


def dashboard_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Raw venue rows scored from raw reviews, for reports without a mart."""
    r, v = _raw(spark, root)
    return scoring.dashboard_enrichment(r, v)


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures over the mart and the staged reviews."""
    r, v = _staged(spark, root)
    return reports.kpi_summary(scoring.top_restaurants(r, v, order=False), v)


def kpi_summary_raw(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures over enriched raw venue rows and raw reviews."""
    r, v = _raw(spark, root)
    return reports.kpi_summary_raw(scoring.dashboard_enrichment(r, v), v)


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Mart venues per quarter-star rating bin."""
    return reports.rating_histogram(_mart(spark, root))


def sentiment_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Staged reviews per simple sentiment with shares."""
    return reports.sentiment_distribution(stage_reviews(spark, root))


def review_rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Staged reviews per star rating."""
    return reports.review_rating_distribution(stage_reviews(spark, root))


def review_length_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Staged reviews per length band."""
    return reports.review_length_distribution(stage_reviews(spark, root))


def rating_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sampled venue rows per distinct rating."""
    return reports.rating_value_counts(read_table(spark, root, "restaurants"))


def strategy_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rated sampled rows and mean rating per search strategy."""
    return reports.strategy_stats(read_table(spark, root, "restaurants"))


def diversity_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row rating summary of the sampled venue rows."""
    return reports.diversity_summary(read_table(spark, root, "restaurants"))


def filter_options(spark: SparkSession, root: str) -> DataFrame:
    """Report filter choices from the mart."""
    return reports.filter_options(_mart(spark, root))


def browse_restaurants(spark: SparkSession, root: str) -> DataFrame:
    """The report's venue table with every filter open."""
    return reports.browse(_mart(spark, root))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """All 36 declared checks, one report row each; stores every check's violating rows."""
    r, v = _staged(spark, root)
    mart, rows = materialize(scoring.top_restaurants(r, v, order=False), "checked-mart")
    return refresh.run_checks(refresh.Transformed(r, v, mart, rows))


def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Declared not-null checks with their NULL row counts; stores each check's violating rows."""
    models = {name: materialize(df, "checked-rows")[0] for name, df in _models(spark, root).items()}
    refresh.store_violations_of(models, [c for c in quality.DECLARED_CHECKS if c.test == "not_null"])
    return quality.not_null_violations(models)


def duplicate_values(spark: SparkSession, root: str) -> DataFrame:
    """Venue ids repeated in staged venues or the mart."""
    return quality.duplicate_values(_models(spark, root))


def duplicate_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Declared unique column combinations that repeat."""
    return quality.duplicate_combinations(_models(spark, root))


def accepted_values_violations(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the declared label lists."""
    return quality.accepted_values_violations(_models(spark, root))


def range_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows outside the declared inclusive ranges."""
    return quality.range_violations(_models(spark, root))


def orphan_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Staged reviews whose venue id has no staged venue."""
    r, v = _staged(spark, root)
    return quality.orphan_reviews(r, v)


def column_type_checks(spark: SparkSession, root: str) -> DataFrame:
    """Declared integer-type checks on the staged schemas."""
    return quality.column_type_checks(_models(spark, root))


def mart_non_empty(spark: SparkSession, root: str) -> DataFrame:
    """Post-run check that the mart is not empty."""
    return quality.mart_non_empty(_mart(spark, root))


def sentiment_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Post-run count of staged reviews whose sentiment disagrees with the stars."""
    return quality.sentiment_consistency(stage_reviews(spark, root))


# Collection from landed responses ---------------------------------------------------------


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "responses")


def _strategies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_strategies")


def search_plan(spark: SparkSession, root: str) -> DataFrame:
    """One search request per city and strategy."""
    rows = [r.asDict() for r in _strategies(spark, root).collect()]
    return selection.search_plan(read_table(spark, root, "locations"), rows)


def search_hits(spark: SparkSession, root: str) -> DataFrame:
    """Hits of successful search responses, one row each."""
    return R.search_hits(_responses(spark, root))


def detail_records(spark: SparkSession, root: str) -> DataFrame:
    """Flat records of successful place detail responses."""
    return R.detail_records(_responses(spark, root)).select(*R.DETAIL_COLUMNS)


def rejected_responses(spark: SparkSession, root: str) -> DataFrame:
    """Responses the success gate drops, classified, written to the quarantine table."""
    table, _ = replace_table(R.rejected_responses(_responses(spark, root)), "quarantined_responses")
    return table


def rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected responses counted per provider, kind and reason."""
    return R.rejection_summary(_responses(spark, root))


def merged_search_results(spark: SparkSession, root: str) -> DataFrame:
    """Standard hits merged per scope, first 60 kept."""
    return C.merged_search_results(_responses(spark, root))


def quota_sample(spark: SparkSession, root: str) -> DataFrame:
    """Sampled picks per scope and strategy."""
    return C.quota_sample(_responses(spark, root), _strategies(spark, root))


def overlay_details(spark: SparkSession, root: str) -> DataFrame:
    """Merged standard hits with detail records laid over them."""
    return C.overlaid(_responses(spark, root))


def replace_with_details(spark: SparkSession, root: str) -> DataFrame:
    """Sampled picks replaced by their detail records."""
    return C.replaced(_responses(spark, root), _strategies(spark, root))


def top_rated_per_location(spark: SparkSession, root: str) -> DataFrame:
    """Best-rated businesses per business scope."""
    return C.top_rated_per_location(_responses(spark, root), _strategies(spark, root))


def tag_business_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Business reviews tagged with their business."""
    return C.tagged_business_reviews(_responses(spark, root), _strategies(spark, root))


def standard_collection_restaurants(spark: SparkSession, root: str) -> DataFrame:
    """Standard collection run; lands its files and returns the venue snapshot rows."""
    return C.collect_standard(_responses(spark, root)).restaurants


def standard_collection_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Review rows of the standard collection run."""
    return C.standard_run(_responses(spark, root)).reviews


def sampled_collection_restaurants(spark: SparkSession, root: str) -> DataFrame:
    """Sampled collection run; lands its files and returns the venue snapshot rows."""
    return C.collect_sampled(_responses(spark, root), _strategies(spark, root)).restaurants


def sampled_collection_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Review rows of the sampled collection run."""
    return C.sampled_run(_responses(spark, root), _strategies(spark, root)).reviews


def business_collection_restaurants(spark: SparkSession, root: str) -> DataFrame:
    """Business collection run; lands its files and returns the business snapshot rows."""
    return C.collect_business(_responses(spark, root), _strategies(spark, root)).restaurants


def business_collection_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Review rows of the business collection run."""
    return C.business_run(_responses(spark, root), _strategies(spark, root)).reviews


def resume_collection(spark: SparkSession, root: str) -> DataFrame:
    """The requests that broken collection runs must still send, also stored as table ``open_requests``."""
    responses, strategies = _responses(spark, root), _strategies(spark, root)
    merged = C.merged_search_results(responses).select(F.lit("standard").alias("provider"), "scope", "place_id")
    sampled = C.quota_sample(responses, strategies).select(F.lit("sampled").alias("provider"), "scope", "place_id")
    rated = C.top_rated_per_location(responses, strategies).select(F.lit("business").alias("provider"), "scope", "business_id")
    needed = resume.needed_requests(responses, strategies, merged.unionByName(sampled), rated)
    return replace_table(resume.open_requests(responses, needed), "open_requests")[0]


def _place_hits(responses: DataFrame) -> DataFrame:
    return R.place_search_hits(responses).select(
        F.col("place.place_id").alias("id"), "place.name", "place.rating", "place.price_level",
        F.col("place.geometry.location.lat").alias("lat"), F.col("place.geometry.location.lng").alias("lng"), "fetched_at",
        "response_id", "pos")


def _business_hits(responses: DataFrame) -> DataFrame:
    return R.business_search_hits(responses).select(
        "business.id", "business.name", "business.rating", F.col("business.coordinates.latitude").alias("lat"),
        F.col("business.coordinates.longitude").alias("lng"))


def match_across_services(spark: SparkSession, root: str) -> DataFrame:
    """The same venue in the place services and the business service, with both ratings."""
    responses = _responses(spark, root)
    columns = ("id", "name", "rating", "lat", "lng")
    return places.match_across_services(_place_hits(responses).select(*columns), _business_hits(responses).select(*columns))


def compare_competitors(spark: SparkSession, root: str) -> DataFrame:
    """Each venue's rating against those of its price level within one kilometre."""
    venues, _ = materialize(places.latest_venues(_place_hits(_responses(spark, root))), "latest-venues")
    return places.compare_competitors(venues)


def resolve_venues(spark: SparkSession, root: str) -> DataFrame:
    """Each listing of the landed snapshots with the id of its venue."""
    return places.resolve_venues(read_table(spark, root, "restaurants"))


def score_all_services(spark: SparkSession, root: str) -> DataFrame:
    """One scored mart over the place services and the business service; rejected responses go to quarantine."""
    responses, strategies = _responses(spark, root), _strategies(spark, root)
    rejected_responses(spark, root)
    standard, sampled = C.standard_run(responses, materialized=True), C.sampled_run(responses, strategies, materialized=True)
    business = C.business_run(responses, strategies, materialized=True)
    found = standard.restaurants.select(F.col("place_id").alias("id")).unionByName(
        sampled.restaurants.select(F.col("place_id").alias("id")))
    members, _ = materialize(places.join_services(match_across_services(spark, root), found, business.restaurants), "service-members")
    hits = R.search_hits(responses).select(
        F.when(F.col("provider") == R.BUSINESS_PROVIDER, "business").otherwise("place").alias("service"),
        F.col("hit_id").alias("id"), "name", "rating")

    def reviews(df: DataFrame, service: str, venue: str, author: str, time: Column) -> DataFrame:
        return df.select(F.lit(service).alias("service"), F.col(venue).alias("id"), F.col(author).alias("author"), "text",
                         time.alias("time"), "rating")

    seconds = F.when(F.col("time") != 0, F.col("time").cast("string"))
    texts = reviews(standard.reviews, "place", "place_id", "author_name", seconds).unionByName(
        reviews(sampled.reviews, "place", "place_id", "author_name", seconds)).unionByName(
        reviews(business.reviews, "business", "business_id", "user_name", F.col("time_created")))
    return replace_table(places.score_all_services(members, hits, texts), "mart_of_all_services")[0]


def collection_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Run metadata per standard and business scope."""
    return C.collection_manifest(_responses(spark, root), _strategies(spark, root))


def json_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Write one JSON bundle per standard and business scope; return the written documents.

    Each bundle holds the scope's manifest as ``metadata`` and its nested
    venue records (business bundles also their reviews). The documents are
    read back from the written files.
    """

    responses = _responses(spark, root)
    strategies = _strategies(spark, root)
    std = C.standard_run(responses, materialized=True)
    biz = C.business_run(responses, strategies, materialized=True)
    folder = f"{warehouse_dir(spark)}/bundles/{uuid.uuid4().hex[:12]}"
    std_path = bundles.write_json_bundle(bundles.json_bundle(std.manifest, std.records), folder, "places_data")
    biz_path = bundles.write_json_bundle(
        bundles.json_bundle(biz.manifest, biz.records, biz.scoped_reviews),
        folder,
        "yelp_data",
    )
    std_docs = spark.read.text(std_path).select(F.col("scope"), F.col("value").alias("document"))
    biz_docs = spark.read.text(biz_path).select(F.col("scope"), F.col("value").alias("document"))
    return std_docs.unionByName(biz_docs)


def publish_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Publish the standard and business runs under a destination; list what landed."""
    destination = f"{warehouse_dir(spark)}/published/{uuid.uuid4().hex[:12]}"
    responses = _responses(spark, root)
    strategies = _strategies(spark, root)
    C.collect_standard(responses, destination=destination)
    C.collect_business(responses, strategies, destination=destination)
    return bundles.list_files(spark, destination).where(~F.col("path").endswith("_SUCCESS"))


def collect_and_score(spark: SparkSession, root: str) -> DataFrame:
    """The whole run for every city, from landed responses to one mart for each collection."""
    return refresh.collect_and_score(_responses(spark, root), _strategies(spark, root))


# Snapshots, loading and refresh runs ------------------------------------------------------

FRESHNESS_NOW = "2024-07-01 06:30:00"


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshot_files")


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot file to load per entity."""
    return snapshots.latest_snapshot(_catalog(spark, root))


def _loaded(spark: SparkSession, root: str) -> refresh.Loaded:
    r, v = _raw(spark, root)
    return refresh.load_latest(_catalog(spark, root), r, v, _run_time())


def _run_time():

    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def load_latest_restaurants(spark: SparkSession, root: str) -> DataFrame:
    """Replace the raw restaurants table with the latest restaurants snapshot."""
    return _loaded(spark, root).restaurants


def load_latest_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Replace the raw reviews table with the latest reviews snapshot."""
    return _loaded(spark, root).reviews


def csv_snapshot_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write all restaurant rows as a CSV snapshot in a scratch folder and read them back."""
    folder = f"{checkpoint_dir(spark)}/csv-roundtrip-{uuid.uuid4().hex[:12]}"
    rows = read_table(spark, root, "restaurants")
    path = snapshots.write_csv_snapshot(rows, folder, "restaurants", "roundtrip", "snapshot")
    schema = T.StructType(snapshots.RESTAURANT_SNAPSHOT_SCHEMA.fields + [T.StructField("snapshot", T.StringType())])
    return snapshots.read_csv_snapshot(spark, path, schema)


def snapshot_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot files modified in the 24 hours before the run (warns when none)."""
    now = dt.datetime.fromisoformat(FRESHNESS_NOW)
    recent = snapshots.freshness(_catalog(spark, root), now)
    if recent.isEmpty():
        log.warning("no snapshot file modified in the 24 hours before %s", now)
    return recent


def read_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    """The venues and reviews that reports show, from the first source that has any.

    The mart of the last build or refresh run comes with staged reviews; without it, raw venue rows are scored from raw
    reviews; the seed snapshots are the last resort. ``entity`` tells venues from reviews and ``origin`` names the source.
    """
    def mart():
        if not spark.catalog.tableExists(mart_table(root)):
            raise LookupError(f"no mart was built from {root}")
        return current_table(spark, mart_table(root))

    def raw():
        r, v = _raw(spark, root)
        return scoring.dashboard_enrichment(r, v)

    def seeds(entity: str, schema: T.StructType) -> DataFrame:
        return snapshots.read_csv_snapshot(spark, f"{root}/seeds/{entity}*.csv", schema)

    label, venues = snapshots.read_with_fallback(spark, [
        ("mart", mart), ("raw", raw), ("seed", lambda: seeds("restaurants", snapshots.RESTAURANT_SNAPSHOT_SCHEMA))])
    reviews = {"mart": lambda: stage_reviews(spark, root), "raw": lambda: read_table(spark, root, "reviews"),
               "seed": lambda: seeds("reviews", snapshots.REVIEW_SNAPSHOT_SCHEMA)}[label]()
    return reports.report_rows(venues, "venue", label).unionByName(reports.report_rows(reviews, "review", label))


def sentiment_trends(spark: SparkSession, root: str) -> DataFrame:
    """Reviews, sentiment and stars per venue and month, each review counted once across snapshots."""
    return history.sentiment_trends(stage_reviews(spark, root))


def sentiment_from_text(spark: SparkSession, root: str) -> DataFrame:
    """A sentiment for every review text, learned from words; stores the recall per label on held-out texts."""
    found, recall = review_texts.sentiment_from_text(read_table(spark, root, "reviews"))
    table, _ = replace_table(recall, "sentiment_recall")
    log.info("recall on held-out texts: %s", {r["label"]: round(r["recall"], 3) for r in table.collect()})
    return found


def review_topics(spark: SparkSession, root: str) -> DataFrame:
    """Each review with the topics that its text is about."""
    return review_texts.review_topics(stage_reviews(spark, root))


def venue_history(spark: SparkSession, root: str) -> DataFrame:
    """Merge newly landed snapshots into the lasting record of all venues; return the record."""
    return lasting.merge_venue_history(_catalog(spark, root), read_table(spark, root, "restaurants"),
                                       _table_of(root, "venue_history"))


def incremental_mart(spark: SparkSession, root: str) -> DataFrame:
    """Merge newly landed snapshots into the lasting mart of all venues; return the mart."""
    r, v = _raw(spark, root)
    return lasting.merge_lasting_mart(_catalog(spark, root), r, v, _table_of(root, "lasting_mart"))


def run_status(spark: SparkSession, root: str) -> DataFrame:
    """Per transform run: ordered steps, start, end, status and error."""
    return runs.run_status(read_table(spark, root, "run_steps"))


def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Invocations, errors and summed duration per component and five-minute window."""
    return runs.run_metrics(read_table(spark, root, "invocations"))


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Local daily run over the landed snapshots; returns the rebuilt mart."""
    r, v = _raw(spark, root)
    return refresh.daily_refresh(_catalog(spark, root), r, v, name=mart_table(root))


def hosted_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Hosted run over the landed snapshots; returns its outcome row."""
    r, v = _raw(spark, root)
    return refresh.hosted_refresh(_catalog(spark, root), r, v, name=mart_table(root))
