"""Refresh runs: load the latest snapshots, stage, build the mart, check, record.

``daily_refresh`` is the local entry point: failing checks only warn.
``hosted_refresh`` blocks on failing checks and then runs the post-run
checks. Both record their steps in an append-only run-steps table.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinerlens.operators import quality, scoring, staging
from dinerlens.plans.collection import CollectionRun, collect_sampled, collect_standard
from dinerlens.sources import snapshots
from dinerlens.sources.warehouse import materialize, replace_table, replace_tables, replace_view, warehouse_dir

log = logging.getLogger(__name__)

RAW_RESTAURANTS = "raw_restaurants"
RAW_REVIEWS = "raw_reviews"
MART = "mart_top_restaurants"
REPORT = "quality_report"
REPEATS = "violations_repeated_keys"
COLLECTED_MART = "mart_of_all_scopes"
#: What tells one collection from another.
COLLECTION = ("provider", "scope")


@dataclass
class Loaded:
    restaurants: DataFrame
    reviews: DataFrame
    restaurant_rows: int
    review_rows: int


def load_latest(catalog: DataFrame, restaurants: DataFrame, reviews: DataFrame, now) -> Loaded:
    """Pick the latest snapshot per entity and replace the raw tables with its rows.

    Missing metadata columns are back-filled with the run time; the row
    counts of both tables are reported.
    """
    paths = snapshots.chosen_paths(snapshots.latest_snapshot(catalog))
    return _replace_raw(paths, snapshots.snapshot_rows(restaurants, paths["restaurants"]),
                        snapshots.snapshot_rows(reviews, paths["reviews"]), now)


def load_latest_files(spark: SparkSession, folder: str, now) -> Loaded:
    """Like ``load_latest``, from the CSV snapshots that collection runs left under ``folder``."""
    paths = snapshots.chosen_paths(snapshots.latest_snapshot(snapshots.catalog_from_files(spark, folder)))
    return _replace_raw(
        paths, snapshots.read_csv_snapshot(spark, paths["restaurants"], snapshots.RESTAURANT_SNAPSHOT_SCHEMA),
        snapshots.read_csv_snapshot(spark, paths["reviews"], snapshots.REVIEW_SNAPSHOT_SCHEMA), now)


def _replace_raw(paths: dict[str, str], restaurants: DataFrame, reviews: DataFrame, now) -> Loaded:
    r, v = snapshots.backfill_metadata(restaurants, now), snapshots.backfill_metadata(reviews, now)
    written = replace_tables({RAW_RESTAURANTS: r, RAW_REVIEWS: v})
    (r_table, r_rows), (v_table, v_rows) = written[RAW_RESTAURANTS], written[RAW_REVIEWS]
    log.info("loaded %d restaurant rows from %s and %d review rows from %s", r_rows, paths["restaurants"], v_rows,
             paths["reviews"])
    return Loaded(r_table, v_table, r_rows, v_rows)


@dataclass
class Transformed:
    stg_restaurants: DataFrame
    stg_reviews: DataFrame
    mart: DataFrame
    mart_rows: int


def transform(loaded: Loaded, name: str = MART) -> Transformed:
    """Staging views and the mart, stored as table ``name``."""
    r = replace_view(staging.stage_restaurants(loaded.restaurants), "stg_restaurants")
    v = replace_view(staging.stage_reviews(loaded.reviews), "stg_reviews")
    mart, rows = replace_table(scoring.top_restaurants(r, v, order=False), name)
    return Transformed(r, v, mart, rows)


def run_checks(t: Transformed, store_violations: bool = True) -> DataFrame:
    """Run all declared checks and store the report.

    Violations are stored as well, and the report is counted from them: one table of rows for each model, and one of
    repeated keys. The staged rows are written once, as several checks read them.
    """
    models = {quality.STG_RESTAURANTS: materialize(t.stg_restaurants, "checked-restaurants")[0],
              quality.STG_REVIEWS: materialize(t.stg_reviews, "checked-reviews")[0], quality.MART: t.mart}
    if not store_violations:
        return replace_table(quality.quality_report(models), REPORT)[0]
    found = {f"violations_{model}": quality.violating_rows(models, model) for model in models}
    stored = replace_tables({**found, REPEATS: quality.repeated_keys(models)})
    rows = {model: stored[f"violations_{model}"][0] for model in models}
    return replace_table(quality.report_of_violations(models, rows, stored[REPEATS][0]), REPORT)[0]


def store_violations_of(models: dict[str, DataFrame], checks: list[quality.Check]) -> None:
    """Replace each check's table of violating rows.

    A check without violations leaves an empty table, so none keeps the rows of an earlier run.
    """
    replace_tables({"violations_" + "".join(c if c.isalnum() else "_" for c in ch.name): quality.violations(ch, models)
                    for ch in checks})


@dataclass
class RunRecord:
    """Steps of one run, written to the append-only run-steps table."""

    runner: str
    run_id: str = field(default="")
    steps: list[tuple] = field(default_factory=list)

    def __post_init__(self):
        if not self.run_id:
            stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
            self.run_id = f"{self.runner}_pipeline_{stamp}_{uuid.uuid4().hex[:8]}"

    def add(self, step: str, status: str, message: str, started: dt.datetime, seconds: float):
        self.steps.append((self.run_id, self.runner, len(self.steps) + 1, step, status, message, seconds, started))

    def write(self, spark: SparkSession) -> DataFrame:
        schema = (
            "run_id string, runner string, step_no int, step string, status string, message string, "
            "duration double, started_at timestamp"
        )
        df = spark.createDataFrame(self.steps, schema)
        df.write.mode("append").parquet(f"{warehouse_dir(spark)}/run_steps_log")
        return df


def _timed(fn):
    started = dt.datetime.now(dt.timezone.utc)
    t0 = time.monotonic()
    try:
        return fn(), None, started, time.monotonic() - t0
    except Exception as exc:  # recorded in the run's step list, then re-raised by the caller
        return None, exc, started, time.monotonic() - t0


def _load_and_transform(run: RunRecord, spark: SparkSession, load: Callable[[], Loaded],
                        build: Callable[[Loaded], Transformed] = transform) -> Transformed:
    """The first two steps of every run; a failure is recorded before it is raised."""
    loaded, err, started, secs = _timed(load)
    if err is not None:
        run.add("ingestion", "failed", f"Loading failed: {err}", started, secs)
        run.write(spark)
        raise err
    run.add("ingestion", "success", f"Loaded {loaded.restaurant_rows} restaurants, {loaded.review_rows} reviews",
            started, secs)
    t, err, started, secs = _timed(lambda: build(loaded))
    if err is not None:
        run.add("dbt_transformation", "failed", f"Transformation failed: {err}", started, secs)
        run.write(spark)
        raise err
    run.add("dbt_transformation", "success", f"Mart built with {t.mart_rows} rows", started, secs)
    return t


def daily_refresh(catalog: DataFrame, restaurants: DataFrame, reviews: DataFrame, now=None, name: str = MART) -> DataFrame:
    """Local daily run: load, stage, build the mart ``name``, check as warnings, record the run.

    Returns the mart. When loading fails the run is recorded as failed and
    the error is raised; no mart is written.
    """
    spark = catalog.sparkSession
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    run = RunRecord("local")
    t = _load_and_transform(run, spark, lambda: load_latest(catalog, restaurants, reviews, now),
                            lambda loaded: transform(loaded, name))
    _check_and_record(run, spark, lambda: _local_checks(t, catalog, now))
    return t.mart


def _check_and_record(run: RunRecord, spark: SparkSession, check: Callable[[], tuple[int, str]]) -> None:
    """The last step of a local run: failing checks only warn. ``check`` returns their number and what else to record."""
    checked, err, started, secs = _timed(check)
    if err is not None:
        run.add("data_quality_tests", "failed", f"Quality tests failed: {err}", started, secs)
    else:
        failed, more = checked
        if failed:
            log.warning("%d data-quality checks failed; the local run continues", failed)
        run.add("data_quality_tests", "success", f"{failed} checks failed{more}", started, secs)
    run.write(spark)


def _failed_checks(t: Transformed) -> int:
    return run_checks(t).where(F.col("status") == "fail").count()


def _local_checks(t: Transformed, catalog: DataFrame, now) -> tuple[int, str]:
    failed = _failed_checks(t)
    recent = snapshots.freshness(catalog, now).count()
    if recent == 0:
        log.warning("no snapshot file modified in the 24 hours before %s", now)
    return failed, f"; {recent} recent data files"


def _load_collected(spark: SparkSession, runs: dict[str, CollectionRun]) -> Loaded:
    """Replace the tables of collected rows with what the runs' CSV snapshots hold, all scopes of all providers."""
    tables = {}
    for entity, schema in (("restaurants", snapshots.RESTAURANT_SNAPSHOT_SCHEMA), ("reviews", snapshots.REVIEW_SNAPSHOT_SCHEMA)):
        rows = spark.createDataFrame([], T.StructType([*schema, *[T.StructField(c, T.StringType()) for c in COLLECTION]]))
        for provider, run in runs.items():
            if entity in run.files:
                found = snapshots.read_csv_snapshot(spark, run.files[entity], schema)
                rows = rows.unionByName(found.select(*schema.names, F.lit(provider).alias("provider"), "scope"))
        tables[f"collected_{entity}"] = rows
    (restaurants, n_restaurants), (reviews, n_reviews) = replace_tables(tables).values()
    return Loaded(restaurants, reviews, n_restaurants, n_reviews)


def _transform_collected(loaded: Loaded) -> Transformed:
    r = replace_view(staging.stage_restaurants(loaded.restaurants, keep=COLLECTION), "stg_collected_restaurants")
    v = replace_view(staging.stage_reviews(loaded.reviews, keep=COLLECTION), "stg_collected_reviews")
    mart, rows = replace_table(scoring.top_restaurants(r, v, order=False, within=COLLECTION), COLLECTED_MART)
    return Transformed(r, v, mart, rows)


def collect_and_score(responses: DataFrame, strategies: DataFrame) -> DataFrame:
    """The whole chain for every city at once: collect from landed responses, write CSV snapshots, load them, score, check.

    Every standard and sampled scope is a collection of its own: its provider and scope are part of each key, from the file
    it is written to up to the mart, which is returned. Rejected responses go to the quarantine table. Failing checks only
    warn, and the run's steps are recorded.
    """
    spark = responses.sparkSession
    run = RunRecord("local")
    t = _load_and_transform(run, spark, lambda: _load_collected(spark, {
        "standard": collect_standard(responses), "sampled": collect_sampled(responses, strategies)}), _transform_collected)
    _check_and_record(run, spark, lambda: (_failed_checks(t), ""))
    return t.mart


def hosted_refresh(catalog: DataFrame, restaurants: DataFrame, reviews: DataFrame, now=None, name: str = MART) -> DataFrame:
    """Hosted run: load, stage, mart ``name``, blocking checks, then post-run checks; one outcome row.

    When a declared check fails the run stops before the post-run checks,
    so ``sentiment_issues`` stays NULL; ``mart_rows`` is the row count
    observed while writing the mart.
    """
    spark = catalog.sparkSession
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    run = RunRecord("hosted")
    t = _load_and_transform(run, spark, lambda: load_latest(catalog, restaurants, reviews, now),
                            lambda loaded: transform(loaded, name))
    started = dt.datetime.now(dt.timezone.utc)
    t0 = time.monotonic()
    report = run_checks(t)
    failed = report.where(F.col("status") == "fail").count()
    sentiment = None
    if failed:
        run.add("data_quality_tests", "failed", f"{failed} checks failed", started, time.monotonic() - t0)
    else:
        mart_rows = quality.mart_non_empty(t.mart).first()["mart_rows"]
        sentiment = quality.sentiment_consistency(t.stg_reviews).first()["issues"]
        ok = mart_rows > 0
        run.add("data_quality_tests", "success" if ok else "failed",
                f"{mart_rows} restaurants processed; {sentiment} sentiment issues", started, time.monotonic() - t0)
    run.write(spark)
    status = "FAILED" if failed or t.mart_rows == 0 else "SUCCESS"
    return spark.createDataFrame(
        [(status, t.mart_rows, failed, sentiment)],
        "status string, mart_rows long, failed_checks long, sentiment_issues long",
    )
