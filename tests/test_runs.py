"""Run records, refresh runs, bundles and publishing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dinerlens.operators import runs
from dinerlens.plans import refresh
from dinerlens.sources import bundles, snapshots
from dinerlens.sources.warehouse import replace_table, warehouse_dir
from dinerlens.streaming.metrics import current_metrics
from tests.rows import RESTAURANTS_SCHEMA, REVIEWS_SCHEMA, frame, review, venue

STEPS = "run_id string, runner string, step_no int, step string, status string, message string, duration double, " \
        "started_at timestamp"


def test_run_status_rules(spark):
    t = dt.datetime(2024, 1, 1, 6, 0, 0)
    s = dt.timedelta(seconds=1)
    rows = [
        ("ok", "local", 2, "dbt_transformation", "SUCCESS", "built", 2.5, t + 10 * s),
        ("ok", "local", 1, "ingestion", "success", "done", 10.0, t),
        ("ok", "local", 1, "ingestion", "success", "done", 10.0, t),
        ("ok", "local", 3, "data_quality_tests", "Failed", "checks", None, t + 13 * s),
        ("bad", "hosted", 1, "ingestion", "success", "done", 1.0, t),
        ("bad", "hosted", 2, "dbt_transformation", "FAILED", "model broke", 0.5, t + 2 * s),
        ("long", "local", 1, "ingestion", "success", "outlasts the next step", 60.0, t),
        ("long", "local", 2, "dbt_transformation", "success", "built", 1.0, t + 5 * s),
        ("short", "local", 1, "ingestion", "success", "done", 1.25, t),
    ]
    out = {r["run_id"]: r for r in runs.run_status(spark.createDataFrame(rows, STEPS)).collect()}
    ok = out["ok"]
    assert [(x["step_no"], x["status"]) for x in ok["steps"]] == [(1, "success"), (2, "success"), (3, "failed")]
    assert ok["overall_status"] == "SUCCESS" and ok["error"] is None
    assert ok["started_at"] == t and ok["ended_at"] == t + 13 * s
    assert (out["bad"]["overall_status"], out["bad"]["error"]) == ("FAILED", "model broke")
    assert out["bad"]["ended_at"] == t + 2.5 * s
    assert out["long"]["ended_at"] == t + 60 * s
    assert out["short"]["overall_status"] == "SUCCESS"
    assert out["short"]["ended_at"] == t + dt.timedelta(seconds=1.25)


INVOCATIONS = "request_id string, component string, ts timestamp, failed boolean, duration_ms double, " \
              "arrived_at timestamp"


def test_run_metrics_keeps_first_delivery(spark):
    t = dt.datetime(2024, 1, 1, 6, 1)
    rows = [
        ("a", "collector", t, False, 10.0, t),
        ("a", "collector", t, False, 10.0, t + dt.timedelta(hours=2)),
        ("b", "collector", t + dt.timedelta(minutes=3), True, None, t + dt.timedelta(minutes=3)),
        ("c", "orchestrator", t + dt.timedelta(minutes=4, seconds=59), False, 5.0, t + dt.timedelta(hours=4)),
        ("d", "collector", t + dt.timedelta(minutes=4), False, 7.0, t + dt.timedelta(minutes=5)),
    ]
    out = {
        (r["component"], r["window_start"]): (r["invocations"], r["errors"], r["duration_ms_sum"])
        for r in runs.run_metrics(spark.createDataFrame(rows, INVOCATIONS)).collect()
    }
    assert out == {
        ("collector", dt.datetime(2024, 1, 1, 6, 0)): (2, 1, 10.0),
        ("collector", dt.datetime(2024, 1, 1, 6, 5)): (1, 0, 7.0),
        ("orchestrator", dt.datetime(2024, 1, 1, 6, 5)): (1, 0, 5.0),
    }


CATALOG = "path string, entity string, source string, extension string, modified_at timestamp, size_bytes bigint"


@pytest.fixture()
def clean_tables(spark):
    venues = [venue(f"P{i}", f"V{i}", 4.0 + i / 10, 100 + i, 2, "restaurant", snapshot="s/restaurants.csv")
              for i in range(5)]
    reviews = [review(f"P{i}", f"V{i}", 5 - (j % 2), f"u{i}{j}", snapshot="s/reviews.csv")
               for i in range(5) for j in range(3)]
    catalog = spark.createDataFrame(
        [("s/restaurants.csv", "restaurants", "google", "csv", dt.datetime(2024, 6, 30, 7), 1),
         ("s/reviews.csv", "reviews", "google", "csv", dt.datetime(2024, 6, 30, 7), 1)],
        CATALOG,
    )
    return catalog, frame(spark, venues, RESTAURANTS_SCHEMA), frame(spark, reviews, REVIEWS_SCHEMA)


def test_hosted_refresh_succeeds_on_clean_data(clean_tables):
    catalog, r, v = clean_tables
    out = refresh.hosted_refresh(catalog, r, v, now=dt.datetime(2024, 7, 1)).first()
    assert out.asDict() == {"status": "SUCCESS", "mart_rows": 5, "failed_checks": 0, "sentiment_issues": 0}


def test_daily_refresh_fails_without_a_snapshot_and_writes_no_mart(spark, clean_tables):
    catalog, r, v = clean_tables
    before = spark.catalog.tableExists(refresh.MART) and spark.table(refresh.MART).inputFiles()
    with pytest.raises(Exception, match="no snapshot found"):
        refresh.daily_refresh(catalog.where(F.col("entity") == "restaurants"), r, v, now=dt.datetime(2024, 7, 1))
    after = spark.catalog.tableExists(refresh.MART) and spark.table(refresh.MART).inputFiles()
    assert before == after


def test_hosted_refresh_records_a_failed_load(spark, clean_tables):
    catalog, r, v = clean_tables
    with pytest.raises(Exception, match="no snapshot found"):
        refresh.hosted_refresh(catalog.where(F.col("entity") == "restaurants"), r, v, now=dt.datetime(2024, 7, 1))
    log = spark.read.parquet(f"{warehouse_dir(spark)}/run_steps_log").where("runner = 'hosted'")
    last = log.orderBy(F.desc("started_at")).first()
    assert (last["step"], last["status"]) == ("ingestion", "failed")


def test_daily_refresh_builds_the_mart(clean_tables):
    catalog, r, v = clean_tables
    mart = refresh.daily_refresh(catalog, r, v, now=dt.datetime(2024, 7, 1))
    assert mart.count() == 5
    assert {x["reviews_collected"] for x in mart.collect()} == {3}


def test_bundle_and_publish(spark, scratch):
    manifest = spark.createDataFrame(
        [("s1", "City", "Land", dt.datetime(2024, 1, 1), 2, 3, "google_places")],
        "scope string, city string, country string, collection_date timestamp, total_restaurants long, "
        "total_reviews long, api_source string",
    )
    venues = spark.createDataFrame([("s1", 2, "B"), ("s1", 1, "A")], "scope string, rank int, name string")
    bundle = bundles.json_bundle(manifest, venues)
    row = bundle.first()
    assert row["metadata"]["total_restaurants"] == 2
    assert [v["name"] for v in row["restaurants"]] == ["A", "B"]
    assert bundles.publish_snapshot({"restaurants": venues}, None, "standard", "20240101_000000") == []
    written = bundles.publish_snapshot({"restaurants": venues, "places_data.json": bundle}, scratch, "standard",
                                       "20240101_000000")
    assert written == [f"{scratch}/google_places/restaurants_20240101_000000.csv",
                       f"{scratch}/google_places/places_data_20240101_000000.json"]
    back = snapshots.read_csv_snapshot(spark, written[0], snapshots.RESTAURANT_SNAPSHOT_SCHEMA)
    assert sorted(r["name"] for r in back.collect()) == ["A", "B"]


def test_catalog_from_landed_files(spark, scratch):
    df = frame(spark, [venue("P1", "A", 4.0, 1, 1, "bar")], RESTAURANTS_SCHEMA)
    snapshots.write_csv_snapshot(df.coalesce(1), scratch, "restaurants", "google", "20240101_060000")
    snapshots.write_csv_snapshot(df.coalesce(1), scratch, "restaurants", "diverse", "20230101_060000")
    snapshots.write_csv_snapshot(df.coalesce(1), scratch, "reviews", "google", "20240101_060000")
    catalog = snapshots.catalog_from_files(spark, scratch).where(F.col("extension") == "csv")
    latest = {r["entity"]: r["source"] for r in snapshots.latest_snapshot(catalog).collect()}
    assert latest == {"restaurants": "diverse", "reviews": "google"}


def test_scoped_snapshots_load_whole(spark, scratch):
    venues = frame(spark, [venue(f"P{i}", "A", 4.0, 1, 1, "bar", scope=f"s{i % 3}") for i in range(40)],
                   RESTAURANTS_SCHEMA + ", scope string").repartition(5)
    reviews = frame(spark, [review(f"P{i}", "A", 5, "u") for i in range(50)], REVIEWS_SCHEMA).repartition(4)
    path = snapshots.write_csv_snapshot(venues, scratch, "restaurants", "google", "20240101_060000", partition_by="scope")
    snapshots.write_csv_snapshot(reviews, scratch, "reviews", "google", "20240101_060000")
    assert len(spark.read.text(path).inputFiles()) == 3
    loaded = refresh.load_latest_files(spark, scratch, dt.datetime(2024, 1, 2))
    assert (loaded.restaurant_rows, loaded.review_rows) == (40, 50)
    assert loaded.restaurants.select("place_id").distinct().count() == 40
    with pytest.raises(Exception, match="no snapshot found for entity reviews"):
        snapshots.latest_snapshot(snapshots.catalog_from_files(spark, path)).count()


def test_replayed_batches_count_once(spark, scratch):
    w = dt.datetime(2024, 1, 1, 6)
    rows = [(0, "collector", w, w, 3, 0, 0.1 + 0.2 + 0.3), (0, "collector", w, w, 3, 0, 0.3 + 0.2 + 0.1),
            (1, "collector", w, w, 1, 1, 1.0)]
    spark.createDataFrame(rows, "batch_id long, component string, window_start timestamp, window_end timestamp, "
                                "invocations long, errors long, duration_ms_sum double").write.parquet(f"{scratch}/log")
    out = current_metrics(spark, f"{scratch}/log").first()
    assert (out["invocations"], out["errors"]) == (4, 1) and out["duration_ms_sum"] == pytest.approx(1.6)


def test_replaced_table_takes_new_rows_and_new_columns(spark):
    for columns, n in (("id", 3), ("id", 5), ("id, id AS other", 2)):
        table, rows = replace_table(spark.range(n).selectExpr(*columns.split(", ")), "replaced_in_test")
        assert rows == n == table.count() == spark.table("replaced_in_test").count()
