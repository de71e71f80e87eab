"""Trends, venue history and the lasting mart: repeated, late and touched snapshots."""

from __future__ import annotations

import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F

from dinerlens.operators import history, staging
from dinerlens.plans import history as lasting
from dinerlens.plans import jobs
from dinerlens.sources.tables import read_table
from tests.compare import normalise, spark_rows
from tests.rows import RESTAURANTS_SCHEMA, REVIEWS_SCHEMA, frame, review, venue

MARCH, APRIL = 1_709_251_200, 1_712_000_000


def test_repeated_review_counts_once_with_its_latest_rating(spark):
    rows = [
        review("P1", "Alpha", 1, "Ann", time=MARCH, collected_at="2024-05-01T08:00:00"),
        review("P1", "Alpha", 5, "Ann", time=MARCH, collected_at="2024-06-01 08:00:00.5"),
        review("P1", "Renamed", 4, "Ann", time=MARCH, collected_at="2024-06-01 08:00:00.5"),
        review("P1", "Alpha", 2, "Ann", time=MARCH, collected_at=None),
        review("P1", "Alpha", 2, "Bob", time=MARCH),
        review("P1", "Alpha", 4, "Bob", time=APRIL),
        review("P1", "Alpha", 4, "Bob", time=0),
        review("P1", "Alpha", 4, "Bob", time=253_402_300_800),
        review(None, "Alpha", 3, None, text=None, time=MARCH - 1),
        review(None, "Alpha", 3, "Anonymous", text="", time=MARCH - 1),
        review(None, None, 3, "Ann", time=MARCH),
    ]
    got = history.sentiment_trends(staging.stage_reviews(frame(spark, rows, REVIEWS_SCHEMA))).collect()
    assert sorted(map(tuple, got), key=str) == [
        ("P1", None, date(2024, 3, 1), 2, 50.0, 50.0, 3.5, None),
        ("P1", None, date(2024, 4, 1), 1, 100.0, 0.0, 4.0, 50.0),
        (None, "Alpha", date(2024, 2, 1), 1, 0.0, 0.0, 3.0, None)]


@pytest.fixture()
def landed(spark):
    """Three snapshots; the first repeats a venue with two ratings, the last lacks a rating."""
    names = ["s1", "s2", "s3"]
    files = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "path string, day int").select(
        "path", F.expr("timestamp'2024-01-01 00:00:00' + make_interval(0, 0, 0, day)").alias("modified_at"))
    venues = [venue("P1", "Alpha", 3.0, 10, 1, "bar", snapshot="s1"), venue("P1", "Alpha", 3.5, 9, 1, "bar", snapshot="s1"),
              venue("P1", "Alpha 2", 4.5, None, 1, "bar", snapshot="s2"),
              venue("P1", None, float("nan"), 30, 1, "bar", snapshot="s3", formatted_address="New street"),
              venue(None, "Bravo", 4.0, 5, 1, "bar", snapshot="s2"), venue("P9", "Lost", 4.0, 5, 1, "bar", snapshot="gone")]
    reviews = [review("P1", "Alpha", stars, "Ann", snapshot=s, collected_at=f"2024-01-0{i}T00:00:00")
               for i, (s, stars) in enumerate((("s1", 1), ("s2", 3), ("s3", 5)), 1)]
    reviews += [review(None, "Bravo", 4, f"Bob {i}", snapshot=s) for i in range(3) for s in ("s1", "s3")]
    return files, frame(spark, venues, RESTAURANTS_SCHEMA), frame(spark, reviews, REVIEWS_SCHEMA)


def table() -> str:
    return f"t_{uuid.uuid4().hex[:12]}"


def test_history_of_a_venue(landed):
    files, venues, _ = landed
    got = {r["place_id"]: tuple(r) for r in lasting.merge_venue_history(files, venues, table()).collect()}
    first, last = (r[0] for r in files.where("path <> 's2'").orderBy("path").select("modified_at").collect())
    assert got["P1"] == ("P1", "Alpha 2", "New street", 3, first, last, 3.5, 4.5, 1.0, 30)
    assert set(got) == {"P1", None}


@pytest.mark.parametrize("order", [["s1", "s2", "s3"], ["s3", "s1", "s2"], ["s2", "s3", "s1"]])
def test_order_and_repeats_of_merges_do_not_matter(spark, landed, order):
    files, venues, reviews = landed
    want_history = normalise(spark_rows(lasting.merge_venue_history(files, venues, table())))
    want_mart = normalise(spark_rows(lasting.merge_lasting_mart(files, venues, reviews, table())))
    history_table, mart_table = table(), table()
    for n in (1, 2, 3, 3):
        some = files.where(F.col("path").isin(order[:n]))
        got = lasting.merge_venue_history(some, venues, history_table)
        mart = lasting.merge_lasting_mart(some, venues, reviews, mart_table)
    assert normalise(spark_rows(got)) == want_history
    assert normalise(spark_rows(mart)) == want_mart
    assert [r["reviews_collected"] for r in mart.orderBy("place_id").collect()] == [3, 1]


def test_touched_file_rebuilds_the_history(landed):
    files, venues, _ = landed
    name = table()
    lasting.merge_venue_history(files, venues, name)
    touched = files.withColumn("modified_at", F.when(F.col("path") == "s1", F.lit("2024-02-01").cast("timestamp")).otherwise(
        F.col("modified_at")))
    got = lasting.merge_venue_history(touched, venues, name).where("place_id = 'P1'").first()
    assert (got["first_rating"], got["last_rating"], got["snapshots"]) == (4.5, 3.5, 3)


def test_merging_in_two_parts_equals_one_merge(spark, odd):
    catalog = read_table(spark, odd, "snapshot_files")
    venues, reviews = read_table(spark, odd, "restaurants"), read_table(spark, odd, "reviews")
    name = table()
    lasting.merge_lasting_mart(catalog.where(F.month("modified_at") % 2 == 0), venues, reviews, name)
    mart = lasting.merge_lasting_mart(catalog, venues, reviews, name)
    assert normalise(spark_rows(mart), 10) == normalise(spark_rows(jobs.incremental_mart(spark, odd)), 10)
