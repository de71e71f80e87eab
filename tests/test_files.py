"""CSV snapshot round trips, the latest-snapshot rule and metadata back-fill."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dinerlens.sources import snapshots
from tests.rows import RESTAURANTS_SCHEMA, frame, venue

# Made-up venue text with every character that is awkward in a CSV file.
AWKWARD = [
    "comma, inside",
    'quote " inside and "quoted"',
    "line\nbreak",
    "windows\r\nline",
    "tab\tinside",
    "back\\slash",
    "accents éàü and İ",
    "emoji 🍕👍",
    "  outer spaces  ",
    "",
    ";semicolon;",
]


def test_csv_snapshot_round_trip(spark, scratch):
    rows = [venue(f"P{i}", text, 4.0 + i / 10, i, i % 5, text) for i, text in enumerate(AWKWARD)]
    rows.append(venue("NaN", "nan rating", float("nan"), None, None, None))
    df = frame(spark, rows, RESTAURANTS_SCHEMA)
    path = snapshots.write_csv_snapshot(df, scratch, "restaurants", "google", "20240101_000000")
    schema = snapshots.RESTAURANT_SNAPSHOT_SCHEMA
    back = snapshots.read_csv_snapshot(spark, path, schema).collect()
    assert len(back) == len(rows)
    by_id = {r["place_id"]: r for r in back}
    for i, text in enumerate(AWKWARD):
        r = by_id[f"P{i}"]
        assert r["name"] == (text if text != "" else None)
        assert r["rating"] == 4.0 + i / 10
        assert r["user_ratings_total"] == i
    assert math.isnan(by_id["NaN"]["rating"])
    assert by_id["NaN"]["user_ratings_total"] is None


def test_csv_reader_binds_by_header_and_reads_float_integers(spark, scratch):
    path = f"{scratch}/mixed.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("name,user_ratings_total,place_id\nA,2.0,P1\nB,,P2\n")
    back = {r["place_id"]: r for r in snapshots.read_csv_snapshot(spark, path, snapshots.RESTAURANT_SNAPSHOT_SCHEMA).collect()}
    assert back["P1"]["user_ratings_total"] == 2 and back["P1"]["name"] == "A"
    assert back["P2"]["user_ratings_total"] is None and back["P2"]["rating"] is None


CATALOG = "path string, entity string, source string, extension string, modified_at timestamp, size_bytes bigint"


def test_sampled_files_beat_newer_standard_files(spark):
    d = dt.datetime(2024, 1, 1)
    rows = []
    for entity in ("restaurants", "reviews"):
        rows += [
            (f"g3/{entity}.csv", entity, "google", "csv", d + dt.timedelta(days=3), 1),
            (f"d1/{entity}.csv", entity, "diverse", "csv", d + dt.timedelta(days=1), 1),
            (f"d2/{entity}.csv", entity, "diverse", "csv", d + dt.timedelta(days=2), 1),
            (f"d9/{entity}.tmp", None, None, "tmp", d + dt.timedelta(days=9), 0),
        ]
    got = {r["entity"]: r["path"] for r in snapshots.latest_snapshot(spark.createDataFrame(rows, CATALOG)).collect()}
    assert got == {"restaurants": "d2/restaurants.csv", "reviews": "d2/reviews.csv"}


def test_missing_entity_fails(spark):
    rows = [("g/restaurants.csv", "restaurants", "google", "csv", dt.datetime(2024, 1, 1), 1)]
    with pytest.raises(Exception, match="no snapshot found for entity reviews"):
        snapshots.latest_snapshot(spark.createDataFrame(rows, CATALOG)).collect()


def test_backfill_only_adds_absent_columns(spark):
    df = frame(spark, [venue("P1", "A", 4.0, 1, 1, "bar", collected_at=None, data_source=None)], RESTAURANTS_SCHEMA)
    kept = snapshots.backfill_metadata(df, dt.datetime(2024, 12, 31, 23))
    assert kept.select("collected_at", "data_source").first() == (None, None)
    added = snapshots.backfill_metadata(df.drop("collected_at", "data_source"), dt.datetime(2024, 12, 31, 23))
    row = added.select("collected_at", "data_source").first()
    assert row == (dt.datetime(2024, 12, 31, 23), "google_places")
    assert dict(added.dtypes)["collected_at"] == "timestamp_ntz"


def test_freshness_window_is_open_at_the_start(spark):
    now = dt.datetime(2024, 7, 1, 6, 30)
    rows = [
        ("a.csv", "restaurants", "google", "csv", now - dt.timedelta(hours=24), 1),
        ("b.csv", "reviews", "google", "csv", now - dt.timedelta(hours=23), 1),
        ("c.json", "bundle", "google", "json", now, 1),
        ("d.tmp", None, None, "tmp", now, 0),
        ("e.csv", "reviews", "google", "csv", now + dt.timedelta(seconds=1), 1),
    ]
    got = sorted(r["path"] for r in snapshots.freshness(spark.createDataFrame(rows, CATALOG), now).collect())
    assert got == ["b.csv", "c.json"]



texts = st.text(
    alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"), max_size=40
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(names=st.lists(texts, min_size=1, max_size=15))
def test_csv_round_trip_of_any_text(spark, names):
    import tempfile

    folder = tempfile.mkdtemp(prefix="csv-", dir=spark.conf.get("dinerlens.test.scratch"))
    rows = [venue(f"P{i}", name, 4.0, i, 1, "bar") for i, name in enumerate(names)]
    df = frame(spark, rows, RESTAURANTS_SCHEMA)
    path = snapshots.write_csv_snapshot(df, folder, "restaurants", "google", "20240101_000000")
    back = {r["place_id"]: r["name"] for r in
            snapshots.read_csv_snapshot(spark, path, snapshots.RESTAURANT_SNAPSHOT_SCHEMA).collect()}
    assert back == {f"P{i}": (name if name != "" else None) for i, name in enumerate(names)}
