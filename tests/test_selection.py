"""Selection rules against plain Python loops, and the detail joins."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dinerlens.operators import selection

HIT_SCHEMA = "scope string, response_id bigint, query_no int, page_no int, pos int, hit_id string, name string"


def _hits(spark, rows):
    return spark.createDataFrame(rows, HIT_SCHEMA)


def merge_loop(rows, cap):
    out = []
    for scope in sorted({r[0] for r in rows}):
        mine = sorted((r for r in rows if r[0] == scope), key=lambda r: (r[2], r[3], r[4], r[1]))
        first = {}
        for r in mine:
            first.setdefault(r[5], r[2])
        kept = [r for r in mine if first[r[5]] == r[2]][:cap]
        out += [(scope, i + 1, r[5]) for i, r in enumerate(kept)]
    return out


def quota_loop(rows, plan):
    out = []
    for scope in sorted({r[0] for r in rows}):
        ids, names = set(), set()
        for strategy_no, quota, _, _ in plan:
            cand = sorted((r for r in rows if r[0] == scope and r[2] == strategy_no), key=lambda r: (r[3], r[4], r[1]))
            picks = []
            for r in cand:
                if len(picks) >= quota:
                    break
                if r[5] in ids or (r[6] is not None and r[6] in names):
                    continue
                picks.append(r)
            for r in picks:
                ids.add(r[5])
                if r[6] is not None:
                    names.add(r[6])
            out += [(scope, strategy_no, i + 1, r[5], r[6]) for i, r in enumerate(picks)]
    return out


def test_merge_keeps_repeats_inside_a_query(spark):
    rows = [
        ("s", 1, 1, 1, 1, "A", "a"),
        ("s", 1, 1, 1, 2, "B", "b"),
        ("s", 1, 1, 1, 3, "B", "b"),
        ("s", 2, 2, 1, 1, "B", "b"),
        ("s", 2, 2, 1, 2, "C", "c"),
        ("s", 2, 2, 1, 3, "D", "d"),
    ]
    got = selection.merge_search_results(_hits(spark, rows), cap=4).orderBy("rank").select("hit_id").collect()
    assert [r[0] for r in got] == ["A", "B", "B", "C"]


def test_quota_sample_hand_worked(spark):
    rows = [
        ("s", 1, 1, 1, 1, "A", "a"),
        ("s", 1, 1, 1, 2, "B", "a"),
        ("s", 1, 1, 1, 3, "C", "c"),
        ("s", 2, 2, 1, 1, "A", "x"),
        ("s", 2, 2, 1, 2, "D", "a"),
        ("s", 2, 2, 1, 3, "C", "c"),
        ("s", 2, 2, 1, 4, "E", "e"),
        ("s", 2, 2, 1, 5, "F", "f"),
    ]
    plan = [(1, 2, "one", "4-5"), (2, 2, "two", None)]
    got = selection.quota_sample(_hits(spark, rows), plan).orderBy("strategy_no", "pick_no")
    assert [(r["strategy_no"], r["hit_id"]) for r in got.collect()] == [(1, "A"), (1, "B"), (2, "C"), (2, "E")]


hit_rows = st.lists(
    st.tuples(
        st.sampled_from(["s1", "s2"]),
        st.integers(1, 3),
        st.integers(1, 2),
        st.integers(1, 4),
        st.sampled_from(["A", "B", "C", "D", None]),
        st.sampled_from(["a", "b", "c", None]),
    ),
    min_size=1,
    max_size=30,
)


def _rows(drawn):
    return [(s, i, q, p, pos, h, n) for i, (s, q, p, pos, h, n) in enumerate(drawn)]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(drawn=hit_rows)
def test_merge_equals_loop(spark, drawn):
    rows = _rows(drawn)
    got = selection.merge_search_results(_hits(spark, rows), cap=5).select("scope", "rank", "hit_id").collect()
    assert sorted(map(tuple, got), key=str) == sorted(merge_loop(rows, 5), key=str)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(drawn=hit_rows)
def test_quota_sample_equals_loop(spark, drawn):
    rows = _rows(drawn)
    plan = [(1, 2, "one", None), (2, 1, "two", None), (3, 3, "three", None)]
    got = selection.quota_sample(_hits(spark, rows), plan).select(
        "scope", "strategy_no", "pick_no", "hit_id", "name"
    ).collect()
    assert sorted(map(tuple, got), key=str) == sorted(quota_loop(rows, plan), key=str)


PLACE = "struct<place_id:string,name:string,rating:double,user_ratings_total:bigint,price_level:bigint," \
        "formatted_address:string,types:array<string>,geometry:struct<location:struct<lat:double,lng:double>>>"
DETAIL_SCHEMA = (
    "response_id bigint, scope string, provider string, request_id string, name string, rating double, "
    "user_ratings_total bigint, price_level bigint, formatted_address string, formatted_phone_number string, "
    "website string, types array<string>, lat double, lng double, weekday_text array<string>, "
    "reviews array<struct<author_name:string,rating:bigint>>, fetched_at timestamp"
)


def test_overlay_and_replace_details(spark):
    import datetime as dt

    merged = spark.createDataFrame(
        [
            ("s", 1, {"place_id": "A", "name": "search A", "rating": 3.0}),
            ("s", 2, {"place_id": "B", "name": "search B", "rating": 4.0}),
            ("s", 3, {"place_id": None, "name": "no id", "rating": 2.0}),
        ],
        f"scope string, rank int, place {PLACE}",
    )
    t0 = dt.datetime(2024, 1, 1)
    details = spark.createDataFrame(
        [
            (10, "s", "standard", "A", "old A", None, None, None, None, None, None, None, None, None, None, None, t0),
            (11, "s", "standard", "A", "detail A", None, 120, 2, None, "tel", None, None, None, None, None, None,
             t0 + dt.timedelta(hours=1)),
        ],
        DETAIL_SCHEMA,
    )
    o = {r["place_id"]: r for r in selection.overlay_details(merged, details).collect()}
    assert set(o) == {"A", "B"}
    assert (o["A"]["name"], o["A"]["rating"], o["A"]["user_ratings_total"], o["A"]["formatted_phone_number"]) == (
        "detail A", 3.0, 120, "tel")
    assert (o["B"]["name"], o["B"]["formatted_phone_number"]) == ("search B", None)

    picks = spark.createDataFrame(
        [("s", 1, 1, "A", "search A", "one", "4-5"), ("s", 1, 2, "B", "search B", "one", "4-5"),
         ("s", 1, 3, None, "no id", "one", "4-5")],
        "scope string, strategy_no int, pick_no int, hit_id string, name string, search_strategy string, "
        "expected_rating_range string",
    )
    r = selection.replace_with_details(picks, details).collect()
    assert [(x["place_id"], x["name"], x["rating"], x["search_strategy"]) for x in r] == [
        ("A", "detail A", None, "one")]


def test_top_rated_ties_break_on_position(spark):
    rows = [("s", 1, 1, 1, p, f"B{p}", f"n{p}") for p in range(1, 6)]
    hits = _hits(spark, rows).withColumn(
        "rating", F.when(F.col("pos") == 5, None).when(F.col("pos") > 2, 4.0).otherwise(5.0)
    )
    got = selection.top_rated_per_location(hits, k=4).orderBy("rank").select("hit_id").collect()
    assert [r[0] for r in got] == ["B1", "B2", "B3", "B4"]
