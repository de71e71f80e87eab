"""Landed responses: success gate, rejection reasons, parsing and flattening defaults.

All bodies below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from dinerlens.operators import flatten, selection
from dinerlens.sources import responses as R

SCHEMA = (
    "response_id bigint, scope string, location_id bigint, city string, country string, provider string, "
    "kind string, query_no int, page_no int, request_id string, http_status int, body string, fetched_at timestamp"
)
T0 = dt.datetime(2024, 3, 1, 6, 0)


def _resp(spark, rows):
    full = [
        (i, scope, 1, "City", "Land", provider, kind, q, p, req, status, body, T0 + dt.timedelta(seconds=i))
        for i, (scope, provider, kind, q, p, req, status, body) in enumerate(rows)
    ]
    return spark.createDataFrame(full, SCHEMA)


PLACE_A = {"place_id": "A", "name": "Café A", "rating": 4.5, "user_ratings_total": 10,
           "types": ["cafe", "food"], "geometry": {"location": {"lat": 1.5, "lng": 2.5}}}
PLACE_NULLS = {"place_id": "B", "name": None, "rating": None, "user_ratings_total": None, "types": None}


def test_gate_and_rejection_reasons(spark):
    rows = [
        ("s", "standard", "search", 1, 1, None, 200, json.dumps({"status": "OK", "results": [PLACE_A]})),
        ("s", "standard", "detail", None, None, "A", 403, "<html>403 Forbidden</html>"),
        ("s", "standard", "detail", None, None, "A", 500, json.dumps({"status": "UNKNOWN_ERROR"})),
        ("s", "standard", "detail", None, None, "A", 200, '{"status": "OK", "result": {"name": "trunc'),
        ("s", "standard", "detail", None, None, "A", 200,
         json.dumps({"status": "REQUEST_DENIED", "error_message": "key refused"})),
        ("s", "standard", "detail", None, None, "A", 200, json.dumps({"status": "INVALID_REQUEST"})),
        ("s", "sampled", "search", 1, 1, None, 200, json.dumps({"status": "ZERO_RESULTS", "results": []})),
        ("s", "sampled", "detail", None, None, "A", 200, json.dumps({"result": {"name": "no status"}})),
        ("b", "business", "reviews", None, None, "X", 401,
         json.dumps({"error": {"code": "UNAUTHORIZED", "description": "bad token"}})),
        ("b", "business", "search", 1, 1, None, 200, json.dumps({"businesses": [], "total": 0})),
    ]
    df = _resp(spark, rows)
    rejected = {r["response_id"]: (r["reason"], r["api_status"], r["error_message"])
                for r in R.rejected_responses(df).collect()}
    assert rejected == {
        1: ("http_403", None, None),
        2: ("http_other", "UNKNOWN_ERROR", None),
        3: ("unparseable", None, None),
        4: ("request_denied", "REQUEST_DENIED", "key refused"),
        5: ("invalid_request", "INVALID_REQUEST", None),
        6: ("api_status", "ZERO_RESULTS", None),
        7: ("api_status", None, None),
        8: ("http_other", None, "bad token"),
    }
    ok = {r["response_id"] for r in R.parse_responses(df).where("ok").collect()}
    assert ok == {0, 9}
    assert ok.isdisjoint(rejected) and ok | set(rejected) == set(range(len(rows)))


def test_search_hits_keep_positions_repeats_and_nulls(spark):
    body = json.dumps({"status": "OK", "results": [PLACE_A, PLACE_NULLS, PLACE_A]}, ensure_ascii=True)
    df = _resp(spark, [("s", "standard", "search", 1, 1, None, 200, body),
                       ("s", "standard", "search", 1, 1, None, 200, body)])
    hits = R.search_hits(df).orderBy("response_id", "pos").collect()
    assert [(h["response_id"], h["pos"], h["hit_id"]) for h in hits] == [
        (0, 1, "A"), (0, 2, "B"), (0, 3, "A"), (1, 1, "A"), (1, 2, "B"), (1, 3, "A")]
    assert hits[0]["name"] == "Café A"
    assert (hits[1]["name"], hits[1]["rating"], hits[1]["rating_count"]) == (None, None, None)


def test_standard_flattening_defaults(spark):
    detail = {"status": "OK", "result": {"name": "Detail A", "formatted_phone_number": None,
                                         "opening_hours": {"weekday_text": ["Mon: 9–17"]},
                                         "reviews": [{"author_name": None, "rating": 5, "text": " spaced "},
                                                     {"rating": None}]}}
    df = _resp(spark, [
        ("s", "standard", "search", 1, 1, None, 200,
         json.dumps({"status": "OK", "results": [PLACE_A, PLACE_NULLS]})),
        ("s", "standard", "detail", None, None, "A", 200, json.dumps(detail)),
    ])
    hits = R.place_search_hits(df).withColumn("hit_id", F.col("place.place_id"))
    overlaid = selection.overlay_details(selection.merge_search_results(hits), R.detail_records(df))
    at = F.lit(T0).cast("timestamp")
    venues = {r["place_id"]: r for r in flatten.flatten_places(overlaid, at).collect()}
    a, b = venues["A"], venues["B"]
    assert (a["name"], a["rating"], a["types"], a["primary_type"]) == ("Detail A", 4.5, "cafe, food", "cafe")
    assert (a["formatted_phone_number"], a["website"], a["latitude"]) == ("", "", 1.5)
    assert json.loads(a["opening_hours"]) == ["Mon: 9–17"]
    assert (b["name"], b["rating"], b["user_ratings_total"], b["types"], b["primary_type"]) == ("", 0.0, 0, "", "")
    assert (b["opening_hours"], b["price_level"], b["latitude"]) == ("[]", None, None)
    revs = flatten.explode_place_reviews(overlaid, at).orderBy("review_pos").collect()
    assert [(r["review_pos"], r["author_name"], r["rating"], r["text"], r["time"]) for r in revs] == [
        (1, "", 5, " spaced ", 0), (2, "", 0, "", 0)]
    assert all(r["restaurant_name"] == "Detail A" for r in revs)


def test_business_flattening_defaults(spark):
    business = {"id": "X", "name": "Biz", "rating": None, "categories": [{"alias": "a", "title": "Bar"},
                                                                      {"alias": "b", "title": "Food"}],
                "location": {"display_address": ["1 Road", "City"], "state": None}}
    bare = {"id": None, "name": None}
    df = _resp(spark, [("b", "business", "search", 1, 1, None, 200,
                        json.dumps({"businesses": [business, bare]}))])
    hits = R.business_search_hits(df).withColumns(
        {"rating": F.col("business.rating"), "business_id": F.col("business.id"), "name": F.col("business.name")})
    top = selection.top_rated_per_location(hits, k=20)
    rows = flatten.flatten_businesses(top, F.lit(T0).cast("timestamp")).orderBy("rank").collect()
    x, y = rows
    assert (x["id"], x["rating"], x["categories"], x["primary_category"], x["address"]) == (
        "X", 0.0, "Bar, Food", "Bar", "1 Road, City")
    assert (x["state"], x["is_closed"], x["review_count"], x["latitude"]) == ("", False, 0, None)
    assert (y["id"], y["name"], y["categories"], y["primary_category"], y["address"]) == ("", "", "", "", "")


def test_mistyped_fields_cost_nothing_but_themselves(spark):
    body = ('{"status": "OK", "results": [{"place_id": "A", "name": "a", "rating": "4.5", "user_ratings_total": 12.0},'
            ' {"place_id": "B", "name": "b", "rating": {"value": 4}, "user_ratings_total": 7}]}')
    rows = [(1, "standard", body), (2, "standard", "{'status': 'OK', 'results': []}")]
    landed = spark.createDataFrame(rows, "response_id long, provider string, body string").selectExpr(
        "*", "'s' AS scope", "'search' AS kind", "1 AS query_no", "1 AS page_no", "CAST(NULL AS STRING) AS request_id",
        "200 AS http_status", "TIMESTAMP '2024-01-01' AS fetched_at")
    hits = [(r["hit_id"], r["rating"], r["rating_count"]) for r in R.search_hits(landed).orderBy("pos").collect()]
    assert hits == [("A", 4.5, 12), ("B", None, 7)]
    rejected = R.rejected_responses(landed).collect()
    assert [(r["response_id"], r["reason"]) for r in rejected] == [(2, "unparseable")]


def test_any_single_json_value_is_valid(spark):
    hit = json.dumps(PLACE_A)
    bodies = ["[]", "null", '"x"', " 7 ", "", "nul", '{"status": "OK", "results": []} <html>', '{"status": "OK"}, {"a": 1}',
              '{"status": "OK", "results": []}] tail', f'{{"status": "BUSY", "status": "OK", "results": [{hit}]}}\n']
    df = _resp(spark, [("s", provider, "search", 1, 1, None, 200, body) for provider in ("standard", "business") for body in bodies])
    rejected = {r["response_id"]: r["reason"] for r in R.rejected_responses(df).collect()}
    assert rejected == {**dict.fromkeys(range(4), "api_status"), **dict.fromkeys((*range(4, 9), *range(14, 19)), "unparseable")}
    assert [(r["response_id"], r["name"]) for r in R.search_hits(df).collect()] == [(9, "Café A")]
