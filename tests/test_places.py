"""Distance joins against all pairs, also at the poles and at longitude 180."""

from __future__ import annotations

import math
import random

from dinerlens.operators.places import (compare_competitors, join_services, match_across_services, resolve_venues,
                                         score_all_services)

HITS = "id string, name string, lat double, lng double, rating double"


def apart(a: tuple, b: tuple) -> float:
    (lat1, lng1), (lat2, lng2) = ((math.radians(x) for x in p) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1, h)))


def test_matches_equal_all_pairs(spark):
    pick = random.Random(5)
    centres = [(0.0, 0.0), (48.8, 2.3), (-33.9, 180.0), (-33.9, -180.0), (90.0, 15.0), (-90.0, -60.0), (67.0, 179.9999)]

    def rows(prefix: str, n: int) -> list:
        found = []
        for i in range(n):
            lat, lng = pick.choice(centres)
            lat += pick.uniform(-0.0012, 0.0012)
            lng += pick.uniform(-0.0012, 0.0012) / max(0.05, math.cos(math.radians(lat)))
            found.append((f"{prefix}{i % (n - 40)}", pick.choice(["Café", " CAFÉ ", "Cafe"]), lat, lng,
                          pick.choice([None, 3.0, 4.5])))
        return [*found, (None, "Café", 0.0, 0.0, 1.0), ("", "Café", 0.0, 0.0, 1.0), (f"{prefix}0", "", 0.0, 0.0, 1.0),
                (f"{prefix}0", "Café", None, 0.0, 1.0), (f"{prefix}0", "Café", float("nan"), 0.0, 1.0)]

    places, businesses = rows("p", 300), rows("b", 300)

    def usable(r: tuple) -> bool:
        return bool(r[0] and r[1]) and r[2] is not None and abs(r[2]) <= 90 and abs(r[3]) <= 180

    places_ok, businesses_ok = [r for r in places if usable(r)], [r for r in businesses if usable(r)]
    want: dict = {}
    for p in places_ok:
        for b in businesses_ok:
            if p[1].strip().lower() == b[1].strip().lower() and (d := apart(p[2:4], b[2:4])) <= 100:
                want[p[0], b[0]] = min(d, want.get((p[0], b[0]), 1000))

    def mean(hits: list, venue: str) -> float | None:
        stars = [r[4] for r in hits if r[0] == venue and r[4] is not None]
        return sum(stars) / len(stars) if stars else None

    got = match_across_services(spark.createDataFrame(places, HITS), spark.createDataFrame(businesses, HITS)).collect()
    assert {(r["place_id"], r["business_id"]): r["distance_m"] for r in got} == {k: round(d) for k, d in want.items()}
    assert len(want) > 100
    for r in got:
        assert r["place_rating"] == mean(places_ok, r["place_id"])
        assert r["business_rating"] == mean(businesses_ok, r["business_id"])


def test_competitors_equal_all_pairs(spark):
    pick = random.Random(7)
    rows = [(f"v{i}", "x", pick.choice([None, 3.0, 4.0, 4.5]), pick.choice([None, 0, 2]),
             *((10.0, 180.0) if i % 3 else (10.0 + pick.uniform(-0.01, 0.01), pick.choice([-180, 180]) * (1 - pick.random() / 2e4))))
            for i in range(240)]
    got = compare_competitors(spark.createDataFrame(
        rows, "place_id string, name string, rating double, price_level long, latitude double, longitude double").withColumnsRenamed(
        {"latitude": "lat", "longitude": "lng"})).collect()
    assert len(got) == len(rows)
    by_id = {r[0]: r for r in rows}
    for r in got:
        own = by_id[r["place_id"]]
        near = [o for o in rows if o[0] != own[0] and o[3] == own[3] and apart(o[4:], own[4:]) <= 1000]
        stars = [o[2] for o in near if o[2] is not None]
        assert r["competitors"] == len(near)
        assert (r["competitors_rating"] is None) == (not stars)
        assert not stars or math.isclose(r["competitors_rating"], sum(stars) / len(stars))
        assert r["better"] == (None if own[2] is None else sum(s > own[2] for s in stars))


def resolved_by_hand(rows: list) -> dict:
    """Venue by venue: start from a listing and follow all links."""
    listings = list(dict.fromkeys(rows))

    def linked(a: tuple, b: tuple) -> bool:
        if a[0] and a[0] == b[0]:
            return True
        named = all(x[1] and x[1].strip() and x[2] is not None and x[3] is not None and abs(x[2]) <= 90 and abs(x[3]) <= 180
                    for x in (a, b))
        return named and a[1].strip().lower() == b[1].strip().lower() and apart(a[2:], b[2:]) <= 100

    result: dict = {}
    for start in listings:
        if start in result:
            continue
        venue, todo = {start}, [start]
        while todo:
            at = todo.pop()
            new = {x for x in listings if x not in venue and linked(at, x)}
            venue |= new
            todo += new
        ids = sorted({x[0] for x in venue if x[0]})
        for x in venue:
            result[x] = (rows.count(x), sum(rows.count(y) for y in venue), len(ids), ids[0] if ids else None)
    return result


def test_listings_are_resolved_through_chains(spark):
    pick = random.Random(8)
    # A chain of places 80 m apart, so its ends are only linked through the others.
    rows = [(None, "Chain", 40.0 + i * 0.00072, 5.0) for i in range(30)] + [("z", "Chain", 40.0, 5.0), ("a", "Other", 1.0, 1.0)]
    rows += [(pick.choice([None, "", *"bcdefghijk"]), pick.choice(["One", " one", "Two", None, " "]),
              pick.choice([None, 95.0, 50.0]) if i % 9 == 0 else 50.0 + pick.uniform(0, 0.01), 7.0 + pick.uniform(0, 0.005))
             for i in range(120)]
    rows += rows[:40]
    got = resolve_venues(spark.createDataFrame(rows, "place_id string, name string, latitude double, longitude double")).collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in got} == resolved_by_hand(rows)
    assert len(got) == len(set(rows))


def test_venues_of_all_services(spark):
    matches = spark.createDataFrame([("p1", "b1", 50), ("p2", "b1", 20), ("p0", "b1", 20), ("gone", "b2", 1)],
                                    "place_id string, business_id string, distance_m long")
    ids = [spark.createDataFrame([(i,) for i in some], "id string") for some in (["p0", "p1", "p2", "p1", "", None], ["b1", "b2"])]
    members = join_services(matches, *ids)
    hits = spark.createDataFrame([("place", "p0", "Café", 4.0), ("place", "p0", "Café", None), ("business", "b2", "Bar", 3.0)],
                                 "service string, id string, name string, rating double")
    reviews = spark.createDataFrame([
        ("place", "p0", "Ann", "good", None, 4), ("business", "b1", "Ann", "good", "", 5), ("business", "b1", None, "bad", "1", 1),
        ("business", "b1", "Bob", "bad", "1", 0), ("business", "lost", "Bob", "bad", "1", 1)],
        "service string, id string, author string, text string, time string, rating long")
    got = {r["venue_id"]: tuple(r)[2:9] for r in score_all_services(members, hits, reviews).collect()}
    assert got == {"p0": ("Café", ["b1"], 4.0, 2, 3.0, 50.0, 50.0), "p1": (None, [], 0.0, 0, None, 0.0, 0.0),
                   "p2": (None, [], 0.0, 0, None, 0.0, 0.0), "b2": ("Bar", [], 3.0, 0, None, 0.0, 0.0)}
