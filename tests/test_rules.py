"""Hand-worked cases for the scoring rules, label bands and the checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dinerlens.operators import quality, scoring, staging
from tests.rows import RESTAURANTS_SCHEMA, REVIEWS_SCHEMA, frame, review, venue


@pytest.fixture(scope="module")
def tables(spark):
    venues = [
        venue("P1", "Alpha", 4.5, 500, 4, "restaurant, food"),
        venue("P2", "Bravo", 4.0, 100, 2, "bar, restaurant"),
        venue(None, "Charlie", 3.5, 20, 1, "bar"),
        venue("P4", "Delta", 3.0, 19, 0, "food, store"),
        venue("P5", "Echo", None, None, None, None),
        venue("P6", None, 5.0, 900, 3, "restaurant"),
        venue("P7", "Golf", 2.9, 99, 3, "lodging"),
        venue("P7", "Golf", 2.9, 99, 3, "lodging"),
    ]
    reviews = []
    spec = {
        ("P1", "Alpha"): [5, 5, 4, 4, 1],
        ("P2", "Bravo"): [5, 4, 4, 3, 0, None],
        (None, "Charlie"): [5, 4, 2],
        ("P4", "Delta"): [4, 3, 2, 1],
        ("P7", "Golf"): [5, 3, 1],
    }
    for (pid, name), ratings in spec.items():
        for i, r in enumerate(ratings):
            reviews.append(review(pid, name, r, f"{name} author {i}"))
    # A review whose id matches no venue; its name is an id-less venue's name.
    reviews.append(review("P3", "Charlie", 1, "orphan"))
    return frame(spark, venues, RESTAURANTS_SCHEMA), frame(spark, reviews, REVIEWS_SCHEMA)


def _by_name(df, cols):
    return {r["restaurant_name"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_mart_hand_worked(tables):
    r, v = tables
    mart = scoring.top_restaurants(staging.stage_restaurants(r), staging.stage_reviews(v))
    cols = [
        "reviews_collected",
        "avg_review_rating",
        "positive_sentiment_pct",
        "negative_sentiment_pct",
        "quality_score",
        "restaurant_tier",
        "recommendation",
    ]
    got = _by_name(mart, cols)
    assert got == {
        "Alpha": (5, 3.8, 80.0, 20.0, 92.5, "Premium", "Highly Recommended"),
        "Bravo": (4, 4.0, 75.0, 0.0, 78.8, "Excellent", "Highly Recommended"),
        "Charlie": (3, 3.67, 66.7, 33.3, 69.2, "Very Good", "Recommended"),
        "Golf": (6, 3.0, 33.3, 33.3, 56.8, "Average", "Not Recommended"),
        "Delta": (4, 2.5, 25.0, 50.0, 51.3, "Good", "Average"),
        "Echo": (0, None, 0.0, 0.0, 0.0, "Average", "Not Recommended"),
    }
    order = [row["restaurant_name"] for row in mart.collect()]
    assert order == ["Alpha", "Bravo", "Charlie", "Golf", "Delta", "Echo"]


def test_strict_mart_drops_id_less_venues(tables):
    r, v = tables
    mart = scoring.top_restaurants(
        staging.stage_restaurants(r, strict=True), staging.stage_reviews(v, strict=True)
    )
    assert sorted(_by_name(mart, ["reviews_collected"])) == ["Alpha", "Bravo", "Delta", "Echo", "Golf"]


def test_fallback_enrichment_hand_worked(tables):
    r, v = tables
    out = scoring.dashboard_enrichment(r, v).collect()
    got = {}
    for row in out:
        got.setdefault(row["name"], []).append(
            (row["reviews_collected"], row["positive_sentiment_pct"], row["quality_score"])
        )
    assert got["Bravo"] == [(5, 60.0, 80.0)]
    assert got["Delta"] == [(4, 25.0, 51.2)]
    assert got["Echo"] == [(0, 0.0, None)]
    assert got[None] == [(0, 0.0, 75.0)]
    assert got["Golf"] == [(3, 33.3, 51.8), (3, 33.3, 51.8)]
    assert got["Charlie"] == [(3, 66.7, 69.2)]


def test_matched_reviews_never_match_an_id_to_a_name(tables):
    r, v = tables
    pairs = scoring.matched_reviews(staging.stage_restaurants(r), staging.stage_reviews(v))
    assert pairs.where(F.col("author_name") == "orphan").count() == 0
    echo = pairs.where(F.col("restaurant_name") == "Echo").collect()
    assert len(echo) == 1 and echo[0]["author_name"] is None
    assert pairs.where(F.col("restaurant_name") == "Golf").count() == 6


def test_check_counts_hand_worked(tables):
    r, v = tables
    sr, sv = staging.stage_restaurants(r), staging.stage_reviews(v)
    models = {"stg_restaurants": sr, "stg_reviews": sv, "mart": scoring.top_restaurants(sr, sv, order=False)}
    report = {row["check_name"]: row["failures"] for row in quality.quality_report(models).collect()}
    assert len(report) == 36
    assert report["not_null:stg_restaurants:place_id"] == 1
    assert report["unique:stg_restaurants:place_id"] == 1
    assert report["not_null:stg_reviews:place_id"] == 3
    assert report["relationship:stg_reviews:place_id"] == 1
    assert report["not_null:mart:place_id"] == 1
    assert report["unique:mart:place_id"] == 0
    assert report["column_type:stg_reviews:review_length"] == 0


LENGTH_CASES = [(0, "Empty"), (1, "Short"), (49, "Short"), (50, "Short"), (51, "Medium"), (200, "Medium"),
                (201, "Detailed")]


def test_review_length_bands_and_detail_flag(spark):
    rows = [review("P1", "A", 4, f"a{n}", text="x" * n) for n, _ in LENGTH_CASES]
    rows.append(review("P1", "A", 4, "null text", text=None))
    out = {
        r["author_name"]: (r["review_length"], r["review_length_category"], r["is_detailed_review"])
        for r in staging.stage_reviews(frame(spark, rows, REVIEWS_SCHEMA)).collect()
    }
    for n, band in LENGTH_CASES:
        assert out[f"a{n}"] == (n, band, n >= 50)
    assert out["null text"] == (0, "Empty", False)


def test_keyword_and_topic_flags_are_plain_substrings(spark):
    texts = {
        "badge": "Nice BADGE, great seafood",
        "negation": "not excellent service",
        "null": None,
        # A capital dotted I folds to a plain i, as a simple case mapping does.
        "dotted": "SERVİCE WAS GREAT",
    }
    rows = [review("P1", "A", 4, k, text=t) for k, t in texts.items()]
    out = {
        r["author_name"]: (
            r["contains_positive_keywords"],
            r["contains_negative_keywords"],
            r["mentions_service"],
            r["mentions_food"],
        )
        for r in staging.stage_reviews(frame(spark, rows, REVIEWS_SCHEMA)).collect()
    }
    assert out["badge"] == (False, True, False, True)
    assert out["negation"] == (True, False, True, False)
    assert out["null"] == (False, False, False, False)
    assert out["dotted"] == (False, False, True, False)


AGE_CASES = [
    ("2 days ago", "Recent", "Recent"),
    ("in the last week", "This Week", "This Week"),
    ("3 years ago", "This Year", "This Year"),
    (None, "Old", "Old"),
    ("il y a 2 mois", "Old", "This Month"),
    ("an hour ago", "Old", "This Year"),
    ("il y a 3 jours", "Old", "Recent"),
]


@pytest.mark.parametrize("strict", [False, True])
def test_review_age_bands(spark, strict):
    rows = [review("P1", "A", 4, f"r{i}", rel=rel) for i, (rel, _, _) in enumerate(AGE_CASES)]
    out = {
        r["author_name"]: r["review_age_category"]
        for r in staging.stage_reviews(frame(spark, rows, REVIEWS_SCHEMA), strict=strict).collect()
    }
    for i, (_, lenient, bilingual) in enumerate(AGE_CASES):
        assert out[f"r{i}"] == (bilingual if strict else lenient)


def test_ratings_outside_one_to_five_are_dropped(spark):
    rows = [review("P1", "A", r, f"r{r}") for r in (0, 1, 5, 6)] + [review("P1", "A", None, "none")]
    kept = sorted(r["rating"] for r in staging.stage_reviews(frame(spark, rows, REVIEWS_SCHEMA)).collect())
    assert kept == [1, 5]


def test_rating_bands_and_nan(spark):
    ratings = [4.5, 4.49, 4.0, 3.5, 3.0, 0.1, 0.0, None, float("nan")]
    rows = [venue(f"P{i}", f"V{i}", r, 150, 2, "bar") for i, r in enumerate(ratings)]
    out = {
        r["restaurant_name"]: (r["rating"], r["rating_category"], r["is_highly_rated"])
        for r in staging.stage_restaurants(frame(spark, rows, RESTAURANTS_SCHEMA)).collect()
    }
    assert out["V0"] == (4.5, "Excellent", True)
    assert out["V1"] == (4.49, "Very Good", True)
    assert out["V3"] == (3.5, "Good", False)
    assert out["V5"] == (0.1, "Poor", False)
    assert out["V6"] == (0.0, "Not Rated", False)
    assert out["V7"] == (0.0, "Not Rated", False)
    assert out["V8"] == (0.0, "Not Rated", False)


def test_popularity_and_price_bands(spark):
    rows = [venue(f"P{c}", f"V{c}", 4.0, c, p, "x") for c, p in [(500, 1), (499, 2), (100, 3), (99, 4), (20, 0),
                                                                  (19, None), (None, 5)]]
    out = {
        r["restaurant_name"]: (r["popularity_level"], r["price_category"], r["total_reviews_count"])
        for r in staging.stage_restaurants(frame(spark, rows, RESTAURANTS_SCHEMA)).collect()
    }
    assert out["V500"] == ("Very Popular", "Budget", 500)
    assert out["V499"] == ("Popular", "Moderate", 499)
    assert out["V100"] == ("Popular", "Expensive", 100)
    assert out["V99"] == ("Well Known", "Very Expensive", 99)
    assert out["V20"] == ("Well Known", "Not Specified", 20)
    assert out["V19"] == ("Lesser Known", "Not Specified", 19)
    assert out["VNone"] == ("Lesser Known", "Not Specified", 0)


def test_fallback_enrichment_by_name(tables):
    r, v = tables
    out = {}
    for row in scoring.dashboard_enrichment(r, v, key="name").collect():
        out.setdefault(row["name"], []).append(row["reviews_collected"])
    # By name, the id-bearing review named Charlie joins Charlie's group.
    assert out["Charlie"] == [4]
    assert out["Bravo"] == [5]
    assert out[None] == [0]


def test_search_by_name_ignores_case_but_not_accents(spark):
    from dinerlens.operators import reports

    names = ["Café Uno", "LE CAFÉ", "Cafe Due", "Netcafés", "100% Bar", "100 Bar", "a_b", "axb", None, "Café Uno"]
    mart = spark.createDataFrame([(n,) for n in names], "restaurant_name string")

    def found(text):
        return sorted(r[0] for r in reports.search_by_name(mart, text).collect())

    assert found("café") == ["Café Uno", "Café Uno", "LE CAFÉ", "Netcafés"]
    assert found("0% b") == ["100% Bar"]
    assert found("A_B") == ["a_b"]
    assert len(found("")) == 9


def test_browse_filters_labels_and_counts(tables):
    from dinerlens.operators import reports

    r, v = tables
    mart = scoring.top_restaurants(staging.stage_restaurants(r), staging.stage_reviews(v), order=False)
    table = reports.browse(mart, tier="Premium", min_rating=4.0)
    assert table.columns == ["Restaurant", "Rating", "Quality Score", "Positive Sentiment (%)", "Review Count",
                             "Recommendation"]
    assert [row["Restaurant"] for row in table.collect()] == ["Alpha"]
    counts = reports.browse_counts(mart, min_rating=3.5).first()
    assert (counts["shown"], counts["total"]) == (3, 6)
