"""Plan shape and partitioning: no nested loops, no Python in batch plans, stable results."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dinerlens.operators import scoring, staging
from dinerlens.operators.skew import salted_inner_join
from dinerlens.plans import jobs
from tests.compare import normalise, spark_rows
from tests.rows import RESTAURANTS_SCHEMA, REVIEWS_SCHEMA, frame, review, venue


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["matched_reviews", "kpi_summary", "dashboard_enrichment", "quality_report", "search_hits", "run_metrics",
     "merged_search_results", "overlay_details"],
)
def test_batch_plans_have_no_nested_loops_or_python(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"


def test_mart_plan_aggregates_reviews_before_the_join(spark, sf001):
    plan = _plan(jobs._mart(spark, sf001))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "partial_count" in plan


def test_mart_does_not_depend_on_partitioning(spark, sf001):
    from dinerlens.sources.tables import read_table

    r, v = read_table(spark, sf001, "restaurants"), read_table(spark, sf001, "reviews")
    one = scoring.top_restaurants(staging.stage_restaurants(r.coalesce(1)), staging.stage_reviews(v.coalesce(1)))
    many = scoring.top_restaurants(
        staging.stage_restaurants(r.repartition(7)), staging.stage_reviews(v.repartition(13))
    )
    assert normalise(spark_rows(one)) == normalise(spark_rows(many))


ids = st.sampled_from(["P1", "P2", None])
names = st.sampled_from(["a", "b", None])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(venues=st.lists(st.tuples(ids, names), min_size=1, max_size=6),
       reviews=st.lists(st.tuples(ids, names, st.integers(1, 5)), max_size=10))
def test_tagged_key_join_equals_or_join(spark, venues, reviews):
    vrows = [venue(p, n, 4.0, 10, 1, "bar") for p, n in venues]
    rrows = [review(p, n, r, f"u{i}") for i, (p, n, r) in enumerate(reviews)]
    got = scoring.matched_reviews(
        staging.stage_restaurants(frame(spark, vrows, RESTAURANTS_SCHEMA)),
        staging.stage_reviews(frame(spark, rrows, REVIEWS_SCHEMA)),
    ).select("place_id", "restaurant_name", "author_name")
    want = []
    for p, n in venues:
        if n is None:
            continue
        hits = [
            f"u{i}"
            for i, (q, m, _) in enumerate(reviews)
            if (p is not None and q is not None and p == q) or (p is None and q is None and m is not None and n == m)
        ]
        want += [(p, n, h) for h in hits] or [(p, n, None)]
    assert normalise(spark_rows(got)) == normalise(want)


@pytest.mark.parametrize("name,parses", [("search_hits", 2), ("detail_records", 1), ("merged_search_results", 1),
                                         ("overlay_details", 2)])
def test_each_response_body_is_parsed_once(spark, sf001, name, parses):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert plan.count("parseJson(") == parses


def test_repeated_venue_rows_are_joined_once(spark, monkeypatch):
    copies, written, joined = 40, 30, []

    def join(one, *rest):
        joined.append(one.count())
        return salted_inner_join(one, *rest)

    monkeypatch.setattr(scoring, "salted_inner_join", join)
    r = frame(spark, [venue("P1", "a", 4.0, 10, 1, "bar")] * copies + [venue("P2", "b", 4.0, 10, 1, "bar")] * 2,
              RESTAURANTS_SCHEMA)
    v = frame(spark, [review("P1", "a", 5, f"u{i}") for i in range(written)], REVIEWS_SCHEMA)
    pairs = scoring.matched_reviews(staging.stage_restaurants(r), staging.stage_reviews(v), pairs_per_task=4)
    got = {(row.place_id, row.author_name): row["count"] for row in pairs.groupBy("place_id", "author_name").count().collect()}
    assert got == {("P1", f"u{i}"): copies for i in range(written)} | {("P2", None): 2}
    assert joined == [2]


def test_salted_join_equals_plain_join_when_every_key_is_hot(spark, sf001):
    from dinerlens.sources.tables import read_table

    r = staging.stage_restaurants(read_table(spark, sf001, "restaurants"))
    v = staging.stage_reviews(read_table(spark, sf001, "reviews"))
    base = scoring.matched_reviews(r, v)
    salted = scoring.matched_reviews(r, v, pairs_per_task=2)
    assert normalise(spark_rows(base)) == normalise(spark_rows(salted))
    one = r.select("place_id", "restaurant_name").where("place_id is not null")
    many = v.select("place_id", "author_name", "rating").where("place_id is not null")
    plain = one.join(many, ["place_id"], "inner")
    split = salted_inner_join(one, many, ["place_id"], rows_per_task=1)
    assert normalise(spark_rows(plain)) == normalise(spark_rows(split.select(*plain.columns)))
