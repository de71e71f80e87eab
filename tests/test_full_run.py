"""The run over all cities: scopes never touch each other, and files keep every row."""

from __future__ import annotations

from pyspark.sql import functions as F

from dinerlens.operators import quality, scoring, staging
from dinerlens.plans import collection, jobs, refresh
from dinerlens.sources.tables import read_table
from tests.compare import normalise, spark_rows


def _one_by_one(spark, root: str) -> list:
    """Each scope's mart from its own rows alone, without files."""
    responses, strategies = read_table(spark, root, "responses"), read_table(spark, root, "search_strategies")
    rows = []
    for provider, run in (("standard", collection.standard_run(responses, materialized=True)),
                          ("sampled", collection.sampled_run(responses, strategies, materialized=True))):
        lacking = [c for c in ("website", "formatted_phone_number", "opening_hours", "primary_type")
                   if c not in run.restaurants.columns]
        venues, reviews = (df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
                                       for c, t in df.dtypes]) for df in (run.restaurants, run.reviews))
        venues = venues.withColumns({c: F.lit(None).cast("string") for c in lacking}).withColumn(
            "collected_at", F.col("collected_at").cast("string"))
        reviews = reviews.withColumn("collected_at", F.col("collected_at").cast("string"))
        for (scope,) in venues.select("scope").distinct().collect():
            mart = scoring.top_restaurants(staging.stage_restaurants(venues.where(F.col("scope") == scope)),
                                           staging.stage_reviews(reviews.where(F.col("scope") == scope)), order=False)
            rows += [(provider, scope, *r) for r in spark_rows(mart)]
    return normalise(rows)


def test_every_scope_is_scored_on_its_own(spark, sf0001):
    got = jobs.collect_and_score(spark, sf0001)
    assert got.columns == ["provider", "scope", *scoring.MART_COLUMNS]
    assert normalise(spark_rows(got)) == _one_by_one(spark, sf0001)


def test_leaving_out_a_scope_changes_no_other(spark, sf0001):
    responses = read_table(spark, sf0001, "responses")
    strategies = read_table(spark, sf0001, "search_strategies")
    whole = normalise(spark_rows(refresh.collect_and_score(responses, strategies)))
    gone = whole[0][1]
    rest = refresh.collect_and_score(responses.where(F.col("scope") != gone), strategies)
    assert normalise(spark_rows(rest)) == [r for r in whole if r[1] != gone]
    assert refresh.collect_and_score(responses.limit(0), strategies).count() == 0


def test_stored_violations_give_the_same_report(spark, odd):
    staged = jobs.stage_restaurants(spark, odd), jobs.stage_reviews(spark, odd)
    mart = scoring.top_restaurants(*staged, order=False)
    models = dict(zip((quality.STG_RESTAURANTS, quality.STG_REVIEWS, quality.MART), (*staged, mart), strict=True))
    got = refresh.run_checks(refresh.Transformed(*staged, mart, 0))
    assert normalise(spark_rows(got)) == normalise(spark_rows(quality.quality_report(models)))
    for check in quality.DECLARED_CHECKS:
        if check.test in ("not_null", "between", "relationship"):
            stored = spark.table(f"violations_{check.model}").where(F.col("check_name") == check.name).drop("check_name")
            assert normalise(spark_rows(stored)) == normalise(spark_rows(quality.violations(check, models)))
