"""Snapshot loading, run history and refresh jobs against their plain-SQL statements."""

from __future__ import annotations

import pytest
from dinerlens.plans import jobs


def test_reports_fall_back_from_mart_to_raw_rows(spark, sf001, odd):
    jobs.daily_refresh(spark, odd)
    got = jobs.read_with_fallback(spark, odd)
    assert {tuple(r) for r in got.select("entity", "origin").distinct().collect()} == {("venue", "mart"), ("review", "mart")}
    assert got.where("entity = 'review'").count() == jobs.stage_reviews(spark, odd).count()
    spark.sql(f"DROP TABLE IF EXISTS {jobs.mart_table(sf001)}")
    raw = jobs.read_with_fallback(spark, sf001)
    assert {r["origin"] for r in raw.select("origin").distinct().collect()} == {"raw"}
    assert raw.where("entity = 'venue'").count() == spark.read.parquet(f"{sf001}/restaurants.parquet").count()
