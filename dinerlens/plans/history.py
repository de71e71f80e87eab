"""Lasting tables over all landed snapshots, to which new snapshots are merged as they land.

Each stored state also lists the files that are merged into it, in rows of the same table, so both change at once.
Merging a file again changes nothing. If a merged file was touched or dropped since, the state is built anew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlens.operators import history, staging
from dinerlens.operators.scoring import KEY_TAG, KEY_VALUE, with_match_key
from dinerlens.sources.warehouse import current_table, materialize, replace_table

FILE = ["merged_path", "merged_at"]


def _files(catalog: DataFrame) -> DataFrame:
    return catalog.select(F.col("path").alias("merged_path"), F.col("modified_at").alias("merged_at"))


def _stored(name: str, files: DataFrame) -> tuple[DataFrame | None, DataFrame]:
    """The state stored as ``name``, if it is still good, and the files that it lacks."""
    spark = files.sparkSession
    if not spark.catalog.tableExists(name):
        return None, files
    stored = current_table(spark, name)
    merged = stored.where(F.col("merged_path").isNotNull()).select(*FILE)
    if not merged.join(files, FILE, "left_anti").isEmpty():
        return None, files
    return stored.where(F.col("merged_path").isNull()).drop(*FILE), files.join(merged, FILE, "left_anti")


def _landed(rows: DataFrame, files: DataFrame) -> DataFrame:
    return rows.join(files, F.col("snapshot") == F.col("merged_path"))


def _merge(old: DataFrame | None, new: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    return new if old is None else merge(old.unionByName(new))


def _save(state: DataFrame, files: DataFrame, name: str) -> DataFrame:
    table, _ = replace_table(state.unionByName(files, allowMissingColumns=True), name)
    return table.where(F.col("merged_path").isNull()).drop(*FILE)


def merge_venue_history(catalog: DataFrame, restaurants: DataFrame, name: str) -> DataFrame:
    """Merge the snapshots in ``catalog`` that table ``name`` lacks into it; return the history of all venues."""
    files = _files(catalog)
    old, fresh = _stored(name, files)
    if old is None or not fresh.isEmpty():
        new = history.venue_state(_landed(restaurants, fresh), *FILE)
        old = _save(_merge(old, new, history.merge_venue_states), files, name)
    return history.venue_history(old)


def merge_lasting_mart(catalog: DataFrame, restaurants: DataFrame, reviews: DataFrame, name: str) -> DataFrame:
    """Merge the snapshots in ``catalog`` that the mart ``name`` lacks into it; return the mart.

    Only venues that the new snapshots name, or have reviews of, are scored again. The states of venues and reviews are
    stored after the mart: a run that breaks off in between is simply repeated.
    """
    spark, files = catalog.sparkSession, _files(catalog)
    names = {"venues": f"{name}_venues", "reviews": f"{name}_reviews"}
    old_venues, fresh_venues = _stored(names["venues"], files)
    old_reviews, fresh_reviews = _stored(names["reviews"], files)
    whole = old_venues is None or old_reviews is None or not spark.catalog.tableExists(name)
    if whole:
        old_venues, old_reviews, fresh_venues, fresh_reviews = None, None, files, files
    elif fresh_venues.isEmpty() and fresh_reviews.isEmpty():
        return current_table(spark, name)

    new_venues, _ = materialize(history.venue_state(_landed(restaurants, fresh_venues), *FILE), "new-venues")
    new_reviews, _ = materialize(history.review_state(staging.stage_reviews(_landed(reviews, fresh_reviews))), "new-reviews")
    venues, _ = materialize(_merge(old_venues, new_venues, history.merge_venue_states), "venue-states")
    seen, _ = materialize(_merge(old_reviews, new_reviews, history.merge_review_states), "review-states")
    if whole:
        mart = history.score_history(venues, seen)
    else:
        # A venue's rows match reviews by one key, so the keys of new rows tell which venues to score.
        keys = [KEY_TAG, KEY_VALUE]
        touched, _ = materialize(with_match_key(new_venues, name_col="key_name").select(*keys).unionByName(
            with_match_key(new_reviews).select(*keys)).distinct(), "touched-venues")
        scored = history.score_history(
            with_match_key(venues, name_col="key_name").join(touched, keys, "left_semi").drop(*keys),
            with_match_key(seen).join(touched, keys, "left_semi").drop(*keys))
        kept = with_match_key(current_table(spark, name)).join(touched, keys, "left_anti").drop(*keys)
        mart = kept.unionByName(scored)
    table, _ = replace_table(mart, name)
    _save(venues, files, names["venues"])
    _save(seen, files, names["reviews"])
    return table
