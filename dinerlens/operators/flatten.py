"""Flattening nested venue records into the snapshot layouts.

Three layouts exist. *Standard* fills missing text with ``''`` and counts
with 0 and keeps the opening hours as JSON text. *Sampled* keeps missing
values NULL except the rating count and the type list. *Business* lifts the
address, coordinates and category titles. ``at`` is the run's collection
time as a Column (a literal or a per-scope value).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STANDARD_SOURCE = "google_places"
SAMPLED_SOURCE = "google_places_diverse"


def _s(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def _types_text(types: Column) -> Column:
    return F.coalesce(F.array_join(types, ", "), F.lit(""))


def _first_or_empty(arr: Column) -> Column:
    return F.coalesce(F.try_element_at(arr, F.lit(1)), F.lit(""))


def flatten_places(overlaid: DataFrame, at: Column) -> DataFrame:
    """Standard venue rows: ``''`` and 0 defaults, joined types, hours as JSON text."""
    return overlaid.select(
        "scope",
        "rank",
        "place_id",
        _s(F.col("name")).alias("name"),
        F.coalesce(F.col("rating"), F.lit(0.0)).alias("rating"),
        F.coalesce(F.col("user_ratings_total"), F.lit(0).cast("long")).alias("user_ratings_total"),
        F.col("price_level").cast("long").alias("price_level"),
        _s(F.col("formatted_address")).alias("formatted_address"),
        _s(F.col("formatted_phone_number")).alias("formatted_phone_number"),
        _s(F.col("website")).alias("website"),
        _types_text(F.col("types")).alias("types"),
        _first_or_empty(F.col("types")).alias("primary_type"),
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
        F.coalesce(F.to_json(F.col("weekday_text")), F.lit("[]")).alias("opening_hours"),
        at.cast("timestamp").alias("collected_at"),
        F.lit(STANDARD_SOURCE).alias("data_source"),
    )


def explode_place_reviews(overlaid: DataFrame, at: Column) -> DataFrame:
    """One standard review row per nested review, with ``''`` and 0 defaults."""
    e = overlaid.select(
        "scope",
        "rank",
        "place_id",
        _s(F.col("name")).alias("restaurant_name"),
        at.cast("timestamp").alias("_collected_at"),
        F.posexplode("reviews").alias("_pos", "r"),
    )
    return e.select(
        "scope",
        "rank",
        (F.col("_pos") + 1).cast("int").alias("review_pos"),
        "place_id",
        "restaurant_name",
        _s(F.col("r.author_name")).alias("author_name"),
        _s(F.col("r.author_url")).alias("author_url"),
        _s(F.col("r.language")).alias("language"),
        _s(F.col("r.profile_photo_url")).alias("profile_photo_url"),
        F.coalesce(F.col("r.rating"), F.lit(0).cast("long")).alias("rating"),
        _s(F.col("r.relative_time_description")).alias("relative_time_description"),
        _s(F.col("r.text")).alias("text"),
        F.coalesce(F.col("r.time"), F.lit(0).cast("long")).alias("time"),
        F.col("_collected_at").alias("collected_at"),
        F.lit(STANDARD_SOURCE).alias("data_source"),
    )


def flatten_sampled_places(replaced: DataFrame, at: Column) -> DataFrame:
    """Sampled venue rows: NULLs stay, except the rating count (0) and types (``''``)."""
    return replaced.select(
        "scope",
        "strategy_no",
        "pick_no",
        "place_id",
        "name",
        "rating",
        F.coalesce(F.col("user_ratings_total"), F.lit(0).cast("long")).alias("user_ratings_total"),
        "formatted_address",
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
        _types_text(F.col("types")).alias("types"),
        F.col("price_level").cast("long").alias("price_level"),
        "formatted_phone_number",
        "website",
        "search_strategy",
        "expected_rating_range",
        at.cast("timestamp").alias("collected_at"),
        F.lit(SAMPLED_SOURCE).alias("data_source"),
    )


def explode_sampled_reviews(replaced: DataFrame, at: Column) -> DataFrame:
    """One sampled review row per nested review, without defaults."""
    e = replaced.select(
        "scope",
        "strategy_no",
        "pick_no",
        "place_id",
        F.col("name").alias("restaurant_name"),
        at.cast("timestamp").alias("_collected_at"),
        F.posexplode("reviews").alias("_pos", "r"),
    )
    return e.select(
        "scope",
        "strategy_no",
        "pick_no",
        (F.col("_pos") + 1).cast("int").alias("review_pos"),
        "place_id",
        "restaurant_name",
        F.col("r.author_name").alias("author_name"),
        F.col("r.rating").alias("rating"),
        F.col("r.text").alias("text"),
        F.col("r.time").alias("time"),
        F.col("r.relative_time_description").alias("relative_time_description"),
        F.lit(SAMPLED_SOURCE).alias("data_source"),
        F.col("_collected_at").alias("collected_at"),
    )


def flatten_businesses(top_rated: DataFrame, at: Column) -> DataFrame:
    """Business rows: ``''``, 0 and false defaults, category titles and address lines joined."""
    b = "business"
    titles = F.transform(F.col(f"{b}.categories"), lambda c: c["title"])
    return top_rated.select(
        "scope",
        "rank",
        _s(F.col(f"{b}.id")).alias("id"),
        _s(F.col(f"{b}.name")).alias("name"),
        F.coalesce(F.col(f"{b}.rating"), F.lit(0.0)).alias("rating"),
        F.coalesce(F.col(f"{b}.review_count"), F.lit(0).cast("long")).alias("review_count"),
        _s(F.col(f"{b}.price")).alias("price"),
        _s(F.col(f"{b}.phone")).alias("phone"),
        F.coalesce(F.col(f"{b}.is_closed"), F.lit(False)).alias("is_closed"),
        F.coalesce(F.array_join(titles, ", "), F.lit("")).alias("categories"),
        _first_or_empty(titles).alias("primary_category"),
        F.coalesce(F.array_join(F.col(f"{b}.location.display_address"), ", "), F.lit("")).alias("address"),
        _s(F.col(f"{b}.location.city")).alias("city"),
        _s(F.col(f"{b}.location.state")).alias("state"),
        _s(F.col(f"{b}.location.zip_code")).alias("zip_code"),
        _s(F.col(f"{b}.location.country")).alias("country"),
        F.col(f"{b}.coordinates.latitude").alias("latitude"),
        F.col(f"{b}.coordinates.longitude").alias("longitude"),
        at.cast("timestamp").alias("collected_at"),
    )


def flatten_business_reviews(tagged: DataFrame, at: Column) -> DataFrame:
    """Business review rows with ``''`` and 0 defaults."""
    return tagged.select(
        "response_id",
        "review_pos",
        _s(F.col("review_id")).alias("review_id"),
        _s(F.col("business_id")).alias("business_id"),
        _s(F.col("business_name")).alias("business_name"),
        _s(F.col("text")).alias("text"),
        F.coalesce(F.col("rating"), F.lit(0).cast("long")).alias("rating"),
        _s(F.col("time_created")).alias("time_created"),
        _s(F.col("url")).alias("url"),
        _s(F.col("user_id")).alias("user_id"),
        _s(F.col("user_name")).alias("user_name"),
        F.coalesce(F.col("user_review_count"), F.lit(0).cast("long")).alias("user_review_count"),
        at.cast("timestamp").alias("collected_at"),
    )
