"""Staging of raw venue and review rows.

Two variants exist. The lenient one is the default: it keeps id-less rows
(sampled collections rarely carry an id), forces contact columns to NULL and
reads review age in English only. The strict one requires ids, passes
contact, type and hours columns through and reads review age in English or
French. Both are single projections with a filter, so they fuse into the
scan's whole-stage code and push their filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlens.functions import labels as L
from dinerlens.functions.numeric import nan_to_null
from dinerlens.functions.text import (
    FOOD_WORDS,
    NEGATIVE_WORDS,
    POSITIVE_WORDS,
    SERVICE_WORDS,
    contains_any,
    fold_lower,
)

STAGED_RESTAURANT_COLUMNS = (
    "place_id",
    "restaurant_name",
    "rating",
    "total_reviews_count",
    "rating_category",
    "price_category",
    "price_level",
    "formatted_address",
    "latitude",
    "longitude",
    "formatted_phone_number",
    "website",
    "types",
    "primary_type",
    "business_category",
    "has_opening_hours",
    "collected_at",
    "data_source",
    "is_highly_rated",
    "popularity_level",
)

STAGED_REVIEW_COLUMNS = (
    "place_id",
    "restaurant_name",
    "author_name",
    "rating",
    "sentiment_category",
    "sentiment_simple",
    "review_text",
    "review_length",
    "review_length_category",
    "review_timestamp",
    "relative_time_description",
    "review_age_category",
    "is_detailed_review",
    "is_extreme_rating",
    "collected_at",
    "data_source",
    "contains_positive_keywords",
    "contains_negative_keywords",
    "mentions_service",
    "mentions_food",
)


def parse_collected_at(c):
    """ISO text with ``T`` or a space, with or without fractions, as a local timestamp."""
    return c.try_cast("timestamp_ntz")


def stage_restaurants(raw: DataFrame, strict: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean and label raw venue rows; repeated rows stay. ``keep`` names further columns to pass through.

    Lenient: drop rows without a name; phone and website are NULL,
    ``primary_type`` repeats ``types`` and hours are unknown. Strict: also
    drop rows without an id and pass phone, website, primary type and hours
    through. Ratings that are NaN count as missing, and missing ratings and
    counts become 0 while the labels read the raw values.
    """
    rating = nan_to_null(F.col("rating"))
    count = F.col("user_ratings_total")
    wanted = F.col("name").isNotNull()
    if strict:
        wanted = wanted & F.col("place_id").isNotNull()
        phone = F.col("formatted_phone_number")
        website = F.col("website")
        primary = F.col("primary_type")
        category_source = F.col("primary_type")
        hours = L.has_opening_hours(F.col("opening_hours"))
    else:
        phone = F.lit(None).cast("string")
        website = F.lit(None).cast("string")
        primary = F.col("types")
        category_source = F.col("types")
        hours = F.lit(False)
    return raw.where(wanted).select(
        *keep,
        F.col("place_id"),
        F.col("name").alias("restaurant_name"),
        F.coalesce(rating, F.lit(0.0)).alias("rating"),
        F.coalesce(count.cast("long"), F.lit(0).cast("long")).alias("total_reviews_count"),
        L.rating_category(rating).alias("rating_category"),
        L.price_category(F.col("price_level")).alias("price_category"),
        F.col("price_level").cast("long").alias("price_level"),
        F.col("formatted_address"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        phone.alias("formatted_phone_number"),
        website.alias("website"),
        F.col("types"),
        primary.alias("primary_type"),
        L.business_category(category_source).alias("business_category"),
        hours.alias("has_opening_hours"),
        parse_collected_at(F.col("collected_at")).alias("collected_at"),
        F.col("data_source"),
        L.is_highly_rated(rating, count).alias("is_highly_rated"),
        L.popularity_level(count).alias("popularity_level"),
    )


def stage_reviews(raw: DataFrame, strict: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean and label raw review rows; repeated rows stay. ``keep`` names further columns to pass through.

    Keeps ratings 1 to 5. Sentiment comes from the star rating; text feeds
    only its length and plain-substring keyword and topic flags. Strict also
    drops id-less rows and reads review age in English or French.
    """
    rating = F.col("rating").cast("long")
    wanted = rating.between(1, 5)
    if strict:
        wanted = wanted & F.col("place_id").isNotNull()
    text = F.coalesce(F.col("text"), F.lit(""))
    length = F.char_length(text).cast("long")
    folded = fold_lower(F.col("text"))
    return raw.where(wanted).select(
        *keep,
        F.col("place_id"),
        F.col("restaurant_name"),
        F.coalesce(F.col("author_name"), F.lit("Anonymous")).alias("author_name"),
        rating.alias("rating"),
        L.sentiment_category(rating).alias("sentiment_category"),
        L.sentiment_simple(rating).alias("sentiment_simple"),
        text.alias("review_text"),
        length.alias("review_length"),
        L.review_length_category(length).alias("review_length_category"),
        F.col("time").cast("long").alias("review_timestamp"),
        F.col("relative_time_description"),
        L.review_age_category(F.col("relative_time_description"), bilingual=strict).alias(
            "review_age_category"
        ),
        (length >= 50).alias("is_detailed_review"),
        L.is_extreme_rating(rating).alias("is_extreme_rating"),
        parse_collected_at(F.col("collected_at")).alias("collected_at"),
        F.col("data_source"),
        contains_any(folded, POSITIVE_WORDS).alias("contains_positive_keywords"),
        contains_any(folded, NEGATIVE_WORDS).alias("contains_negative_keywords"),
        contains_any(folded, SERVICE_WORDS).alias("mentions_service"),
        contains_any(folded, FOOD_WORDS).alias("mentions_food"),
    )
