"""Builders for small raw tables with the warehouse's column layout."""

from __future__ import annotations

RESTAURANTS_SCHEMA = (
    "place_id string, name string, rating double, user_ratings_total bigint, price_level bigint, "
    "formatted_address string, formatted_phone_number string, website string, types string, primary_type string, "
    "latitude double, longitude double, opening_hours string, search_strategy string, expected_rating_range string, "
    "collected_at string, data_source string, snapshot string"
)

REVIEWS_SCHEMA = (
    "place_id string, restaurant_name string, author_name string, author_url string, language string, "
    "profile_photo_url string, rating bigint, relative_time_description string, text string, time bigint, "
    "collected_at string, data_source string, snapshot string"
)


def venue(place_id, name, rating, count, price, types, **extra):
    row = {
        "place_id": place_id,
        "name": name,
        "rating": rating,
        "user_ratings_total": count,
        "price_level": price,
        "formatted_address": f"{name} street",
        "formatted_phone_number": None,
        "website": None,
        "types": types,
        "primary_type": types.split(", ")[0] if types else None,
        "latitude": 48.8,
        "longitude": 2.3,
        "opening_hours": "[]",
        "search_strategy": None,
        "expected_rating_range": None,
        "collected_at": "2024-02-01T08:00:00",
        "data_source": "google_places",
        "snapshot": "s1",
    }
    row.update(extra)
    return row


def review(place_id, name, rating, author, text="ok", rel="2 days ago", **extra):
    row = {
        "place_id": place_id,
        "restaurant_name": name,
        "author_name": author,
        "author_url": None,
        "language": "en",
        "profile_photo_url": None,
        "rating": rating,
        "relative_time_description": rel,
        "text": text,
        "time": 1700000000,
        "collected_at": "2024-02-01 08:00:00",
        "data_source": "google_places",
        "snapshot": "s1",
    }
    row.update(extra)
    return row


def frame(spark, rows, schema):
    cols = [c.split()[0] for c in schema.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)
