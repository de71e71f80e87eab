"""Label rules of staging and scoring as Column expressions.

Each band rule is tested top-down and the first match wins; a NULL input
falls through to the last label, so no label or flag is ever NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rating_category(rating: Column) -> Column:
    """Venue rating band: Excellent, Very Good, Good, Average, Poor, Not Rated."""
    return (
        F.when(rating >= 4.5, "Excellent")
        .when(rating >= 4.0, "Very Good")
        .when(rating >= 3.5, "Good")
        .when(rating >= 3.0, "Average")
        .when(rating > 0, "Poor")
        .otherwise("Not Rated")
    )


def price_category(level: Column) -> Column:
    """Price level 1-4 as text; anything else (0 and NULL too) is Not Specified."""
    return (
        F.when(level == 1, "Budget")
        .when(level == 2, "Moderate")
        .when(level == 3, "Expensive")
        .when(level == 4, "Very Expensive")
        .otherwise("Not Specified")
    )


def business_category(text: Column) -> Column:
    """Case-sensitive substring test on a venue's type text."""
    return (
        F.when(text.contains("restaurant"), "Restaurant")
        .when(text.contains("bar"), "Bar")
        .when(text.contains("food"), "Food")
        .otherwise("Other")
    )


def has_opening_hours(text: Column) -> Column:
    """Opening hours are known when the text is present and not an empty list."""
    return F.coalesce(text.isNotNull() & (text != "[]"), F.lit(False))


def is_highly_rated(rating: Column, count: Column) -> Column:
    """Rated 4.0 or more by at least 100 people; never NULL."""
    return F.coalesce((rating >= 4.0) & (count >= 100), F.lit(False))


def popularity_level(count: Column) -> Column:
    """Popularity band from the number of ratings."""
    return (
        F.when(count >= 500, "Very Popular")
        .when(count >= 100, "Popular")
        .when(count >= 20, "Well Known")
        .otherwise("Lesser Known")
    )


def sentiment_category(rating: Column) -> Column:
    """Five-step sentiment read from the star rating."""
    return (
        F.when(rating >= 5, "Excellent")
        .when(rating >= 4, "Positive")
        .when(rating >= 3, "Neutral")
        .when(rating >= 2, "Negative")
        .otherwise("Very Negative")
    )


def sentiment_simple(rating: Column) -> Column:
    """Three-step sentiment: 4 and up Positive, exactly 3 Neutral, else Negative."""
    return F.when(rating >= 4, "Positive").when(rating == 3, "Neutral").otherwise("Negative")


def review_length_category(length: Column) -> Column:
    """Length band of a review in characters."""
    return (
        F.when(length > 200, "Detailed")
        .when(length > 50, "Medium")
        .when(length > 0, "Short")
        .otherwise("Empty")
    )


# Substrings of the relative time text that give the review age, in the
# order they are tested; the bilingual variant also reads French.
AGE_STEPS_ENGLISH = (
    (("day",), "Recent"),
    (("week",), "This Week"),
    (("month",), "This Month"),
    (("year",), "This Year"),
)
AGE_STEPS_BILINGUAL = (
    (("jour", "day"), "Recent"),
    (("semaine", "week"), "This Week"),
    (("mois", "month"), "This Month"),
    (("an", "year"), "This Year"),
)


def review_age_category(text: Column, bilingual: bool = False) -> Column:
    """Case-sensitive substring test on the relative time text; else Old."""
    steps = AGE_STEPS_BILINGUAL if bilingual else AGE_STEPS_ENGLISH
    expr = None
    for words, label in steps:
        cond = None
        for w in words:
            term = text.contains(w)
            cond = term if cond is None else (cond | term)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("Old")


def is_extreme_rating(rating: Column) -> Column:
    """One or five stars."""
    return F.coalesce(rating.isin(1, 5), F.lit(False))


def restaurant_tier(rating: Column, positive_pct: Column) -> Column:
    """Tier from the venue rating and its positive review share."""
    return (
        F.when((rating >= 4.5) & (positive_pct >= 80), "Premium")
        .when((rating >= 4.0) & (positive_pct >= 70), "Excellent")
        .when((rating >= 3.5) & (positive_pct >= 60), "Very Good")
        .when(rating >= 3.0, "Good")
        .otherwise("Average")
    )


def recommendation(rating: Column, positive_pct: Column, reviews: Column) -> Column:
    """Recommendation from rating, positive share and the number of reviews."""
    return (
        F.when((rating >= 4.0) & (positive_pct >= 75) & (reviews >= 3), "Highly Recommended")
        .when((rating >= 3.5) & (positive_pct >= 60), "Recommended")
        .when(rating >= 3.0, "Average")
        .otherwise("Not Recommended")
    )
