"""Column-level building blocks: rounding, label rules and text flags."""

from dinerlens.functions.numeric import (
    nan_to_null,
    round_half_away,
    round_half_even_float,
    share_half_even,
)
from dinerlens.functions.labels import (
    business_category,
    has_opening_hours,
    is_extreme_rating,
    is_highly_rated,
    popularity_level,
    price_category,
    rating_category,
    recommendation,
    restaurant_tier,
    review_age_category,
    review_length_category,
    sentiment_category,
    sentiment_simple,
)
from dinerlens.functions.text import (
    FOOD_WORDS,
    NEGATIVE_WORDS,
    POSITIVE_WORDS,
    SERVICE_WORDS,
    contains_any,
    fold_lower,
)

__all__ = [
    "nan_to_null",
    "round_half_away",
    "round_half_even_float",
    "share_half_even",
    "business_category",
    "has_opening_hours",
    "is_extreme_rating",
    "is_highly_rated",
    "popularity_level",
    "price_category",
    "rating_category",
    "recommendation",
    "restaurant_tier",
    "review_age_category",
    "review_length_category",
    "sentiment_category",
    "sentiment_simple",
    "FOOD_WORDS",
    "NEGATIVE_WORDS",
    "POSITIVE_WORDS",
    "SERVICE_WORDS",
    "contains_any",
    "fold_lower",
]
