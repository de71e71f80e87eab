"""Venues and reviews over all snapshots, each counted once however often it was collected.

Every snapshot repeats what earlier ones had. A *state* holds what is known of each venue or review so far. States of
different snapshots merge by minima, maxima and sums alone, so they may arrive in any order and are reduced before a
shuffle, also for a venue that holds a tenth of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinerlens.functions import labels as L
from dinerlens.functions.numeric import nan_to_null, round_half_away
from dinerlens.operators.scoring import KEY_TAG, KEY_VALUE, quality_score, with_match_key

SECONDS_A_DAY = 86_400
#: First second of the year 10000, which dates can't show.
END_OF_TIME = 253_402_300_800

REVIEW_KEY = ("place_id", "restaurant_name", "author_name", "text_digest", "review_timestamp")


def review_state(stg_reviews: DataFrame) -> DataFrame:
    """One row per review: its venue, author, text digest and time, and its ``latest`` collection time and rating.

    Venues are named by ``place_id`` or, without one, by ``restaurant_name``. Rows with neither, and rows whose time is
    missing, not positive or beyond the year 9999, are left out. Texts are compared by a digest, so they aren't shuffled.
    """
    time = F.col("review_timestamp")
    named = F.col("place_id").isNotNull() | F.col("restaurant_name").isNotNull()
    return merge_review_states(stg_reviews.where(named & (time > 0) & (time < END_OF_TIME)).select(
        "place_id", F.when(F.col("place_id").isNull(), F.col("restaurant_name")).alias("restaurant_name"), "author_name",
        F.unhex(F.md5("review_text")).alias("text_digest"), "review_timestamp",
        F.struct("collected_at", "rating").alias("latest")))


def merge_review_states(states: DataFrame) -> DataFrame:
    """The latest rating of each review counts; of several at that time, the highest."""
    return states.groupBy(*REVIEW_KEY).agg(F.max("latest").alias("latest"))


def _share(count: Column, whole: Column) -> Column:
    return count.cast("double") * F.lit(100.0) / whole


def sentiment_trends(stg_reviews: DataFrame) -> DataFrame:
    """Reviews, sentiment shares, mean stars and the change of the positive share per venue and UTC month.

    Months without a review have no row, so ``positive_change`` compares with the last month that has one.
    """
    day = F.floor(F.col("review_timestamp") / SECONDS_A_DAY).cast("int")
    month = F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), day), "month")
    simple = L.sentiment_simple(F.col("latest.rating"))
    months = review_state(stg_reviews).groupBy("place_id", "restaurant_name", month.alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(simple == "Positive").alias("_positive"),
        F.count_if(simple == "Negative").alias("_negative"), F.avg("latest.rating").alias("avg_rating"))
    months = months.select("place_id", "restaurant_name", "month", "reviews",
                           _share(F.col("_positive"), F.col("reviews")).alias("positive_pct"),
                           _share(F.col("_negative"), F.col("reviews")).alias("negative_pct"), "avg_rating")
    before = F.lag("positive_pct").over(Window.partitionBy("place_id", "restaurant_name").orderBy("month"))
    return months.withColumn("positive_change", F.col("positive_pct") - before)


VENUE_KEY = ("place_id", "key_name", "key_address")


def venue_state(rows: DataFrame, path: str = "path", at: str = "modified_at") -> DataFrame:
    """What the snapshots in ``rows`` tell of each venue; ``path`` and ``at`` name and date a row's snapshot.

    Rows are one venue when their ids are equal or, without an id, when name and address are equal. Rows with neither id
    nor name are left out. Where a snapshot repeats a venue with several values, the greatest counts.
    """
    no_id = F.col("place_id").isNull()
    kept = rows.where(~no_id | F.col("name").isNotNull()).select(
        "place_id", F.when(no_id, F.col("name")).alias("key_name"),
        F.when(no_id, F.col("formatted_address")).alias("key_address"), F.col(at).alias("_at"), F.col(path).alias("_path"),
        "name", "formatted_address", nan_to_null(F.col("rating")).alias("rating"), F.col("user_ratings_total").cast("long"))
    values = ("name", "formatted_address", "rating", "user_ratings_total")
    seen = kept.groupBy(*VENUE_KEY, "_at", "_path").agg(*[F.max(c).alias(c) for c in values])

    def dated(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.struct("_at", "_path", F.col(name).alias("value")))

    return merge_venue_states(seen.select(
        *VENUE_KEY, F.lit(1).cast("long").alias("snapshots"), F.col("_at").alias("first_seen"), F.col("_at").alias("last_seen"),
        dated("rating").alias("first_rating"), *[dated(c).alias(f"last_{c}") for c in values]))


def merge_venue_states(states: DataFrame) -> DataFrame:
    """One state per venue from the states of different snapshots."""
    least, greatest = ("first_seen", "first_rating"), [c for c in states.columns if c.startswith("last_")]
    return states.groupBy(*VENUE_KEY).agg(F.sum("snapshots").alias("snapshots"), *[F.min(c).alias(c) for c in least],
                                          *[F.max(c).alias(c) for c in greatest])


def venue_history(state: DataFrame) -> DataFrame:
    """When each venue was first and last seen, its latest name, address and figures, and how its rating moved."""
    return state.select(
        "place_id", F.col("last_name.value").alias("name"), F.col("last_formatted_address.value").alias("formatted_address"),
        "snapshots", "first_seen", "last_seen", F.col("first_rating.value").alias("first_rating"),
        F.col("last_rating.value").alias("last_rating"),
        (F.col("last_rating.value") - F.col("first_rating.value")).alias("rating_change"),
        F.col("last_user_ratings_total.value").alias("last_ratings_total"))


def score_history(venues: DataFrame, reviews: DataFrame) -> DataFrame:
    """The mart row of each venue state that has a name, from the review states that belong to it.

    Reviews belong to the venue with their id or, without an id, to every id-less venue of that name. They are counted per
    venue before the join.
    """
    simple = L.sentiment_simple(F.col("latest.rating"))
    stats = with_match_key(reviews).groupBy(KEY_TAG, KEY_VALUE).agg(
        F.count(F.lit(1)).alias("_n"), F.avg("latest.rating").alias("_stars"),
        F.count_if(simple == "Positive").alias("_positive"), F.count_if(simple == "Negative").alias("_negative"))
    named = with_match_key(venue_history(venues).where(F.col("name").isNotNull()), name_col="name")
    scored = named.join(stats, [KEY_TAG, KEY_VALUE], "left").select(
        "place_id", F.col("name").alias("restaurant_name"), "formatted_address",
        F.coalesce("last_rating", F.lit(0.0)).alias("rating"),
        F.coalesce("last_ratings_total", F.lit(0).cast("long")).alias("total_reviews_count"),
        F.coalesce("_n", F.lit(0).cast("long")).alias("reviews_collected"),
        round_half_away(F.col("_stars"), 2).alias("avg_review_rating"),
        *[F.coalesce(round_half_away(_share(F.col(c), F.col("_n")), 1), F.lit(0.0)).alias(alias)
          for c, alias in (("_positive", "positive_sentiment_pct"), ("_negative", "negative_sentiment_pct"))])
    rating, positive, count = F.col("rating"), F.col("positive_sentiment_pct"), F.col("reviews_collected")
    return scored.withColumns({"quality_score": quality_score(rating, positive, count),
                               "restaurant_tier": L.restaurant_tier(rating, positive),
                               "recommendation": L.recommendation(rating, positive, count)})
