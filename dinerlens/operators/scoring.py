"""Matching reviews to venues and scoring each venue.

A review belongs to a venue when both ids are present and equal, or when
both ids are missing and the names are equal; an id on one side only never
matches. Written as an OR condition this is a nested-loop join, so both
sides carry one tagged key instead: ``(1, place_id)`` when the id is present,
else ``(2, name)``. Equality on the pair is exactly the OR rule and plans as
a hash-partitioned equi-join.

The mart aggregates reviews per key *before* joining. Partial aggregation
collapses a popular venue's reviews on the map side, so a venue holding a
large share of all reviews never lands in one task. Venue rows are grouped on
the 14 mart columns first as well; ``m`` identical venue rows multiply every
pair count by ``m`` (as grouping after the join would) while means and
shares stay the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlens.functions import labels as L
from dinerlens.operators.skew import DEFAULT_ROWS_PER_TASK, key_counts, salted_inner_join
from dinerlens.functions.numeric import (
    nan_to_null,
    round_half_away,
    round_half_even_float,
    share_half_even,
)

MART_KEY = (
    "place_id",
    "restaurant_name",
    "rating",
    "total_reviews_count",
    "rating_category",
    "price_category",
    "formatted_address",
    "latitude",
    "longitude",
    "website",
    "formatted_phone_number",
    "business_category",
    "popularity_level",
    "is_highly_rated",
)

MART_METRICS = (
    "reviews_collected",
    "avg_review_rating",
    "positive_sentiment_pct",
    "negative_sentiment_pct",
    "detailed_reviews_pct",
    "service_mentions",
    "food_mentions",
    "positive_keywords_count",
    "negative_keywords_count",
    "quality_score",
    "restaurant_tier",
    "recommendation",
)

MART_COLUMNS = MART_KEY + MART_METRICS

KEY_TAG = "_match_tag"
KEY_VALUE = "_match_value"


def with_match_key(df: DataFrame, id_col: str = "place_id", name_col: str = "restaurant_name") -> DataFrame:
    """Add the tagged match key: (1, id) when the id is present, else (2, name).

    Both parts are NULL when id and name are missing, so such rows match nothing.
    """
    pid = F.col(id_col)
    name = F.col(name_col)
    tag = F.when(pid.isNotNull(), F.lit(1)).when(name.isNotNull(), F.lit(2))
    return df.withColumns({KEY_TAG: tag, KEY_VALUE: F.coalesce(pid, name)})


def _key_cols():
    return [KEY_TAG, KEY_VALUE]


def review_stats_by_key(stg_reviews: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Per match key: matched review count, rating sum and flag counts."""
    v = with_match_key(stg_reviews).where(F.col(KEY_TAG).isNotNull())
    return v.groupBy(*within, *_key_cols()).agg(
        F.count("rating").alias("_n"),
        F.sum("rating").alias("_rating_sum"),
        F.count_if(F.col("sentiment_simple") == "Positive").alias("_pos"),
        F.count_if(F.col("sentiment_simple") == "Negative").alias("_neg"),
        F.count_if(F.col("is_detailed_review")).alias("_detailed"),
        F.count_if(F.col("mentions_service")).alias("_service"),
        F.count_if(F.col("mentions_food")).alias("_food"),
        F.count_if(F.col("contains_positive_keywords")).alias("_poskw"),
        F.count_if(F.col("contains_negative_keywords")).alias("_negkw"),
    )


def _pct(count_col: str, n_col: str = "_n"):
    """count * 100.0 / n, rounded to one place half away from zero; 0 when n is 0."""
    n = F.col(n_col)
    raw = F.col(count_col).cast("double") * F.lit(100.0) / F.when(n > 0, n).cast("double")
    return F.coalesce(round_half_away(raw, 1), F.lit(0.0))


def quality_score(rating, positive_pct, reviews, rounding=round_half_away):
    """rating x 15 + min(positive share / 4, 20) + 5 when there are 5+ reviews, to 1 place."""
    bonus = F.when(reviews >= 5, F.lit(5.0)).otherwise(F.lit(0.0))
    raw = rating * F.lit(15.0) + F.least(positive_pct / F.lit(4.0), F.lit(20.0)) + bonus
    return rounding(raw, 1)


def top_restaurants(stg_restaurants: DataFrame, stg_reviews: DataFrame, order: bool = True,
                    within: tuple[str, ...] = ()) -> DataFrame:
    """The scored mart: one row per distinct 14-column venue tuple.

    With ``within`` both inputs hold several independent collections, told apart by these columns, and the result is
    one mart for each: reviews of another collection never count.

    Review statistics, sentiment shares, mention counts, quality score,
    tier and recommendation; ordered by score, rating and positive share,
    all descending, when ``order`` is set.
    """
    venues = stg_restaurants.groupBy(*within, *MART_KEY).agg(F.count(F.lit(1)).alias("_m"))
    venues = with_match_key(venues)
    stats = review_stats_by_key(stg_reviews, within)
    j = venues.join(stats, on=[*within, *_key_cols()], how="left")
    m = F.col("_m")
    n0 = F.coalesce(F.col("_n"), F.lit(0))

    def times_m(c):
        return (F.coalesce(F.col(c), F.lit(0)) * m).cast("long")

    pos = _pct("_pos")
    scored = j.select(
        *[F.col(c) for c in (*within, *MART_KEY)],
        (n0 * m).cast("long").alias("reviews_collected"),
        round_half_away(
            F.col("_rating_sum").cast("double") / F.when(n0 > 0, n0).cast("double"), 2
        ).alias("avg_review_rating"),
        pos.alias("positive_sentiment_pct"),
        _pct("_neg").alias("negative_sentiment_pct"),
        _pct("_detailed").alias("detailed_reviews_pct"),
        times_m("_service").alias("service_mentions"),
        times_m("_food").alias("food_mentions"),
        times_m("_poskw").alias("positive_keywords_count"),
        times_m("_negkw").alias("negative_keywords_count"),
    )
    rating = F.col("rating")
    pct = F.col("positive_sentiment_pct")
    n = F.col("reviews_collected")
    scored = scored.withColumns(
        {
            "quality_score": quality_score(rating, pct, n),
            "restaurant_tier": L.restaurant_tier(rating, pct),
            "recommendation": L.recommendation(rating, pct, n),
        }
    )
    if order:
        scored = scored.orderBy(F.desc("quality_score"), F.desc("rating"), F.desc("positive_sentiment_pct"))
    return scored


def matched_reviews(stg_restaurants: DataFrame, stg_reviews: DataFrame,
                    pairs_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Every staged venue row paired with each review that belongs to it.

    A venue row with no review gives one row with NULL review columns;
    repeated rows on either side multiply pairs. Repeated venue rows are joined
    once and repeated behind the join, so what is shuffled grows with the
    tables, not with the pairs. Matched pairs come from an
    inner equi-join that splits the reviews of venues with more than
    ``pairs_per_task`` pairs across tasks, whether many reviews or many repeated
    venue rows make them; unmatched venue rows come from an anti-join
    against the distinct review keys, which cannot skew.
    """
    r = with_match_key(stg_restaurants.select("place_id", "restaurant_name")).where(
        F.col(KEY_TAG).isNotNull()
    ).groupBy(*_key_cols(), "place_id", "restaurant_name").agg(F.count(F.lit(1)).alias("_copies"))
    v = with_match_key(
        stg_reviews.select(
            "place_id",
            "restaurant_name",
            "author_name",
            F.col("rating").alias("review_rating"),
            "review_text",
            "review_timestamp",
        )
    ).drop("place_id", "restaurant_name").where(F.col(KEY_TAG).isNotNull())
    review_cols = ["author_name", "review_rating", "review_text", "review_timestamp"]
    counts = key_counts(v, _key_cols())
    venue_rows = r.groupBy(*_key_cols()).agg(F.sum("_copies").alias("_venues"))
    pair_counts = counts.join(venue_rows, _key_cols()).select(*_key_cols(), F.least(
        F.col("_rows") * F.col("_venues"), F.col("_rows") * F.lit(pairs_per_task)).alias("_rows"))
    pairs = salted_inner_join(r, v, _key_cols(), pairs_per_task, pair_counts).select(
        "place_id", "restaurant_name", *review_cols, "_copies"
    )
    review_keys = counts.select(*_key_cols())
    lonely = r.join(review_keys, on=_key_cols(), how="left_anti").select(
        "place_id",
        "restaurant_name",
        F.lit(None).cast("string").alias("author_name"),
        F.lit(None).cast("long").alias("review_rating"),
        F.lit(None).cast("string").alias("review_text"),
        F.lit(None).cast("long").alias("review_timestamp"),
        "_copies",
    )
    each = F.explode(F.array_repeat(F.lit(True), F.col("_copies").cast("int"))).alias("_copy")
    return pairs.unionByName(lonely).select("*", each).drop("_copies", "_copy")


RAW_RESTAURANT_COLUMNS = (
    "place_id",
    "name",
    "rating",
    "user_ratings_total",
    "price_level",
    "formatted_address",
    "formatted_phone_number",
    "website",
    "types",
    "primary_type",
    "latitude",
    "longitude",
    "opening_hours",
    "search_strategy",
    "expected_rating_range",
    "collected_at",
    "data_source",
)


def dashboard_enrichment(raw_restaurants: DataFrame, raw_reviews: DataFrame, key: str = "place_id") -> DataFrame:
    """Score raw venue rows from raw reviews when no mart exists.

    Reviews group by ``place_id`` (or, with ``key="name"``, by restaurant
    name) with all key-less reviews in one pooled group, which every
    key-less venue row takes. Each raw row stays (nothing collapses). The
    pooled group is at most one row, so key-less venues take it through a
    broadcast hash join instead of shuffling all of them into one partition.
    """
    review_key, venue_key = ("place_id", "place_id") if key == "place_id" else ("restaurant_name", "name")
    rv = raw_reviews.select(F.col(review_key).alias("_key"), "rating")
    stats = rv.groupBy("_key").agg(
        F.count("rating").alias("reviews_collected"),
        F.count_if(F.col("rating") >= 4).alias("_positive"),
    )
    venues = raw_restaurants.select(*RAW_RESTAURANT_COLUMNS).withColumn("_key", F.col(venue_key))
    with_key = venues.where(F.col("_key").isNotNull()).join(
        stats.where(F.col("_key").isNotNull()), on="_key", how="left"
    )
    pooled = stats.where(F.col("_key").isNull()).select(
        F.col("_key").isNull().alias("_pool"), "reviews_collected", "_positive"
    )
    without_key = (
        venues.where(F.col("_key").isNull())
        .withColumn("_pool", F.col("_key").isNull())
        .join(F.broadcast(pooled), on="_pool", how="left")
        .drop("_pool")
    )
    j = with_key.unionByName(without_key).drop("_key")
    n = F.coalesce(F.col("reviews_collected"), F.lit(0)).cast("long")
    pct = F.coalesce(share_half_even(F.col("_positive"), n, 1), F.lit(0.0))
    rating = nan_to_null(F.col("rating"))
    out = j.select(
        *[F.col(c) for c in RAW_RESTAURANT_COLUMNS],
        n.alias("reviews_collected"),
        pct.alias("positive_sentiment_pct"),
    )
    p = F.col("positive_sentiment_pct")
    k = F.col("reviews_collected")
    return out.withColumns(
        {
            "quality_score": quality_score(rating, p, k, rounding=round_half_even_float),
            "restaurant_tier": L.restaurant_tier(rating, p),
            "recommendation": L.recommendation(rating, p, k),
        }
    )
