"""Report aggregates behind the dashboard and the diversity analysis.

Every report is a small result computed by distributed aggregation; the
only single-partition steps run on results whose size is fixed (three
sentiment labels, twenty bins, ``k`` top rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinerlens.functions.numeric import nan_to_null, round_half_even_float

SAMPLED_SOURCE = "google_places_diverse"


def _headline(venue_rows: DataFrame, review_rows: DataFrame, rating) -> DataFrame:
    """One row of counts and unweighted means from one aggregate pass.

    Venue and review rows are unioned with marker columns and reduced by a
    single global aggregate (partial aggregation on every partition), which
    avoids joining two one-row results.
    """
    v = venue_rows.select(
        F.lit(1).alias("_venue"),
        F.lit(0).alias("_review"),
        rating.cast("double").alias("_rating"),
        F.col("positive_sentiment_pct").cast("double").alias("_pos"),
        F.col("quality_score").cast("double").alias("_score"),
    )
    r = review_rows.select(
        F.lit(0).alias("_venue"),
        F.lit(1).alias("_review"),
        F.lit(None).cast("double").alias("_rating"),
        F.lit(None).cast("double").alias("_pos"),
        F.lit(None).cast("double").alias("_score"),
    )
    return v.unionByName(r).agg(
        F.sum("_venue").cast("long").alias("restaurants"),
        F.sum("_review").cast("long").alias("reviews"),
        F.avg("_rating").alias("avg_rating"),
        F.avg("_pos").alias("avg_positive_pct"),
        F.avg("_score").alias("avg_quality_score"),
    ).select(
        F.coalesce("restaurants", F.lit(0).cast("long")).alias("restaurants"),
        F.coalesce("reviews", F.lit(0).cast("long")).alias("reviews"),
        "avg_rating",
        "avg_positive_pct",
        "avg_quality_score",
    )


def kpi_summary(mart: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    """Venue and review counts with mean rating, positive share and score over mart rows."""
    return _headline(mart, stg_reviews, F.col("rating"))


def kpi_summary_raw(enriched: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """Headline figures over enriched raw venue rows and all raw reviews (NaN ratings skipped)."""
    return _headline(enriched, raw_reviews, nan_to_null(F.col("rating")))


def rating_histogram(mart: DataFrame, bins: int = 20, low: float = 0.0, high: float = 5.0) -> DataFrame:
    """Venues per equal-width rating bin over [low, high]; the last bin is closed."""
    width = (high - low) / bins
    rating = nan_to_null(F.col("rating"))
    b = F.least(F.floor((rating - F.lit(low)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    return (
        mart.where(rating.between(low, high))
        .select(b.alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("restaurants"))
        .select(
            F.col("bin").cast("int").alias("bin"),
            (F.lit(low) + (F.col("bin") - 1) * F.lit(width)).cast("double").alias("lower"),
            (F.lit(low) + F.col("bin") * F.lit(width)).cast("double").alias("upper"),
            "restaurants",
        )
        .orderBy("bin")
    )


def sentiment_distribution(stg_reviews: DataFrame) -> DataFrame:
    """Count and percentage share of staged reviews per simple sentiment, largest first."""
    counts = stg_reviews.groupBy("sentiment_simple").agg(F.count(F.lit(1)).alias("reviews"))
    # At most three rows reach this window.
    total = F.sum("reviews").over(Window.partitionBy())
    return counts.select(
        "sentiment_simple",
        "reviews",
        (F.col("reviews").cast("double") * F.lit(100.0) / total.cast("double")).alias("share_pct"),
    ).orderBy(F.desc("reviews"), "sentiment_simple")


def review_rating_distribution(stg_reviews: DataFrame) -> DataFrame:
    """Staged reviews per star rating, ascending."""
    return (
        stg_reviews.where(F.col("rating").isNotNull())
        .groupBy("rating")
        .agg(F.count(F.lit(1)).alias("reviews"))
        .orderBy("rating")
    )


def sampled_rows(raw_restaurants: DataFrame) -> DataFrame:
    """Venue rows of sampled collections."""
    return raw_restaurants.where(F.col("data_source") == SAMPLED_SOURCE)


def review_length_distribution(stg_reviews: DataFrame) -> DataFrame:
    """Staged reviews per length band; reviews without a text are in 'Empty'."""
    return stg_reviews.groupBy("review_length_category").agg(F.count(F.lit(1)).alias("reviews"))


def rating_value_counts(raw_restaurants: DataFrame) -> DataFrame:
    """Sampled venue rows per distinct rating, ascending; NULL and NaN skipped."""
    rating = nan_to_null(F.col("rating"))
    return (
        sampled_rows(raw_restaurants)
        .select(rating.alias("rating"))
        .where(F.col("rating").isNotNull())
        .groupBy("rating")
        .agg(F.count(F.lit(1)).alias("restaurants"))
        .orderBy("rating")
    )


def strategy_stats(raw_restaurants: DataFrame) -> DataFrame:
    """Per search strategy: rated sampled rows and their mean rating (2 places, half even)."""
    rating = nan_to_null(F.col("rating"))
    return (
        sampled_rows(raw_restaurants)
        .where(F.col("search_strategy").isNotNull())
        .select("search_strategy", rating.alias("_r"))
        .groupBy("search_strategy")
        .agg(F.count("_r").alias("rated"), F.avg("_r").alias("_mean"))
        .select("search_strategy", "rated", round_half_even_float(F.col("_mean"), 2).alias("avg_rating"))
        .orderBy("search_strategy")
    )


def diversity_summary(raw_restaurants: DataFrame) -> DataFrame:
    """One row: sampled row count, rating mean, min, max and range, distinct strategies.

    A NULL strategy counts as one value, so distinct values are counted on a
    one-field struct, which is never NULL itself.
    """
    rating = nan_to_null(F.col("rating"))
    return (
        sampled_rows(raw_restaurants)
        .select(rating.alias("_r"), F.struct("search_strategy").alias("_s"))
        .agg(
            F.count(F.lit(1)).alias("total_restaurants"),
            F.avg("_r").alias("mean_rating"),
            F.min("_r").alias("min_rating"),
            F.max("_r").alias("max_rating"),
            F.count_distinct("_s").alias("strategies"),
        )
        .select(
            "total_restaurants",
            "mean_rating",
            "min_rating",
            "max_rating",
            (F.col("max_rating") - F.col("min_rating")).alias("rating_range"),
            "strategies",
        )
    )


FILTERS = ("rating_category", "restaurant_tier")


def filter_options(mart: DataFrame) -> DataFrame:
    """'All' plus each distinct rating category and tier of the mart, per filter."""
    spark = mart.sparkSession
    values = (
        mart.select(
            F.explode(
                F.array(*[F.struct(F.lit(f).alias("filter"), F.col(f).alias("value")) for f in FILTERS])
            ).alias("o")
        )
        .select("o.filter", "o.value")
        .where(F.col("value").isNotNull())
    )
    everything = spark.createDataFrame([(f, "All") for f in FILTERS], "filter string, value string")
    return values.unionByName(everything).distinct().orderBy("filter", "value")


def top_k(mart: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring venues with their rank.

    Ties break on rating, positive share, name and id. ``orderBy().limit()``
    plans as a distributed top-k, so only ``k`` rows per partition move; the
    rank is numbered on those ``k`` rows.
    """
    order = [
        F.col("quality_score").desc_nulls_last(),
        F.col("rating").desc_nulls_last(),
        F.col("positive_sentiment_pct").desc_nulls_last(),
        F.col("restaurant_name").asc_nulls_last(),
        F.col("place_id").asc_nulls_last(),
    ]
    cols = [
        "place_id",
        "restaurant_name",
        "quality_score",
        "rating",
        "positive_sentiment_pct",
        "reviews_collected",
        "recommendation",
    ]
    top = mart.select(*cols).orderBy(*order).limit(k)
    # At most k rows reach this window.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *cols).orderBy("rank")


# Display labels of the report table's columns, in display order.
BROWSE_LABELS = (
    ("restaurant_name", "Restaurant"),
    ("rating", "Rating"),
    ("quality_score", "Quality Score"),
    ("positive_sentiment_pct", "Positive Sentiment (%)"),
    ("reviews_collected", "Review Count"),
    ("recommendation", "Recommendation"),
)


def _browse_condition(rating_category: str, tier: str, min_rating: float):
    cond = F.col("rating") >= F.lit(min_rating)
    if rating_category != "All":
        cond = cond & (F.col("rating_category") == rating_category)
    if tier != "All":
        cond = cond & (F.col("restaurant_tier") == tier)
    return cond


def browse(
    mart: DataFrame,
    rating_category: str = "All",
    tier: str = "All",
    min_rating: float = 0.0,
) -> DataFrame:
    """The report table: optional category and tier filters and a minimum rating.

    'All' disables a filter; the minimum always drops NULL ratings. The
    columns present in ``mart`` are shown under their display labels (a
    venue-name column may be called ``name`` in raw rows).
    """
    source = mart
    if "restaurant_name" not in source.columns and "name" in source.columns:
        source = source.withColumnRenamed("name", "restaurant_name")
    shown = [F.col(c).alias(label) for c, label in BROWSE_LABELS if c in source.columns]
    return source.where(_browse_condition(rating_category, tier, min_rating)).select(*shown)


def search_by_name(mart: DataFrame, text: str) -> DataFrame:
    """Rows of ``mart`` whose ``restaurant_name`` contains ``text`` anywhere.

    Case doesn't matter, accents do, and no character of ``text`` has a special meaning. An empty text finds every
    named venue; rows without a name are never found.
    """
    return mart.where(F.contains(F.lower("restaurant_name"), F.lower(F.lit(text))))


def browse_counts(
    mart: DataFrame,
    rating_category: str = "All",
    tier: str = "All",
    min_rating: float = 0.0,
) -> DataFrame:
    """One row: venues the report table shows and venues in total, from one pass."""
    cond = F.coalesce(_browse_condition(rating_category, tier, min_rating), F.lit(False))
    return mart.agg(
        F.count_if(cond).cast("long").alias("shown"), F.count(F.lit(1)).cast("long").alias("total")
    )


REPORT_COLUMNS = (
    ("place_id", "string", ()), ("restaurant_name", "string", ("name",)), ("rating", "double", ()),
    ("quality_score", "double", ()), ("positive_sentiment_pct", "double", ()), ("author_name", "string", ()),
    ("sentiment_simple", "string", ()), ("review_text", "string", ("text",)))


def report_rows(df: DataFrame, entity: str, origin: str) -> DataFrame:
    """Rows of any layout under one set of columns; what a layout lacks is NULL."""
    columns = []
    for name, kind, others in REPORT_COLUMNS:
        found = next((c for c in (name, *others) if c in df.columns), None)
        columns.append((F.col(found) if found else F.lit(None)).cast(kind).alias(name))
    return df.select(F.lit(entity).alias("entity"), *columns, F.lit(origin).alias("origin"))
