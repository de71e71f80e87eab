"""Venues near each other: one venue under several ids or in several services, and competitors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerlens.functions import geo
from dinerlens.functions import labels as L
from dinerlens.functions.numeric import nan_to_null, round_half_away
from dinerlens.functions.text import fold_lower
from dinerlens.operators.components import connected_components
from dinerlens.operators.scoring import quality_score
from dinerlens.sources.warehouse import materialize

SAME_PLACE_M = 100.0
NEIGHBOURHOOD_M = 1000.0


def name_key(name: Column) -> Column:
    """A venue name without outer white space and in lower case; accents stay."""
    return fold_lower(F.regexp_replace(name, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def venue_spots(hits: DataFrame) -> DataFrame:
    """Each place where a venue was found under a name, with the number and sum of its ratings there.

    ``hits`` has ``service``, ``id``, ``name``, ``lat``, ``lng`` and ``rating``. Hits without an id, a name or a place on the
    globe are left out.
    """
    lat, lng = F.col("lat"), F.col("lng")
    usable = (F.col("id") != "") & (F.col("name") != "") & geo.on_the_globe(lat, lng)
    return hits.where(usable).withColumn("rating", nan_to_null(F.col("rating"))).groupBy(
        "service", "id", name_key(F.col("name")).alias("name"), "lat", "lng").agg(
        F.count("rating").alias("ratings"), F.sum("rating").alias("stars"))


def match_across_services(places: DataFrame, businesses: DataFrame, radius_m: float = SAME_PLACE_M) -> DataFrame:
    """Places and businesses of the same name at most ``radius_m`` apart, with the mean rating of each.

    Both sides have the columns that ``venue_spots`` reads, but for ``service``. Names meet only inside a grid cell, so a chain
    with thousands of branches gives no pairs between different towns. A venue may match several.
    """
    hits = places.withColumn("service", F.lit("place")).unionByName(businesses.withColumn("service", F.lit("business")))
    spots, _ = materialize(venue_spots(hits), "venue-spots")
    lat, lng = F.col("lat"), F.col("lng")

    def side(service: str, cells: Column) -> DataFrame:
        return spots.where(F.col("service") == service).select(
            "name", cells.alias("cell"), F.col("id").alias(f"{service}_id"), lat.alias(f"{service}_lat"),
            lng.alias(f"{service}_lng"))

    near = side("place", geo.cell_of(lat, lng, radius_m)).join(
        side("business", F.explode(geo.cells_around(lat, lng, radius_m))), ["name", "cell"])
    apart = geo.great_circle_m(F.col("place_lat"), F.col("place_lng"), F.col("business_lat"), F.col("business_lng"))
    pairs = near.withColumn("apart", apart).where(F.col("apart") <= radius_m).groupBy("place_id", "business_id").agg(
        F.round(F.min("apart")).cast("long").alias("distance_m"))
    means = spots.groupBy("service", "id").agg((F.sum("stars") / F.nullif(F.sum("ratings"), F.lit(0))).alias("rating"))
    for service in ("place", "business"):
        own = means.where(F.col("service") == service).select(F.col("id").alias(f"{service}_id"),
                                                              F.col("rating").alias(f"{service}_rating"))
        pairs = pairs.join(own, f"{service}_id")
    return pairs.select("place_id", "business_id", "distance_m", "place_rating", "business_rating",
                        (F.col("place_rating") - F.col("business_rating")).alias("rating_gap"))


def latest_venues(hits: DataFrame) -> DataFrame:
    """Each venue as its latest hit shows it: name, rating, price level and place, missing values included.

    ``hits`` has ``id``, ``name``, ``rating``, ``price_level``, ``lat``, ``lng`` and what orders them: ``fetched_at``,
    ``response_id`` and ``pos``, the first of a response counting most. Hits without an id or a place on the globe are left out.
    """
    usable = (F.col("id") != "") & geo.on_the_globe(F.col("lat"), F.col("lng"))
    shown = F.struct("name", nan_to_null(F.col("rating")).alias("rating"), "price_level", "lat", "lng")
    latest = F.struct("fetched_at", "response_id", -F.col("pos"))
    return hits.where(usable).groupBy("id").agg(F.max_by(shown, latest).alias("v")).select(F.col("id").alias("place_id"), "v.*")


def compare_competitors(venues: DataFrame, radius_m: float = NEIGHBOURHOOD_M) -> DataFrame:
    """How each venue's rating stands against all others of its price level at most ``radius_m`` away.

    Venues at one spot with one rating are compared as a group, so thousands of them under one address, or without a proper
    one, give no pairs among themselves. Missing price levels are equal to each other.
    """
    lat, lng = F.col("lat"), F.col("lng")
    # Keys that are never null, so that joins find missing levels and ratings too.
    keyed = venues.withColumns({"level": F.struct(F.col("price_level").isNull(), F.coalesce("price_level", F.lit(0))),
                                "stars": F.struct(F.col("rating").isNull(), F.coalesce("rating", F.lit(0.0)))})
    spot = ["level", "stars", "lat", "lng"]
    groups, _ = materialize(keyed.groupBy(*spot).agg(F.count(F.lit(1)).alias("n"), F.first("rating").alias("rating")), "venue-groups")
    others = groups.select("level", F.explode(geo.cells_around(lat, lng, radius_m)).alias("cell"), lat.alias("other_lat"),
                           lng.alias("other_lng"), F.col("n").alias("others"), F.col("rating").alias("other_rating"))
    near = groups.withColumn("cell", geo.cell_of(lat, lng, radius_m)).join(others, ["level", "cell"]).where(
        geo.great_circle_m(lat, lng, F.col("other_lat"), F.col("other_lng")) <= radius_m)
    rated = F.when(F.col("other_rating").isNotNull(), F.col("others"))
    sums = near.groupBy(*spot).agg(
        F.sum("others").alias("all"), F.coalesce(F.sum(rated), F.lit(0)).alias("rated"),
        F.coalesce(F.sum(F.col("other_rating") * F.col("others")), F.lit(0.0)).alias("total"),
        F.sum(F.when(F.col("other_rating") > F.col("rating"), F.col("others")).otherwise(0)).alias("better"))
    # Every venue is among those near itself.
    own = F.col("rating").isNotNull()
    rest = F.col("rated") - own.cast("long")
    return keyed.join(sums, spot).select(
        "place_id", "name", "rating", "price_level", (F.col("all") - 1).alias("competitors"),
        F.when(rest > 0, (F.col("total") - F.coalesce("rating", F.lit(0.0))) / rest).alias("competitors_rating"),
        F.when(own, F.col("better")).alias("better"))


def join_services(matches: DataFrame, places: DataFrame, businesses: DataFrame) -> DataFrame:
    """Which venue each collected id belongs to: ``service``, ``id``, ``venue_service`` and ``venue_id``.

    A business joins the nearest of ``places`` that ``matches`` pairs it with, of several equally near ones the least id; else
    it is a venue of its own. ``places`` and ``businesses`` have the collected ids as ``id``; NULL and empty ones are left out.
    """
    places, businesses = (df.where(F.col("id") != "").select("id").distinct() for df in (places, businesses))
    nearest = matches.join(places, matches["place_id"] == places["id"], "left_semi").groupBy(F.col("business_id").alias("id")).agg(
        F.min(F.struct("distance_m", "place_id")).alias("nearest"))
    joined = businesses.join(nearest, "id", "left")
    place = F.col("nearest.place_id")
    return places.select(F.lit("place").alias("service"), "id", F.lit("place").alias("venue_service"), F.col("id").alias("venue_id")
                         ).unionByName(joined.select(
        F.lit("business").alias("service"), "id", F.when(place.isNull(), "business").otherwise("place").alias("venue_service"),
        F.coalesce(place, F.col("id")).alias("venue_id")))


def score_all_services(members: DataFrame, hits: DataFrame, reviews: DataFrame) -> DataFrame:
    """One mart row per venue of ``members`` (from ``join_services``), rated on the reviews of all its ids.

    ``hits`` (``service``, ``id``, ``name``, ``rating``) gives names and ratings. ``reviews`` has ``service``, ``id``,
    ``author``, ``text``, ``time`` and ``rating``; missing texts equal empty ones. A review found twice for one venue counts
    once, with its highest rating; ratings outside 1 to 5 don't count.
    """
    venue = ["venue_service", "venue_id"]
    listed = members.groupBy(*venue).agg(F.array_sort(F.collect_set(F.when(F.col("service") == "business", F.col("id")))).alias("ids"))
    listed = listed.withColumn("business_ids", F.when(F.col("venue_service") == "place", F.col("ids")).otherwise(
        F.array().cast("array<string>")))
    shown = hits.groupBy(F.col("service").alias("venue_service"), F.col("id").alias("venue_id")).agg(
        F.min("name").alias("restaurant_name"), F.avg(nan_to_null(F.col("rating"))).alias("rating"))
    text = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("author", "text", "time")]
    counted = reviews.where(F.col("rating").between(1, 5)).join(members, ["service", "id"]).select(*venue, *text, "rating").groupBy(
        *venue, "author", F.md5("text").alias("text"), "time").agg(F.max("rating").alias("stars"))
    simple = L.sentiment_simple(F.col("stars"))
    stats = counted.groupBy(*venue).agg(F.count(F.lit(1)).alias("n"), F.avg("stars").alias("mean"),
                                        F.count_if(simple == "Positive").alias("good"), F.count_if(simple == "Negative").alias("bad"))

    def share(count: str) -> Column:
        return F.coalesce(round_half_away(F.col(count) * F.lit(100.0) / F.col("n"), 1), F.lit(0.0))

    scored = listed.join(shown, venue, "left").join(stats, venue, "left").select(
        F.col("venue_service").alias("service"), "venue_id", "restaurant_name", "business_ids",
        F.coalesce("rating", F.lit(0.0)).alias("rating"), F.coalesce("n", F.lit(0).cast("long")).alias("reviews_collected"),
        round_half_away(F.col("mean"), 2).alias("avg_review_rating"), share("good").alias("positive_sentiment_pct"),
        share("bad").alias("negative_sentiment_pct"))
    rating, positive, n = F.col("rating"), F.col("positive_sentiment_pct"), F.col("reviews_collected")
    return scored.withColumns({"quality_score": quality_score(rating, positive, n),
                               "restaurant_tier": L.restaurant_tier(rating, positive),
                               "recommendation": L.recommendation(rating, positive, n)})


def resolve_venues(restaurants: DataFrame, radius_m: float = SAME_PLACE_M) -> DataFrame:
    """One id for all listings of a venue, also for those without an id.

    A listing is a distinct ``place_id``, ``name``, ``latitude`` and ``longitude``. Listings are linked by an equal id, or by an
    equal name at most ``radius_m`` apart, and all that a chain of links joins are one venue. ``listing_rows`` and
    ``venue_rows`` count rows, ``venue_ids`` the venue's different ids, and ``resolved_id`` is the least of them, NULL if none.

    Groups are linked through their first member, not pair by pair: listings of one id, and those of one name in a cell so
    small that all its places are near each other. Only places of different cells are compared one by one.
    """
    columns = ("place_id", "name", "latitude", "longitude")
    listings, _ = materialize(restaurants.groupBy(*columns).agg(F.count(F.lit(1)).alias("listing_rows")).withColumn(
        "listing", F.monotonically_increasing_id()), "venue-listings")
    lat, lng = F.col("latitude"), F.col("longitude")

    def chained(rows: DataFrame, *keys: str) -> DataFrame:
        first = rows.groupBy(*keys).agg(F.min("listing").alias("b"))
        return rows.join(first, [*keys]).select(F.col("listing").alias("a"), "b")

    same_id = chained(listings.where(F.col("place_id") != ""), "place_id")
    # The diagonal of a small cell is a little shorter than the radius; cells are twice as wide as what they are made for.
    small = geo.cell_of(lat, lng, radius_m / 3.52)
    named, _ = materialize(listings.withColumn("key", name_key(F.col("name"))).where(
        (F.col("key") != "") & geo.on_the_globe(lat, lng)).withColumn("small", small), "named-listings")
    spots = named.groupBy("key", "small", "latitude", "longitude").agg(F.min("listing").alias("listing"))
    others = spots.select("key", F.col("small").alias("other"), F.explode(geo.cells_around(lat, lng, radius_m)).alias("cell"),
                          lat.alias("lat"), lng.alias("lng"), F.col("listing").alias("b"))
    near = spots.withColumn("cell", geo.cell_of(lat, lng, radius_m)).join(others, ["key", "cell"]).where(
        (F.col("small") != F.col("other")) & (geo.great_circle_m(lat, lng, F.col("lat"), F.col("lng")) <= radius_m))
    links = same_id.unionByName(chained(named, "key", "small")).unionByName(near.select(F.col("listing").alias("a"), "b"))
    found = connected_components(links).withColumnRenamed("id", "listing")
    placed, _ = materialize(listings.join(found, "listing", "left").withColumn("venue", F.coalesce("component", "listing")),
                            "resolved-listings")
    own_id = F.when(F.col("place_id") != "", F.col("place_id"))
    venues = placed.groupBy("venue").agg(F.sum("listing_rows").alias("venue_rows"), F.count_distinct(own_id).alias("venue_ids"),
                                         F.min(own_id).alias("resolved_id"))
    return placed.join(venues, "venue").select(*columns, "listing_rows", "venue_rows", "venue_ids", "resolved_id")
