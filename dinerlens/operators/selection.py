"""Choosing which venues a collection run keeps.

* ``search_plan``: one request per city and search strategy.
* ``merge_search_results``: standard runs concatenate their queries' hits,
  drop venues an earlier query returned and keep the first ``cap``.
* ``quota_sample``: sampled runs take each strategy's quota in order,
  skipping venues an earlier strategy accepted.
* ``overlay_details`` / ``replace_with_details``: attach detail lookups.
* ``top_rated_per_location``: business runs keep the best-rated ``k``.
* ``tag_business_reviews``: reviews tagged with the business they were asked for.

List order in the landed responses is explicit (``query_no``, ``page_no``,
``pos``), so every "first n" is a ``row_number`` bounded by a literal, which
Spark plans as a group limit applied on both sides of the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinerlens.sources.warehouse import materialize


def search_plan(locations: DataFrame, strategies: list[dict]) -> DataFrame:
    """One search request per location and strategy, with its query text.

    ``strategies`` are the rows of the (small, fixed) strategy table; each
    location row fans out over them with one ``explode`` of a literal array,
    so no join is planned. Sampled queries read ``<query> in <city>
    <country>``, standard ones ``<query> <city>``; business queries are the
    bare term with the place in ``location_text`` as ``<city>, <country>``.
    """
    fields = (
        ("strategy_id", "bigint"),
        ("preset", "string"),
        ("strategy_no", "int"),
        ("query", "string"),
        ("label", "string"),
        ("expected_range", "string"),
        ("quota", "bigint"),
    )
    items = [
        F.struct(*[F.lit(row.get(name)).cast(t).alias(name) for name, t in fields]) for row in strategies
    ]
    j = locations.select("location_id", "city", "country", F.explode(F.array(*items)).alias("s")).select(
        "location_id", "city", "country", "s.*"
    )
    preset = F.col("preset")
    city = F.col("city")
    country = F.col("country")
    query_text = (
        F.when(preset == "sampled", F.concat(F.col("query"), F.lit(" in "), city, F.lit(" "), country))
        .when(preset == "standard", F.concat(F.col("query"), F.lit(" "), city))
        .when(preset == "business", F.col("query"))
    )
    location_text = F.when(preset == "business", F.concat(city, F.lit(", "), country))
    return j.select(
        "location_id",
        "strategy_id",
        "preset",
        "strategy_no",
        query_text.alias("query_text"),
        location_text.alias("location_text"),
        "label",
        "expected_range",
        "quota",
    )


def merge_search_results(hits: DataFrame, cap: int = 60, max_pages: int | None = None) -> DataFrame:
    """Per scope: drop venues an earlier query returned, keep the first ``cap`` hits.

    ``hits`` carries ``scope, query_no, page_no, pos, response_id, hit_id``
    and any payload columns. Repeats inside one query survive; ids compare
    null-safely, so id-less hits count as one venue. With ``max_pages`` only
    each query's first pages take part.

    A venue's first query is a window over (scope, venue): one venue's hits
    in one run, which the run's queries and pages bound; the window spills to
    disk if a group grows. A grouping joined back would read the hits three
    times, and with them parse every response body three times.
    """
    if max_pages is not None:
        hits = hits.where(F.col("page_no") <= F.lit(int(max_pages)))
    first_query = F.min("query_no").over(Window.partitionBy("scope", "hit_id"))
    kept = hits.withColumn("_first_query", first_query).where(F.col("query_no") == F.col("_first_query"))
    order = Window.partitionBy("scope").orderBy("query_no", "page_no", "pos", "response_id")
    return (
        kept.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= cap)
        .drop("_first_query")
    )


def quota_sample(hits: DataFrame, strategies: list[tuple[int, int, str, str]]) -> DataFrame:
    """Per scope, take each strategy's quota of hits, strategy by strategy.

    ``strategies`` lists ``(strategy_no, quota, label, expected_range)`` in
    order; ``hits`` carries ``scope, query_no, page_no, pos, response_id,
    hit_id, name`` plus payload. A hit is skipped when its id (null-safe) or
    its non-NULL name was accepted by an *earlier* strategy; acceptances in
    the current strategy do not block its later hits, and a hit cut by one
    quota stays eligible later.

    Each strategy is one distributed round over all scopes. The hits are
    cached for the rounds; each round's picks are written to the shared
    checkpoint folder, so later rounds read them instead of recomputing the
    chain. Adaptive execution picks the anti-joins' strategy by measured size.
    """
    if not strategies:
        empty = hits.limit(0).withColumns(
            {
                "pick_no": F.lit(None).cast("int"),
                "strategy_no": F.lit(None).cast("int"),
                "search_strategy": F.lit(None).cast("string"),
                "expected_rating_range": F.lit(None).cast("string"),
            }
        )
        return empty
    hits = hits.persist()
    try:
        accepted: DataFrame | None = None
        rounds = []
        for strategy_no, quota, label, expected in strategies:
            cand = hits.where(F.col("query_no") == F.lit(strategy_no))
            if accepted is not None:
                ids = accepted.select(F.col("scope").alias("_s"), F.col("hit_id").alias("_id")).distinct()
                names = (
                    accepted.where(F.col("name").isNotNull())
                    .select(F.col("scope").alias("_s"), F.col("name").alias("_name"))
                    .distinct()
                )
                cand = cand.join(
                    ids, (cand["scope"] == ids["_s"]) & cand["hit_id"].eqNullSafe(ids["_id"]), "left_anti"
                )
                cand = cand.join(
                    names, (cand["scope"] == names["_s"]) & (cand["name"] == names["_name"]), "left_anti"
                )
            order = Window.partitionBy("scope").orderBy("page_no", "pos", "response_id")
            picks = (
                cand.withColumn("pick_no", F.row_number().over(order).cast("int"))
                .where(F.col("pick_no") <= F.lit(int(quota)))
                .withColumns(
                    {
                        "strategy_no": F.lit(int(strategy_no)).cast("int"),
                        "search_strategy": F.lit(label).cast("string"),
                        "expected_rating_range": F.lit(expected).cast("string"),
                    }
                )
            )
            picks, _ = materialize(picks, f"quota-round-{int(strategy_no)}")
            rounds.append(picks)
            accepted = picks if accepted is None else accepted.unionByName(picks)
        return reduce(DataFrame.unionByName, rounds)
    finally:
        hits.unpersist()


def latest_detail(details: DataFrame) -> DataFrame:
    """One detail record per (scope, request_id): the latest fetched, then highest response id."""
    w = Window.partitionBy("scope", "request_id").orderBy(F.desc("fetched_at"), F.desc("response_id"))
    return details.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def overlay_details(merged: DataFrame, details: DataFrame) -> DataFrame:
    """Attach each merged hit's detail record; detail fields override search fields.

    ``merged`` carries the search record in ``place``; hits without an id are
    dropped and a failed lookup keeps the search values. Detail-only fields
    (phone, website, hours, reviews) are NULL then.
    """
    d = latest_detail(details).select(
        F.col("scope").alias("_d_scope"),
        F.col("request_id").alias("_d_id"),
        F.struct(*[c for c in details.columns if c not in ("scope", "request_id")]).alias("d"),
    )
    m = merged.where(F.col("place.place_id").isNotNull() & (F.col("place.place_id") != ""))
    j = m.join(d, (m["scope"] == d["_d_scope"]) & (m["place.place_id"] == d["_d_id"]), "left")

    def pick(detail_field, search_field):
        return F.coalesce(F.col(f"d.{detail_field}"), F.col(f"place.{search_field}"))

    return j.select(
        "scope",
        "rank",
        F.col("place.place_id").alias("place_id"),
        pick("name", "name").alias("name"),
        pick("rating", "rating").alias("rating"),
        pick("user_ratings_total", "user_ratings_total").alias("user_ratings_total"),
        pick("price_level", "price_level").alias("price_level"),
        pick("formatted_address", "formatted_address").alias("formatted_address"),
        F.col("d.formatted_phone_number").alias("formatted_phone_number"),
        F.col("d.website").alias("website"),
        pick("types", "types").alias("types"),
        pick("lat", "geometry.location.lat").alias("lat"),
        pick("lng", "geometry.location.lng").alias("lng"),
        F.col("d.weekday_text").alias("weekday_text"),
        F.col("d.reviews").alias("reviews"),
    )


def replace_with_details(picks: DataFrame, details: DataFrame) -> DataFrame:
    """Replace each pick by its detail record, keeping the strategy tags and requested id.

    Picks without an id or without a successful lookup give no row.
    """
    d = latest_detail(details)
    p = picks.where(F.col("hit_id").isNotNull()).select(
        "scope", "strategy_no", "pick_no", F.col("hit_id").alias("place_id"), "search_strategy", "expected_rating_range"
    )
    dd = d.select(
        F.col("scope").alias("_d_scope"),
        F.col("request_id").alias("_d_id"),
        "name",
        "rating",
        "user_ratings_total",
        "price_level",
        "formatted_address",
        "formatted_phone_number",
        "website",
        "types",
        "lat",
        "lng",
        "reviews",
    )
    j = p.join(dd, (p["scope"] == dd["_d_scope"]) & (p["place_id"] == dd["_d_id"]), "inner")
    return j.select(
        "scope",
        "strategy_no",
        "pick_no",
        "place_id",
        "name",
        "rating",
        "user_ratings_total",
        "price_level",
        "formatted_address",
        "formatted_phone_number",
        "website",
        "types",
        "lat",
        "lng",
        "reviews",
        "search_strategy",
        "expected_rating_range",
    )


def top_rated_per_location(hits: DataFrame, k: int = 20, ceiling: int = 50) -> DataFrame:
    """Per scope, the ``min(k, ceiling)`` best-rated hits; ties by position then response id."""
    limit = min(int(k), int(ceiling))
    w = Window.partitionBy("scope").orderBy(
        F.col("rating").desc_nulls_last(), F.col("pos").asc(), F.col("response_id").asc()
    )
    return hits.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= F.lit(limit))


def tag_business_reviews(reviews: DataFrame, top_rated: DataFrame) -> DataFrame:
    """Tag each review with the id and name of the business it was requested for.

    Reviews of businesses outside their scope's top-rated list are dropped.
    A business listed twice in one scope contributes one name (the smallest).
    """
    names = top_rated.groupBy(F.col("scope").alias("_t_scope"), F.col("business_id").alias("_t_id")).agg(
        F.min("name").alias("business_name")
    )
    j = reviews.join(names, (reviews["scope"] == names["_t_scope"]) & (reviews["request_id"] == names["_t_id"]))
    return j.select(
        "scope",
        "response_id",
        "review_pos",
        F.col("request_id").alias("business_id"),
        "business_name",
        F.col("review.id").alias("review_id"),
        F.col("review.text").alias("text"),
        F.col("review.rating").alias("rating"),
        F.col("review.time_created").alias("time_created"),
        F.col("review.url").alias("url"),
        F.col("review.user.id").alias("user_id"),
        F.col("review.user.name").alias("user_name"),
        F.col("review.user.review_count").alias("user_review_count"),
    )
