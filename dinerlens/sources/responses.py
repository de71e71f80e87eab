"""Landed HTTP responses of the listing services, parsed with declared schemas.

Every body is parsed once by JSON syntax alone. Its fields are then read with
one declared superset schema covering the place search, place detail, business
search and business review layouts. A field of another type is cast where that
is possible and NULL otherwise; it never costs the rest of the response.

A response is *successful* when the HTTP status is 200, the body is valid
JSON and, for the place providers (``standard`` and ``sampled``), the body's
status is exactly ``OK``. Everything else is rejected and classified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACE_PROVIDERS = ("standard", "sampled")
BUSINESS_PROVIDER = "business"

PLACE_REVIEW_FIELDS = (
    "author_name string, author_url string, language string, profile_photo_url string, rating bigint, "
    "relative_time_description string, text string, time bigint"
)

PLACE_FIELDS = (
    "place_id string, name string, rating double, user_ratings_total bigint, price_level bigint, "
    "formatted_address string, formatted_phone_number string, website string, types array<string>, "
    "geometry struct<location: struct<lat: double, lng: double>>, "
    "opening_hours struct<weekday_text: array<string>>, "
    f"reviews array<struct<{PLACE_REVIEW_FIELDS}>>"
)

BUSINESS_FIELDS = (
    "id string, alias string, name string, rating double, review_count bigint, price string, phone string, "
    "is_closed boolean, categories array<struct<alias: string, title: string>>, "
    "coordinates struct<latitude: double, longitude: double>, "
    "location struct<display_address: array<string>, city: string, state: string, zip_code: string, "
    "country: string>"
)

BUSINESS_REVIEW_FIELDS = (
    "id string, url string, text string, rating bigint, time_created string, "
    "user struct<id: string, profile_url: string, name: string, review_count: bigint>"
)

BODY_SCHEMA = (
    "status string, error_message string, next_page_token string, "
    f"results array<struct<{PLACE_FIELDS}>>, "
    f"result struct<{PLACE_FIELDS}>, "
    f"businesses array<struct<{BUSINESS_FIELDS}>>, "
    f"reviews array<struct<{BUSINESS_REVIEW_FIELDS}>>, "
    "total bigint, error struct<code: string, description: string>"
)


#: Follows each body while it is parsed, to see whether the parser got to its end.
END = "end of body"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body), ``valid_json`` and ``ok`` (the success gate).

    A body is valid if it is one JSON value, also an array, a text or ``null``, with nothing behind it. Of a repeated key
    the last value counts; Spark has a setting for that, which is switched on in the session of ``responses``.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = responses.withColumn("_json", F.try_parse_json(F.concat(F.lit("["), "body", F.lit(f',"{END}"]'))))
    parsed = parsed.withColumns({"doc": F.try_variant_get("_json", "$[0]", f"struct<{BODY_SCHEMA}>"),
                                 "_end": F.try_variant_get("_json", "$[1]", "string")}).drop("_json")
    valid = F.coalesce(F.col("_end") == END, F.lit(False))
    place = F.col("provider").isin(*PLACE_PROVIDERS)
    ok = (
        (F.col("http_status") == 200)
        & valid
        & (~place | F.coalesce(F.col("doc.status") == "OK", F.lit(False)))
    )
    return parsed.withColumns({"valid_json": valid, "ok": F.coalesce(ok, F.lit(False))}).drop("_end")


def _gated(payload):
    """The payload of successful responses, NULL otherwise.

    Exploding NULL yields no rows, so the success gate drops failures
    inside the same projection that parses the body: the body is parsed
    once, where a separate filter would parse it a second time.
    """
    return F.when(F.col("ok"), payload)


def place_search_hits(responses: DataFrame, providers=PLACE_PROVIDERS) -> DataFrame:
    """One row per hit of successful place searches, with the whole place record."""
    p = parse_responses(responses.where((F.col("kind") == "search") & F.col("provider").isin(*providers)))
    return p.select(
        "response_id",
        "scope",
        "provider",
        "query_no",
        "page_no",
        "fetched_at",
        F.posexplode(_gated(F.col("doc.results"))).alias("_pos", "place"),
    ).withColumn("pos", (F.col("_pos") + 1).cast("int")).drop("_pos")


def business_search_hits(responses: DataFrame) -> DataFrame:
    """One row per business of successful business searches, with the whole record."""
    p = parse_responses(responses.where((F.col("kind") == "search") & (F.col("provider") == BUSINESS_PROVIDER)))
    return p.select(
        "response_id",
        "scope",
        "provider",
        "query_no",
        "page_no",
        "fetched_at",
        F.posexplode(_gated(F.col("doc.businesses"))).alias("_pos", "business"),
    ).withColumn("pos", (F.col("_pos") + 1).cast("int")).drop("_pos")


SEARCH_HIT_COLUMNS = (
    "response_id",
    "scope",
    "provider",
    "query_no",
    "page_no",
    "pos",
    "hit_id",
    "name",
    "rating",
    "rating_count",
    "fetched_at",
)


def search_hits(responses: DataFrame) -> DataFrame:
    """Successful search hits of all providers, one row per hit, in array order."""
    places = place_search_hits(responses).select(
        "response_id",
        "scope",
        "provider",
        "query_no",
        "page_no",
        "pos",
        F.col("place.place_id").alias("hit_id"),
        F.col("place.name").alias("name"),
        F.col("place.rating").alias("rating"),
        F.col("place.user_ratings_total").alias("rating_count"),
        "fetched_at",
    )
    businesses = business_search_hits(responses).select(
        "response_id",
        "scope",
        "provider",
        "query_no",
        "page_no",
        "pos",
        F.col("business.id").alias("hit_id"),
        F.col("business.name").alias("name"),
        F.col("business.rating").alias("rating"),
        F.col("business.review_count").alias("rating_count"),
        "fetched_at",
    )
    return places.unionByName(businesses)


DETAIL_COLUMNS = (
    "response_id",
    "scope",
    "provider",
    "request_id",
    "result_place_id",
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
    "weekday_text",
    "reviews",
)


def detail_records(responses: DataFrame, providers=PLACE_PROVIDERS) -> DataFrame:
    """One flat record per successful place detail response, keyed by the requested id."""
    p = parse_responses(responses.where((F.col("kind") == "detail") & F.col("provider").isin(*providers)))
    p = p.select(
        "response_id",
        "scope",
        "provider",
        "request_id",
        "fetched_at",
        F.explode(_gated(F.array(F.col("doc.result")))).alias("result"),
    )
    r = "result"
    return p.select(
        "response_id",
        "scope",
        "provider",
        "request_id",
        F.col(f"{r}.place_id").alias("result_place_id"),
        F.col(f"{r}.name").alias("name"),
        F.col(f"{r}.rating").alias("rating"),
        F.col(f"{r}.user_ratings_total").alias("user_ratings_total"),
        F.col(f"{r}.price_level").alias("price_level"),
        F.col(f"{r}.formatted_address").alias("formatted_address"),
        F.col(f"{r}.formatted_phone_number").alias("formatted_phone_number"),
        F.col(f"{r}.website").alias("website"),
        F.col(f"{r}.types").alias("types"),
        F.col(f"{r}.geometry.location.lat").alias("lat"),
        F.col(f"{r}.geometry.location.lng").alias("lng"),
        F.col(f"{r}.opening_hours.weekday_text").alias("weekday_text"),
        F.col(f"{r}.reviews").alias("reviews"),
        "fetched_at",
    )


def business_review_rows(responses: DataFrame) -> DataFrame:
    """One row per review of successful business review responses."""
    p = parse_responses(responses.where((F.col("kind") == "reviews") & (F.col("provider") == BUSINESS_PROVIDER)))
    return p.select(
        "scope",
        "response_id",
        "request_id",
        "fetched_at",
        F.posexplode(_gated(F.col("doc.reviews"))).alias("_pos", "review"),
    ).withColumn("review_pos", (F.col("_pos") + 1).cast("int")).drop("_pos")


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Every response the success gate drops, with a reason and the service's message.

    Reasons, first match wins: ``http_403``, ``http_other`` (any other
    non-200 status), ``unparseable``, ``request_denied``, ``invalid_request``,
    ``api_status`` (any other non-OK status, a missing one included).
    """
    p = parse_responses(responses)
    status = F.col("http_status")
    api = F.when(F.col("valid_json"), F.col("doc.status"))
    reason = (
        F.when(status == 403, "http_403")
        .when(status.isNull() | (status != 200), "http_other")
        .when(~F.col("valid_json"), "unparseable")
        .when(api == "REQUEST_DENIED", "request_denied")
        .when(api == "INVALID_REQUEST", "invalid_request")
        .otherwise("api_status")
    )
    message = F.when(
        F.col("valid_json"),
        F.when(F.col("provider") == BUSINESS_PROVIDER, F.col("doc.error.description")).otherwise(
            F.col("doc.error_message")
        ),
    )
    verdict = F.struct(api.alias("api_status"), reason.alias("reason"), message.alias("error_message"))
    rejected = p.select(
        "response_id",
        "scope",
        "provider",
        "kind",
        "request_id",
        "http_status",
        F.explode(F.when(~F.col("ok"), F.array(verdict))).alias("v"),
    )
    return rejected.select(
        "response_id", "scope", "provider", "kind", "request_id", "http_status", "v.api_status", "v.reason",
        "v.error_message",
    )


def rejection_summary(responses: DataFrame) -> DataFrame:
    """Rejected responses per provider, kind and reason, with the scopes they hit."""
    return (
        rejected_responses(responses)
        .groupBy("provider", "kind", "reason")
        .agg(
            F.count(F.lit(1)).cast("long").alias("responses"),
            F.count_distinct("scope").cast("long").alias("scopes"),
        )
        .orderBy("provider", "kind", "reason")
    )
