"""Declarative data-quality checks on staged tables and the mart.

Each check names a test, a model and its columns. A check passes when it
finds no violation. Row checks of one model (not-null, accepted values,
ranges) are fused into a single aggregate pass over that model; uniqueness
checks each need one grouping shuffle and the relationship check one
anti-join.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STG_RESTAURANTS = "stg_restaurants"
STG_REVIEWS = "stg_reviews"
MART = "mart"


@dataclass(frozen=True)
class Check:
    """One declared check: ``test`` on ``columns`` of ``model``."""

    test: str
    model: str
    columns: tuple[str, ...]
    values: tuple = field(default=())
    low: float | None = None
    high: float | None = None
    parent: tuple[str, str] | None = None

    @property
    def name(self) -> str:
        return f"{self.test}:{self.model}:{','.join(self.columns)}"


def _nn(model, *cols):
    return [Check("not_null", model, (c,)) for c in cols]


# Label lists accepted by the staged reviews and the mart.
RATINGS = (1, 2, 3, 4, 5)
SENTIMENT_CATEGORIES = ("Excellent", "Positive", "Neutral", "Negative", "Very Negative")
SENTIMENT_SIMPLE = ("Positive", "Neutral", "Negative")
TIERS = ("Premium", "Excellent", "Very Good", "Good", "Average")
RECOMMENDATIONS = ("Highly Recommended", "Recommended", "Average", "Not Recommended")

DECLARED_CHECKS: tuple[Check, ...] = tuple(
    _nn(STG_RESTAURANTS, "place_id", "restaurant_name", "rating", "total_reviews_count")
    + _nn(STG_REVIEWS, "place_id", "rating", "sentiment_category", "sentiment_simple", "review_length")
    + _nn(
        MART,
        "place_id",
        "restaurant_name",
        "rating",
        "quality_score",
        "positive_sentiment_pct",
        "negative_sentiment_pct",
        "restaurant_tier",
        "recommendation",
    )
    + [
        Check("unique", STG_RESTAURANTS, ("place_id",)),
        Check("unique", MART, ("place_id",)),
        Check("unique_combination", STG_RESTAURANTS, ("place_id", "data_source")),
        Check(
            "unique_combination",
            STG_REVIEWS,
            ("place_id", "author_name", "review_text", "review_timestamp"),
        ),
        Check("unique_combination", MART, ("place_id",)),
        Check("accepted_values", STG_REVIEWS, ("rating",), values=RATINGS),
        Check("accepted_values", STG_REVIEWS, ("sentiment_category",), values=SENTIMENT_CATEGORIES),
        Check("accepted_values", STG_REVIEWS, ("sentiment_simple",), values=SENTIMENT_SIMPLE),
        Check("accepted_values", MART, ("restaurant_tier",), values=TIERS),
        Check("accepted_values", MART, ("recommendation",), values=RECOMMENDATIONS),
        Check("between", STG_RESTAURANTS, ("latitude",), low=-90, high=90),
        Check("between", STG_RESTAURANTS, ("longitude",), low=-180, high=180),
        Check("between", MART, ("rating",), low=0, high=5),
        Check("between", MART, ("quality_score",), low=0, high=100),
        Check("between", MART, ("positive_sentiment_pct",), low=0, high=100),
        Check("between", MART, ("negative_sentiment_pct",), low=0, high=100),
        Check("relationship", STG_REVIEWS, ("place_id",), parent=(STG_RESTAURANTS, "place_id")),
        Check("column_type", STG_RESTAURANTS, ("total_reviews_count",), values=("integer",)),
        Check("column_type", STG_REVIEWS, ("review_length",), values=("integer",)),
    ]
)

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _bad_value(check: Check):
    c = F.col(check.columns[0])
    if check.test == "accepted_values":
        return c.isNotNull() & ~c.isin(*check.values)
    if check.test == "between":
        return c.isNotNull() & ~c.between(check.low, check.high)
    if check.test == "not_null":
        return c.isNull()
    raise ValueError(check.test)


def violations(check: Check, models: dict[str, DataFrame]) -> DataFrame:
    """The rows (or repeated values) that make ``check`` fail."""
    df = models[check.model]
    cols = list(check.columns)
    if check.test in ("not_null", "between"):
        return df.where(_bad_value(check))
    if check.test == "accepted_values":
        c = F.col(cols[0])
        return (
            df.where(_bad_value(check))
            .groupBy(c.cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
        )
    if check.test == "unique":
        return (
            df.where(F.col(cols[0]).isNotNull())
            .groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
        )
    if check.test == "unique_combination":
        return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
    if check.test == "relationship":
        parent_model, parent_col = check.parent
        parent = models[parent_model].select(F.col(parent_col).alias("_parent_key"))
        return df.where(F.col(cols[0]).isNotNull()).join(
            parent, F.col(cols[0]) == F.col("_parent_key"), "left_anti"
        )
    if check.test == "column_type":
        spark = df.sparkSession
        ok = _is_integral(df, cols[0])
        rows = [] if ok else [(cols[0], df.schema[cols[0]].dataType.simpleString())]
        return spark.createDataFrame(rows, "column_name string, data_type string")
    raise ValueError(check.test)


def _is_integral(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, INTEGRAL_TYPES)


GROUPING_TESTS = ("unique", "unique_combination", "relationship")
ROW_TESTS = ("not_null", "accepted_values", "between")


def _row_check_counts(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Failures of all row checks of one model in one global aggregate pass (no shuffle)."""
    aggs = []
    for i, ch in enumerate(checks):
        if ch.test == "accepted_values":
            aggs.append(F.count_distinct(F.when(_bad_value(ch), F.col(ch.columns[0]))).alias(f"c{i}"))
        else:
            aggs.append(F.count_if(_bad_value(ch)).alias(f"c{i}"))
    counted = df.agg(*aggs)
    pairs = [F.struct(F.lit(ch.name).alias("check_name"), F.col(f"c{i}").cast("long").alias("failures"))
             for i, ch in enumerate(checks)]
    return counted.select(F.explode(F.array(*pairs)).alias("r")).select("r.check_name", "r.failures")


def _grouping_check_counts(df: DataFrame, checks: list[Check], models: dict[str, DataFrame]) -> list[DataFrame]:
    """Uniqueness and relationship failures of one model from one grouping at the finest grain.

    Coarser keys re-aggregate the (already reduced) grouped counts, so the
    model itself is shuffled once however many such checks it has.
    """
    grain: list[str] = []
    for ch in checks:
        grain += [c for c in ch.columns if c not in grain]
    grouped = df.groupBy(*grain).agg(F.count(F.lit(1)).alias("_n"))
    out = []
    for ch in checks:
        if ch.test in ("unique", "unique_combination"):
            keys = list(ch.columns)
            g = grouped.where(F.col(keys[0]).isNotNull()) if ch.test == "unique" else grouped
            if keys != grain:
                g = g.groupBy(*keys).agg(F.sum("_n").alias("_n"))
            failures = g.agg(F.count_if(F.col("_n") > 1).cast("long").alias("failures"))
        else:
            col = ch.columns[0]
            parent_model, parent_col = ch.parent
            per_key = grouped.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_k")).agg(
                F.sum("_n").alias("_n")
            )
            parent = models[parent_model].select(F.col(parent_col).alias("_parent_key")).distinct()
            orphans = per_key.join(parent, F.col("_k") == F.col("_parent_key"), "left_anti")
            failures = orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("failures"))
        out.append(failures.select(F.lit(ch.name).alias("check_name"), "failures"))
    return out


def check_failures(models: dict[str, DataFrame], checks=DECLARED_CHECKS) -> DataFrame:
    """One row per check: ``check_name`` and its number of ``failures``.

    Per model: row checks (not-null, accepted values, ranges) in one global
    pass, uniqueness and relationship checks from one shared grouping.
    """
    spark = next(iter(models.values())).sparkSession
    parts = []
    rows: dict[str, list[Check]] = {}
    groupings: dict[str, list[Check]] = {}
    static = []
    for ch in checks:
        if ch.test == "column_type":
            static.append((ch.name, 0 if _is_integral(models[ch.model], ch.columns[0]) else 1))
        elif ch.test in ROW_TESTS:
            rows.setdefault(ch.model, []).append(ch)
        else:
            groupings.setdefault(ch.model, []).append(ch)
    for model, chs in rows.items():
        parts.append(_row_check_counts(models[model], chs))
    for model, chs in groupings.items():
        parts += _grouping_check_counts(models[model], chs, models)
    if static:
        parts.append(spark.createDataFrame(static, "check_name string, failures long"))
    return reduce(DataFrame.unionByName, parts)


def quality_report(models: dict[str, DataFrame], checks=DECLARED_CHECKS) -> DataFrame:
    """One report row per check with test, model, failures and pass/fail status.

    Every check yields exactly one failure count, and a check's name is
    ``test:model:columns``, so test and model are read off the name rather
    than joined from a lookup table.
    """
    parts = F.split(F.col("check_name"), ":")
    failures = F.coalesce(F.col("failures"), F.lit(0).cast("long"))
    return check_failures(models, checks).select(
        "check_name",
        parts.getItem(0).alias("test"),
        parts.getItem(1).alias("model"),
        failures.alias("failures"),
        F.when(failures == 0, "pass").otherwise("fail").alias("status"),
    )


COMBINATION_COLUMNS = (
    ("place_id", "string"),
    ("data_source", "string"),
    ("author_name", "string"),
    ("review_text", "string"),
    ("review_timestamp", "bigint"),
)


def violating_rows(models: dict[str, DataFrame], model: str, checks=DECLARED_CHECKS) -> DataFrame:
    """The rows of ``model`` that break a row or relationship check, once for each such check (``check_name``).

    All row checks are tested in one scan.
    """
    mine = [c for c in checks if c.model == model]
    names = F.array(*[F.when(_bad_value(c), F.lit(c.name)) for c in mine if c.test in ROW_TESTS])
    found = models[model].select("*", F.explode(F.array_compact(names)).alias("check_name"))
    for c in mine:
        if c.test == "relationship":
            found = found.unionByName(violations(c, models).withColumn("check_name", F.lit(c.name)))
    return found


def repeated_keys(models: dict[str, DataFrame], checks=DECLARED_CHECKS) -> DataFrame:
    """Keys that break a uniqueness check, with ``check_name`` and ``occurrences``.

    Review texts are compared and shown by their MD5 digest, so they aren't shuffled.
    """
    parts = []
    for c in checks:
        if c.test in ("unique", "unique_combination"):
            df = models[c.model]
            if "review_text" in c.columns:
                df = df.withColumn("review_text", F.md5("review_text"))
            parts.append(violations(c, {c.model: df}).select(
                F.lit(c.name).alias("check_name"), "occurrences",
                *[(F.col(name) if name in c.columns else F.lit(None)).cast(t).alias(name) for name, t in COMBINATION_COLUMNS]))
    return reduce(DataFrame.unionByName, parts).withColumnRenamed("review_text", "review_text_md5")


def report_of_violations(models: dict[str, DataFrame], rows: dict[str, DataFrame], repeats: DataFrame,
                         checks=DECLARED_CHECKS) -> DataFrame:
    """The report of ``quality_report``, counted from stored ``violating_rows`` of each model and ``repeated_keys``."""
    spark = repeats.sparkSession
    failures = [repeats.groupBy("check_name").agg(F.count(F.lit(1)).alias("failures"))]
    for model, found in rows.items():
        mine = [c for c in checks if c.model == model and c.test in (*ROW_TESTS, "relationship")]
        counts = []
        for c in mine:
            own = F.col("check_name") == c.name
            # A value outside a list counts once, however many rows have it.
            count = F.count_distinct(F.when(own, F.col(c.columns[0]))) if c.test == "accepted_values" else F.count_if(own)
            counts.append(F.struct(F.lit(c.name).alias("check_name"), count.alias("failures")))
        failures.append(found.agg(F.array(*counts).alias("c")).select(F.inline("c")))
    types = [(c.name, int(not _is_integral(models[c.model], c.columns[0]))) for c in checks if c.test == "column_type"]
    counted = reduce(DataFrame.unionByName, [*failures, spark.createDataFrame(types, "check_name string, failures long")])
    declared = spark.createDataFrame([(c.name, c.test, c.model) for c in checks], "check_name string, test string, model string")
    number = F.coalesce(F.col("failures"), F.lit(0).cast("long"))
    return declared.join(F.broadcast(counted), "check_name", "left").select(
        "check_name", "test", "model", number.alias("failures"), F.when(number == 0, "pass").otherwise("fail").alias("status"))


def not_null_violations(models: dict[str, DataFrame], checks=DECLARED_CHECKS) -> DataFrame:
    """Declared not-null checks: NULL row counts per model and column."""
    chs = [c for c in checks if c.test == "not_null"]
    parts = []
    for model in dict.fromkeys(c.model for c in chs):
        mine = [c for c in chs if c.model == model]
        counted = models[model].agg(*[F.count_if(F.col(c.columns[0]).isNull()).alias(f"c{i}") for i, c in enumerate(mine)])
        pairs = [
            F.struct(
                F.lit(model).alias("model"),
                F.lit(c.columns[0]).alias("column_name"),
                F.col(f"c{i}").cast("long").alias("failures"),
            )
            for i, c in enumerate(mine)
        ]
        parts.append(counted.select(F.explode(F.array(*pairs)).alias("r")).select("r.*"))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("passed", F.col("failures") == 0)


def duplicate_values(models: dict[str, DataFrame], checks=DECLARED_CHECKS) -> DataFrame:
    """Non-NULL ids occurring more than once, per model with a uniqueness check."""
    parts = []
    for c in checks:
        if c.test == "unique":
            v = violations(c, models)
            parts.append(
                v.select(
                    F.lit(c.model).alias("model"),
                    F.col(c.columns[0]).cast("string").alias("place_id"),
                    "occurrences",
                )
            )
    return reduce(DataFrame.unionByName, parts)


def duplicate_combinations(models: dict[str, DataFrame], checks=DECLARED_CHECKS) -> DataFrame:
    """Column tuples declared unique that repeat; NULLs group together."""
    parts = []
    for c in checks:
        if c.test == "unique_combination":
            v = violations(c, models)
            parts.append(
                v.select(
                    F.lit(c.model).alias("model"),
                    *[
                        (F.col(name) if name in c.columns else F.lit(None)).cast(t).alias(name)
                        for name, t in COMBINATION_COLUMNS
                    ],
                    "occurrences",
                )
            )
    return reduce(DataFrame.unionByName, parts)


def accepted_values_violations(models: dict[str, DataFrame], checks=DECLARED_CHECKS) -> DataFrame:
    """Distinct values outside each declared label list, with their row counts."""
    parts = []
    for c in checks:
        if c.test == "accepted_values":
            v = violations(c, models)
            parts.append(
                v.select(F.lit(c.model).alias("model"), F.lit(c.columns[0]).alias("column_name"), "value", "occurrences")
            )
    return reduce(DataFrame.unionByName, parts)


def range_violations(models: dict[str, DataFrame], checks=DECLARED_CHECKS) -> DataFrame:
    """One row per row and range check it breaks; NULL passes."""
    parts = []
    for c in checks:
        if c.test == "between":
            v = violations(c, models)
            parts.append(
                v.select(
                    F.lit(c.model).alias("model"),
                    F.lit(c.columns[0]).alias("column_name"),
                    "place_id",
                    "restaurant_name",
                    F.col(c.columns[0]).cast("double").alias("value"),
                )
            )
    return reduce(DataFrame.unionByName, parts)


def orphan_reviews(stg_restaurants: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    """Staged reviews whose non-NULL venue id has no staged venue."""
    ch = Check("relationship", STG_REVIEWS, ("place_id",), parent=(STG_RESTAURANTS, "place_id"))
    v = violations(ch, {STG_RESTAURANTS: stg_restaurants, STG_REVIEWS: stg_reviews})
    return v.select("place_id", "restaurant_name", "author_name", "rating", "review_timestamp")


def column_type_checks(models: dict[str, DataFrame], checks=DECLARED_CHECKS) -> DataFrame:
    """Declared integer-type checks read from the staged schemas."""
    spark = next(iter(models.values())).sparkSession
    rows = []
    for c in checks:
        if c.test == "column_type":
            col = c.columns[0]
            dt = models[c.model].schema[col].dataType
            rows.append((c.model, col, dt.simpleString(), _is_integral(models[c.model], col)))
    return spark.createDataFrame(rows, "model string, column_name string, data_type string, passed boolean")


def mart_non_empty(mart: DataFrame) -> DataFrame:
    """One row: mart size and whether it holds at least one venue."""
    return mart.agg(F.count(F.lit(1)).cast("long").alias("mart_rows")).withColumn(
        "passed", F.col("mart_rows") > 0
    )


def sentiment_consistency(stg_reviews: DataFrame) -> DataFrame:
    """Staged reviews whose simple sentiment disagrees with the stars; never fatal."""
    r = F.col("rating")
    s = F.col("sentiment_simple")
    bad = ((r >= 4) & (s != "Positive")) | ((r <= 2) & (s != "Negative"))
    return stg_reviews.agg(
        F.count_if(F.coalesce(bad, F.lit(False))).cast("long").alias("issues"),
        F.count(F.lit(1)).cast("long").alias("reviews"),
    )
