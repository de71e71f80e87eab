"""Document quality rules: fixed text checks, then a hashed n-gram likelihood ratio.

Words, word pairs and word endings are hashed into buckets. Two multinomials over the buckets are counted in one
pass: one over trusted documents, one over the whole corpus. A document's score is the mean over its n-grams of

    log(p_trusted(bucket) / p_corpus(bucket))

so long and short documents compare. Every document whose score is below the threshold is rejected.

A few insults vanish in such a mean, so toxicity is judged by a document's worst stretch. Each word has the log ratio of
its share of toxic documents over that of trusted ones, less a small drift, and the stretch with the greatest sum counts.
Documents above a fixed limit are rejected.

Scores are sums of integers (millionths), so the verdict doesn't depend on the order of summing. Everything is built-in
expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerlens.llm.text import SPACE, words

BUCKETS = 1 << 13
#: Trusted documents at most; their ids are broadcast.
TRUSTED = 20_000
#: Mean log ratio that a document needs.
THRESHOLD = -0.4
#: Weight in n-grams of the corpus's own distribution in the trusted one.
PRIOR = 5_000
#: Buckets of single words for toxicity, documents' worth of prior in each, what a word takes from a stretch, and the limit.
TOXIC_BUCKETS, TOXIC_PRIOR, DRIFT, TOXIC_LIMIT = 1 << 16, 5, 0.1, 4.5
SYMBOLS = "[#*$%&|<>]"


def word_hashes(found: Column) -> Column:
    """A 64-bit hash of each word. Pairs and runs of words are hashed from these, so each word is read once."""
    return F.transform(found, lambda w: F.xxhash64(w))


def ngram_buckets(found: Column, hashes: Column) -> Column:
    """Three buckets for each word: the word, the word with the next one, and its last two characters."""
    def bucket(value: Column) -> Column:
        return value.bitwiseAND(F.lit(BUCKETS - 1).cast("long")).cast("int")

    return F.concat(
        F.transform(hashes, bucket),
        F.transform(hashes, lambda h, i: bucket(F.xxhash64(h, F.get(hashes, i + 1)))),
        F.transform(found, lambda w: bucket(F.xxhash64(F.lit(3), F.substring(w, -2, 2)))))


def trusted_documents(labels: DataFrame, limit: int = TRUSTED) -> DataFrame:
    """Ids of documents labelled good and not toxic: all, or the ``limit`` with the least hashes."""
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def log_ratios(docs: DataFrame, trusted: DataFrame) -> list[int]:
    """For each bucket the log of its share in trusted documents over that in all documents, in millionths.

    All zeros without trusted documents or n-grams. ``trusted`` has at most ``TRUSTED`` ids. The counts that come back
    are one row for each bucket.
    """
    marked = docs.select("doc_id", "text").join(
        F.broadcast(trusted.select("doc_id", F.lit(1).alias("trusted"))), "doc_id", "left")
    # An outer explode, as the filter that Spark infers for an inner one would hash every text twice.
    found = marked.select("trusted", words(F.col("text")).alias("words")).withColumn(
        "hashes", word_hashes(F.col("words"))).select(
        "trusted", F.explode_outer(ngram_buckets(F.col("words"), F.col("hashes"))).alias("bucket"))
    rows = found.groupBy("bucket").agg(F.count(F.lit(1)), F.count("trusted")).collect()
    counts = {bucket: (n, m) for bucket, n, m in rows if bucket is not None}
    total, good = (sum(c[i] for c in counts.values()) for i in (0, 1))
    if not good:
        return [0] * BUCKETS
    ratios = [0] * BUCKETS
    for bucket, (n, m) in counts.items():
        share = n / total
        ratios[bucket] = round(1e6 * math.log((m + PRIOR * share) / (good + PRIOR) / share))
    return ratios


def plain_word_buckets(text: Column) -> Column:
    """A bucket for each word of ``text``, whatever its case and the punctuation around it."""
    plain = words(F.lower(F.regexp_replace(text, r"[.,;:!?\"'()]+", "")))
    return F.transform(plain, lambda w: F.pmod(F.xxhash64(w), F.lit(TOXIC_BUCKETS)).cast("int"))


def toxic_ratios(docs: DataFrame, labels: DataFrame) -> list[int]:
    """For each bucket the log of its share of toxic documents over that of trusted ones, less the drift, in millionths.

    All zeros without toxic or without trusted documents. Of each kind at most ``TRUSTED`` take part. One row for each
    bucket comes back.
    """
    toxic = labels.where("toxic = 1 and doc_id is not null").select("doc_id").distinct().orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(TRUSTED)
    marked = toxic.withColumn("toxic", F.lit(1)).unionByName(
        trusted_documents(labels).withColumn("toxic", F.lit(0))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # Bucket -1 counts the documents.
    found = docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id").select("toxic", F.explode(F.concat(
        F.array(F.lit(-1)), F.array_distinct(plain_word_buckets(F.col("text"))))).alias("bucket"))
    counts = {b: (n - m, m) for b, n, m in found.groupBy("bucket").agg(F.count(F.lit(1)), F.sum("toxic")).collect()}
    good, bad = counts.pop(-1, (0, 0))
    if not good or not bad:
        return [0] * TOXIC_BUCKETS
    ratios = [round(-1e6 * DRIFT)] * TOXIC_BUCKETS
    for bucket, (n, m) in counts.items():
        prior = TOXIC_PRIOR / (good + bad)
        ratios[bucket] += round(1e6 * math.log((m / bad + prior) / (n / good + prior)))
    return ratios


def worst_stretch(buckets: Column, table: Column) -> Column:
    """The greatest sum of ratios over consecutive words; 0 if none is above."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        buckets, F.struct(zero.alias("run"), zero.alias("worst")),
        lambda a, b: F.struct(F.greatest(a["run"] + F.get(table, b), zero).alias("run"),
                              F.greatest(a["worst"], a["run"] + F.get(table, b)).alias("worst")),
        lambda a: a["worst"])


def _table(ratios: list[int]) -> Column:
    return F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<long>")


def text_checks(docs: DataFrame) -> DataFrame:
    """``docs`` with ``words``, their ``hashes`` and the counts that the fixed rules use.

    ``n_words``; ``word_chars``: code points in words; ``n_symbols``: characters of ``#*$%&|<>``; ``n_dup_lines``: lines
    with a word that equal an earlier line; ``n_repeat_words``: words in a run of three words that occurs twice or more
    in the text. ``base_failed``: fewer than 50 words, or more than half of them repeated so. Null texts have no words.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.length(F.btrim(x, F.lit(SPACE))) > 0)
    counted = docs.withColumn("words", words(F.col("text"))).withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(F.array_join("words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "lines": lines,
        "hashes": word_hashes(F.col("words")),
    }).withColumn("runs", F.when(F.size("words") > 2, F.transform(
        F.slice("hashes", 1, F.size("words") - 2),
        lambda h, i: F.xxhash64(h, F.get("hashes", i + 1), F.get("hashes", i + 2)))))
    # Only texts with a repeated run need its places: equal runs are neighbours once sorted.
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    placed = counted.withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")).withColumn(
        "runs", F.when(repeats, F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, j: x["h"].eqNullSafe(F.get("runs", j)["h"])
    covered = F.flatten(F.transform(F.filter("runs", lambda x, j: same(x, j - 1) | same(x, j + 1)),
                                    lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
    repeated = F.coalesce(F.size(F.array_distinct(covered)), F.lit(0))
    return placed.withColumn("n_repeat_words", F.when(F.col("runs").isNull(), 0).otherwise(repeated).cast("long")).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    ).drop("lines", "runs")


def judge_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with the counts of ``text_checks``, ``score``, ``toxicity`` and ``kept``.

    ``kept`` is false where ``base_failed`` is true, the score is below ``threshold`` or the toxicity above
    ``TOXIC_LIMIT``. Without trusted documents all scores are 0, and without toxic ones all toxicities. Each input row gives one output row; rows of equal text are judged alike, whatever their ids. The
    names ``words``, ``hashes``, ``lines``, ``runs`` and ``buckets`` and those of the results are replaced where ``docs`` has them.
    """
    ratios = log_ratios(docs, trusted_documents(labels))
    table = _table(ratios)
    toxicity = worst_stretch(plain_word_buckets(F.col("text")), _table(toxic_ratios(docs, labels))) / 1e6
    checked = text_checks(docs).withColumn(
        "buckets", ngram_buckets(F.col("words"), F.col("hashes")))
    total = F.aggregate("buckets", F.lit(0).cast("long"), lambda a, b: a + F.get(table, b))
    score = F.when(F.size("buckets") > 0, total / F.size("buckets") / 1e6).otherwise(F.lit(0.0))
    return checked.withColumns({"score": score, "toxicity": toxicity}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= threshold) & (F.col("toxicity") <= TOXIC_LIMIT)).drop("words", "hashes", "buckets")
