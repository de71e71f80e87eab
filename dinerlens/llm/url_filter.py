"""Allow and block rules for URLs, matched by hashed host and path expressions.

A rule is ``host/path``. It fits its host and every subdomain where the URL's path starts with the rule's. Each
URL is expanded into its host suffixes combined with its path prefixes, and these are joined with the rules on
the first bytes of their SHA-256 digests; the full digests confirm a match. Short keys keep a long rule list
small in the join. The longest rule wins, then the longer host, then ``block``.

URLs that no rule fits are judged by the words of their host, the parts between dots and hyphens. The caller's table
says what a word means. Words are expressions of the same kind and take the same join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerlens.llm.text import ascii_lower


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_suffixes(host: Column) -> Column:
    """The host and its parent domains down to the last label."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def _digests(expression: Column) -> tuple[Column, Column]:
    digest = F.sha2(expression, 256)
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long").alias("short"), digest.alias("digest")


def judge_urls(pages: DataFrame, rules: DataFrame, host_words: DataFrame | None = None) -> DataFrame:
    """``pages`` with the columns ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    ``rules`` has the columns ``verdict`` (``allow`` or ``block``) and ``rule`` (``host/path``), ``host_words`` the columns
    ``verdict`` and ``word`` for URLs that no rule fits; ``block`` wins there. Without either, all URLs are allowed. Null URLs and those
    without ``://`` have an empty host and path, fit no rule and are allowed. Every input row gives one output row,
    repeated ones included. Columns of ``pages`` with those four names are replaced.
    """
    rules = rules.where(F.col("rule").contains("/")).select(
        "rule", F.col("verdict").alias("says"), F.substring_index("rule", "/", 1).alias("rule_host")).distinct()
    listed = rules.select("rule", "says", F.length("rule_host").alias("host_length"), F.lit(True).alias("is_rule"),
                          *_digests(F.col("rule")))
    if host_words is not None:
        listed = listed.unionByName(host_words.where("word is not null").distinct().select(
            F.lit(None).cast("string").alias("rule"), F.col("verdict").alias("says"), F.lit(0).alias("host_length"),
            F.lit(False).alias("is_rule"), *_digests(F.concat(F.lit("word:"), "word"))))
    # Prefixes are needed only at the lengths that rules' paths have: at most the length of the longest path.
    lengths = [r[0] for r in rules.select(F.length("rule") - F.length("rule_host")).distinct().collect()]

    judged = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    prefixes = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths])
                        if lengths else F.array().cast("array<string>"), lambda x: x.isNotNull())
    urls = F.flatten(F.transform(host_suffixes(F.col("host")),
                                 lambda h: F.transform(prefixes, lambda p: F.concat(h, p))))
    marked = F.transform(F.split("host", r"[.-]"), lambda w: F.concat(F.lit("word:"), w))
    expanded = judged.where("host <> ''").select("host", "path").distinct().select(
        "host", "path", F.explode(F.array_distinct(F.concat(urls, marked))).alias("expression"))
    # Digests are equally long, so one starts with the other only if they are equal. Written as an equation, Spark would
    # make the full digest a join key too.
    hits = expanded.select("host", "path", *_digests(F.col("expression"))).join(
        listed.withColumnRenamed("digest", "full_digest"), "short").where(F.startswith("digest", "full_digest"))
    best = F.struct("is_rule", F.length("rule").alias("n"), "host_length", (F.col("says") == "block").alias("block"),
                    "rule", "says")
    decided = hits.groupBy("host", "path").agg(F.max(best).alias("best")).select(
        "host", "path", F.col("best.rule").alias("rule"), F.col("best.says").alias("verdict"))
    kept = [c for c in judged.columns if c not in ("rule", "verdict")]
    return judged.select(kept).join(decided, ["host", "path"], "left").select(
        *kept, "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))
