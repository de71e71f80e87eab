"""Secret scans over document versions with an incremental ledger of scanned contents.

Each version's text is addressed by its SHA-256 digest (its blob). The ledger holds, for each blob, the rules that
were run on it and the spans they found. A run scans only blobs and rules that the ledger lacks, once each however
many versions share the text, and joins the findings back to every version. Everything is built-in expressions.

Spans are ``rule:start:end`` in code points, the end exclusive: the leftmost matches of the rule's pattern that
don't overlap, without those whose secret is shorter than the rule asks for.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A pattern, the group that holds the secret and the characters it needs. A changed rule gets a new version."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}+", 0, 32),
)
#: Credentials of known forms: private keys' first lines and code-hosting tokens.
FORM_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("host_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
)
RULES = BASE_RULES + FORM_RULES
SPAN = "struct<start:int,rank:int,end:int,rule:string>"


def find_spans(text: Column, rule: Rule, rank: int) -> Column:
    """The rule's spans in ``text``. Texts between matches and the matches themselves give the positions."""
    hits = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    secrets = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    sizes = F.transform(F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), hits.alias("hit"),
                                     secrets.alias("secret")),
                        lambda x: F.struct(F.length(x["gap"]).alias("gap"), F.length(x["hit"]).alias("hit"),
                                           F.length(x["secret"]).alias("secret")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + F.coalesce(x["hit"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(rule.name).alias("rule"))
        found = F.when(x["secret"] >= rule.least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), found.alias("spans"))

    return F.when(text.rlike(rule.pattern), F.aggregate(sizes, start, step, lambda s: s["spans"])).otherwise(
        F.array().cast(f"array<{SPAN}>"))


def content_digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def scan_new_blobs(versions: DataFrame, digests: DataFrame, ledger: DataFrame | None,
                   rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows (``blob``, ``rules``, ``spans``) for the blobs and rules that ``ledger`` lacks.

    ``versions`` has ``path`` and ``text``, ``digests`` the same versions' ``path`` and ``blob``. One version of each
    blob is scanned.
    """
    wanted = F.array(*[F.lit(r.key) for r in rules])
    holders = digests.groupBy("blob").agg(F.min(F.struct("path")).alias("holder"))
    if ledger is None:
        missing = holders.withColumn("missing", wanted)
    else:
        known = ledger.groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("known"))
        missing = holders.join(known, "blob", "left").withColumn(
            "missing", F.array_except(wanted, F.coalesce("known", F.array().cast("array<string>"))))
    missing = missing.where(F.size("missing") > 0).select(
        F.col("holder.path").alias("held_by"), F.col("blob").alias("wanted_blob"), "missing")
    texts = versions.select("path", F.coalesce("text", F.lit("")).alias("text"))
    chosen = texts.join(missing.hint("shuffle_hash"), F.col("path").eqNullSafe(F.col("held_by"))).where(
        content_digest(F.col("text")) == F.col("wanted_blob"))
    spans = [F.when(F.array_contains("missing", r.key), find_spans(F.col("text"), r, i)).otherwise(
        F.array().cast(f"array<{SPAN}>")) for i, r in enumerate(rules)]
    return chosen.select(F.col("wanted_blob").alias("blob"), F.col("missing").alias("rules"),
                         F.concat(*spans).alias("spans")).dropDuplicates(["blob"])


def version_findings(digests: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``digests`` with the spans that the current rules have in each version's blob, by start and then by rule."""
    current = F.array(*[F.lit(r.key) for r in rules])
    names = F.transform(F.array_intersect("rules", current), lambda k: F.substring_index(k, "@", 1))
    valid = ledger.withColumn("names", names).select(
        "blob", F.filter("spans", lambda s: F.array_contains("names", s["rule"])).alias("spans"))
    found = valid.groupBy("blob").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"))
    return digests.join(found, "blob", "left").withColumn(
        "spans", F.coalesce("spans", F.array().cast(f"array<{SPAN}>")))


def span_text(spans: Column) -> Column:
    """Spans as ``rule:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["rule"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span (or run of overlapping spans) replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        out = F.when(s["start"] >= state["at"], F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), out.alias("out"))

    return F.when(F.size(spans) > 0, F.aggregate(
        spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    ).otherwise(text)
