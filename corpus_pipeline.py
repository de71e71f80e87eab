"""From raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the folder with the side tables (``labels``,
``benchmark``). Results are written as Parquet and read again before the next stage, so a failed run can resume. All
stages but the last return the columns of ``documents``; further columns, whatever their names, pass through unchanged.
Null, empty and very long texts are documents like others, and empty tables give empty results.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlens.llm import decontaminate, jaccard, packing, quality, secrets
from dinerlens.llm.queries import scan_documents
from dinerlens.llm.tokens import tokenizer_file
from dinerlens.sources.tables import read_table
from dinerlens.sources.warehouse import materialize


#: Columns that stages read or change. All others are only passed on.
READ = ("doc_id", "text", "n_chars")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def passing_columns_on(stage: Stage) -> Stage:
    """Give other columns neutral names while ``stage`` works, so that none of them clashes with a name of its own."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = {c: f"other_{i}" for i, c in enumerate(docs.columns) if c not in READ}
        done = stage(spark, docs.withColumnsRenamed(others), sf_dir)
        return done.withColumnsRenamed({neutral: c for c, neutral in others.items()})

    return run_stage


@passing_columns_on
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules.

    Verdicts are written before the filter: Spark would move it below them and work out each text's checks many times.
    """
    judged, _ = materialize(quality.judge_quality(docs, read_table(spark, sf_dir, "labels")).select(
        *docs.columns, "kept"), "quality-verdicts")
    return judged.where("kept").select(docs.columns)


def text_key() -> Column:
    """A digest of the text, which tells documents apart that share an id or have none."""
    return F.xxhash64("text", F.col("text").isNull())


@passing_columns_on
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the least id, once.

    Rows count as one document if both id and text are equal. Others that share an id or have none are told apart.
    """
    row_key = F.xxhash64("doc_id", F.col("doc_id").isNull(), text_key())
    groups = jaccard.near_duplicates(docs.select(row_key.alias("doc_id"), "text")).select(
        F.col("doc_id").alias("row_key"), "component_id").distinct()
    members, _ = materialize(groups.join(docs.select(row_key.alias("row_key"), "doc_id").distinct(), "row_key"), "group-members")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    best = members.groupBy("component_id").agg(F.min_by("row_key", rank).alias("best"))
    dropped = members.join(best, "component_id").where("row_key <> best").select("row_key")
    return docs.withColumn("row_key", row_key).join(dropped, "row_key", "left_anti").dropDuplicates(["row_key"]).select(docs.columns)


@passing_columns_on
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark questions."""
    texts = docs.select(text_key().alias("doc_id"), "text")
    leaks, _ = materialize(decontaminate.find_leaks(texts, read_table(spark, sf_dir, "benchmark")), "leaks")
    leaked = leaks.select(F.col("doc_id").alias("leaked")).distinct()
    return docs.join(leaked, text_key() == F.col("leaked"), "left_anti")


@passing_columns_on
def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each credential."""
    found = scan_documents(docs.select(text_key().alias("doc_id"), "text")).where(F.size("spans") > 0).select(
        F.col("doc_id").alias("path"), "spans").dropDuplicates(["path"])
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(secrets.redact(F.col("text"), F.col("spans")))
    changed = docs.join(found, text_key() == F.col("path"), "left").withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's ids in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs, _ = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
