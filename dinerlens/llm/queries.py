"""The corpus operators over whole tables, each with a result that can be compared between runs.

Every function takes the session and the folder that holds the tables. Texts and files are reduced to counts and
digests; the operators themselves return the full results.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlens.llm import (decontaminate, html_extract, jaccard, mixing, packing, phrases, ppm, quality, secrets,
                           substrings, token_files, url_filter)
from dinerlens.llm.ranks import running_totals
from dinerlens.llm.text import words
from dinerlens.llm.tokens import tokenizer_file
from dinerlens.sources.tables import read_table
from dinerlens.sources.warehouse import checkpoint_dir, materialize

#: Blocked and allowed parts of the web, as host and path.
SITE_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: Words in host names of gambling, adult, pharmacy, advertising and spam sites.
BLOCKED_WORDS = ("adult", "ads", "bets", "casino", "pills", "porn", "spam", "xxx")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark questions, also with other numbers and names."""
    return decontaminate.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document's ids in training sequences of 4,096 ids."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as bit-packed token files and reads every document back from them."""
    path = f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex[:12]}"
    token_files.write_token_files(read_table(spark, root, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_documents(spark, path)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return html_extract.extract_text(read_table(spark, root, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    rules = spark.createDataFrame(list(SITE_RULES), "verdict string, rule string")
    host_words = spark.createDataFrame([("block", w) for w in BLOCKED_WORDS], "verdict string, word string")
    return url_filter.judge_urls(read_table(spark, root, "pages").select("page_id", "url"), rules, host_words).select(
        "page_id", "host", "path", "rule", "verdict")


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probabilities of all documents under a byte model and a word-count baseline."""
    return ppm.score_documents(read_table(spark, root, "documents"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts by base rule, a digest of the base spans, and all spans."""
    findings = scan_documents(read_table(spark, root, "documents"))
    base = [r.name for r in secrets.BASE_RULES]

    def count(rule: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["rule"] == rule)).cast("long")

    return findings.select(
        "doc_id", *[count(name).alias(f"n_{name}") for name in base],
        F.sha2(secrets.span_text(F.filter("spans", lambda s: s["rule"].isin(base))), 256).alias("base_sha256"),
        secrets.span_text(F.col("spans")).alias("spans"))


def scan_documents(docs: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``blob`` and ``spans`` of each document; one scan for each text that the ledger doesn't have."""
    versions = docs.select(F.col("doc_id").alias("path"), "text")
    digests, _ = materialize(versions.select("path", secrets.content_digest(F.col("text")).alias("blob")), "blob-digests")
    scanned, _ = materialize(secrets.scan_new_blobs(versions, digests, ledger), "blob-ledger")
    whole = scanned if ledger is None else ledger.unionByName(scanned)
    return secrets.version_findings(digests, whole).withColumnRenamed("path", "doc_id")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return jaccard.near_duplicates(read_table(spark, root, "documents"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text checks and the quality verdict of every document."""
    return quality.judge_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    return substrings.remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document go into a mix half as large again as the corpus.

    Sources in the order of their names, null last, weigh 3, 1, 2, 3, 1, 2 and so on.
    """
    docs = read_table(spark, root, "documents")
    names = docs.select("source").distinct()
    places = running_totals(names, [], [F.asc_nulls_last("source")])
    weights = places.select("source", F.element_at(F.array(*map(F.lit, (3, 1, 2))), ((F.col("total") - 1) % 3 + 1).cast("int")).alias("weight"))
    return mixing.mix_documents(docs, F.size(words(F.col("text"))), weights, share=1.5).select(
        "doc_id", "size", "source_size", "target", "taken")


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.mine_phrases(read_table(spark, root, "documents"))
