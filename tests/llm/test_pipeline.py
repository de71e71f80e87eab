"""Pipeline stages on documents made up for the test, with columns named like the stages' own."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ("words", "kept", "leaked", "path", "spans", "score", "n_words", "row_key", "blob", "component_id", "other_1")


def prose(seed: int, n: int) -> str:
    """Made-up text of ``n`` words."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(["ka", "lo", "mi", "ren", "tu", "sha"], k=pick.randint(2, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    """Side tables: two labelled documents and one benchmark question."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, 1, 0), (2, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(99, 40))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_pass_all_columns_on(spark, root):
    # The credential is made up for the test.
    secret = "password = hunter2hunter2"
    texts = {1: prose(1, 200), 2: prose(2, 300), 3: prose(2, 300), 4: f"{prose(4, 100)} {prose(99, 40)}", 5: f"{prose(5, 90)} {secret}",
             6: "too short", 7: None, 8: ""}
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in texts.items()], "doc_id long, text string, n_chars long")
    docs = docs.withColumns({c: F.concat(F.lit(f"{c} "), "doc_id") for c in CLASHING})
    left = docs
    for _, stage in corpus_pipeline.STAGES[:4]:
        left = stage(spark, left, root)
        assert left.columns == docs.columns
    rows = {r["doc_id"]: r for r in left.collect()}
    assert set(rows) == {1, 2, 5}
    assert all(r[c] == f"{c} {i}" for i, r in rows.items() for c in CLASHING)
    assert rows[1]["text"] == texts[1]
    assert "hunter2" not in rows[5]["text"]
    assert rows[5]["n_chars"] == len(rows[5]["text"])


def test_stages_take_an_empty_table(spark, root):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, root)
        assert docs.columns == ["doc_id", "text", "lang", "n_chars"]
        assert docs.count() == 0
