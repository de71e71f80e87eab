"""Sentiment and topics of review texts, with reviews made up for the tests."""

from __future__ import annotations

import random
from dinerlens.plans import jobs
from tests.rows import  review


def test_sentiment_is_learned_from_words(spark, sf001):
    found = jobs.sentiment_from_text(spark, sf001)
    splits = dict(found.where("label is not null").groupBy("split").count().collect())
    assert 0.1 <= splits["test"] / (splits["test"] + splits["train"]) <= 0.3
    recalls = [r["recall"] for r in spark.table("sentiment_recall").collect()]
    assert len(recalls) == 3 and sum(recalls) / 3 >= 0.40
    assert found.where("predicted is null or predicted not in ('Positive', 'Neutral', 'Negative')").count() == 0
