"""Collection jobs against their plain-SQL statements, plus hand-built cases."""

from __future__ import annotations

import pytest
from dinerlens.plans import jobs


def test_json_bundles_agree_with_their_manifest(spark, sf001):
    import json

    docs = [json.loads(r["document"]) for r in jobs.json_bundle(spark, sf001).collect()]
    assert docs
    for d in docs:
        meta = d["metadata"]
        assert len(d["restaurants"]) == meta["total_restaurants"]
        if meta["api_source"] is None:
            assert len(d.get("reviews") or []) == meta["total_reviews"]
        else:
            assert sum(len(v["reviews"] or []) for v in d["restaurants"]) == meta["total_reviews"]
            assert all(isinstance(v["types"], list | None) for v in d["restaurants"])
    assert any(d["metadata"]["total_reviews"] for d in docs if d["metadata"]["api_source"])
