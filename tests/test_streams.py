"""Streaming jobs on small landed files the tests write themselves."""

from __future__ import annotations

import datetime as dt

from dinerlens.operators import runs
from dinerlens.plans import refresh
from dinerlens.streaming import metrics
from dinerlens.streaming import refresh as live
from tests.compare import normalise, spark_rows
from tests.rows import RESTAURANTS_SCHEMA, REVIEWS_SCHEMA, frame, review, venue

INVOCATIONS = metrics.INVOCATION_SCHEMA
H = dt.timedelta(hours=1)
T0 = dt.datetime(2024, 5, 1, 6, 0)


def _land(spark, folder, batches, schema):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/batch_{i:03d}")


def _batches():
    return [
        [
            ("a", "collector", T0, False, 10.0, T0 + 0.01 * H),
            ("b", "collector", T0 + 0.05 * H, True, None, T0 + 0.06 * H),
            # The same request id reused for a different event later in the same landing.
            ("c", "collector", T0 + 0.1 * H, False, 1.0, T0 + 0.11 * H),
            ("c", "orchestrator", T0 + 0.2 * H, False, 2.0, T0 + 0.21 * H),
        ],
        [
            ("a", "collector", T0, False, 10.0, T0 + 3 * H),
            ("d", "orchestrator", T0 + 0.3 * H, False, 5.0, T0 + 3.9 * H),
        ],
        [
            ("c", "orchestrator", T0 + 30 * H, False, 3.0, T0 + 30.01 * H),
            ("e", "collector", T0 + 30 * H, False, 4.0, T0 + 30.02 * H),
        ],
    ]


def test_metrics_stream_counts_each_request_once(spark, scratch):
    folder = f"{scratch}/landing"
    batches = _batches()
    _land(spark, folder, batches, INVOCATIONS)
    q = metrics.start_metrics_stream(metrics.read_invocation_stream(spark, folder), f"{scratch}/log",
                                     f"{scratch}/ckpt")
    q.awaitTermination()
    got = normalise(spark_rows(metrics.current_metrics(spark, f"{scratch}/log")))
    everything = spark.createDataFrame([r for b in batches for r in b], INVOCATIONS)
    assert got == normalise(spark_rows(runs.run_metrics(everything)))


def test_metrics_stream_picks_first_deliveries_without_python(spark, scratch):
    folder = f"{scratch}/landing"
    # Two deliveries arrive at the same time; a third lands later with an earlier time of arrival.
    first = [("a", "orchestrator", T0, False, 1.0, T0 + H), ("a", "collector", T0 + 0.5 * H, False, 2.0, T0 + H)]
    _land(spark, folder, [first, [("a", "collector", T0, True, 3.0, T0 + 0.5 * H)]], INVOCATIONS)
    stream = metrics.read_invocation_stream(spark, folder)
    assert "Pandas" not in metrics.first_deliveries_stream(stream)._jdf.queryExecution().analyzed().toString()
    metrics.start_metrics_stream(stream, f"{scratch}/log", f"{scratch}/ckpt").awaitTermination()
    got = normalise(spark_rows(metrics.current_metrics(spark, f"{scratch}/log")))
    assert got == normalise(spark_rows(runs.run_metrics(spark.createDataFrame(first, INVOCATIONS))))


def test_metrics_stream_can_bound_its_state(spark, scratch):
    folder = f"{scratch}/landing"
    first, second, last = _batches()
    # Landings in between move the watermark on, so the remembered id expires
    # before it is reused.
    between = [
        [("f", "collector", T0 + 10 * H, False, 1.0, T0 + 10 * H)],
        [("g", "collector", T0 + 11 * H, False, 1.0, T0 + 11 * H)],
    ]
    _land(spark, folder, [first, second, *between, last], INVOCATIONS)
    q = metrics.start_metrics_stream(metrics.read_invocation_stream(spark, folder), f"{scratch}/log",
                                     f"{scratch}/ckpt", forget_after="1 hour")
    q.awaitTermination()
    got = {(r["component"], r["window_start"]): r["invocations"]
           for r in metrics.current_metrics(spark, f"{scratch}/log").collect()}
    # With a one-hour memory the id reused thirty hours later counts again.
    assert got[("orchestrator", T0 + 30 * H)] == 1
    assert sum(got.values()) == 8


CATALOG = live.CATALOG_SCHEMA


def test_refresh_counts_a_file_before_its_counterpart_lands(spark, scratch):
    venues = [venue("P1", "Old", 3.0, 10, 1, "bar", snapshot="old/restaurants.csv"),
              venue("P2", "New", 4.5, 200, 2, "restaurant", snapshot="new/restaurants.csv")]
    reviews = [review("P1", "Old", 3, "u1", snapshot="old/reviews.csv"),
               review("P2", "New", 5, "u2", snapshot="new/reviews.csv")]
    r, v = f"{scratch}/restaurants", f"{scratch}/reviews"
    frame(spark, venues, RESTAURANTS_SCHEMA).write.parquet(r)
    frame(spark, reviews[:1], REVIEWS_SCHEMA).write.parquet(v)
    d = dt.datetime(2024, 1, 1)
    folder = f"{scratch}/catalog"
    _land(spark, folder, [
        [("old/restaurants.csv", "restaurants", "google", "csv", d, 1),
         ("old/reviews.csv", "reviews", "google", "csv", d, 1)],
        [("new/restaurants.csv", "restaurants", "google", "csv", d + 24 * H, 1)],
    ], CATALOG)
    seen, ckpt = f"{scratch}/seen", f"{scratch}/ckpt"
    query = live.start_refresh_stream(live.read_catalog_stream(spark, folder), r, v, seen, ckpt, available_now=False,
                                      period="1 second")

    def mart():
        return [(x["restaurant_name"], x["reviews_collected"]) for x in spark.table(refresh.MART).collect()]

    try:
        query.processAllAvailable()
        assert mart() == [("New", 0)]
        # The reviews of the new snapshot land while the stream runs.
        frame(spark, reviews[1:], REVIEWS_SCHEMA).write.mode("append").parquet(v)
        _land(spark, f"{folder}/later", [[("new/reviews.csv", "reviews", "google", "csv", d + 25 * H, 1)]], CATALOG)
        query.processAllAvailable()
        assert mart() == [("New", 1)]
    finally:
        query.stop()
