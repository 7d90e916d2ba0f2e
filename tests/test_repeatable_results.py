"""Results that must not depend on row order, session time zone or rounding."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from shelfrank.operators.drift import profile_drift
from shelfrank.operators.vectors import vector_run_summary
from shelfrank.sources import versioned
from shelfrank.streaming.ingest import rejection_reason


def test_upsert_of_repeated_keys_ignores_row_order(spark):
    rows = [(1, [0.1, 0.2], f"listing {i}") for i in range(20)]
    kept = set()
    for order in (rows, rows[::-1]):
        folder = f"{spark.sparkContext.getCheckpointDir()}/points-{uuid.uuid4().hex}"
        for part in (order[:7], order[7:], order):
            points = spark.createDataFrame(part, "id long, vector array<float>, title string").coalesce(1)
            versioned.upsert(points, folder)
        kept.add(versioned.read_current(spark, folder).first()["title"])
    assert len(kept) == 1


def test_runs_are_utc_days_in_any_session(spark):
    at = dt.datetime(2025, 6, 1, 0, 30, tzinfo=dt.timezone.utc)
    vectors = spark.createDataFrame([(1, [1.0, 0.0], at)], "book_id long, embedding array<float>, encoded_at timestamp")
    books = spark.createDataFrame([(1,)], "book_id long")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert vector_run_summary(vectors, books, dim=2).first()["run_date"] == dt.date(2025, 6, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_drift_stays_in_range(spark):
    vectors = [(i, [float(i + 1) / 7, 1 / 3, 0.1 * i]) for i in range(300)]
    same = spark.createDataFrame(vectors, "user_id long, embedding array<float>")
    least, most = profile_drift(same, same).agg(F.min("drift"), F.max("drift")).first()
    assert 0 <= least <= most < 1e-9


def test_context_must_be_one_json_object(spark):
    good = ['{}', ' {"a": 1}\n', '{"a": {"b": "}"}}', None]
    bad = ['{"a": 1} {"b": 2}', '{"a":1},{"b":2}', '[1]', '"{}"', '', '{', 'x']
    at = dt.datetime(2025, 1, 1)
    rows = spark.createDataFrame([(1, 1, "view", at, at, c) for c in good + bad],
                                 "user_id long, book_id long, action string, event_time timestamp, ingest_time timestamp, context string")
    reasons = [r["reason"] for r in rows.select(rejection_reason().alias("reason")).collect()]
    assert reasons == [None] * len(good) + ["context_not_json_object"] * len(bad)
