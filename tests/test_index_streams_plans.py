"""Vector index properties, stream restarts and plan shapes."""

import numpy as np
import pytest

from helpers import duck
from shelfrank.plans import queries as q
from shelfrank.plans import result_sql as ref
from shelfrank.sources.tables import Warehouse
from shelfrank.streaming import behavior, ingest


def test_stream_restart_neither_loses_nor_double_counts(spark, small, tmp_path):
    log = spark.read.parquet(f"{small}/behavior_log.parquet")
    src = tmp_path / "incoming"
    parts = log.randomSplit([1.0, 1.0, 1.0, 1.0], seed=1)
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(str(src / f"batch={i}"))
    root = str(tmp_path / "state")
    glob = str(src / "*")
    behavior.stream_user_item_weights(spark, glob, root)
    for i, part in enumerate(parts[2:], start=2):
        part.coalesce(1).write.parquet(str(src / f"batch={i}"))
    got = behavior.stream_user_item_weights(spark, glob, root)
    want = duck(small, ref.WEIGHTS_FROM_BEHAVIOR_LOG_SQL)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want[["user_id", "book_id", "weight"]]
                                                           .itertuples(index=False, name=None)))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_weight_plan_stays_in_the_jvm(spark, small):
    plan = _plan(q.user_item_weights(spark, small))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "PushedFilters: [IsNotNull(buyer_id), IsNotNull(book_id)]" in plan or "IsNotNull(buyer_id)" in plan
    assert "partial_sum" in plan


@pytest.fixture(scope="module")
def split_log(spark, small, tmp_path_factory):
    """The small behaviour log split into four files, read one file per micro-batch."""
    src = tmp_path_factory.mktemp("split-log")
    log = spark.read.parquet(f"{small}/behavior_log.parquet")
    for i, part in enumerate(log.randomSplit([1.0, 1.0, 1.0, 1.0], seed=4)):
        part.coalesce(1).write.parquet(str(src / f"part={i}"))
    return str(src / "*")


STREAM_CASES = [
    ("hourly", lambda s, src, root, vx, c: behavior.stream_hourly_action_counts(s, src, root, 1),
     ref.STREAM_HOURLY_ACTION_COUNTS_SQL, ["window_start", "action"]),
    ("dedup", lambda s, src, root, vx, c: behavior.stream_dedup_events(s, src, root, 1),
     ref.STREAM_DEDUP_EVENTS_SQL, ["event_id"]),
    ("trending", lambda s, src, root, vx, c: behavior.stream_trending_books(s, src, root, 10, 1),
     ref.STREAM_TRENDING_BOOKS_SQL, ["window_start", "rank"]),
    ("sessions", lambda s, src, root, vx, c: behavior.stream_user_sessions(s, src, root, 30, 1),
     ref.STREAM_USER_SESSIONS_SQL, ["user_id", "session_start"]),
    ("sessions_compacted", lambda s, src, root, vx, c: behavior.stream_user_sessions(s, src, root, 30, 1, 1),
     ref.STREAM_USER_SESSIONS_SQL, ["user_id", "session_start"]),
    ("profiles", lambda s, src, root, vx, c: behavior.stream_profile_updates(s, src, vx, root, 1),
     ref.STREAM_PROFILE_UPDATES_SQL, ["user_id"]),
    ("recommendations", lambda s, src, root, vx, c: behavior.stream_recommendation_refresh(s, src, vx, c, root, 20, 1),
     ref.STREAM_RECOMMENDATION_REFRESH_SQL, ["user_id", "rank"]),
    ("ingest", lambda s, src, root, vx, c: ingest.ingest_behavior_log(s, src, root, 1),
     ref.INGEST_BEHAVIOR_LOG_SQL, ["event_id"]),
]


@pytest.mark.parametrize("name,job,sql,key", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
def test_streams_over_several_micro_batches(spark, small, split_log, tmp_path, name, job, sql, key):
    from helpers import assert_same
    from shelfrank.operators import vectors as vxo

    w = Warehouse(spark, small)
    vectors = vxo.current_vectors(w["book_vectors"])
    got = job(spark, split_log, str(tmp_path / name), vectors, q.candidates_of(w))
    assert_same(got, duck(small, sql), key=key)


def test_sessions_merge_when_a_late_event_bridges_them(spark, tmp_path):
    import datetime as dt
    import time

    t0 = dt.datetime(2025, 3, 1, 12, 0)
    at = lambda minutes: t0 + dt.timedelta(minutes=minutes)
    # Made-up deliveries for one user, arriving in three files in this order.
    deliveries = [[(1, 1, 10, at(0)), (2, 1, 11, at(50))],
                  [(3, 1, 12, at(25))],
                  [(4, 1, 10, at(200)), (5, 1, 13, at(-20)), (5, 1, 13, at(-20))]]
    src = tmp_path / "incoming"
    for i, rows in enumerate(deliveries):
        df = spark.createDataFrame(
            [(e, u, b, "view", None, t, t + dt.timedelta(days=1), "s", None) for e, u, b, t in rows],
            behavior.BEHAVIOR_LOG_SCHEMA)
        df.coalesce(1).write.parquet(str(src / f"file={i}"))
        time.sleep(1.1)
    got = behavior.stream_user_sessions(spark, str(src / "*"), str(tmp_path / "state"), 30, 1).collect()
    sessions = sorted((r.session_start, r.session_end, r.events, r.books) for r in got)
    assert sessions == [(at(-20), at(80), 5, 4), (at(200), at(230), 1, 1)], sessions


def test_keyed_sinks_survive_compaction(spark, small, split_log, tmp_path, monkeypatch):
    from helpers import assert_same

    monkeypatch.setattr(behavior, "COMPACT_EVERY", 1)
    got = behavior.stream_user_item_weights(spark, split_log, str(tmp_path / "w"), 1)
    assert_same(got, duck(small, ref.WEIGHTS_FROM_BEHAVIOR_LOG_SQL), key=["user_id", "book_id"])
    got = behavior.stream_trending_books(spark, split_log, str(tmp_path / "t"), 10, 1)
    assert_same(got, duck(small, ref.STREAM_TRENDING_BOOKS_SQL), key=["window_start", "rank"])


def test_watermarked_daily_weights_match_batch_sums(spark, small, tmp_path):
    import datetime as dt

    import pandas as pd

    from shelfrank.sources.tables import table_path

    got = behavior.stream_weights_with_watermark(
        spark, behavior.single_file_glob(table_path(small, "behavior_log")), str(tmp_path / "wm")).collect()
    sums = duck(small, """
        SELECT date_trunc('day', event_time) AS day, user_id, book_id,
               CAST(sum(CASE action WHEN 'view' THEN 1 WHEN 'click' THEN 2 WHEN 'wishlist' THEN 3
                                    WHEN 'cart' THEN 5 WHEN 'purchase' THEN 10 END
                        * coalesce(quantity, 1)) AS BIGINT) AS weight
        FROM behavior_log WHERE user_id IS NOT NULL AND book_id IS NOT NULL GROUP BY ALL""")
    latest = duck(small, "SELECT max(event_time) AS t FROM behavior_log")["t"][0].to_pydatetime().replace(tzinfo=None)
    want = {(day.to_pydatetime().replace(tzinfo=None), u, b): None if pd.isna(wt) else int(wt)
            for day, u, b, wt in sums.itertuples(index=False, name=None)}
    assert got
    for r in got:
        # One micro-batch drops nothing, so every emitted day carries its full sum ...
        assert want[(r.day, r.user_id, r.book_id)] == r.weight
        # ... and only days that closed 24 hours before the latest event are emitted.
        assert r.day + dt.timedelta(days=1) <= latest - dt.timedelta(hours=24)


def test_sessions_equal_brute_force(spark):
    """Made-up events: one very active user, and gaps of exactly 30 minutes."""
    import datetime as dt
    import random

    rng, start = random.Random(3), dt.datetime(2025, 3, 1)
    rows = [(u, rng.choice([1, 2, 3, None]), start + dt.timedelta(minutes=10 * rng.randrange(n)))
            for u, n in ((1, 1500), (2, 300), (3, 40)) for _ in range(n // 3)]
    events = spark.createDataFrame(rows, "user_id bigint, book_id bigint, event_time timestamp")
    want = []
    for user in (1, 2, 3):
        session = []
        for t, book in sorted(((t, b) for u, b, t in rows if u == user), key=lambda x: x[0]) + [(dt.datetime(2030, 1, 1), None)]:
            if session and t - session[-1][0] >= dt.timedelta(minutes=30):
                want.append((user, session[0][0], session[-1][0] + dt.timedelta(minutes=30), len(session),
                             len({b for _, b in session} - {None})))
                session = []
            session.append((t, book))
    got = behavior.sessions_of(events).select("user_id", "session_start", "session_end", "events", "books").collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_events_behind_the_watermark_are_dropped(spark, tmp_path):
    """Made-up deliveries: the fourth file brings one event two hours late and one five days late.

    Lateness is judged by what had been seen before the previous micro-batch."""
    import datetime as dt
    import time

    at = lambda day, hour=12: dt.datetime(2025, 3, day, hour)
    src = tmp_path / "incoming"
    for i, events in enumerate([[(1, at(1))], [(2, at(8))], [(7, at(8))], [(3, at(8, 10)), (4, at(3)), (5, at(20))], [(6, at(21))]]):
        spark.createDataFrame([(e, 1, 10, "view", None, t, t, "s", None) for e, t in events],
                              behavior.BEHAVIOR_LOG_SCHEMA).coalesce(1).write.parquet(str(src / f"file={i}"))
        time.sleep(1.1)
    got = behavior.stream_weights_with_watermark(spark, str(src / "*"), str(tmp_path / "state"), 1).collect()
    assert sorted((r.day.day, r.weight) for r in got) == [(1, 1), (8, 3)]
