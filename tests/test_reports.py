"""Hand-worked cases of the report jobs."""

import datetime as dt
import json

import numpy as np
import pytest

from shelfrank.operators import recommend as rc
from shelfrank.operators import reports as rp
from shelfrank.operators.similarity import cosine_pairs


def day(n):
    return dt.datetime(2025, 1, n)


def test_moderated_snapshots_are_skipped(spark):
    rows = [(1, 4.0, 50, day(1)), (1, 3.0, 40, day(2)), (1, 4.5, 45, day(3)), (1, 4.5, 45, day(3)),
            (2, None, 9, day(1)), (2, float("nan"), 9, day(2)), (3, 2.0, 5, day(1)), (3, None, 9, day(2)),
            (3, 3.0, 8, day(3))]
    reviews = spark.createDataFrame(rows, "book_id bigint, score double, total_reviews_at_snapshot int, "
                                          "snapshot_date timestamp")
    got = [tuple(r) for r in rp.review_score_trends(reviews).orderBy("book_id", "snapshot_date").collect()]
    assert [(b, s, c, last) for b, _, s, c, last in got] == [
        (1, 4.0, None, False), (1, 4.5, 0.5, True), (3, 2.0, None, True)]


def test_purchases_go_to_the_last_visit(spark):
    # Visits and purchases are made up for this test.
    log = spark.createDataFrame(
        [(1, 7, 1, "view", day(1), json.dumps({"ref": "search"})), (2, 7, 1, "click", day(3), json.dumps({"ref": "email"})),
         (2, 7, 1, "click", day(3), json.dumps({"ref": "email"})), (3, 7, 1, "View", day(4), json.dumps({"ref": "home"})),
         (4, 7, 2, "view", day(2), json.dumps({"ref": 5})), (5, 8, 1, "view", day(9), None)],
        "event_id bigint, user_id bigint, book_id bigint, action string, event_time timestamp, context string")
    sales = spark.createDataFrame(
        [(1, 7, 1, day(2), 1, 10.0, "paid"), (2, 7, 1, day(3), None, 20.0, None), (2, 7, 1, day(3), None, 20.0, None),
         (3, 7, 2, day(5), 1, 5.0, "paid"), (4, 8, 1, day(8), 1, 7.0, "PAID"), (5, 7, 1, day(5), 0, 9.0, "paid"),
         (6, 7, 1, day(5), 1, 9.0, "failed")],
        "order_item_id bigint, buyer_id bigint, book_id bigint, order_date timestamp, quantity int, line_total double, "
        "payment_status string")
    got = {r.source: (r.visits, r.purchases, r.revenue) for r in rp.purchase_sources(log, sales).collect()}
    assert got == {"search": (1, 1, 10.0), "email": (1, 1, 20.0), "unknown": (2, 1, 5.0), "none": (0, 1, 7.0)}


def test_slots_of_a_relisted_book_are_shared(spark):
    top = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "user_id bigint, book_id bigint")
    books = spark.createDataFrame([(1, "a"), (1, "b"), (1, "b"), (2, "a"), (3, "c")],
                                  "book_id bigint, seller_username string")
    got = {r[0]: (r.slots, r.share, r.users) for r in rp.seller_recommendation_share(top, books).collect()}
    assert got == {"a": (2.0, pytest.approx(2 / 3), 2), "b": (1.0, pytest.approx(1 / 3), 2), "c": (0.0, 0.0, 0)}
    none = rp.seller_recommendation_share(top.limit(0), books).collect()
    assert len(none) == 3 and all(r.slots == 0 and r.share is None for r in none)


@pytest.mark.parametrize("item_block", [5, 8192])
def test_categories_are_limited_over_all_blocks(spark, item_block):
    rng = np.random.default_rng(3)
    items = [(b, [float(x) for x in rng.integers(-2, 3, 3)], None if b % 4 == 0 else f"c{b % 3}") for b in range(40)]
    users = [(u, [float(x) for x in rng.integers(-2, 3, 3)]) for u in range(12)]
    candidates = spark.createDataFrame(items, "book_id bigint, embedding array<float>, category string")
    profiles = spark.createDataFrame(users, "user_id bigint, embedding array<float>")
    got = {}
    for r in cosine_pairs(profiles, candidates, 7, query_key="user_id", item_key="book_id", item_group="category",
                          per_group=2, item_block=item_block).orderBy("rank").collect():
        got.setdefault(r.user_id, []).append(r.score)
    for user, p in users:
        def score(e):
            norm = np.linalg.norm(p) * np.linalg.norm(e)
            return float(np.dot(p, e) / norm) if norm else 0.0
        taken, want = {}, []
        for b, e, c in sorted(items, key=lambda i: (-round(score(i[1]), 12), i[0])):
            if taken.get(c, 0) < 2 and len(want) < 7:
                taken[c] = taken.get(c, 0) + 1
                want.append(score(e))
        assert np.allclose(got[user], want)


def test_diverse_lists_equal_plain_ones_without_a_limit(spark):
    rng = np.random.default_rng(4)
    candidates = spark.createDataFrame([(b, [float(x) for x in rng.normal(size=4)]) for b in range(30)],
                                       "book_id bigint, embedding array<float>")
    books = spark.createDataFrame([(b, "x" if b % 2 else None) for b in range(30)], "book_id bigint, category_name string")
    plain = rc.recommend_top_k(candidates.withColumnRenamed("book_id", "user_id"), candidates, 5)
    diverse = rc.recommend_top_k_diverse(candidates.withColumnRenamed("book_id", "user_id"), candidates, books, 5, 5)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, diverse.drop("category_name").collect()))
