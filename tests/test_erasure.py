"""Erasing users from stored tables, on rows made up for the test."""

import pytest

from shelfrank.plans import erasure
from shelfrank.sources import versioned as vt


@pytest.fixture
def shop(spark, tmp_path):
    places = {t: f"{tmp_path}/{t}" for t in ("fact_sales", *erasure.OWNED)}
    users = spark.createDataFrame([(1, False, "buyer"), (2, True, "buyer"), (3, False, "seller"), (4, False, "buyer")],
                                  "user_id bigint, is_active boolean, role string")
    vt.commit(users, places["dim_users"])
    rows = [(1, 10), (1, 10), (2, 10), (None, 11), (3, 12)]
    for table in ("fact_cart", "fact_sales"):
        vt.commit(spark.createDataFrame(rows, "buyer_id bigint, book_id bigint").select("book_id", "buyer_id"), places[table])
    for table in ("behavior_log", "user_reviews", "user_book_weights", "user_embeddings"):
        vt.commit(spark.createDataFrame(rows, "user_id bigint, book_id bigint"), places[table])
    vt.upsert(spark.createDataFrame([(u, [1.0]) for u in (1, 2, 3)], "id bigint, vector array<float>"), places["user_points"])
    return places


def report(spark, shop, ids=None):
    return {r.table_name: (r.removed, r.cleared, r.remaining) for r in erasure.erase_users(spark, shop, ids).collect()}


def test_closed_accounts_leave_every_table(spark, shop):
    rest = dict.fromkeys(("fact_cart", "behavior_log", "user_reviews", "user_book_weights", "user_embeddings"), (2, 0, 3))
    assert report(spark, shop) == rest | {"fact_sales": (0, 2, 5), "dim_users": (2, 0, 2), "user_points": (1, 0, 2)}
    sales = vt.read_current(spark, shop["fact_sales"])
    assert sales.columns == ["book_id", "buyer_id"]
    assert sorted(map(tuple, sales.collect()), key=str) == sorted(
        [(10, None), (10, None), (10, 2), (11, None), (12, 3)], key=str)
    for table, owner in erasure.OWNED.items():
        assert vt.read_current(spark, shop[table]).where(f"{owner} in (1, 4)").count() == 0
    # What earlier versions left behind is named: only there are the rows still found.
    old = [r.folder for r in vt.superseded_folders(spark, shop["behavior_log"]).collect()]
    assert len(old) == 1 and spark.read.parquet(*old).where("user_id = 1").count() == 2
    points = [r.folder for r in vt.superseded_folders(spark, shop["user_points"]).collect()]
    assert len(points) == 1 and spark.read.parquet(*points).where("id = 1").count() == 1


def test_a_second_erasure_changes_nothing(spark, shop):
    report(spark, shop, [2, 2, None])
    versions = {t: vt.latest_version(spark, place) for t, place in shop.items()}
    again = report(spark, shop, [2])
    assert all(removed == cleared == 0 for removed, cleared, _ in again.values())
    assert {t: vt.latest_version(spark, place) for t, place in shop.items()} == versions
    assert again["dim_users"][2] == 3
