"""Ratings in profiles, the rating model and action weight trials on rows made up for the tests."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.operators import ratings as rt
from shelfrank.plans import learning

REVIEWS = "review_id bigint, user_id bigint, book_id bigint, stars int, reviewed_at timestamp"


def day(n):
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=n)


def test_only_the_latest_review_counts(spark):
    reviews = spark.createDataFrame(
        [(1, 7, 1, 5, day(1)), (2, 7, 1, 1, day(2)), (2, 7, 1, 1, day(2)),  # a repeated row
         (3, 7, 2, 4, day(3)), (4, 7, 2, None, day(4)),  # a later comment voids the stars
         (5, 7, 3, 2, day(5)), (6, 7, 3, 5, day(5)),  # at the same time: the higher id
         (7, 7, 4, 0, day(6)), (8, None, 1, 5, day(6)), (9, 7, None, 5, day(6)), (10, 8, 1, 3, day(1))], REVIEWS)
    got = {(r.user_id, r.book_id): r.quantity for r in rt.rating_behaviors(reviews).collect()}
    assert got == {(7, 1): -2, (7, 3): 2, (8, 1): 0}


def made_up_ratings(users=1500, seed=5):
    """Users like the first two of four categories and dislike the others, or the reverse."""
    rng = np.random.default_rng(seed)
    side, quality = rng.choice([-1, 1], users), rng.normal(0, 0.5, 80)
    for u in range(users):
        for b in rng.choice(80, 5, replace=False):
            like = side[u] * (1 if b % 4 < 2 else -1)
            yield u, int(b), int(np.clip(round(3 + quality[b] + like + rng.normal(0, 0.5)), 1, 5))


@pytest.fixture(scope="module")
def books(spark):
    return spark.createDataFrame([(b, None if b % 4 == 3 else f"c{b % 4}") for b in range(80)] + [(5, "c1")],
                                 "book_id bigint, category_name string")


def test_ratings_are_foretold_in_categories_never_rated(spark, books):
    rows = list(made_up_ratings())
    known, held_out = [r for i, r in enumerate(rows) if i % 5], rows[::5]
    schema = "user_id bigint, book_id bigint, stars int"
    model = rt.fit_ratings(spark.createDataFrame(known, schema), books)
    got = rt.predict_ratings(spark.createDataFrame(held_out, schema), books, model).toPandas()
    assert len(got) == len(held_out)
    mean = np.mean([r[2] for r in known])
    assert np.sqrt(((got.predicted - got.stars) ** 2).mean()) < 0.65 * np.sqrt(((mean - got.stars) ** 2).mean())
    seen = {(u, b % 4) for u, b, _ in known}
    new = got[[(u, b % 4) not in seen for u, b in zip(got.user_id, got.book_id)]]
    assert len(new) > 100
    assert np.sqrt(((new.predicted - new.stars) ** 2).mean()) < 0.75 * np.sqrt(((mean - new.stars) ** 2).mean())


def test_unknown_users_and_books_get_a_prediction(spark, books):
    schema = "user_id bigint, book_id bigint, stars int"
    model = rt.fit_ratings(spark.createDataFrame([(1, 1, 5), (1, 2, 5), (2, 1, 4), (2, 999, 1)], schema), books)
    pairs = spark.createDataFrame([(1, 1), (9, 1), (1, 7), (9, 77), (9, 999), (2, 1000)], "user_id bigint, book_id bigint")
    got = {(r.user_id, r.book_id): r.predicted for r in rt.predict_ratings(pairs, books, model).collect()}
    assert len(got) == 6 and all(1 <= p <= 5 for p in got.values())
    assert got[9, 77] == pytest.approx(3.75) and got[1, 1] > got[9, 1]
    empty = rt.fit_ratings(spark.createDataFrame([], schema), books)
    assert {r.predicted for r in rt.predict_ratings(pairs, books, empty).collect()} == {3.0}


def test_later_stars_never_reach_a_prediction(spark, medium, tmp_path):
    base = str(tmp_path)
    reviews = spark.read.parquet(f"{medium}/user_reviews.parquet")
    late = F.col("reviewed_at") > F.lit("2025-10-01 00:00:00+00:00").cast("timestamp")
    turned = F.when(late & F.col("stars").between(1, 5), 6 - F.col("stars")).otherwise(F.col("stars")).cast("int")
    reviews.withColumn("stars", turned).write.parquet(f"{base}/user_reviews.parquet")
    spark.read.parquet(f"{medium}/dim_books.parquet").write.parquet(f"{base}/dim_books.parquet")
    key = ["user_id", "book_id"]
    a = learning.predict_ratings(spark, medium).toPandas().sort_values(key, ignore_index=True)
    b = learning.predict_ratings(spark, base).toPandas().sort_values(key, ignore_index=True)
    assert len(a) > 100 and np.allclose(a.predicted, b.predicted) and (a.stars + b.stars == 6).all()
    mean = spark.read.parquet(f"{medium}/user_reviews.parquet").where(~late & F.col("stars").between(1, 5)).agg(F.avg("stars")).first()[0]
    assert ((a.predicted - a.stars) ** 2).mean() < (0.95 * 0.95) * ((mean - a.stars) ** 2).mean()
