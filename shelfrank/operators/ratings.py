"""Star ratings: as interaction weights, and as a model that foretells further ratings.

A rating is a user's latest review of a book; earlier reviews are void, even when the
latest one has no stars.

The model is ``stars = mean + quality(book) + taste(user, category) + noise``.  Qualities are
means that shrink towards zero for books with few ratings.  Tastes of one user are related:
who likes one category tends to like or dislike certain others.  This relation is estimated
once over all users, as a covariance between categories, so that a user's few ratings also
say something about categories that they never rated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.config import MAX_STARS, MIN_STARS, NEUTRAL_STARS
from shelfrank.sources.checkpoints import materialize

#: Categories with tastes of their own; the least rated ones beyond that share one.
MAX_CATEGORIES = 64
#: Ratings of average books that every book is credited with.
BOOK_PRIOR = 4.0
#: Pairs of ratings by one user that the assumed relation of two categories counts for.
PAIR_PRIOR = 30.0
#: Assumed variance of stars around their expectation, of tastes in general and in one category.
NOISE, GENERAL_TASTE, CATEGORY_TASTE = 0.6, 0.15, 0.35
#: Alternations between qualities and tastes; further ones change nothing that matters.
ROUNDS = 2

#: Tasks that share the ratings of one book when something about it is looked up.
SPREAD = 16

MODEL_SCHEMA = "part string, id bigint, name string, value array<double>"
# Users whose tastes are solved for at a time.
_CHUNK = 512


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """``user_id, book_id, stars, reviewed_at`` of each user's latest review of a book, ties by highest review id.

    Reviews without a user or book are ignored.  Stars outside 1 to 5 become NULL."""
    latest = reviews.where(F.col("user_id").isNotNull() & F.col("book_id").isNotNull()) \
        .groupBy("user_id", "book_id") \
        .agg(F.max(F.struct("reviewed_at", "review_id", "stars")).alias("r"))
    stars = F.when(F.col("r.stars").between(MIN_STARS, MAX_STARS), F.col("r.stars"))
    return latest.select("user_id", "book_id", stars.cast("int").alias("stars"), F.col("r.reviewed_at").alias("reviewed_at"))


def rating_behaviors(reviews: DataFrame) -> DataFrame:
    """Ratings as behaviours with action ``rating``, whose quantity is the stars above (or below) neutral."""
    return latest_reviews(reviews).where(F.col("stars").isNotNull()).select(
        F.col("user_id").cast("long").alias("user_id"), F.col("book_id").cast("long").alias("book_id"),
        F.lit("rating").alias("action"), F.col("reviewed_at").alias("timestamp"),
        (F.col("stars") - NEUTRAL_STARS).cast("int").alias("quantity"))


@dataclass
class _Groups:
    """Categories that have tastes of their own, in the order of their place in a taste vector."""

    names: list[str | None]

    def of_books(self, books: DataFrame) -> DataFrame:
        """``book_id, place``: a book's category; one of them where it is listed under several."""
        known = books.sparkSession.createDataFrame(list(enumerate(self.names)), "place int, category string")
        return _categories(books).join(F.broadcast(known), F.col("_category").eqNullSafe(F.col("category")), "left") \
            .select("book_id", F.coalesce("place", F.lit(len(self.names))).alias("place"))


def _look_up(rows: DataFrame, about_books: DataFrame) -> DataFrame:
    """``rows(user_id, book_id, ...)`` with what ``about_books`` says of their book, if anything.

    A book may have a third of all ratings, so they are dealt by user as well, and each task gets its copy."""
    share = F.coalesce(F.pmod(F.xxhash64("user_id"), F.lit(SPREAD)), F.lit(0)).cast("int")
    copies = about_books.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return rows.withColumn("_share", share).join(copies, ["book_id", "_share"], "left").drop("_share")


def _categories(books: DataFrame) -> DataFrame:
    return books.groupBy("book_id").agg(F.min("category_name").alias("_category"))


def _related_tastes(cells: DataFrame, size: int) -> np.ndarray:
    """The covariance of tastes between categories, from products of different ratings by one user.

    ``cells(user_id, c)`` lists per user and category the place, number, sum and sum of squares of
    deviations, so at most ``size`` entries a user; one row per pair of categories is collected."""
    pairs = cells.select(F.explode("c").alias("a"), "c").select("a", F.explode("c").alias("b")) \
        .groupBy(F.col("a.place").alias("i"), F.col("b.place").alias("j")) \
        .agg(F.sum(F.col("a.total") * F.col("b.total")).alias("products"), F.sum(F.col("a.n") * F.col("b.n")).alias("pairs"),
             F.sum("a.squares").alias("squares"), F.sum("a.n").alias("n")).toPandas()
    products, counts = np.zeros((size, size)), np.zeros((size, size))
    same = pairs.i == pairs.j  # a rating makes no pair with itself
    products[pairs.i, pairs.j] = pairs.products - np.where(same, pairs.squares, 0.0)
    counts[pairs.i, pairs.j] = pairs.pairs - np.where(same, pairs.n, 0)
    assumed = GENERAL_TASTE + CATEGORY_TASTE * np.eye(size)
    values, axes = np.linalg.eigh((products + PAIR_PRIOR * assumed) / (counts + PAIR_PRIOR))
    return (axes * np.clip(values, 0.0, None)) @ axes.T


def _tastes(cells: DataFrame, related: np.ndarray) -> DataFrame:
    """``user_id, taste``: each user's expected deviation in every category, given their ratings."""
    size = len(related)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), _CHUNK):
                part = batch.iloc[start:start + _CHUNK]
                row = np.repeat(np.arange(len(part)), part.place.str.len())
                place = np.concatenate(part.place.to_numpy())
                n, total = np.zeros((len(part), size)), np.zeros((len(part), size))
                n[row, place] = np.concatenate(part.n.to_numpy())
                total[row, place] = np.concatenate(part.total.to_numpy())
                known = np.linalg.solve(NOISE * np.eye(size) + n[:, :, None] * related, total[:, :, None])[:, :, 0]
                yield pd.DataFrame({"user_id": part.user_id.to_numpy(), "taste": list(known @ related)})

    return cells.select("user_id", F.col("c.place").alias("place"), F.col("c.n").alias("n"), F.col("c.total").alias("total")) \
        .mapInPandas(solve, "user_id long, taste array<double>")


def fit_ratings(ratings: DataFrame, books: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Learn from ``ratings(user_id, book_id, stars)`` and the catalogue; the model is a table (``MODEL_SCHEMA``).

    Its parts are the ``mean``, the ``category`` places, and the qualities of every rated ``book`` and
    tastes of every ``user`` with a rating.  Without any ratings only a neutral mean is learnt."""
    spark = ratings.sparkSession
    by_category = _look_up(ratings, _categories(books)).groupBy("_category").agg(F.count(F.lit(1)).alias("n"))
    groups = _Groups([r[0] for r in by_category.orderBy(F.col("n").desc(), "_category").limit(MAX_CATEGORIES - 1).collect()])
    size = len(groups.names) + 1
    mean = ratings.agg(F.avg("stars")).first()[0]
    fixed = [("mean", None, None, [float(NEUTRAL_STARS) if mean is None else mean])]
    model = spark.createDataFrame(fixed + [("category", i, name, None) for i, name in enumerate(groups.names)], MODEL_SCHEMA)
    if mean is None:
        return model
    rated = materialize(_look_up(ratings, groups.of_books(books)).select(
        "user_id", "book_id", F.coalesce("place", F.lit(_place_of_unlisted(groups))).alias("place"),
        (F.col("stars") - F.lit(mean)).alias("above")))
    unexplained = rated
    for _ in range(rounds):
        qualities = materialize(unexplained.groupBy("book_id").agg(
            (F.sum("above") / (F.count(F.lit(1)) + F.lit(BOOK_PRIOR))).alias("quality")))
        left = _look_up(rated, qualities).withColumn("above", F.col("above") - F.col("quality"))
        cells = materialize(
            left.groupBy("user_id", "place").agg(F.count(F.lit(1)).alias("n"), F.sum("above").alias("total"),
                                                 F.sum(F.col("above") * F.col("above")).alias("squares"))
            .groupBy("user_id").agg(F.collect_list(F.struct("place", "n", "total", "squares")).alias("c")))
        tastes = materialize(_tastes(cells, _related_tastes(cells, size)))
        unexplained = rated.join(tastes, "user_id").withColumn("above", F.col("above") - F.get("taste", F.col("place")))
    return model.unionByName(_part("book", qualities, "book_id", F.array("quality"))) \
        .unionByName(_part("user", tastes, "user_id", F.col("taste")))


def _place_of_unlisted(groups: _Groups) -> int:
    """Books that are not in the catalogue count as books without a category."""
    return groups.names.index(None) if None in groups.names else len(groups.names)


def _part(name: str, rows: DataFrame, key: str, value: F.Column) -> DataFrame:
    return rows.select(F.lit(name).alias("part"), F.col(key).cast("long").alias("id"), F.lit(None).cast("string").alias("name"),
                       value.alias("value"))


def predict_ratings(pairs: DataFrame, books: DataFrame, model: DataFrame) -> DataFrame:
    """``pairs(user_id, book_id, ...)`` with the stars that the model expects, from 1 to 5 and never NULL.

    A book without ratings counts as average, and so does the taste of a user without any."""
    def part(name: str, key: str, value: str) -> DataFrame:
        return model.where(F.col("part") == name).select(F.col("id").alias(key), F.col("value").alias(value))

    groups = _Groups([r[0] for r in model.where(F.col("part") == "category").orderBy("id").select("name").collect()])
    mean = model.where(F.col("part") == "mean").first()["value"][0]
    expected = F.lit(mean) + F.coalesce(F.get("_quality", F.lit(0)), F.lit(0.0)) \
        + F.coalesce(F.get("_taste", F.coalesce("place", F.lit(_place_of_unlisted(groups)))), F.lit(0.0))
    known = groups.of_books(books).join(part("book", "book_id", "_quality"), "book_id", "full")
    return _look_up(pairs, known).join(part("user", "user_id", "_taste"), "user_id", "left") \
        .select(*pairs.columns,
                F.greatest(F.lit(float(MIN_STARS)), F.least(F.lit(float(MAX_STARS)), expected)).alias("predicted"))
