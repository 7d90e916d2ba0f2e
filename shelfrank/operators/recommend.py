"""Recommendations built on the blocked cosine top-k.

All functions take profiles ``(user_id, embedding)`` and candidate vectors
``(book_id, embedding)`` as DataFrames and return DataFrames; nothing is
collected.  Scores are the cosine in double, 0.0 for a zero vector; ranks
run from 1 by descending score with ties broken by ascending id.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfrank.config import DEFAULT_TOP_K, MAX_TOP_K, MIN_TOP_K
from shelfrank.operators.similarity import check_k, cosine_pairs
from shelfrank.sources.checkpoints import materialize


def recommend_top_k(profiles: DataFrame, candidates: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """``user_id, rank, book_id, score``: each profiled user's k best books."""
    return cosine_pairs(profiles, candidates, check_k(k, DEFAULT_TOP_K), query_key="user_id", item_key="book_id")


def score_user_item_pairs(profiles: DataFrame, candidates: DataFrame) -> DataFrame:
    """``user_id, book_id, score`` for every profiled user and every candidate."""
    return cosine_pairs(profiles, candidates, None, query_key="user_id", item_key="book_id")


def requested_ids(spark, ids: Iterable[int] | DataFrame, column: str = "user_id") -> DataFrame:
    """Requested ids as a one-column DataFrame; repeats count once and NULLs are ignored."""
    if isinstance(ids, DataFrame):
        df = ids.select(F.col(ids.columns[0]).cast("long").alias(column))
    else:
        df = spark.createDataFrame([(None if i is None else int(i),) for i in ids],
                                   StructType([StructField(column, LongType())]))
    return df.where(F.col(column).isNotNull()).distinct()


def lookup_vectors(profiles: DataFrame, ids: Iterable[int] | DataFrame, key: str = "user_id") -> DataFrame:
    """Stored vectors of the requested ids (a semi join); unknown ids give no row."""
    wanted = requested_ids(profiles.sparkSession, ids, key)
    return profiles.join(wanted, key, "left_semi")


def recommend_for_users(profiles: DataFrame, candidates: DataFrame, user_ids: Iterable[int] | DataFrame,
                        top_k: int | None = None, max_k: int = MAX_TOP_K) -> DataFrame:
    """The per-request service for a list of users: top_k None means 20; a
    value outside 1..max_k is an error.  Unknown users get no rows."""
    k = check_k(top_k, DEFAULT_TOP_K, MIN_TOP_K, max_k)
    return recommend_top_k(lookup_vectors(profiles, user_ids), candidates, k)


def recommend_for_user(profiles: DataFrame, candidates: DataFrame, user_id: int, top_k: int | None = None,
                       max_k: int = MAX_TOP_K) -> DataFrame:
    """One user's recommendations, as the per-request service returns them."""
    return recommend_for_users(profiles, candidates, [user_id], top_k, max_k)


def recommend_top_k_unseen(profiles: DataFrame, candidates: DataFrame, weights: DataFrame,
                           k: int = DEFAULT_TOP_K) -> DataFrame:
    """Top-k leaving out books the user has a (positive) weight for.

    Each profile carries the ids of its user's weighted candidate books, so the search passes over them.
    """
    seen = weights.select("user_id", "book_id").join(candidates.select("book_id"), "book_id", "left_semi") \
        .groupBy("user_id").agg(F.collect_set(F.col("book_id").cast("long")).alias("_seen"))
    return cosine_pairs(profiles.join(seen, "user_id", "left"), candidates, check_k(k, DEFAULT_TOP_K),
                        query_key="user_id", item_key="book_id", exclude="_seen")


def recommend_top_k_diverse(profiles: DataFrame, candidates: DataFrame, books: DataFrame,
                            k: int = DEFAULT_TOP_K, per_category: int = 3) -> DataFrame:
    """``user_id, rank, book_id, category_name, score``: top-k with at most ``per_category`` books of a category.

    A re-listed book belongs to its first category in byte order; books without one share a category."""
    category = books.groupBy("book_id").agg(F.min("category_name").alias("category_name"))
    shelved = candidates.join(category, "book_id", "left")
    lists = cosine_pairs(profiles, shelved, check_k(k, DEFAULT_TOP_K), query_key="user_id", item_key="book_id",
                         item_group="category_name", per_group=check_k(per_category, 3))
    return lists.join(category, "book_id", "left").select("user_id", "rank", "book_id", "category_name", "score")


def candidates_in_category(candidates: DataFrame, books: DataFrame, category: str) -> DataFrame:
    """Candidates with at least one catalogue row of exactly this category."""
    in_cat = books.where(F.col("category_name") == F.lit(category)).select("book_id")
    return candidates.join(in_cat, "book_id", "left_semi")


def similar_items(candidates: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """``book_id, rank, similar_book_id, score``: each book's k most similar other books."""
    pairs = cosine_pairs(candidates, candidates, check_k(k, DEFAULT_TOP_K), query_key="book_id",
                         item_key="book_id", item_as="similar_book_id", exclude_same_id=True)
    return pairs.select("book_id", "rank", "similar_book_id", "score")


def audience_for_books(candidates: DataFrame, profiles: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """``book_id, rank, user_id, score``: each book's k closest user profiles."""
    return cosine_pairs(candidates, profiles, check_k(k, DEFAULT_TOP_K), query_key="book_id", item_key="user_id")


def recommendation_responses(users: DataFrame, top_k: DataFrame) -> DataFrame:
    """One row per distinct known user with the ordered list of ``{book_id, score}``.

    Scores are rounded to four places after ranking; a user without
    recommendations gets an empty array.  Lists are at most k long, so the
    per-user collect is bounded.
    """
    nested = top_k.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("rank"), F.col("book_id").cast("long").alias("book_id"),
            F.round(F.col("score"), 4).alias("score")))).alias("_recs")
    ).select("user_id", F.transform("_recs", lambda r: F.struct(
        r["book_id"].alias("book_id"), r["score"].alias("score"))).alias("recommendations"))
    known = users.select(F.col("user_id").cast("long")).where(F.col("user_id").isNotNull()).distinct()
    empty = F.array().cast("array<struct<book_id:bigint,score:double>>")
    return known.join(nested, "user_id", "left").select(
        "user_id", F.coalesce(F.col("recommendations"), empty).alias("recommendations"))


def responses_as_json(responses: DataFrame) -> DataFrame:
    """``user_id, json``: each response serialised as ``{user_id, recommendations}``."""
    return responses.select("user_id", F.to_json(F.struct("user_id", "recommendations")).alias("json"))


def cold_start_users(users: DataFrame, weights: DataFrame, profiles: DataFrame) -> DataFrame:
    """Known users without a profile: ``no_weights`` or ``no_vectors``."""
    known = users.select(F.col("user_id").cast("long")).where(F.col("user_id").isNotNull()).distinct()
    weighted = weights.select("user_id").distinct().withColumn("_w", F.lit(True))
    return (
        known.join(profiles.select("user_id"), "user_id", "left_anti")
        .join(weighted, "user_id", "left")
        .select("user_id", F.when(F.col("_w").isNull(), F.lit("no_weights"))
                .otherwise(F.lit("no_vectors")).alias("reason"))
    )


def recommendation_coverage(top_k: DataFrame, candidates: DataFrame) -> DataFrame:
    """Catalogue reach of the recommendation lists and their concentration on one book."""
    # Two aggregates read the lists: find them once.
    top_k = materialize(top_k.select("user_id", "book_id"))
    per_book = top_k.groupBy("book_id").agg(F.countDistinct("user_id").alias("n_users"))
    # Three one-row aggregates, combined by a union and a max per column.
    parts = [
        top_k.agg(F.countDistinct("user_id").alias("users"), F.countDistinct("book_id").alias("distinct_books")),
        per_book.agg(
            F.max_by("book_id", F.struct(F.col("n_users"), -F.col("book_id"))).alias("top_book_id"),
            F.max("n_users").alias("top_users"),
        ),
        candidates.agg(F.count(F.lit(1)).alias("candidates")),
    ]
    one = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    row = one.agg(*[F.max(c).alias(c) for c in ("users", "distinct_books", "top_book_id", "top_users", "candidates")])
    return row.select(
        F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users"),
        F.when(F.col("users") > 0, F.col("candidates")).cast("long").alias("candidates"),
        F.coalesce(F.col("distinct_books"), F.lit(0)).cast("long").alias("distinct_books"),
        F.when(F.col("users") > 0, F.col("distinct_books") / F.col("candidates")).alias("coverage"),
        F.when(F.col("users") > 0, F.col("top_book_id")).cast("long").alias("top_book_id"),
        F.when(F.col("users") > 0, F.col("top_users") / F.col("users")).alias("top_book_share"),
    )
