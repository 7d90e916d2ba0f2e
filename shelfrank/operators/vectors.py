"""Stored item vectors: validity, the current vector per book, points and audits.

A stored vector is usable when it is non-null and has exactly the collection's
dimension.  A book's current vector comes from its latest usable row; rows
equal in (book_id, encoded_at) are copies.  ``max_by`` keeps this a single
partial-then-final aggregate, so no group ever holds a book's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.config import VECTOR_DIM
from shelfrank.functions.scalars import is_valid_vector, is_zero_vector, vector_norm


def latest_valid_vectors(vectors: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Per book, the embedding and encoded_at of its latest usable row."""
    latest = (
        vectors.where(is_valid_vector("embedding", dim))
        .groupBy("book_id")
        .agg(F.max_by(F.struct("encoded_at", "embedding"), F.col("encoded_at")).alias("r"))
    )
    return latest.select("book_id", F.col("r.embedding").alias("embedding"), F.col("r.encoded_at").alias("encoded_at"))


def current_vectors(vectors: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """``book_id, embedding``: each book's current vector."""
    return latest_valid_vectors(vectors, dim).select("book_id", "embedding")


def candidate_vectors(vectors: DataFrame, books: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Current vectors of books present in the catalogue, one row per book.

    A semi join, so a re-listed book appears once and a delisted one not at all.
    """
    return current_vectors(vectors, dim).join(books.select("book_id"), "book_id", "left_semi")


def vector_dimension_check(vectors: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Stored rows that cannot enter the collection, with the reason."""
    e = F.col("embedding")
    return vectors.where(~is_valid_vector(e, dim)).select(
        "book_id", "encoded_at",
        F.when(e.isNull(), F.lit(None).cast("int")).otherwise(F.size(e)).alias("length"),
        F.when(e.isNull(), F.lit("null")).otherwise(F.lit("dimension")).alias("reason"),
    )


def vector_run_summary(vectors: DataFrame, books: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Per UTC day of encoded_at: rows, usable, zero, distinct and delisted books, mean norm.

    The catalogue ids are joined on book_id after a distinct, so the join
    needs no per-day state; all counts come from one aggregate.
    """
    catalogue = books.select("book_id").distinct().withColumn("_listed", F.lit(True))
    valid = is_valid_vector("embedding", dim)
    # Per-row scalars are computed before the join so vectors are never shuffled.
    rows = (
        vectors.select(
            "book_id",
            F.date_from_unix_date(F.floor(F.unix_seconds("encoded_at") / 86_400).cast("int")).alias("run_date"),
            valid.alias("valid"),
            (valid & is_zero_vector("embedding")).alias("zero"),
            F.when(valid, vector_norm("embedding")).alias("norm"),
        )
        .join(catalogue, "book_id", "left")
        .withColumn("delisted", F.col("_listed").isNull())
    )
    return rows.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("valid"), True)).alias("valid"),
        F.count(F.when(F.col("zero"), True)).alias("zero"),
        F.countDistinct("book_id").alias("books"),
        F.countDistinct(F.when(F.col("delisted"), F.col("book_id"))).alias("delisted"),
        F.avg("norm").alias("mean_norm"),
    )


def incremental_item_vectors(books: DataFrame, vectors: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Catalogue books without a usable stored vector, with the reason."""
    per_book = vectors.groupBy("book_id").agg(
        F.max(is_valid_vector("embedding", dim).cast("int")).alias("has_valid")
    )
    return (
        books.select("book_id").distinct()
        .join(per_book, "book_id", "left")
        .where(F.col("has_valid").isNull() | (F.col("has_valid") == 0))
        .select("book_id", F.when(F.col("has_valid").isNull(), F.lit("never_encoded"))
                .otherwise(F.lit("invalid_vector")).alias("reason"))
    )


def delisted_item_points(vectors: DataFrame, books: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Books with a usable stored point but no catalogue row, with the time of that point."""
    return latest_valid_vectors(vectors, dim).join(books.select("book_id"), "book_id", "left_anti") \
        .select("book_id", "encoded_at")


def catalogue_duplicate_ids(books: DataFrame) -> DataFrame:
    """Catalogue ids on two or more rows, with their distinct non-null sellers."""
    return (
        books.groupBy("book_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("seller_username").alias("sellers"))
        .where(F.col("rows") >= 2)
    )


def join_vectors_metadata(vectors: DataFrame, books: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Each current vector with each catalogue row of its book (inner join)."""
    return current_vectors(vectors, dim).join(books, "book_id", "inner").select(
        "book_id", "embedding", "title", "author", "category_name", "seller_username",
        "price", "rating_avg", "purchase_count",
    )


def item_points_from(joined: DataFrame) -> DataFrame:
    """Points ``id, vector, payload`` from vectors joined with catalogue rows."""
    return joined.select(
        F.col("book_id").cast("long").alias("id"),
        F.col("embedding").alias("vector"),
        F.struct(
            F.col("book_id").cast("long").alias("book_id"), F.col("title"),
            F.col("category_name").alias("category"), F.col("author"),
        ).alias("payload"),
    )


def item_points(vectors: DataFrame, books: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """One point per book with a current vector and a catalogue row.

    For a re-listed book one of its catalogue rows gives the payload.
    """
    one_row = books.groupBy("book_id").agg(
        F.first(F.struct("title", "category_name", "author")).alias("m")
    ).select("book_id", "m.*")
    return item_points_from(current_vectors(vectors, dim).join(one_row, "book_id", "inner"))


def user_points(profiles: DataFrame) -> DataFrame:
    """Points ``id, vector, payload{user_id}`` from user profiles."""
    return profiles.select(
        F.col("user_id").cast("long").alias("id"),
        F.col("embedding").alias("vector"),
        F.struct(F.col("user_id").cast("long").alias("user_id")).alias("payload"),
    )


def upsert_item_points(vectors: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Collection state after applying every stored run as an upsert in time order.

    Replaying upserts in order leaves, per id, its latest usable row; ids never
    sent again stay.  Expressed directly as that per-key latest row.
    """
    return latest_valid_vectors(vectors, dim)
