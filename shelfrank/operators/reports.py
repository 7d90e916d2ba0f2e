"""Shop reports: what recommendations show and sell, and how reviews move."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.operators import behaviors as bh
from shelfrank.sources.checkpoints import materialize


def seller_recommendation_share(top_k: DataFrame, books: DataFrame) -> DataFrame:
    """``seller_username, slots, share, users`` for every seller of the catalogue.

    A slot is one row of ``top_k``; the n distinct sellers of a re-listed book get
    1/n of it each.  ``share`` is NULL when there are no slots at all."""
    slots = materialize(top_k.select("user_id", "book_id"))
    total = slots.count()
    offers = books.where(F.col("seller_username").isNotNull()).select("book_id", "seller_username").distinct()
    parts = offers.groupBy("book_id").agg((F.lit(1.0) / F.count(F.lit(1))).alias("part"))
    taken = slots.join(parts, "book_id").join(offers, "book_id").groupBy("seller_username").agg(
        F.sum("part").alias("slots"), F.countDistinct("user_id").alias("users"))
    found = F.coalesce("slots", F.lit(0.0))
    return offers.select("seller_username").distinct().join(taken, "seller_username", "left").select(
        "seller_username", found.alias("slots"),
        (found / F.nullif(F.lit(float(total)), F.lit(0.0))).alias("share"),
        F.coalesce("users", F.lit(0)).cast("long").alias("users"))


def review_score_trends(reviews: DataFrame) -> DataFrame:
    """``book_id, snapshot_date, score, score_change, is_latest`` per usable review snapshot.

    A snapshot with fewer reviews than the one just before it was moderated and is
    skipped, as are those without a score."""
    by_date = Window.partitionBy("book_id").orderBy("snapshot_date")
    total = F.col("total_reviews_at_snapshot")
    kept = (
        reviews.dropDuplicates(["book_id", "snapshot_date"])
        .withColumn("_before", F.lag(total).over(by_date))
        .where((F.col("_before").isNull() | (total >= F.col("_before")))
               & F.col("score").isNotNull() & ~F.isnan("score"))
    )
    return kept.select("book_id", "snapshot_date", "score",
                       (F.col("score") - F.lag("score").over(by_date)).alias("score_change"),
                       F.lead("snapshot_date").over(by_date).isNull().alias("is_latest"))


def entry_point(context: Column) -> Column:
    """The string field ``ref`` of a JSON object, or ``unknown``."""
    ref = F.try_variant_get(F.try_parse_json(context), "$.ref", "variant")
    return F.when(F.schema_of_variant(ref) == "STRING", F.try_variant_get(ref, "$", "string")) \
        .otherwise(F.lit("unknown"))


def purchase_sources(log: DataFrame, sales: DataFrame) -> DataFrame:
    """``source, visits, purchases, revenue``: what each entry point sells.

    A purchase is credited to the user's latest visit (view or click) to the same book
    at or before it, or to ``none``.  Visits and purchases of a user and book are
    read in one pass in time order, so no pair of them is ever formed.
    """
    visits = log.where(F.col("user_id").isNotNull() & F.col("book_id").isNotNull()
                       & F.col("action").isin("view", "click")) \
        .dropDuplicates(["event_id"]) \
        .select("user_id", "book_id", F.col("event_time").alias("at"), F.lit(0).alias("bought"), "event_id",
                entry_point(F.col("context")).alias("visit"), F.lit(None).cast("double").alias("line_total"))
    lines = bh.payment_status_filter(sales).dropDuplicates(["order_item_id"])
    at = bh.order_timestamp(F.col("order_date"), sales.schema["order_date"].dataType)
    purchases = lines.where(F.col("buyer_id").isNotNull() & F.col("book_id").isNotNull()
                            & (F.coalesce("quantity", F.lit(1)) > 0) & at.isNotNull()) \
        .select(F.col("buyer_id").alias("user_id"), "book_id", at.alias("at"), F.lit(1).alias("bought"),
                F.lit(None).cast("long").alias("event_id"), F.lit(None).cast("string").alias("visit"), "line_total")
    so_far = Window.partitionBy("user_id", "book_id").orderBy("at", "bought", "event_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    credited = visits.unionByName(purchases) \
        .withColumn("source", F.coalesce(F.last("visit", ignorenulls=True).over(so_far), F.lit("none")))
    return credited.groupBy("source").agg(
        F.count_if(F.col("bought") == 0).alias("visits"), F.count_if(F.col("bought") == 1).alias("purchases"),
        F.coalesce(F.sum("line_total"), F.lit(0.0)).alias("revenue"))


def popular_books(weights: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``rank, book_id``: the ``k`` candidates with the highest total weight, ties by lowest id."""
    totals = weights.groupBy("book_id").agg(F.sum("weight").alias("total"))
    best = candidates.select("book_id").join(totals, "book_id", "left") \
        .select("book_id", F.coalesce("total", F.lit(0)).alias("total")) \
        .orderBy(F.col("total").desc(), "book_id").limit(k)
    # At most k rows are numbered here.
    return best.select(F.row_number().over(Window.orderBy(F.col("total").desc(), "book_id")).alias("rank"), "book_id")


def ranking_quality(relevant: DataFrame, hits: DataFrame, method: str) -> DataFrame:
    """``method, users, hit_rate, recall, mrr`` over the users of ``relevant(user_id, n)``.

    ``hits(user_id, rank)`` has one row for each relevant book that a user was shown."""
    found = hits.groupBy("user_id").agg(F.count(F.lit(1)).alias("found"), F.min("rank").alias("first"))
    shown = F.coalesce("found", F.lit(0))
    return relevant.join(found, "user_id", "left").agg(
        F.count(F.lit(1)).alias("users"), F.avg((shown > 0).cast("double")).alias("hit_rate"),
        F.avg(shown / F.col("n")).alias("recall"),
        F.avg(F.coalesce(F.lit(1.0) / F.col("first"), F.lit(0.0))).alias("mrr"),
    ).select(F.lit(method).alias("method"), "users", "hit_rate", "recall", "mrr")
