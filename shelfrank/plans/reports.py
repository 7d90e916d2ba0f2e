"""Report jobs over a warehouse folder, called like those in ``queries.py``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.config import DEFAULT_TOP_K
from shelfrank.operators import behaviors as bh
from shelfrank.operators import recommend as rc
from shelfrank.operators import reports as rp
from shelfrank.plans.queries import candidates_of, profiles_of
from shelfrank.sources.checkpoints import materialize
from shelfrank.sources.tables import Warehouse


def recommend_top_k_diverse(spark: SparkSession, base: str, k: int = DEFAULT_TOP_K,
                            per_category: int = 3) -> DataFrame:
    """Top-k lists with at most ``per_category`` books of one category, so one shelf cannot fill them."""
    w = Warehouse(spark, base)
    return rc.recommend_top_k_diverse(profiles_of(w), candidates_of(w), w["dim_books"], k, per_category)


def seller_recommendation_share(spark: SparkSession, base: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Each seller's share of all recommendation slots, to see whether one dominates the lists."""
    w = Warehouse(spark, base)
    return rp.seller_recommendation_share(rc.recommend_top_k(profiles_of(w), candidates_of(w), k), w["dim_books"])


def review_score_trends(spark: SparkSession, base: str) -> DataFrame:
    """Review scores per book over time, without snapshots in which moderation removed reviews."""
    return rp.review_score_trends(Warehouse(spark, base)["fact_reviews"])


def purchase_sources(spark: SparkSession, base: str) -> DataFrame:
    """Purchases and revenue by the entry point of the buyer's last visit to the book."""
    w = Warehouse(spark, base)
    return rp.purchase_sources(w["behavior_log"], w["fact_sales"])


def recommendation_backtest(spark: SparkSession, base: str, cutoff: str = "2025-10-01 00:00:00+00:00",
                            k: int = DEFAULT_TOP_K) -> DataFrame:
    """How well lists made at ``cutoff`` foretell later purchases, beside the most popular books for all.

    Books bought before the cutoff may be relevant again; behaviour without a time counts nowhere."""
    w = Warehouse(spark, base)
    behaviors, at = bh.fact_behaviors(w["fact_cart"], w["fact_sales"]), F.lit(cutoff).cast("timestamp")
    weights = materialize(bh.interaction_weights(behaviors.where(F.col("timestamp") <= at)))
    candidates = materialize(candidates_of(w))
    later = behaviors.where((F.col("timestamp") > at) & (F.col("action") == "purchase") & (F.col("quantity") > 0))
    bought = later.select("user_id", "book_id").distinct().join(candidates.select("book_id"), "book_id", "left_semi")
    profiles = materialize(profiles_of(w, weights).join(bought.select("user_id"), "user_id", "left_semi"))
    bought = materialize(bought.join(profiles.select("user_id"), "user_id", "left_semi"))
    relevant = bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    own = rc.recommend_top_k(profiles, candidates, k).join(bought, ["user_id", "book_id"])
    same = bought.join(F.broadcast(rp.popular_books(weights, candidates, k)), "book_id")
    return rp.ranking_quality(relevant, own, "profile").unionByName(rp.ranking_quality(relevant, same, "popular"))
