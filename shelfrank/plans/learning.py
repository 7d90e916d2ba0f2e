"""Jobs that learn from past behaviour and ratings, called like those in ``queries.py``."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.config import ACTION_WEIGHTS, DEFAULT_TOP_K, RATING_WEIGHT
from shelfrank.operators import behaviors as bh
from shelfrank.operators import ratings as rt
from shelfrank.operators import recommend as rc
from shelfrank.operators import reports as rp
from shelfrank.operators import vectors as vx
from shelfrank.operators.profiles import user_profiles
from shelfrank.plans.queries import candidates_of, profiles_of
from shelfrank.sources import versioned as vt
from shelfrank.sources.checkpoints import materialize, work_dir
from shelfrank.sources.tables import Warehouse

#: Weight maps that ``action_weight_trials`` compares unless told otherwise.
TRIAL_MAPS = {
    "standard": ACTION_WEIGHTS,
    "equal": dict.fromkeys(ACTION_WEIGHTS, 1),
    "purchases": {"purchase": 1},
}


def user_profiles_with_ratings(spark: SparkSession, base: str) -> DataFrame:
    """User profiles from cart, sales and star ratings.

    One star takes back a purchase, three change nothing and five count like a further purchase, so
    a book that its reader disliked drops out of the profile.  A rating alone can make a weight."""
    w = Warehouse(spark, base)
    behaviors = bh.union_behaviors(bh.fact_behaviors(w["fact_cart"], w["fact_sales"]), rt.rating_behaviors(w["user_reviews"]))
    return profiles_of(w, bh.interaction_weights(behaviors, ACTION_WEIGHTS | {"rating": RATING_WEIGHT}))


def predict_ratings(spark: SparkSession, base: str, cutoff: str = "2025-10-01 00:00:00+00:00",
                    model: str | None = None) -> DataFrame:
    """``user_id, book_id, stars, predicted`` for ratings after the cutoff, learnt from those up to it.

    The model is stored as a versioned table at the location ``model`` (default: a fresh folder);
    ``operators.ratings.predict_ratings`` applies it to any pairs of users and books."""
    w, at = Warehouse(spark, base), F.lit(cutoff).cast("timestamp")
    model = f"{work_dir(spark, 'rating_model')}/model" if model is None else model
    ratings = materialize(rt.latest_reviews(w["user_reviews"]).where(F.col("stars").isNotNull()))
    vt.commit(rt.fit_ratings(ratings.where(F.col("reviewed_at") <= at), w["dim_books"]), model)
    later = ratings.where(F.col("reviewed_at") > at).select("user_id", "book_id", "stars")
    return rt.predict_ratings(later, w["dim_books"], vt.read_current(spark, model))


def action_weight_trials(spark: SparkSession, base: str, maps: Mapping[str, Mapping[str, int]] | None = None,
                         cutoff: str = "2025-10-01 00:00:00+00:00", k: int = DEFAULT_TOP_K) -> DataFrame:
    """How well the lists that each action weight map gives at ``cutoff`` foretell later purchases.

    All maps are measured on the same users: those who buy a candidate book later and have a profile
    under at least one map.  A user without a profile under a map is shown nothing by it."""
    maps, w, at = TRIAL_MAPS if maps is None else maps, Warehouse(spark, base), F.lit(cutoff).cast("timestamp")
    log = w["behavior_log"].where(F.col("user_id").isNotNull() & F.col("book_id").isNotNull())
    quantity = F.coalesce("quantity", F.lit(1))
    candidates, vectors = materialize(candidates_of(w)), materialize(vx.current_vectors(w["book_vectors"]))
    bought = materialize(
        log.where((F.col("event_time") > at) & (F.col("action") == "purchase") & (quantity > 0))
        .select("user_id", "book_id").distinct().join(candidates.select("book_id"), "book_id", "left_semi"))
    # Quantities are added up once per action; every map then weighs these sums.
    history = materialize(
        log.where((F.col("event_time") <= at) & F.col("action").isin(sorted({a for m in maps.values() for a in m})))
        .join(bought.select("user_id").distinct(), "user_id", "left_semi")
        .groupBy("user_id", "book_id", "action").agg(F.sum(quantity).alias("quantity")))
    profiles = {name: materialize(user_profiles(bh.interaction_weights(history, weights), vectors))
                for name, weights in maps.items()}
    profiled = reduce(DataFrame.union, [p.select("user_id") for p in profiles.values()]).distinct()
    relevant = materialize(bought.join(profiled, "user_id", "left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias("n")))
    return reduce(DataFrame.unionByName, [
        rp.ranking_quality(relevant, rc.recommend_top_k(own, candidates, k).join(bought, ["user_id", "book_id"]), name)
        for name, own in profiles.items()]).withColumnRenamed("method", "name")
