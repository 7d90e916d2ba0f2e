"""Profile change over time: drift since a cutoff, and incremental refresh.

Both compare or combine an earlier state (behaviour up to a cutoff) with
the full behaviour, keyed by user, with joins and aggregates only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scalars import cosine, event_weight
from shelfrank.operators.profiles import user_profiles
from shelfrank.sources import versioned as vt
from shelfrank.sources.checkpoints import materialize


def profile_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """``user_id, status, drift``: status both/new/lost; drift = 1 - cosine for both."""
    joined = old.select("user_id", F.col("embedding").alias("_old")).join(
        new.select("user_id", F.col("embedding").alias("_new")), "user_id", "full")
    status = (F.when(F.col("_old").isNotNull() & F.col("_new").isNotNull(), F.lit("both"))
              .when(F.col("_new").isNotNull(), F.lit("new")).otherwise(F.lit("lost")))
    return joined.select(
        "user_id", status.alias("status"),
        F.when(F.col("_old").isNotNull() & F.col("_new").isNotNull(),
               F.lit(1.0) - F.greatest(F.least(cosine("_old", "_new"), F.lit(1.0)), F.lit(-1.0))).alias("drift"))


def _pair_sums(behaviors: DataFrame) -> DataFrame:
    return (behaviors.where(F.col("user_id").isNotNull() & F.col("book_id").isNotNull())
            .select("user_id", "book_id", event_weight("action", "quantity").alias("w"))
            .groupBy("user_id", "book_id").agg(F.coalesce(F.sum("w"), F.lit(0)).cast("long").alias("total")))


def incremental_profiles(behaviors: DataFrame, vectors: DataFrame, root: str, until: str | None = None) -> DataFrame:
    """Profiles from all behaviour up to ``until`` (None: all), kept under ``root`` from call to call.

    ``root/pair_sums`` has every pair's running total, also when it is not positive, so later
    rows can lift it, and ``root/profiles`` the profiles.  Both know up to what time they count.
    A call adds only the rows after that time and recomputes only their users, so the result
    equals a full rebuild.  Repeating a call that was stopped counts no row twice.  Rows without
    a time belong to the first call; a changed item vector reaches a profile with its user's next
    behaviour.
    """
    spark, pair = behaviors.sparkSession, ["user_id", "book_id"]
    sums_root, profiles_root = f"{root}/pair_sums", f"{root}/profiles"
    end = behaviors.agg(F.max("timestamp").alias("t")) if until is None \
        else spark.range(1).select(F.lit(until).cast("timestamp").alias("t"))
    end = end.select(F.unix_micros("t")).first()[0] or 0

    def added_since(table: str) -> DataFrame:
        done, at = vt.latest_run(spark, table), F.unix_micros("timestamp")
        return behaviors.where((at <= end) & (at > int(done)) if done else at.isNull() | (at <= end))

    delta = materialize(_pair_sums(added_since(sums_root)))
    stored = vt.read_keys(delta, sums_root, pair)
    totals = delta if stored is None else \
        stored.unionByName(delta).groupBy(*pair).agg(F.sum("total").cast("long").alias("total"))
    vt.upsert(totals, sums_root, pair, run=str(end), stored=stored is None)

    changed = materialize(added_since(profiles_root).where("user_id IS NOT NULL").select("user_id").distinct())
    weights = vt.read_current(spark, sums_root).join(changed, "user_id", "left_semi").where("total > 0")
    fresh = materialize(user_profiles(weights.select(*pair, F.col("total").alias("weight")), vectors))
    vt.delete_keys(changed.join(fresh, "user_id", "left_anti"), profiles_root, "user_id")
    vt.upsert(fresh, profiles_root, "user_id", run=str(end), stored=True)
    return vt.read_current(spark, profiles_root)
