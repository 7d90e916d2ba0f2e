"""Erasing users on request from stored tables, results and the user collection."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.recommend import requested_ids
from shelfrank.sources import versioned as vt
from shelfrank.sources.checkpoints import materialize

#: Column that says whose a row is, for each table whose rows go with their user.
#: The accounts come last: after a stop, a rerun still finds there whom to erase.
OWNED = {
    "fact_cart": "buyer_id",
    "behavior_log": "user_id",
    "user_reviews": "user_id",
    "user_book_weights": "user_id",
    "user_embeddings": "user_id",
    "user_points": "id",
    "dim_users": "user_id",
}


def closed_accounts(users: DataFrame) -> DataFrame:
    """``user_id`` of buyers whose account is no longer active."""
    return users.where(~F.col("is_active") & (F.col("role") == "buyer")).select("user_id")


def erase_users(spark: SparkSession, tables: Mapping[str, str], user_ids: Iterable[int] | DataFrame | None = None) -> DataFrame:
    """Erase users (default: closed accounts) and report ``table_name, removed, cleared, remaining``.

    ``tables`` gives the location of each versioned table: those of ``OWNED``, which lose the users'
    rows, and ``fact_sales``, whose lines stay for the books without their buyer.  A table that holds
    nothing of these users is not written.  Earlier versions are no longer read but still hold
    the rows: ``versioned.superseded_folders`` lists what the storage's owner should delete."""
    users = vt.read_current(spark, tables["dim_users"])
    ids = materialize(requested_ids(spark, closed_accounts(users) if user_ids is None else user_ids))
    report = [("fact_sales", 0, *_clear_buyers(spark, tables["fact_sales"], ids))]
    for name, owner in OWNED.items():
        report.append((name, _remove(spark, tables[name], ids.withColumnRenamed("user_id", owner), owner), 0,
                       vt.read_current(spark, tables[name]).count()))
    return spark.createDataFrame(report, "table_name string, removed bigint, cleared bigint, remaining bigint")


def _remove(spark: SparkSession, table: str, ids: DataFrame, owner: str) -> int:
    if vt.is_bucketed(spark, table):
        return vt.delete_keys(ids, table, owner)
    rows = vt.read_current(spark, table)
    removed = rows.select(owner).join(ids, owner, "left_semi").count()
    if removed:
        vt.commit(rows.join(ids, owner, "left_anti").select(*rows.columns), table, "erase")
    return removed


def _clear_buyers(spark: SparkSession, table: str, ids: DataFrame) -> tuple[int, int]:
    """Lines that lost their buyer, and all lines."""
    sales = vt.read_current(spark, table)
    cleared = sales.select("buyer_id").join(ids.withColumnRenamed("user_id", "buyer_id"), "buyer_id", "left_semi").count()
    if cleared:
        marked = sales.join(ids, F.col("buyer_id") == F.col("user_id"), "left")
        vt.commit(marked.withColumn("buyer_id", F.when(F.col("user_id").isNull(), F.col("buyer_id"))).select(*sales.columns),
                  table, "erase")
    return cleared, sales.count()
