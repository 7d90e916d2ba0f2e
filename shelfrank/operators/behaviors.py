"""From cart and sales facts (or a raw behaviour log) to user-book interaction weights.

Behaviours share one shape, ``user_id bigint, book_id bigint, action string,
timestamp timestamp, quantity int``.  Weights are ``sum(action weight x
quantity)`` per (user, book), kept when the sum is above zero.  All of it is
projection, filter, union and one hash aggregate with map-side partial
aggregation, so a hot book or user only adds a few partial rows per task.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.config import ALLOWED_PAYMENT_STATUSES
from shelfrank.functions.scalars import default_quantity, event_weight, order_timestamp

log = logging.getLogger(__name__)

BEHAVIOR_SCHEMA = "user_id bigint, book_id bigint, action string, timestamp timestamp, quantity int"
WEIGHT_SCHEMA = "user_id bigint, book_id bigint, weight bigint"


def _columns(df: DataFrame) -> dict[str, str]:
    """Lower-cased column name -> actual column name."""
    return {c.lower(): c for c in df.columns}


def empty_behaviors(like: DataFrame) -> DataFrame:
    """An empty behaviour relation that Catalyst can prune as empty."""
    return like.sparkSession.createDataFrame([], BEHAVIOR_SCHEMA).limit(0)


def _missing(df: DataFrame, required: Iterable[str]) -> list[str]:
    cols = _columns(df)
    return [c for c in required if c not in cols]


def payment_status_filter(sales: DataFrame, allowed: Iterable[str] | None = ALLOWED_PAYMENT_STATUSES,
                          column: str = "payment_status") -> DataFrame:
    """Sales lines whose payment status counts as paid.

    The allow-list is trimmed and lower-cased (empty entries dropped); the
    column is only lower-cased, so ``' paid'`` fails.  NULL passes.  An empty
    list or a table without the column keeps every row.
    """
    statuses = sorted({s.strip().lower() for s in (allowed or []) if s is not None and s.strip()})
    cols = _columns(sales)
    if not statuses or column.lower() not in cols:
        return sales
    c = F.col(cols[column.lower()])
    return sales.where(c.isNull() | F.lower(c).isin(statuses))


def payment_status_accepted(status: F.Column, allowed: Iterable[str] | None = ALLOWED_PAYMENT_STATUSES) -> F.Column:
    """Whether ``payment_status_filter`` keeps a line with this status."""
    statuses = sorted({s.strip().lower() for s in (allowed or []) if s is not None and s.strip()})
    if not statuses:
        return F.lit(True)
    return status.isNull() | F.lower(status).isin(statuses)


def cart_behaviors(cart: DataFrame) -> DataFrame:
    """Cart rows as ``cart`` behaviours.

    Needs buyer_id, book_id and added_at; without one of them the fact is
    skipped with a warning.  Quantity is 1 when NULL or absent.  Rows with a
    NULL buyer or book are dropped; zero and negative quantities stay.
    """
    missing = _missing(cart, ("buyer_id", "book_id", "added_at"))
    if missing:
        log.warning("fact_cart lacks column(s) %s; cart behaviours are skipped", ", ".join(missing))
        return empty_behaviors(cart)
    cols = _columns(cart)
    quantity = F.col(cols["quantity"]) if "quantity" in cols else None
    return cart.where(F.col(cols["buyer_id"]).isNotNull() & F.col(cols["book_id"]).isNotNull()).select(
        F.col(cols["buyer_id"]).cast("long").alias("user_id"),
        F.col(cols["book_id"]).cast("long").alias("book_id"),
        F.lit("cart").alias("action"),
        F.col(cols["added_at"]).cast("timestamp").alias("timestamp"),
        default_quantity(quantity).alias("quantity"),
    )


def sales_behaviors(sales: DataFrame, allowed: Iterable[str] | None = ALLOWED_PAYMENT_STATUSES) -> DataFrame:
    """Accepted sales lines as ``purchase`` behaviours.

    Needs buyer_id, book_id and order_date.  The order date may be an epoch
    number (unit chosen by magnitude) or a timestamp, taken unchanged.
    """
    missing = _missing(sales, ("buyer_id", "book_id", "order_date"))
    if missing:
        log.warning("fact_sales lacks column(s) %s; sales behaviours are skipped", ", ".join(missing))
        return empty_behaviors(sales)
    cols = _columns(sales)
    order_type = sales.schema[cols["order_date"]].dataType
    quantity = F.col(cols["quantity"]) if "quantity" in cols else None
    kept = payment_status_filter(sales, allowed)
    return kept.where(F.col(cols["buyer_id"]).isNotNull() & F.col(cols["book_id"]).isNotNull()).select(
        F.col(cols["buyer_id"]).cast("long").alias("user_id"),
        F.col(cols["book_id"]).cast("long").alias("book_id"),
        F.lit("purchase").alias("action"),
        order_timestamp(F.col(cols["order_date"]), order_type).alias("timestamp"),
        default_quantity(quantity).alias("quantity"),
    )


def union_behaviors(*sources: DataFrame) -> DataFrame:
    """Bag union of behaviour relations by column name; duplicates stay."""
    return reduce(lambda a, b: a.unionByName(b), sources)


def fact_behaviors(cart: DataFrame, sales: DataFrame,
                   allowed: Iterable[str] | None = ALLOWED_PAYMENT_STATUSES) -> DataFrame:
    """Cart and accepted purchase behaviours in one relation."""
    return union_behaviors(cart_behaviors(cart), sales_behaviors(sales, allowed))


def interaction_weights(behaviors: DataFrame, weights: Mapping[str, int] | None = None,
                        user: str = "user_id", book: str = "book_id") -> DataFrame:
    """Sum of action weight x quantity per (user, book), kept when above zero.

    No de-duplication, cap or time decay.  Unknown actions add nothing; a
    NULL user or book is ignored.  The filter runs after the sum, so
    negative quantities net off.
    """
    cols = _columns(behaviors)
    quantity = F.col(cols["quantity"]) if "quantity" in cols else None
    w = event_weight(F.col(cols["action"]), quantity, weights)
    summed = (
        behaviors.where(F.col(user).isNotNull() & F.col(book).isNotNull())
        .select(F.col(user).cast("long").alias("user_id"), F.col(book).cast("long").alias("book_id"),
                w.alias("w"))
        .groupBy("user_id", "book_id")
        .agg(F.sum("w").alias("weight"))
    )
    return summed.where(F.col("weight") > 0).select("user_id", "book_id", F.col("weight").cast("long"))


def user_item_weights(cart: DataFrame, sales: DataFrame,
                      allowed: Iterable[str] | None = ALLOWED_PAYMENT_STATUSES,
                      weights: Mapping[str, int] | None = None) -> DataFrame:
    """The user_book_weights relation from the cart and sales facts."""
    return interaction_weights(fact_behaviors(cart, sales, allowed), weights)


def action_weights(log_df: DataFrame, weights: Mapping[str, int] | None = None) -> DataFrame:
    """Every raw behaviour event with its weight (NULL for an unknown action)."""
    cols = _columns(log_df)
    quantity = F.col(cols["quantity"]) if "quantity" in cols else None
    return log_df.select(
        F.col("event_id").cast("long").alias("event_id"),
        F.col("action"),
        event_weight(F.col("action"), quantity, weights).alias("weight"),
    )


def weights_from_behavior_log(log_df: DataFrame, weights: Mapping[str, int] | None = None) -> DataFrame:
    """Interaction weights from the raw five-action behaviour log.

    Repeated deliveries count each time and late events count; this is the
    weight step applied to the log instead of the two facts.
    """
    return interaction_weights(log_df.select("user_id", "book_id", "action", "quantity"), weights)


def users_to_refresh(behaviors: DataFrame, cutoff) -> DataFrame:
    """Users with behaviour strictly after ``cutoff``: latest time and count."""
    return (
        behaviors.where(F.col("timestamp") > F.lit(cutoff).cast("timestamp"))
        .groupBy("user_id")
        .agg(F.max("timestamp").alias("latest"), F.count(F.lit(1)).alias("behaviours"))
    )


def item_interest_totals(weights: DataFrame) -> DataFrame:
    """Per book: number of users weighing it and their total weight."""
    return weights.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("users"), F.sum("weight").cast("long").alias("total_weight")
    )


def payment_status_audit(sales: DataFrame, allowed: Iterable[str] | None = ALLOWED_PAYMENT_STATUSES) -> DataFrame:
    """Lines per raw payment status and whether each status counts as a purchase."""
    return sales.groupBy("payment_status").agg(F.count(F.lit(1)).alias("lines")).select(
        "payment_status", "lines", payment_status_accepted(F.col("payment_status"), allowed).alias("accepted")
    )
