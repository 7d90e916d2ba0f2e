"""Scalar column expressions for behaviours and vectors."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, TimestampNTZType, TimestampType

from shelfrank.config import ACTION_WEIGHTS, EPOCH_MILLIS_THRESHOLD, VECTOR_DIM


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def action_weight(action: Column | str, weights: Mapping[str, int] | None = None) -> Column:
    """Unit weight of an action, matched exactly (case and spaces matter); NULL if unknown."""
    weights = ACTION_WEIGHTS if weights is None else weights
    a = _col(action)
    expr = None
    for name, w in weights.items():
        expr = (F.when(a == F.lit(name), F.lit(int(w)).cast("long")) if expr is None
                else expr.when(a == F.lit(name), F.lit(int(w)).cast("long")))
    return expr.otherwise(F.lit(None).cast("long")) if expr is not None else F.lit(None).cast("long")


def event_weight(action: Column | str, quantity: Column | str | None,
                 weights: Mapping[str, int] | None = None) -> Column:
    """Unit weight times quantity, with quantity 1 when NULL or absent."""
    q = F.lit(1).cast("long") if quantity is None else F.coalesce(_col(quantity).cast("long"), F.lit(1).cast("long"))
    return action_weight(action, weights) * q


def default_quantity(quantity: Column | str | None) -> Column:
    """Quantity as int, 1 when NULL or when the source has no quantity column."""
    if quantity is None:
        return F.lit(1).cast("int")
    return F.coalesce(_col(quantity).cast("int"), F.lit(1).cast("int"))


def epoch_to_timestamp(epoch: Column | str, threshold: int = EPOCH_MILLIS_THRESHOLD) -> Column:
    """An epoch number as a timestamp in whole seconds.

    Values strictly above ``threshold`` are milliseconds and are divided by 1000
    with the fraction dropped; the rest are seconds.  NULL stays NULL.
    """
    e = _col(epoch).cast("long")
    seconds = F.when(e > F.lit(threshold), ((e - F.pmod(e, F.lit(1000))) / F.lit(1000)).cast("long")).otherwise(e)
    return F.timestamp_seconds(seconds)


def order_timestamp(order_date: Column | str, data_type: DataType,
                    threshold: int = EPOCH_MILLIS_THRESHOLD) -> Column:
    """The sales order date as a timestamp, whatever type it arrives in.

    A timestamp column is taken unchanged; a number is read as an epoch whose
    unit is chosen by magnitude.
    """
    c = _col(order_date)
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return c.cast("timestamp")
    if isinstance(data_type, NumericType):
        return epoch_to_timestamp(c, threshold)
    raise TypeError(f"order_date must be a timestamp or an epoch number, not {data_type.simpleString()}")


def is_valid_vector(vec: Column | str, dim: int = VECTOR_DIM) -> Column:
    """True when the vector is non-null and has exactly ``dim`` elements."""
    v = _col(vec)
    return v.isNotNull() & (F.size(v) == F.lit(dim))


def is_zero_vector(vec: Column | str) -> Column:
    """True when every element is 0."""
    return F.forall(_col(vec), lambda x: x == F.lit(0.0))


def vector_norm(vec: Column | str) -> Column:
    """Euclidean norm in double."""
    return F.sqrt(F.aggregate(_col(vec), F.lit(0.0).cast("double"),
                              lambda acc, x: acc + x.cast("double") * x.cast("double")))


def cosine(a: Column | str, b: Column | str) -> Column:
    """Cosine of two equal-length vectors in double; 0.0 when either has zero norm."""
    x, y = _col(a), _col(b)
    dot = F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double")),
                      F.lit(0.0).cast("double"), lambda acc, v: acc + v)
    nx, ny = vector_norm(x), vector_norm(y)
    return F.when((nx == 0) | (ny == 0), F.lit(0.0)).otherwise(dot / (nx * ny))
