"""Keeping an external point store up to date by sending only what differs.

A keyed table records every point as it was last sent.  New and changed points go to
the store, points that are gone are deleted from it, and all others stay where they are.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.sources import versioned as vt
from shelfrank.sources.checkpoints import materialize
from shelfrank.sources.export import Writer, export_points

#: Changes, on average, that are sent before they are recorded; a stopped publication repeats no more than these.
STEP_ROWS = 1_000_000


def point_changes(points: DataFrame, sent: DataFrame | None, tolerance: float = 0.0) -> DataFrame:
    """``id, change, vector, payload`` of the points that differ from those ``sent`` before.

    ``change`` is insert, update or delete (with a NULL vector and payload).  A point is updated
    if an element of its vector moved by more than ``tolerance`` times the largest absolute
    element of both vectors; its payload alone does not count.
    """
    if sent is None:
        return points.select("id", F.lit("insert").alias("change"), "vector", "payload")
    both = points.select("id", "vector", "payload").join(sent.select("id", F.col("vector").alias("_old")), "id", "full")
    apart = F.zip_with("vector", "_old", lambda a, b: F.abs(a.cast("double") - b.cast("double")))
    largest = F.array_max(F.transform(F.concat("vector", "_old"), lambda x: F.abs(x.cast("double"))))
    moved = F.when(F.size("vector") != F.size("_old"), F.lit(True)).otherwise(F.array_max(apart) > tolerance * largest)
    change = F.when(F.col("_old").isNull(), "insert").when(F.col("vector").isNull(), "delete").when(moved, "update")
    return both.withColumn("change", change).where("change IS NOT NULL").select("id", "change", "vector", "payload")


def publish_changes(points: DataFrame, record: str, upserts: Callable[[], Writer], deletes: Callable[[], Writer],
                    tolerance: float = 0.0, batch_size: int | None = None) -> DataFrame:
    """Send the differences since the last publication to a store; return ``id, change``.

    ``upserts`` opens a writer of points ``id, vector, payload`` and ``deletes`` one of ``id``;
    both get at most ``batch_size`` (default 1,000) at a time and are not called when there is
    nothing to send.  ``record`` is the location of the table of points sent.  It is brought up to
    date after about every ``STEP_ROWS`` changes, so a stopped publication goes on where it was.
    Each step has buckets of that table to itself, so none is written twice.
    """
    spark = points.sparkSession
    changes = materialize(point_changes(points, vt.read_current(spark, record), tolerance))
    bucket, buckets = vt.bucket_of(spark, record)
    steps = min(buckets, math.ceil(changes.count() / STEP_ROWS))
    for step in range(steps):
        part = changes.where(bucket % steps == step)
        changed, gone = part.where("change <> 'delete'").select("id", "vector", "payload"), part.where("change = 'delete'").select("id")
        export_points(changed, upserts, batch_size)
        export_points(gone, deletes, batch_size)
        vt.upsert(changed.select("id", "vector"), record, stored=True)
        vt.delete_keys(gone, record)
    return changes.select("id", "change")
