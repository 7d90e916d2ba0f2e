"""Token totals kept current by signed changes.

A batch of changes (documents inserted, deleted or counted anew) is reduced to one
signed sum per source, language and tokenizer version and appended under its batch
name, at most once.  Totals are the sum of all committed batches, so no document is
counted again, and repeating a batch after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.sources.versioned import append_run, read_runs

KEYS = ("source", "lang", "tokenizer")
SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long"


def signed_sums(changes: DataFrame) -> DataFrame:
    """One row per key with the change in documents and tokens.

    ``changes`` has the key columns, ``change`` (``insert``, ``delete`` or
    ``revise``), ``tokens`` and, for revised counts, ``previous_tokens``.  A missing
    count is 0, NULL keys form their own group, and a row with any other ``change``
    adds nothing.  A hot source is summed inside each task first.
    """
    tokens, before = (F.coalesce(F.col(c).cast("long"), F.lit(0)) for c in ("tokens", "previous_tokens"))

    def by_change(insert: Column, delete: Column, revise: Column) -> Column:
        c = F.col("change")
        return F.coalesce(F.sum(F.when(c == "insert", insert).when(c == "delete", delete)
                                .when(c == "revise", revise)), F.lit(0))

    return changes.groupBy(*KEYS).agg(
        by_change(F.lit(1), F.lit(-1), F.lit(0)).cast("long").alias("documents"),
        by_change(tokens, -tokens, tokens - before).alias("tokens"))


def commit_changes(changes: DataFrame, folder: str, batch: str) -> bool:
    """Add a batch to the totals kept in ``folder``; False if it was there already."""
    return append_run(signed_sums(changes), folder, batch)[1]


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens of every key that still has any; empty before the first batch."""
    summed = read_runs(spark, folder, SCHEMA).groupBy(*KEYS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return summed.where("documents <> 0 OR tokens <> 0")
