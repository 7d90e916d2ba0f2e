"""Mixing sources to target weights by repeating and thinning documents.

Words are summed per source, each source's share of the mix becomes a repetition
rate, and a document is emitted ``floor(rate)`` times plus once more with a
probability equal to the fraction.  That last draw is seeded by the document's
id, so reruns emit the same documents.  Column expressions and SQL aggregates
only; the per-source table is the only thing joined to the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.words import word_count
from shelfrank.sources.checkpoints import materialize

#: Weights given to the sources in code point order, repeating.
WEIGHTS = (3, 1, 2)
#: Size of the mix as a multiple of the corpus.
SHARE = 1.5
#: No document is repeated more often than this.
MAX_REPEATS = 2
#: Per-source tables up to this many rows are broadcast; larger ones are joined by shuffle.
BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target`` for each source of ``sizes`` (source, size).

    Together the targets are ``share`` times all words, split by weight.  A
    source that would need more than ``max_repeats`` of each document stops
    there and the others share the excess by weight, until none is above.  That
    is a common level ``target = min(cap, level * weight)``: with sources ordered
    by cap per weight, the level is the first one that its own source can take.
    The NULL source is a source of its own and comes last.
    """
    ranked = sizes.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = ranked.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place)) \
        .withColumn("cap", F.col("source_size") * float(max_repeats))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    capped = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.select(
        "*", F.row_number().over(order).alias("place"),
        ((F.sum("source_size").over(whole) * share - capped) / open_weight).alias("level"))
    fits = F.col("level") * F.col("weight") <= F.col("cap")
    level = F.min_by("level", F.when(fits, F.col("place"))).over(whole)
    return levels.select("source", "source_size", F.coalesce(F.least("cap", level * F.col("weight")), "cap")
                         .alias("target"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
        max_repeats: int = MAX_REPEATS, seed: int = 7) -> DataFrame:
    """How often the mix takes each document; one row per input row.

    Returns ``document`` (the input row as a struct, so that no column name can
    clash), ``size`` (words; 0 for NULL), ``source_size``, ``target`` and
    ``copies``.  Repeated rows are drawn alike, and sources without words have
    rate 0.  Documents are counted once for the sources and once for the result.
    """
    sizes = docs.select("source", word_count("text").alias("size"))
    targets = materialize(source_targets(sizes, weights, share, max_repeats))
    small = targets.count() <= BROADCAST_SOURCES
    rated = targets.select(F.col("source").alias("of_source"), "source_size", "target",
                           F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0)).alias("rate"))
    rows = docs.select(F.struct("*").alias("document"), word_count("text").alias("size"))
    rows = rows.join(F.broadcast(rated) if small else rated,
                     F.col("document.source").eqNullSafe(F.col("of_source")))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "document.doc_id"), 11) / float(1 << 53)
    whole = F.floor("rate")
    copies = (whole + (draw < F.col("rate") - whole).cast("long")).cast("int")
    return rows.select("document", "size", "source_size", "target", copies.alias("copies"))


def emit(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document repeated ``copies`` times, with its own columns."""
    return mixed.where("copies > 0").select("document", F.explode(F.array_repeat(F.lit(1), F.col("copies")))) \
        .select("document.*")
