"""Placing documents on storage shards by a weighted hash tree.

Regions hold racks and racks hold shards.  A document draws one number per shard from
the hash of its id and the shard's name, scaled by the shard's weight.  A rack's draw is the
smallest of its shards' and a region's the smallest of its racks', so each takes documents
in proportion to the weights it holds.  The document descends into the smallest draw at every
level.  All other draws stay the same when a weight changes, so documents move only into a
subtree that grew or out of one that shrank, and a new shard takes documents only into itself.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: region -> rack -> shard number -> weight
Topology = dict[str, dict[str, dict[int, float]]]

#: Each shard's documents are numbered in this many independent groups.
SLOT_GROUPS = 1024


def even_topology(shards: int, per_rack: int = 4, racks: int = 2) -> Topology:
    """Equal shards filled rack by rack, then region by region."""
    tree: Topology = {}
    for s in range(shards):
        rack = s // per_rack
        tree.setdefault(f"region{rack // racks}", {}).setdefault(f"rack{rack}", {})[s] = 1.0
    return tree


def shard_of(key: str | Column, topology: Topology) -> Column:
    """Shard number for a key; equal keys share a shard, and NULL keys do too.

    Children without weight take nothing; at least one shard must have weight.
    """
    tree = [[[{"name": f"{region}/{rack}/{s}", "child": s, "weight": w} for s, w in shards.items() if w > 0]
             for rack, shards in racks.items()] for region, racks in topology.items()]
    if not any(shards for racks in tree for shards in racks):
        raise ValueError("the topology has no shard with a weight above 0")
    kind = "array<array<array<struct<name:string,child:int,weight:double>>>>"
    k = F.col(key) if isinstance(key, str) else key

    def draw(shard: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(k, shard["name"]), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(uniform) / shard["weight"]).alias("draw"), shard["child"].alias("child"))

    def of_rack(shards: Column) -> Column:
        return F.array_min(F.transform(shards, draw))

    def of_region(racks: Column) -> Column:
        return F.array_min(F.transform(racks, of_rack))

    return F.array_min(F.transform(F.from_json(F.lit(json.dumps(tree)), kind), of_region))["child"]


def numbered(placed: DataFrame, order: list[str], groups: int = SLOT_GROUPS) -> DataFrame:
    """Adds ``slot``: each shard's rows numbered from 0 without gaps.

    A shard's rows are split into groups by hash, numbered inside their group and
    shifted by the rows of the groups before it, so no task sorts a whole shard.
    """
    grouped = placed.withColumn("slot_group", F.pmod(F.xxhash64(F.lit("slot"), *order), F.lit(groups)).cast("int"))
    before = Window.partitionBy("shard").orderBy("slot_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = grouped.groupBy("shard", "slot_group").agg(F.count(F.lit(1)).alias("rows")) \
        .select("shard", "slot_group", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "slot_group").orderBy(*order)
    return grouped.withColumn("place", F.row_number().over(within)) \
        .join(offsets, ["shard", "slot_group"]) \
        .select(*placed.columns, (F.col("offset") + F.col("place") - 1).cast("long").alias("slot"))


def assign_shards(docs: DataFrame, topology: Topology, grown: Topology | None = None) -> DataFrame:
    """Place every document; one row per input row.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard``, ``slot`` and ``grown_shard`` (the shard under the ``grown``
    topology, else NULL).  A NULL text counts as empty.  Only these columns are
    shuffled, never the text; other input columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        shard_of("doc_id", topology).alias("shard"),
        (shard_of("doc_id", grown) if grown else F.lit(None).cast("int")).alias("grown_shard"))
    return numbered(placed, ["doc_id", "text_crc32", "size"])
