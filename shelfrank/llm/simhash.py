"""SimHash near-duplicates through multi-index hashing.

A text's fingerprint has 64 bits, each decided by a majority over the hashes of
its shingles.  Fingerprints are cut into segments and every distinct one is stored
in one table per segment.  Two fingerprints at most ``d`` bits apart agree, in at
least one of ``m`` segments, up to a small radius, if the radii add up to
``d - m + 1``: were every segment further apart, the distances would add up to
more than ``d``.  So each fingerprint looks up the small Hamming ball around its own
value in every segment, and the full distance of what it meets is verified there.

Copies share a fingerprint and are looked up once, however many there are.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.batches import add_columns
from shelfrank.llm.graph import components
from shelfrank.sources.checkpoints import materialize

SHINGLE = 4
DISTANCE = 4
#: More segments mean fewer lookups but more false candidates for each.
SEGMENTS = 3
_CHUNK = 1 << 16  # shingles whose bits are counted at a time


def fingerprint(text: bytes, shingle: int = SHINGLE, seed: int = 42) -> int:
    """64-bit SimHash of a UTF-8 text: A-Z lower-cased, words cut at ASCII white space."""
    words = text.lower().split()
    if not words:
        return 0
    runs = [words[i:] for i in range(min(shingle, len(words)))]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), seed) for s in zip(*runs)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _CHUNK):
        part = hashes[i:i + _CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the columns to ``keep`` and ``fingerprint`` (the 64 bits as a signed long) of every whole text.

    Texts shorter than a shingle hash as one shingle; NULL and wordless texts have
    fingerprint 0.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        prints = [fingerprint(t or b"", shingle) for t in texts.cast(pa.binary()).to_pylist()]
        return [pa.array(np.array(prints, np.uint64).view(np.int64))]

    return add_columns(docs.select("doc_id", *keep, "text"), "text", {"fingerprint": "long"}, lambda: compute).drop("text")


def _segments(distance: int, segments: int) -> list[tuple[int, int, int]]:
    """(shift, width, radius) of each segment."""
    if not 1 <= segments <= distance + 1:
        raise ValueError("segments must lie between 1 and distance + 1")
    widths = [64 // segments + (i < 64 % segments) for i in range(segments)]
    total = distance - segments + 1
    radii = [total // segments + (i < total % segments) for i in range(segments)]
    return [(sum(widths[:i]), w, r) for i, (w, r) in enumerate(zip(widths, radii))]


def links(distinct: DataFrame, distance: int = DISTANCE, segments: int = SEGMENTS) -> DataFrame:
    """Pairs ``a, b`` of fingerprints that differ in at most ``distance`` bits.

    ``distinct`` has one row per ``fingerprint``.  The distance is verified inside the join, so only true links leave it.
    """
    bits = F.col("fingerprint")
    cells, balls = [], []
    for n, (shift, width, radius) in enumerate(_segments(distance, segments)):
        value = F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << width) - 1))
        cell = value.bitwiseOR(F.lit(n << 56))
        flips = [sum(1 << b for b in c) for r in range(radius + 1) for c in combinations(range(width), r)]
        cells.append(cell)
        balls.append(F.array(*[cell.bitwiseXOR(F.lit(f)) for f in flips]))
    table = distinct.select(F.explode(F.array(*cells)).alias("cell"), bits.alias("b"))
    probes = distinct.select(F.explode(F.concat(*balls)).alias("cell"), bits.alias("a"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return probes.join(table, (probes["cell"] == table["cell"]) & near).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE,
                    segments: int = SEGMENTS, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, fingerprint, component_id, group`` and the columns to ``keep`` for every document.

    ``group`` is the smallest fingerprint that can be reached over links and ``component_id``
    the smallest ``doc_id`` of that group, or NULL if none has an id.  Every row is kept, also
    repeated ones; different texts may share an id or have none.  An empty table gives no rows.
    """
    prints = materialize(fingerprints(docs, shingle, keep))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    found = components(links(distinct, distance, segments))
    labelled = distinct.join(found, F.col("fingerprint") == F.col("node"), "left") \
        .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("group"))
    smallest = labelled.groupBy("group").agg(F.min("first").alias("component_id"))
    return prints.join(labelled.join(smallest, "group").drop("first"), "fingerprint") \
        .select("doc_id", "fingerprint", "component_id", "group", *keep)
