"""Counts over all texts, handed back to the chunks of texts that ask for them.

Texts are dealt into chunks of bounded size.  Each chunk sends the 64-bit keys of what
it holds, once each and with its own counts, to the ranges of keys that add them up, and
gets the sums back in the same order.  The counts are never in one place: chunks and
ranges keep their size while their number grows with the texts, and a chunk writes to
no range that it has no keys for.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys leave their lowest bit free; while keys are sorted it marks those that count.
KEY = ~np.uint64(1)

#: What a chunk holds: for each kind of key, the keys and which of them count.
Keys = Iterator[tuple[int, np.ndarray, np.ndarray | bool]]


def joined(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Keys of sequences, from the keys of all items but the last and of the last."""
    x = first * np.uint64(0x9E3779B97F4A7C15) + last
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) & KEY


def deal(docs: DataFrame, chunk_bytes: int, range_bytes: int) -> tuple[DataFrame, int]:
    """``docs`` with the number of their ``chunk``, and the number of ranges for their keys."""
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 0
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(math.ceil(size / chunk_bytes) or 1)).cast("int")
    return docs.withColumn("chunk", chunk), math.ceil(size / range_bytes) or 1


def _packed(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed with all first bytes first, then all second ones; led by their size."""
    data = values.view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    whole = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.frombuffer(whole, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def ask(dealt: DataFrame, ranges: int, keys_of: Callable[[pa.Table], Keys]) -> DataFrame:
    """``chunk, kind, part, keys, n``: every chunk's distinct keys and counts, by range of keys."""
    bounds = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)

    def send(chunk: pa.Table) -> pa.Table:
        rows = []
        for kind, keys, counted in keys_of(chunk):
            keys = np.sort(keys | np.asarray(counted, np.uint64))
            first = np.flatnonzero(np.diff(keys >> np.uint64(1), prepend=np.uint64(2**64 - 1)))
            n = np.add.reduceat(keys & np.uint64(1), first) if len(first) else keys
            found = keys[first] & KEY
            cuts = np.unique([0, *np.searchsorted(found, bounds), len(found)])  # empty ranges get nothing
            for a, b in zip(cuts, cuts[1:]):
                part = int(np.searchsorted(bounds, found[a], "right"))
                rows.append((kind, part, _packed(np.diff(found[a:b], prepend=np.uint64(0))), _packed(n[a:b])))
        columns = list(zip(*rows)) or [[], [], [], []]
        return pa.table({"chunk": pa.array([chunk["chunk"][0].as_py()] * len(rows), pa.int32()),
                         "kind": pa.array(columns[0], pa.int32()), "part": pa.array(columns[1], pa.int32()),
                         "keys": pa.array(columns[2], pa.binary()), "n": pa.array(columns[3], pa.binary())})

    return dealt.groupBy("chunk").applyInArrow(send, "chunk int, kind int, part int, keys binary, n binary")


def _sums(part: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Each message's keys, and all distinct keys with their sums."""
    keys = [np.cumsum(_unpacked(k), dtype=np.uint64) for k in part["keys"].to_pylist()]
    found, at = np.unique(np.concatenate(keys), return_inverse=True)
    n = np.bincount(at, np.concatenate([_unpacked(x) for x in part["n"].to_pylist()]), len(found))
    return keys, found, n.astype(np.uint64)


def answer(asked: DataFrame, reply: Callable[[np.ndarray], np.ndarray] = lambda n: n) -> DataFrame:
    """``chunk, kind, part, n``: the sums, after ``reply``, in the order in which each chunk asked."""
    def add_up(part: pa.Table) -> pa.Table:
        keys, found, n = _sums(part)
        n = reply(n).astype(np.uint64)
        return part.drop_columns(["keys", "n"]).append_column(
            "n", pa.array([_packed(n[np.searchsorted(found, k)]) for k in keys], pa.binary()))

    return asked.groupBy("kind", "part").applyInArrow(add_up, "chunk int, kind int, part int, n binary")


def totals(asked: DataFrame, kind: int) -> DataFrame:
    """One row: the ``total`` of all counts of a kind, and how many keys ``distinct`` from each other have any."""
    def add_up(part: pa.Table) -> pa.Table:
        n = _sums(part)[2] if part["kind"][0].as_py() == kind else np.zeros(0, np.uint64)
        return pa.table({"total": pa.array([int(n.sum())]), "distinct": pa.array([int(np.count_nonzero(n))])})

    return asked.groupBy("kind", "part").applyInArrow(add_up, "total long, distinct long").agg(
        F.coalesce(F.sum("total"), F.lit(0)).alias("total"), F.coalesce(F.sum("distinct"), F.lit(0)).alias("distinct"))


def received(answers: pa.Table, kind: int) -> np.ndarray:
    """A chunk's answers to one kind of keys, in the order of its sorted distinct keys."""
    own = answers.filter(pa.compute.equal(answers["kind"], kind)).sort_by("part")["n"].to_pylist()
    return np.concatenate([_unpacked(x) for x in own]).astype(np.int64) if own else np.zeros(0, np.int64)
