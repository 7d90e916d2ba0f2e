"""User profile vectors: the interaction-weighted mean of item vectors.

``p(u) = sum_b w(u,b) * e(b) / sum_b w(u,b)`` over the books that have a
vector.  Raw vectors are averaged (no normalisation); sums are in double and
the result is stored as float.

This is a sparse (users x books) by dense (books x dim) matrix product.  Users
are hashed into blocks of a limited number of users and weight rows.  The book
vectors are packed into blocks as well, and each task shows them, one block at a
time, to its users (``operators.blocks``).  So no vector is copied through a
shuffle, however many users weigh its book.  A user with too many rows for one
block is spread over several by book, and their sums are added up.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.arrays import list_column, matrix
from shelfrank.operators.blocks import each_with_each, packed
from shelfrank.sources.checkpoints import materialize

PROFILE_SCHEMA = "user_id bigint, embedding array<float>"
_PARTIAL_SCHEMA = "user_id long, sx array<double>, sw double"
_PROFILE_ARROW = pa.schema([("user_id", pa.int64()), ("embedding", pa.list_(pa.float32()))])
_PARTIAL_ARROW = pa.schema([("user_id", pa.int64()), ("sx", pa.list_(pa.float64())), ("sw", pa.float64())])
#: Weight rows and users that a block holds on average.
ROWS_PER_GROUP = 1 << 21
USERS_PER_GROUP = 1 << 15
# Vectors in a block, and vectors that one task scans.
_VECTORS = 1 << 14
_SCAN_VECTORS = 1 << 20
# Weight rows expanded to full vectors at a time inside one block.
_CHUNK = 16384


def _partial_table(users: np.ndarray, sx: np.ndarray, sw: np.ndarray) -> pa.Table:
    return pa.Table.from_arrays([pa.array(users, pa.int64()), list_column(sx), pa.array(sw, pa.float64())],
                                schema=_PARTIAL_ARROW)


class _Sums:
    """Sums of weight x vector and of weight for one block of users, while the book vectors pass by."""

    def __init__(self, weights: pa.Table, means: bool):
        self.means = means
        self.users, at = np.unique(weights.column("user_id").to_numpy(), return_inverse=True)
        books = weights.column("book_id").to_numpy()
        order = np.lexsort((at, books))
        self.books, self.at = books[order], at[order]
        self.weights = weights.column("weight").to_numpy()[order]
        self.sx, self.sw = None, np.zeros(len(self.users))

    def add(self, vectors: pa.Table):
        books = vectors.column("book_id").to_numpy()
        lo, hi = np.searchsorted(self.books, books, "left"), np.searchsorted(self.books, books, "right")
        n = hi - lo
        if not n.any():
            return ()
        vecs = matrix(vectors.column("embedding"), np.float32)
        if self.sx is None:
            self.sx = np.zeros((len(self.users), vecs.shape[1]))
        # One row per (weight row, matching vector row): a book listed twice counts twice.
        vidx = np.repeat(np.arange(len(n)), n)
        rows = lo[vidx] + np.arange(len(vidx)) - np.repeat(np.cumsum(n) - n, n)
        by_user = np.argsort(self.at[rows], kind="stable")
        rows, vidx = rows[by_user], vidx[by_user]
        users, w = self.at[rows], self.weights[rows]
        self.sw += np.bincount(users, w, len(self.users))
        for a in range(0, len(users), _CHUNK):
            u = users[a:a + _CHUNK]
            starts = np.flatnonzero(np.r_[True, u[1:] != u[:-1]])
            # Rows are sorted by user, so each chunk reduces to one row per user it holds.
            self.sx[u[starts]] += np.add.reduceat(vecs[vidx[a:a + _CHUNK]] * w[a:a + _CHUNK, None], starts, axis=0)
        return ()

    def finish(self):
        found = np.flatnonzero(self.sw > 0)
        for a in range(0, len(found), _CHUNK):
            some = found[a:a + _CHUNK]
            users, sx, sw = self.users[some], self.sx[some], self.sw[some]
            if self.means:
                yield pa.RecordBatch.from_arrays([pa.array(users, pa.int64()), list_column(sx / sw[:, None], pa.float32())],
                                                 schema=_PROFILE_ARROW)
            else:
                yield from _partial_table(users, sx, sw).to_batches()


def _combine_sorted(batches):
    """Add up the partial sums of each user in a partition sorted by user.

    Streams Arrow batches with one carried-over user between batches, so
    memory holds one batch, whatever the partition size.
    """
    carry = None
    for rb in batches:
        if rb.num_rows == 0:
            continue
        users = rb.column("user_id").to_numpy()
        sx = matrix(rb.column("sx"))
        sw = rb.column("sw").to_numpy()
        first = np.r_[True, users[1:] != users[:-1]]
        starts = np.flatnonzero(first)
        u, gx, gw = users[starts], np.add.reduceat(sx, starts, axis=0), np.add.reduceat(sw, starts)
        if carry is not None:
            if carry[0] == u[0]:
                gx[0] += carry[1]
                gw[0] += carry[2]
            else:
                yield _partial_table(np.array([carry[0]]), carry[1][None, :], np.array([carry[2]])).to_batches()[0]
        carry = (u[-1], gx[-1].copy(), gw[-1])
        if len(u) > 1:
            yield _partial_table(u[:-1], gx[:-1], gw[:-1]).to_batches()[0]
    if carry is not None:
        yield _partial_table(np.array([carry[0]]), carry[1][None, :], np.array([carry[2]])).to_batches()[0]


def user_profiles(weights: DataFrame, vectors: DataFrame, rows_per_group: int = ROWS_PER_GROUP,
                  min_groups: int | None = None) -> DataFrame:
    """Profiles from ``weights(user_id, book_id, weight)`` and
    ``vectors(book_id, embedding)``; only positive weights take part and
    books without a vector drop out.  A book with two vector rows counts
    twice.  Users whose weighted books have no vector get no row.

    Blocks hold about ``rows_per_group`` weight rows and a limited number of
    users; there are at least ``min_groups`` (default: one per core).
    A user with over a quarter of that many rows is split by book.
    """
    w = materialize(
        weights.where((F.col("weight") > 0) & F.col("user_id").isNotNull() & F.col("book_id").isNotNull())
        .select(F.col("user_id").cast("long"), F.col("book_id").cast("long"), F.col("weight").cast("double")))
    v = (vectors.where(F.col("embedding").isNotNull() & F.col("book_id").isNotNull())
         .select(F.col("book_id").cast("long"), "embedding"))
    part_rows = max(1, rows_per_group // 4)
    load = w.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    totals = load.agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("users"), F.max("n").alias("top")).first()
    min_groups = min_groups or weights.sparkSession.sparkContext.defaultParallelism
    rows, users = totals["rows"] or 0, totals["users"]
    # Whole rounds of tasks, so that none is left over at the end.
    n_groups = min_groups * max(1, math.ceil(max(rows / rows_per_group, users / USERS_PER_GROUP) / min_groups))
    v = materialize(v)
    n_vectors = v.count()
    v = packed(v, "book_id", max(1, math.ceil(n_vectors / _VECTORS)))
    scans = max(1, math.ceil(n_vectors / _SCAN_VECTORS))

    def multiply(rows: DataFrame, part, means: bool) -> DataFrame:
        dealt = rows.select("user_id", "book_id", "weight", F.xxhash64("user_id", part).alias("_to"))
        return each_with_each(packed(dealt, "_to", n_groups), v, scans, lambda table: _Sums(table, means),
                              PROFILE_SCHEMA if means else _PARTIAL_SCHEMA)

    if (totals["top"] or 0) <= part_rows and scans == 1:
        return multiply(w, F.lit(0), True)
    large = load.where(F.col("n") > part_rows).select("user_id", F.ceil(F.col("n") / part_rows).alias("_parts"))
    whole = multiply(w.join(large, "user_id", "left_anti"), F.lit(0), scans == 1)
    sums = multiply(w.join(large, "user_id"), F.pmod(F.xxhash64("book_id"), "_parts"), False)
    if scans > 1:
        sums = sums.unionByName(whole)
    added = sums.repartition("user_id").sortWithinPartitions("user_id").mapInArrow(_combine_sorted, _PARTIAL_SCHEMA)
    added = added.select("user_id", F.transform("sx", lambda x: (x / F.col("sw")).cast("float")).alias("embedding"))
    return added if scans > 1 else whole.unionByName(added)
