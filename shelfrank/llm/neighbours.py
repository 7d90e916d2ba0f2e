"""Approximate nearest neighbours from a few stable projections.

A vector is projected onto a few random directions with Gaussian components.  If two
vectors lie a distance r apart, the squared distance of their projections is r^2 times a
chi-square variable, whatever the number of dimensions.  A kd-tree over the projections
therefore lists likely neighbours first.  They are verified on the whole vectors until the
chi-square test says that anything further away in the projection is hardly nearer than
the k-th best so far.

The largest inner product is turned into the smallest distance by one more component, which
lifts all rows to the same length.  Rows are split into cells by the top of one kd-tree, fitted
to a bounded sample; each cell then has its own tree in a task.  A query searches its own
cell first and then only those that pass the same test.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.operators.arrays import matrix
from shelfrank.sources.checkpoints import materialize

#: Random directions; an even number, for which the chi-square function has a closed form.
DIRECTIONS = 8
#: Chance with which a vector nearer than the k-th best is found.
CONFIDENCE = 0.95
#: Rows in one tree and in its leaves, queries that meet a tree in one task, and rows of the
#: sample that the cells are fitted to.
CELL_ROWS = 8192
LEAF_ROWS = 256
QUERY_ROWS = 16_384
SAMPLE_ROWS = 65_536
MOST_LEVELS = 12
_FOUND = "query_id long, vec_id long, score double"


def chi_square_quantile(p: float, degrees: int) -> float:
    """The value that a chi-square variable of an even number of degrees stays below with chance p."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (x, high) if 1 - above < p else (low, x)
    return high


_REACH = chi_square_quantile(CONFIDENCE, DIRECTIONS)


def _project(m: np.ndarray, longest: float | None) -> np.ndarray:
    """Projections of rows lifted to length 1, or of queries (no ``longest``) brought to it."""
    directions = np.random.default_rng(m.shape[1]).normal(size=(m.shape[1] + 1, DIRECTIONS))
    if longest is None:
        return (m / np.linalg.norm(m, axis=1, keepdims=True)) @ directions[:-1]
    m = m / longest
    lift = np.sqrt(np.maximum(0, 1 - (m ** 2).sum(axis=1)))
    return m @ directions[:-1] + lift[:, None] * directions[-1]


def _outside(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every box."""
    total = np.zeros((len(points), len(low)))
    for d in range(points.shape[1]):
        x = points[:, d, None]
        total += np.maximum(0, np.maximum(low[:, d] - x, x - high[:, d])) ** 2
    return total


def split(points: np.ndarray, levels: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """A kd-tree with ``2 ** levels`` leaves: the rows of each leaf, and the region it covers.

    Every node is cut at the middle row of its widest direction."""
    leaves = [np.arange(len(points))]
    low, high = np.full((1, points.shape[1]), -np.inf), np.full((1, points.shape[1]), np.inf)
    for _ in range(levels):
        leaves, parents = [], leaves
        low, high = np.repeat(low, 2, axis=0), np.repeat(high, 2, axis=0)
        for n, rows in enumerate(parents):
            own = points[rows]
            widest = int(np.argmax(np.ptp(own, axis=0))) if len(rows) else 0
            order = rows[np.argsort(own[:, widest], kind="stable")]
            middle = len(rows) // 2
            cut = points[order[middle], widest] if len(rows) else 0.0
            leaves += [order[:middle], order[middle:]]
            high[2 * n, widest] = low[2 * n + 1, widest] = cut
    return leaves, low, high


def _search(query_ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, ids: np.ndarray, rows: np.ndarray,
            longest: float, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each query's best rows of one cell, better than its bound, as query ids, row ids and scores."""
    points = _project(rows, longest)
    leaves, _, _ = split(points, max(0, math.ceil(math.log2(len(ids) / LEAF_ROWS))))
    leaves = [x for x in leaves if len(x)]
    low, high = (np.array([f(points[x], axis=0) for x in leaves]) for f in (np.min, np.max))
    ends = np.cumsum([len(x) for x in leaves])
    order = np.concatenate(leaves)
    ids, rows = ids[order], rows[order]
    sizes = np.linalg.norm(queries, axis=1) * longest
    for a in range(0, len(queries), 256):
        away = _outside(_project(queries[a:a + 256], None), low, high)
        for n, near in enumerate(np.argsort(away, axis=1), a):
            gap = away[n - a][near]
            best, scores, at, step = np.zeros(0, np.int64), np.zeros(0), 0, 4
            kth = bounds[n]
            # The next leaves are read while the test lets through what lies in them.
            while at < len(near) and gap[at] <= _REACH * (2 - 2 * kth / sizes[n]) * (1 + 1e-9) + 1e-12:
                spans = [(ends[x] - len(leaves[x]), ends[x]) for x in near[at:at + step]]
                take = np.concatenate([np.arange(*x) for x in spans])
                rough = np.concatenate([rows[slice(*x)] @ queries[n] for x in spans])
                take = take[(rough >= kth - 1e-9 * sizes[n]) & (ids[take] != query_ids[n])]
                # Summed alike for every row, so that equal vectors have equal scores.
                best, scores = np.concatenate([best, take]), np.concatenate([scores, (rows[take] * queries[n]).sum(axis=1)])
                if len(best) > k:
                    keep = np.lexsort((ids[best], -scores))[:k]
                    best, scores = best[keep], scores[keep]
                if len(best) >= k:
                    kth = max(kth, scores.min())
                at, step = at + step, step * 2
            yield np.full(len(best), query_ids[n]), ids[best], scores


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite
                         & F.exists("embedding", lambda x: x != 0)).select("vec_id", "embedding")


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows with vectors of equal length, and these vectors."""
    for batch in batches:
        lengths = pa.compute.list_value_length(batch.column("embedding")).to_numpy()
        for n in np.unique(lengths):
            own = batch.filter(pa.array(lengths == n))
            yield own, matrix(own.column("embedding"))


def nearest(queries: DataFrame, rows: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows found with the largest inner product per query.

    Both sides have ``vec_id`` and ``embedding``.  Scores are exact; a true neighbour is found
    with a chance of about ``CONFIDENCE``.  Vectors that are NULL, zero or hold a NULL or
    non-finite component take no part, and only vectors of equal length are compared.  Ties go
    to the smaller id, equal rows count once, and a query never finds its own id.  A query with
    fewer than ``k`` partners gets them all; other columns are ignored.
    """
    queries, rows = _usable(queries), _usable(rows)
    size = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    n, longest = rows.agg(F.count(F.lit(1)), F.max(size)).first()
    longest = (longest or 1.0) * (1 + 1e-12)

    def projections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, m in _by_length(batches):
            yield pa.RecordBatch.from_pydict({"p": pa.array(_project(m, longest).tolist(), pa.list_(pa.float64()))})

    levels = min(MOST_LEVELS, max(0, math.ceil(math.log2(max(n, 1) / CELL_ROWS))))
    sample = np.zeros((0, DIRECTIONS))
    if levels:
        share = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < math.ceil(min(1.0, SAMPLE_ROWS / n) * (1 << 20))
        sample = np.array([r["p"] for r in rows.where(share).mapInArrow(projections, "p array<double>").collect()])
    _, low, high = split(sample.reshape(-1, DIRECTIONS), levels)

    def place(batches: Iterator[pa.RecordBatch], lifted: float | None) -> Iterator[pa.RecordBatch]:
        for own, m in _by_length(batches):
            cell = _outside(_project(m, lifted), low, high).argmin(axis=1)
            yield pa.RecordBatch.from_arrays([own.column("vec_id"), own.column("embedding"), pa.array(cell, pa.int32())],
                                             names=["vec_id", "embedding", "cell"])

    def other_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, m in _by_length(batches):
            kth = own.column("bound").to_numpy(zero_copy_only=False)
            reach = _REACH * (2 - 2 * kth / (np.linalg.norm(m, axis=1) * longest))
            within = _outside(_project(m, None), low, high) <= reach[:, None]
            within[np.arange(len(m)), own.column("cell").to_numpy()] = False
            query, cell = np.nonzero(within)
            found = own.take(pa.array(query))
            yield pa.RecordBatch.from_arrays([found.column(c) for c in ("vec_id", "embedding", "bound")]
                                             + [pa.array(cell, pa.int32())], names=["vec_id", "embedding", "bound", "cell"])

    kind = rows.schema["embedding"].dataType.simpleString()
    placed = materialize(rows.mapInArrow(lambda b: place(b, longest), f"vec_id long, embedding {kind}, cell int"))
    # Cells that hold too many rows are cut by id; there is one row per cell.
    parts = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / (2 * CELL_ROWS)).cast("int").alias("parts"))
    asked = materialize(queries.mapInArrow(lambda b: place(b, None), f"vec_id long, embedding {kind}, cell int"))
    groups = math.ceil(asked.count() / QUERY_ROWS) or 1
    keys = ["length", "cell", "part", "asking"]
    blocks = placed.join(F.broadcast(parts), "cell").select(
        "vec_id", "embedding", F.size("embedding").alias("length"), "cell",
        F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("asking"))

    def verify(asking: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if asking.num_rows and rows.num_rows:
            ids, m = rows["vec_id"].to_numpy(), matrix(rows["embedding"])
            once = np.array(list({(i, v.tobytes()): n for n, (i, v) in enumerate(zip(ids.tolist(), m))}.values()))
            found = list(_search(asking["vec_id"].to_numpy(), matrix(asking["embedding"]), asking["bound"].to_numpy(),
                                 ids[once], m[once], longest, k))
        q, i, s = (np.concatenate(x) for x in zip(*found)) if found else ([], [], [])
        return pa.table({"query_id": pa.array(q, pa.int64()), "vec_id": pa.array(i, pa.int64()),
                         "score": pa.array(s, pa.float64())})

    def search(asking: DataFrame) -> DataFrame:
        spread = asking.join(F.broadcast(parts), "cell").select(
            "vec_id", "embedding", "bound", F.size("embedding").alias("length"), "cell",
            F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
            F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("asking"))
        return spread.groupBy(*keys).cogroup(blocks.groupBy(*keys)).applyInArrow(verify, _FOUND)

    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")

    def best(found: DataFrame) -> DataFrame:
        return found.select("query_id", "vec_id", "score").distinct() \
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = materialize(best(search(asked.withColumn("bound", F.lit(float("-inf"))))))
    bound = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("bound"))
    bounded = asked.join(bound, "vec_id", "left").withColumn("bound", F.coalesce("bound", F.lit(float("-inf"))))
    far = search(bounded.mapInArrow(other_cells, f"vec_id long, embedding {kind}, bound double, cell int"))
    return best(near.drop("rank").unionByName(far)).select("query_id", "rank", "vec_id", "score")
