"""Exact cosine scoring and per-query top-k, in bounded blocks.

Every recommendation, "more like this" list and audience list is the same
operation: score a set of query vectors against a set of item vectors by
cosine and keep, per query, the ``k`` best items (descending score, ties by
ascending item id).  The pairs are scored in blocks:

* both sides are packed into blocks of a limited number of rows, and each task
  shows the item blocks, one by one, to its block of queries, so no vector is
  copied through a shuffle (``operators.blocks``);
* a block product in single precision finds the items that could enter a
  query's list; only those are scored in double precision, so lists and scores
  are those of a full search in double precision;
* a catalogue too long for one task is scanned in parts, whose lists of ``k``
  rows per query are merged by a window.

With an index, each query lists its cells and is scored only against their
items; the blocks pass by in the same way.

Only row counts reach the driver, and no side is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.operators.arrays import matrix
from shelfrank.operators.blocks import each_with_each, packed
from shelfrank.sources.checkpoints import materialize

_PAIR_SCHEMA = "_q long, _i long, score double, _g long, rank int"
# Query rows scored at a time inside one block.
_QUERY_CHUNK = 1024
# Items whose scores start a query's list, in double precision.
_FIRST_ITEMS = 2048
# Queries scored in double precision at a time where single precision rules out too little.
_CLOSE_CHUNK = 128
# Items that one task scans.
_SCAN_ITEMS = 1 << 20
# Items found in single cells that wait to be merged into their queries' lists.
_WAITING = 1 << 21


def _unit_rows(m: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(m, axis=1)
    out = np.zeros_like(m)
    nz = norms > 0
    out[nz] = m[nz] / norms[nz, None]
    return out


def best_columns(s: np.ndarray, k: int) -> np.ndarray:
    """Per row of ``s``, the columns of its ``k`` highest values, best first, ties by lowest column."""
    m, n = s.shape
    if n <= k:
        return np.argsort(-s, axis=1, kind="stable")
    last = np.partition(s, n - k, axis=1)[:, n - k, None]
    above, ties = s > last, s == last
    room = k - above.sum(axis=1, keepdims=True)
    cols = np.nonzero(above | (ties & (np.cumsum(ties, axis=1) <= room)))[1].reshape(m, k)
    order = np.argsort(-np.take_along_axis(s, cols, axis=1), axis=1, kind="stable")
    return np.take_along_axis(cols, order, axis=1)


def _best_of(s: np.ndarray, k: int, groups: np.ndarray | None = None,
             per_group: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` best finite scores, best first, ties by lowest column.

    With ``groups`` (one integer per column), at most ``per_group`` columns of each group are kept."""
    if groups is None:
        cols = best_columns(s, k)
    else:
        members = [np.flatnonzero(groups == g) for g in np.unique(groups)]
        # Each group's best, in column order so that ties still go to the lowest id.
        open_to = np.sort(np.hstack([c[best_columns(s[:, c], per_group)] for c in members]), axis=1)
        cols = np.take_along_axis(open_to, best_columns(np.take_along_axis(s, open_to, axis=1), k), axis=1)
    rows, places = np.nonzero(np.isfinite(np.take_along_axis(s, cols, axis=1)))
    return rows, cols[rows, places]


def score_block(q_ids: np.ndarray, q_vecs: np.ndarray, i_ids: np.ndarray, i_vecs: np.ndarray, k: int | None,
                exclude_same_id: bool = False) -> pd.DataFrame:
    """Cosine scores of one block of queries against one block of items.

    With ``k`` set, each query keeps its ``k`` best items (descending score,
    ties by ascending item id) and ``rank`` numbers them; otherwise every pair
    is returned.  A zero vector scores 0.0 with everything.
    """
    order = np.argsort(i_ids, kind="stable")
    i_ids = i_ids[order]
    s = _unit_rows(q_vecs) @ _unit_rows(i_vecs[order]).T
    np.clip(s, -1.0, 1.0, out=s)
    if exclude_same_id:
        s[q_ids[:, None] == i_ids[None, :]] = -np.inf
    rows, cols = np.nonzero(np.isfinite(s)) if k is None else _best_of(s, k)
    ranks = np.zeros(len(rows), np.int32) if k is None else (_places(rows) + 1).astype(np.int32)
    return pd.DataFrame({"_q": q_ids[rows], "_i": i_ids[cols], "score": s[rows, cols], "rank": ranks})


class _BestItems:
    """Scores one block of queries against item blocks, and keeps each query's ``k`` best (all pairs without ``k``)."""

    def __init__(self, queries: pa.Table, k: int | None, per_group: int | None):
        self.ids, self.vectors = queries.column("_q").to_numpy(), matrix(queries.column("_qv"))
        self.k, self.per_group = k, per_group
        barred = queries.column("_not").combine_chunks()
        items = barred.flatten().to_numpy()
        rows = np.repeat(np.arange(len(self.ids)), barred.value_lengths().to_numpy())
        order = np.argsort(items, kind="stable")
        self.barred_items, self.barred_rows = items[order], rows[order]
        self.lists = {a: (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
                      for a in range(0, len(self.ids), _QUERY_CHUNK)}

    def _barred(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and columns of the pairs to leave out, by row."""
        lo = np.searchsorted(self.barred_items, ids, "left")
        n = np.searchsorted(self.barred_items, ids, "right") - lo
        cols = np.repeat(np.arange(len(ids)), n)
        rows = self.barred_rows[lo[cols] + np.arange(len(cols)) - np.repeat(np.cumsum(n) - n, n)]
        order = np.argsort(rows, kind="stable")
        return rows[order], cols[order]

    def add(self, items: pa.Table):
        vectors = matrix(items.column("_iv"))
        order = np.argsort(items.column("_i").to_numpy(), kind="stable")
        order = order[np.isfinite(vectors[order]).all(axis=1)]
        ids, unit, groups = items.column("_i").to_numpy()[order], _unit_rows(vectors[order]), items.column("_g").to_numpy()[order]
        rough, (rows, cols) = unit.astype(np.float32), self._barred(ids)
        for a in self.lists:
            queries = _unit_rows(self.vectors[a:a + _QUERY_CHUNK])
            lo, hi = np.searchsorted(rows, [a, a + len(queries)])
            barred = rows[lo:hi] - a, cols[lo:hi]
            if self.k is None:
                yield from self._all_pairs(a, queries, ids, unit, barred)
                continue
            first = 0
            if not len(self.lists[a][0]):
                first = min(_FIRST_ITEMS, len(ids))
                self._add_close(a, np.arange(len(queries)), queries, ids, unit, groups, barred, slice(0, first))
            if first < len(ids):
                self._add_rest(a, queries, ids, unit, rough, groups, barred, first)

    def _all_pairs(self, a, queries, ids, unit, barred):
        for b in range(0, len(ids), _FIRST_ITEMS):
            s = np.clip(queries @ unit[b:b + _FIRST_ITEMS].T, -1.0, 1.0)
            here = (barred[1] >= b) & (barred[1] < b + _FIRST_ITEMS)
            s[barred[0][here], barred[1][here] - b] = -np.inf
            rows, cols = np.nonzero(np.isfinite(s))
            yield _pair_batch(self.ids[a + rows], ids[b + cols], s[rows, cols], np.zeros(len(rows), np.int64),
                              np.zeros(len(rows), np.int32))

    def _add_close(self, a, some, queries, ids, unit, groups, barred, part: slice):
        """Compare the queries ``some`` with a part of the items in double precision."""
        for b in range(0, len(some), _CLOSE_CHUNK):
            q = some[b:b + _CLOSE_CHUNK]
            s = np.clip(queries[q] @ unit[part].T, -1.0, 1.0)
            place = np.full(len(queries), -1)
            place[q] = np.arange(len(q))
            here = (place[barred[0]] >= 0) & (barred[1] >= part.start) & (barred[1] < part.stop)
            s[place[barred[0][here]], barred[1][here] - part.start] = -np.inf
            rows, cols = _best_of(s, self.k, groups[part] if self.per_group else None, self.per_group)
            self._merge(a, q[rows], ids[part][cols], s[rows, cols], groups[part][cols])

    def _add_rest(self, a, queries, ids, unit, rough, groups, barred, first: int):
        """Compare with the items from ``first`` on; single precision rules out most of them."""
        rows, _, scores, _ = self.lists[a]
        ends = np.searchsorted(rows, np.arange(len(queries)), "right")
        full = ends - np.searchsorted(rows, np.arange(len(queries)), "left") >= self.k
        floor = np.full(len(queries), -np.inf)
        floor[full] = scores[ends[full] - 1]
        # The largest rounding error of a product of unit vectors in single precision, twice.
        slack = 2.0 * (unit.shape[1] + 8) * 2.0 ** -24
        s = queries.astype(np.float32) @ rough[first:].T
        here = barred[1] >= first
        s[barred[0][here], barred[1][here] - first] = -np.inf
        if self.per_group:
            least, at = self._group_floors(a, floor, groups[first:])
            hit = s >= np.take((least - slack).astype(np.float32), at, axis=1)
            close = np.flatnonzero(np.count_nonzero(hit, axis=1) > 64 + 4 * self.k * (1 + self.per_group))
        else:
            hit = s >= (floor - slack).astype(np.float32)[:, None]
            close = np.flatnonzero(~full | (np.count_nonzero(hit, axis=1) > 64 + 4 * self.k))
        hit[close] = False
        rows, cols = np.divmod(np.flatnonzero(hit), hit.shape[1])
        cols += first
        exact = np.concatenate([np.einsum("ij,ij->i", queries[rows[b:b + 8192]], unit[cols[b:b + 8192]])
                                for b in range(0, len(rows), 8192)] or [np.zeros(0)])
        keep = s[rows, cols - first] > -np.inf
        self._merge(a, rows[keep], ids[cols[keep]], np.clip(exact[keep], -1.0, 1.0), groups[cols[keep]])
        if len(close):
            self._add_close(a, close, queries, ids, unit, groups, barred, slice(first, len(ids)))

    def _group_floors(self, a, floor, groups) -> tuple[np.ndarray, np.ndarray]:
        """The score that an item of each group must reach to enter each query's list, and each item's column there.

        Where a list already holds all it may of a group, that is the score of the last of them."""
        names, at = np.unique(groups, return_inverse=True)
        least = np.repeat(floor[:, None], len(names), axis=1)
        rows, _, scores, held = self.lists[a]
        order = np.lexsort((np.arange(len(rows)), held, rows))
        last = order[_places(rows[order], held[order]) == self.per_group - 1]
        last = last[np.isin(held[last], names)]
        cells = rows[last], np.searchsorted(names, held[last])
        least[cells] = np.maximum(least[cells], scores[last])
        return least, at

    def _merge(self, a, rows, items, scores, groups):
        """Add found items to the lists of a chunk and keep the best, by query and rank."""
        found = [np.concatenate(c) for c in zip(self.lists[a], (rows, items, scores, groups))]
        order = np.lexsort((found[1], -found[2], found[0]))
        found = [c[order] for c in found]
        if self.per_group:
            order = np.lexsort((np.arange(len(order)), found[3], found[0]))
            keep = np.empty(len(order), bool)
            keep[order] = _places(found[0][order], found[3][order]) < self.per_group
            found = [c[keep] for c in found]
        keep = _places(found[0]) < self.k
        self.lists[a] = tuple(c[keep] for c in found)

    def finish(self):
        for a, (rows, items, scores, groups) in self.lists.items():
            if len(rows):
                yield _pair_batch(self.ids[a + rows], items, scores, groups, (_places(rows) + 1).astype(np.int32))


class _BestInCells:
    """The ``k`` best items of each query of one block, among the items of the first ``depths`` of its cells."""

    def __init__(self, queries: pa.Table, k: int, exclude_same_id: bool, depths: Sequence[int]):
        self.ids, self.unit = queries.column("_q").to_numpy(), _unit_rows(matrix(queries.column("_qv")))
        self.k, self.exclude_same_id, self.depths = k, exclude_same_id, depths
        cells = queries.column("_c").combine_chunks()
        rows = np.repeat(np.arange(len(self.ids)), cells.value_lengths().to_numpy())
        cells = cells.flatten().to_numpy()
        order = np.argsort(cells, kind="stable")
        self.cells, self.rows, self.depth = cells[order], rows[order], _places(rows)[order]
        self.found, self.waiting, self.room = [], 0, _WAITING

    def add(self, items: pa.Table):
        vectors = matrix(items.column("_iv"))
        ids, cells = items.column("_i").to_numpy(), items.column("_c").to_numpy()
        order = np.lexsort((ids, cells))
        order = order[np.isfinite(vectors[order]).all(axis=1)]
        ids, cells, unit = ids[order], cells[order], _unit_rows(vectors[order])
        for cell in np.unique(cells):
            part = slice(*np.searchsorted(cells, [cell, cell + 1]))
            lo, hi = np.searchsorted(self.cells, [cell, cell + 1])
            for a in range(lo, hi, _QUERY_CHUNK):
                rows, depth = self.rows[a:min(a + _QUERY_CHUNK, hi)], self.depth[a:min(a + _QUERY_CHUNK, hi)]
                s = np.clip(self.unit[rows] @ unit[part].T, -1.0, 1.0)
                if self.exclude_same_id:
                    s[self.ids[rows][:, None] == ids[part]] = -np.inf
                at, cols = _best_of(s, self.k)
                self.found.append((rows[at], ids[part][cols], s[at, cols], depth[at]))
                self.waiting += len(at)
                if self.waiting > self.room:
                    self._merge()
        return ()

    def _merge(self) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Keep what is in a list of some depth; return the depths with the places of their lists' items and the ranks."""
        found = [np.concatenate(c) for c in zip(*self.found)]
        order = np.lexsort((found[1], -found[2], found[0]))
        found = [c[order] for c in found]
        lists, keep = [], np.zeros(len(order), bool)
        for depth in self.depths:
            at = np.flatnonzero(found[3] < depth)
            ranks = _places(found[0][at])
            at, ranks = at[ranks < self.k], ranks[ranks < self.k]
            keep[at] = True
            lists.append((depth, at, ranks))
        new = np.cumsum(keep) - 1
        self.found, self.waiting = [tuple(c[keep] for c in found)], 0
        self.room = max(_WAITING, int(keep.sum()))
        return [(depth, new[at], ranks) for depth, at, ranks in lists]

    def finish(self):
        for depth, at, ranks in self._merge() if self.found else ():
            rows, items, scores, _ = (c[at] for c in self.found[0])
            yield _pair_batch(self.ids[rows], items, scores, np.full(len(at), depth), (ranks + 1).astype(np.int32))


def _places(*keys: np.ndarray) -> np.ndarray:
    """Each row's place, from 0, among the neighbouring rows with the same keys."""
    n = np.arange(len(keys[0]))
    new = np.zeros(len(n), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return n - np.maximum.accumulate(np.where(new, n, 0))


def _pair_batch(queries, items, scores, groups, ranks) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(queries), pa.array(items), pa.array(scores), pa.array(groups), pa.array(ranks)],
                                      ["_q", "_i", "score", "_g", "rank"])


def cosine_pairs(queries: DataFrame, items: DataFrame, k: int | None, *, query_key: str, item_key: str,
                 query_vec: str = "embedding", item_vec: str = "embedding", cell: str | None = None,
                 exclude_same_id: bool = False, exclude: str | None = None, query_as: str | None = None,
                 item_as: str | None = None, item_group: str | None = None, per_group: int | None = None,
                 depths: Sequence[int] | None = None, query_block: int = 16384, item_block: int = 16384,
                 min_groups: int | None = None) -> DataFrame:
    """Score queries against items by cosine; keep each query's ``k`` best.

    Returns ``query_key, item_key, score`` and, when ``k`` is set, ``rank``
    (1 = best; ties by ascending item id).  With ``k=None`` every pair is
    returned.  With ``cell`` set, a query meets only the items of its cells:
    the column holds one cell per item, and an array of cells per query.  With
    ``depths``, each query gets one list per depth, from the first that many of
    its cells, and the result has the column ``depth``.  Rows with a NULL key
    or vector are ignored.  ``exclude`` names a column of the queries with
    the ids that a query must not find.  With ``item_group`` (a column of the
    items), a query's list holds at most ``per_group`` items of one group;
    NULL groups count as one.  ``query_as`` and ``item_as`` rename the
    key columns of the result.
    """
    if cell and (k is None or exclude or item_group):
        raise ValueError("a search by cell takes k, and neither exclude nor item_group")
    names = query_as or query_key, item_as or item_key
    if min_groups is None:
        min_groups = queries.sparkSession.sparkContext.defaultParallelism
    queries = queries.where(F.col(query_key).isNotNull() & F.col(query_vec).isNotNull())
    items = items.where(F.col(item_key).isNotNull() & F.col(item_vec).isNotNull())
    q = [F.col(query_key).cast("long").alias("_q"), F.col(query_vec).alias("_qv")]
    i = [F.col(item_key).cast("long").alias("_i"), F.col(item_vec).alias("_iv")]
    if cell:
        ranked = _pairs_in_cells(queries.select(*q, F.col(cell).cast("array<bigint>").alias("_c")),
                                 items.select(*i, F.col(cell).cast("long").alias("_c")), k, exclude_same_id,
                                 depths, query_block, item_block, min_groups)
    else:
        barred = [F.array(F.col(query_key).cast("long"))] if exclude_same_id else []
        barred += [F.coalesce(F.col(exclude), F.array().cast("array<bigint>"))] if exclude else []
        barred = F.array_distinct(F.concat(*barred)) if barred else F.array().cast("array<bigint>")
        items = items.select(*i, (F.col(item_group) if item_group else F.lit(0)).alias("_g"))
        ranked = _all_pairs(queries.select(*q, barred.alias("_not")), items, k, per_group if item_group else None,
                            query_block, item_block, min_groups)
    columns = [F.col("_q").alias(names[0]), F.col("_i").alias(names[1]), "score"]
    if depths:
        columns.append(F.col("_g").cast("int").alias("depth"))
    return ranked.select(*columns) if k is None else ranked.select(columns[0], F.col("rank").cast("int"), *columns[1:])


def _blocks(n_queries: int, n_items: int, query_block: int, item_block: int, min_groups: int) -> tuple[int, int, int]:
    """Numbers of query blocks and of item blocks, and of parts that the item blocks are scanned in."""
    # Whole rounds of tasks, so that none is left over at the end.
    n_held = max(1, min(n_queries, math.ceil(n_queries / query_block / min_groups) * min_groups))
    n_passing = max(1, math.ceil(n_items / item_block))
    return n_held, n_passing, min(n_passing, max(math.ceil(n_items / _SCAN_ITEMS), min_groups // n_held))


def _all_pairs(q: DataFrame, i: DataFrame, k: int | None, per_group: int | None, query_block: int, item_block: int,
               min_groups: int) -> DataFrame:
    """Every query against every item."""
    q, i = materialize(q), materialize(i)
    if per_group:
        # Each group goes by its smallest item id.
        groups = i.groupBy("_g").agg(F.min("_i").alias("_first")).withColumnRenamed("_g", "_name")
        i = i.join(groups, F.col("_g").eqNullSafe(F.col("_name"))).select("_i", "_iv", F.col("_first").alias("_g"))
    else:
        i = i.withColumn("_g", F.lit(0).cast("long"))
    n_held, n_passing, scans = _blocks(q.count(), i.count(), query_block, item_block, min_groups)
    found = each_with_each(packed(q, "_q", n_held), packed(i, "_i", n_passing), scans,
                           lambda table: _BestItems(table, k, per_group), _PAIR_SCHEMA)
    if k is None or scans == 1:
        return found
    best = F.col("score").desc(), F.col("_i").asc()
    if per_group:
        # Parts kept to the limit on their own; their lists together must keep to it as well.
        found = found.withColumn("_place", F.row_number().over(Window.partitionBy("_q", "_g").orderBy(*best))) \
            .where(F.col("_place") <= per_group)
    return found.withColumn("rank", F.row_number().over(Window.partitionBy("_q").orderBy(*best))).where(F.col("rank") <= k)


def _pairs_in_cells(q: DataFrame, i: DataFrame, k: int, exclude_same_id: bool, depths: Sequence[int] | None,
                    query_block: int, item_block: int, min_groups: int) -> DataFrame:
    """Each query against the items of its cells."""
    # Both sides are counted and then scored: compute them once.
    q, i = materialize(q), materialize(i)
    n_held, n_passing, scans = _blocks(q.count(), i.count(), query_block, item_block, min_groups)
    depths = sorted(set(depths or [np.iinfo(np.int64).max]))
    # Items of a cell lie together, so that few blocks hold parts of it.
    found = each_with_each(packed(q, "_q", n_held), packed(i, "_c", n_passing, then="_i"), scans,
                           lambda table: _BestInCells(table, k, exclude_same_id, depths), _PAIR_SCHEMA)
    if scans == 1:
        return found
    best = Window.partitionBy("_q", "_g").orderBy(F.col("score").desc(), F.col("_i").asc())
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def check_k(k: int | None, default: int, low: int = 1, high: int | None = None) -> int:
    """Resolve a requested result count: None means ``default``; outside
    ``low..high`` is an error."""
    if k is None:
        return default
    k = int(k)
    if k < low or (high is not None and k > high):
        raise ValueError(f"k must be between {low} and {high}, got {k}")
    return k
