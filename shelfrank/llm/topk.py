"""Exact top-k by inner product, through columnar branch-and-bound.

Vectors are stored dimension by dimension.  Scores grow block of dimensions by
block; after each block the mass that is left (the product of the remaining norms)
bounds every candidate's final score from both sides.  Candidates whose upper bound
lies below the k-th best lower bound are dropped, and the survivors are compacted
before the next block is read.

Queries meet all rows in blocks of bounded size, each pair of blocks in one task;
what leaves a task is at most ``k`` rows per query.  Rows are dealt to blocks by hash,
so the first block is a sample of all: each query's k-th best score there is a bound
that every other block starts from.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.sources.checkpoints import materialize

#: A row is sent once per block of queries, and a query once per block of rows.
QUERY_BLOCK = 8192
ROW_BLOCK = 16384
#: Dimensions added to the scores between two rounds of pruning.
STEP = 16
_LOWEST = -2 ** 63


def scaled(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id, v`` with every component x as the integer ``floor(scale * x)``.

    Vectors that are NULL or hold a NULL or non-finite component take no part.
    They are kept as doubles, which hold these integers exactly at any size.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    y = F.transform("embedding", lambda x: x.cast("double") * scale)
    whole = F.transform(y, lambda x: F.when(F.abs(x) < 2.0 ** 53, F.floor(x).cast("double")).otherwise(x))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable) \
        .select("vec_id", whole.alias("v"))


def _best_of_wide_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                        k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``best_of_block`` in whole numbers of any length, for products that may pass 64 bits."""
    rows, found = [[int(x) for x in row] for row in rows], []
    for qid, q in zip(query_ids.tolist(), queries):
        q = [int(x) for x in q]
        scores = ((min(max(sum(map(int.__mul__, q, row)), _LOWEST), -_LOWEST - 1), i)
                  for i, row in zip(ids.tolist(), rows) if i != qid)
        found += [(qid, i, s) for s, i in heapq.nsmallest(k, scores, key=lambda x: (-x[0], x[1]))]
    return tuple(np.array(c, np.int64) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                  k: int, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query id, row id, score)`` of each query's ``k`` best rows of one block,
    ties to the smaller id; a row with the query's own id is left out.  Rows below the
    query's floor may be left out too."""
    largest = np.linalg.norm(queries, axis=1).max(initial=0) * np.linalg.norm(rows, axis=1).max(initial=0)
    if not largest < 2 ** 62:
        return _best_of_wide_block(query_ids, queries, ids, rows, k)
    queries, rows = queries.astype(np.int64), rows.astype(np.int64)
    order = np.argsort(-rows.astype(float).var(axis=0), kind="stable")  # telling dimensions first
    columns, queries = np.ascontiguousarray(rows[:, order].T), queries[:, order]
    starts = range(0, len(order), STEP)
    left = [np.sqrt((columns[s:].astype(float) ** 2).sum(axis=0)) for s in starts][1:] + [np.zeros(len(ids))]
    out_q, out_i, out_s = [], [], []
    for qid, q, floor in zip(query_ids, queries, floors.astype(float)):
        alive = np.flatnonzero(ids != qid)
        score = np.zeros(len(alive), np.int64)
        for s, mass in zip(starts, left):
            score += q[s:s + STEP] @ columns[s:s + STEP, alive]
            slack = mass[alive] * math.sqrt((q[s + STEP:].astype(float) ** 2).sum()) * (1 + 1e-9) + 1
            if len(alive) > k:
                floor = max(floor, np.partition(score - slack, -k)[-k])
            keep = score + slack >= floor
            alive, score = alive[keep], score[keep]
        best = np.lexsort((ids[alive], -score))[:k]
        out_q.append(np.full(len(best), qid))
        out_i.append(ids[alive[best]])
        out_s.append(score[best])
    return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (out_q, out_i, out_s))


def top_k(queries: DataFrame, rows: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` highest inner products of each query.

    Both sides have ``vec_id`` and an array ``v`` of whole numbers.  Scores are exact;
    one that 64 bits cannot hold is given as the nearest long.  Only vectors of equal
    length are compared.  Ties go to the smaller id; equal rows count once; a query
    with fewer than ``k`` partners gets them all, and without any has no rows.
    """
    # Copies would take up places among a block's best.
    queries, rows = (materialize(side.select("vec_id", "v", F.size("v").alias("length")).distinct()) for side in (queries, rows))
    q_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    r_blocks = max(1, math.ceil(rows.count() / ROW_BLOCK))

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", "v"), F.lit(n)).cast("int")

    queries = queries.select(F.col("vec_id").alias("query_id"), F.col("v").alias("query"),
                             F.col("length").alias("length"), block(q_blocks).alias("q_block"))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        def matrix(t: pa.Table, key: str, vector: str) -> tuple[np.ndarray, np.ndarray]:
            flat = t[vector].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            return t[key].to_numpy(), flat.reshape(t.num_rows, -1)

        found = best_of_block(*matrix(left, "query_id", "query"), *matrix(right, "vec_id", "v"), k, left["floor"].to_numpy()) \
            if left.num_rows and right.num_rows else (np.zeros(0, np.int64),) * 3
        return pa.table([pa.array(x, pa.int64()) for x in found], names=["query_id", "vec_id", "score"])

    def search(bounded: DataFrame, first: int, last: int) -> DataFrame:
        keys = ["length", "q_block", "r_block"]
        left = bounded.withColumn("r_block", F.explode(F.sequence(F.lit(first), F.lit(last))))
        right = rows.withColumn("r_block", block(r_blocks)).where(F.col("r_block").between(first, last)) \
            .withColumn("q_block", F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1))))
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)) \
            .applyInArrow(score, "query_id long, vec_id long, score long")

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
            .select("query_id", "rank", "vec_id", "score")

    sample = best(search(queries.withColumn("floor", F.lit(_LOWEST)), 0, 0))
    if r_blocks == 1:
        return sample
    sample = materialize(sample)
    known = sample.where(F.col("rank") == k).select("query_id", F.col("score").alias("floor"))
    bounded = queries.join(known, "query_id", "left").withColumn("floor", F.coalesce("floor", F.lit(_LOWEST)))
    return best(sample.drop("rank").unionByName(search(bounded, 1, r_blocks - 1)))
