"""Nested loops over packed blocks: whole results, and no copies of vectors in a shuffle."""

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.operators import similarity
from shelfrank.operators.profiles import user_profiles
from shelfrank.operators.similarity import cosine_pairs

VECTORS = "book_id bigint, embedding array<float>"


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_profiles_copy_no_vector_through_a_shuffle(spark, capsys):
    vectors = spark.createDataFrame([(b, [float(b), 1.0]) for b in range(5)], VECTORS)
    weights = spark.createDataFrame([(u, b, 1) for u in range(9) for b in range(5)], "user_id bigint, book_id bigint, weight bigint")
    found = user_profiles(weights, vectors)
    plan = _plan(found, capsys)
    assert "Exchange" not in plan and "CoGroup" not in plan
    assert {tuple(r.embedding) for r in found.collect()} == {(2.0, 1.0)}


@pytest.mark.parametrize("scan", [1 << 20, 300])
def test_best_items_of_many_blocks_equal_a_full_search(spark, capsys, monkeypatch, scan):
    monkeypatch.setattr(similarity, "_SCAN_ITEMS", scan)
    rng = np.random.default_rng(8)
    items = rng.normal(size=(900, 6)).astype(np.float32)
    items[100:400] = items[99]  # more equal scores than any list holds
    items[500] = 0.0
    users = rng.normal(size=(20, 6)).astype(np.float32)
    users[3] = items[99]
    barred = [sorted({int(b) for b in rng.integers(0, 900, 40)} | {99}) for _ in users]
    found = cosine_pairs(
        spark.createDataFrame([(u, v.tolist(), x) for u, (v, x) in enumerate(zip(users, barred))],
                              "user_id bigint, embedding array<float>, barred array<bigint>"),
        spark.createDataFrame([(b, v.tolist()) for b, v in enumerate(items)], VECTORS), 7, query_key="user_id",
        item_key="book_id", exclude="barred", query_block=8, item_block=100)
    assert "CoGroup" not in _plan(found, capsys)
    lists = {}
    for r in found.orderBy("user_id", "rank").collect():
        lists.setdefault(r.user_id, []).append(r.book_id)
    for u, v in enumerate(users.astype(np.float64)):
        norms = np.linalg.norm(items.astype(np.float64), axis=1) * np.linalg.norm(v)
        s = np.round(np.divide(items @ v, norms, out=np.zeros(900), where=norms > 0), 12)
        s[barred[u]] = -np.inf
        assert lists[u] == np.argsort(-s, kind="stable")[:7].tolist()


def test_full_groups_rule_out_their_further_items(monkeypatch):
    rng = np.random.default_rng(5)
    centres, shelf = 2 * rng.normal(size=(8, 16)), rng.integers(0, 8, 6000)
    items = (centres[shelf] + rng.normal(size=(6000, 16))).astype(np.float32)
    users = items[:40].astype(np.float64)
    lists = similarity._BestItems(pa.table({"_q": np.arange(40), "_qv": pa.array(users.tolist()),
                                            "_not": pa.array([[]] * 40, pa.list_(pa.int64()))}), 20, 3)

    def show(a, b):
        list(lists.add(pa.table({"_i": np.arange(a, b), "_iv": pa.array(items[a:b].tolist()), "_g": shelf[a:b]})))

    show(0, 2000)
    compared = []
    monkeypatch.setattr(lists, "_add_close", lambda a, some, *rest: compared.extend(some))
    show(2000, 6000)
    assert not compared
    rows = [r for batch in lists.finish() for r in batch.to_pylist()]
    unit = items / np.linalg.norm(items.astype(np.float64), axis=1)[:, None]
    for u, v in enumerate(users):
        wanted, room = [], np.full(8, 3)
        for i in np.argsort(-(unit @ v), kind="stable"):
            if room[shelf[i]] and len(wanted) < 20:
                wanted.append(i)
                room[shelf[i]] -= 1
        assert [r["_i"] for r in rows if r["_q"] == u] == wanted


def test_searches_by_cell_copy_no_vector_for_each_cell(spark, capsys, monkeypatch):
    monkeypatch.setattr(similarity, "_WAITING", 50)
    rng = np.random.default_rng(5)
    items, users = rng.normal(size=(300, 6)), rng.normal(size=(40, 6))
    cells, probed = rng.integers(0, 9, 300), [rng.permutation(9)[:5].tolist() for _ in users]
    found = cosine_pairs(
        spark.createDataFrame([(u, v.tolist(), c) for u, (v, c) in enumerate(zip(users, probed))],
                              "user_id bigint, embedding array<double>, cell array<int>"),
        spark.createDataFrame([(b, v.tolist(), int(c)) for b, (v, c) in enumerate(zip(items, cells))],
                              "book_id bigint, embedding array<double>, cell int"),
        4, query_key="user_id", item_key="book_id", cell="cell", depths=[1, 3, 5], item_block=50)
    assert "CoGroup" not in _plan(found, capsys)
    lists = {}
    for r in found.orderBy("depth", "user_id", "rank").collect():
        lists.setdefault((r.depth, r.user_id), []).append(r.book_id)
    s = items @ users.T / np.linalg.norm(items, axis=1)[:, None]
    for depth in (1, 3, 5):
        for u, mine in enumerate(probed):
            near = np.flatnonzero(np.isin(cells, mine[:depth]))
            assert lists[depth, u] == near[np.argsort(-s[near, u], kind="stable")][:4].tolist()
