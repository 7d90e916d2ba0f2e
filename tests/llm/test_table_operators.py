"""Source mixing, sharding, exact top-k, token rollups and archive revisits on small tables."""

import datetime as dt
import random
import uuid
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shelfrank.llm import mixing, rollups, sharding, topk, warc


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, text string, size string")


def levels(sizes, weights=(3, 1, 2), share=1.5, cap=2):
    """Targets by repeated resharing of what capped sources leave over."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, target = share * sum(sizes.values()), {}
    while len(target) < len(names):
        free = [s for s in names if s not in target]
        give = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if give[s] > cap * sizes[s]]
        if not over:
            return target | give
        for s in over:
            target[s] = cap * sizes[s]
            left -= target[s]
    return target


def test_mix_reaches_the_targets(spark):
    rows = [(i, ["big", "b", "é", None, "", "none"][0 if i % 2 else i // 2 % 6], "w " * (1 + i % 7), "own") for i in range(12_000)]
    rows = [(i, s, None if s == "none" else t, o) for i, s, t, o in rows]
    mixed = mixing.mix(documents(spark, rows))
    by = {r["source"]: r for r in mixed.groupBy("document.source").agg(
        F.sum("size").alias("size"), F.first("target").alias("target"), F.max("copies").alias("most"),
        F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()}
    want = levels({s: r["size"] for s, r in by.items()})
    for source, r in by.items():
        assert abs(r["target"] - want[source]) < 1e-6 * (1 + want[source])
        assert r["most"] <= 2 and abs(r["taken"] - r["target"]) <= 0.05 * r["target"]
    emitted = mixing.emit(mixed)
    assert emitted.columns == ["doc_id", "source", "text", "size"]
    assert emitted.count() == mixed.agg(F.sum("copies")).first()[0]
    assert mixing.mix(documents(spark, rows)).exceptAll(mixed).isEmpty()
    assert mixing.mix(documents(spark, [])).isEmpty()


def test_shards_have_gapless_slots_and_grow_only_into_the_new_one(spark):
    rows = [(i // 2 * 2 if i < 50 else i, "s", None if i % 9 == 0 else f"t{i}", "own") for i in range(4000)] + [(None, None, None, None)]
    placed = sharding.assign_shards(documents(spark, rows), sharding.even_topology(16), sharding.even_topology(17)).collect()
    assert len(placed) == len(rows)
    for shard in range(16):
        own = [r for r in placed if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        assert 150 < len(own) < 350
    moved = [r for r in placed if r["grown_shard"] != r["shard"]]
    assert 150 < len(moved) < 350 and {r["grown_shard"] for r in moved} == {16}


def test_weight_changes_move_documents_only_within_the_changed_subtrees(spark):
    before = sharding.even_topology(16)
    after = sharding.even_topology(16)
    after["region0"]["rack0"][2] = 3.0
    pairs = spark.range(5000).select(sharding.shard_of("id", before).alias("a"), sharding.shard_of("id", after).alias("b")) \
        .where("a <> b").distinct().collect()
    assert pairs and all(r["b"] < 8 for r in pairs)  # only into the region that grew
    assert all(r["b"] < 4 for r in pairs if r["a"] < 8)  # inside it, only into its heavier rack
    assert all(r["b"] == 2 for r in pairs if r["a"] < 4)  # inside that, only into its heavier shard


def test_a_new_shard_takes_documents_only_into_itself(spark):
    shards = [sharding.shard_of("id", sharding.even_topology(n)).alias(f"s{n}") for n in range(1, 25)]
    rows = spark.range(3000).select(*shards).collect()
    for n in range(1, 24):
        assert {r[n] for r in rows if r[n] != r[n - 1]} == {n}
    assert min(sum(r[23] == s for r in rows) for s in range(24)) > 80


def test_top_k_is_exact_for_large_components(spark):
    vectors = {0: [3e5, 1.0], 1: [3e5, -1.0], 2: [-3e5, 2.0], 3: [3e5, 0.9995], 100: [3e5, 4.0], 200: [3e30, 1e30], 201: [1e12, 1e12]}
    rows = topk.scaled(spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>"))
    whole = {i: [int(np.floor(1024 * x)) for x in v] for i, v in vectors.items()}
    got = {}
    for r in topk.top_k(rows.where("vec_id % 100 = 0"), rows, 4).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for q in (0, 100, 200):
        scores = {i: max(min(sum(a * b for a, b in zip(whole[q], v)), 2**63 - 1), -2**63) for i, v in whole.items() if i != q}
        assert got[q] == sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:4]


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "ROW_BLOCK", 150)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 4)
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(size=40).astype(np.float32).tolist() for i in range(900)}
    vectors |= {900 + i: vectors[0] for i in range(30)}  # ties
    odd = [(2000, None), (2001, [1.0, None]), (2100, [float("nan")] * 40), (2200, [1.0] * 3), (2201, [])]
    rows = topk.scaled(spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>"))
    got = {}
    for r in topk.top_k(rows.where("vec_id % 100 = 0"), rows).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    ids = np.array(list(vectors))
    m = np.floor(1024 * np.array(list(vectors.values()), dtype=np.float64)).astype(np.int64)
    assert set(got) == set(range(0, 1000, 100)) & set(vectors)
    for q, found in got.items():
        s = m @ m[q]
        best = [(int(ids[j]), int(s[j])) for j in np.lexsort((ids, -s)) if ids[j] != q][:10]
        assert found == best
    assert topk.top_k(rows.limit(0), rows).isEmpty()


def test_top_k_counts_repeated_rows_once(spark):
    vectors = [(i, [float(i), 1.0]) for i in range(30)]
    rows = topk.scaled(spark.createDataFrame(vectors * 12, "vec_id long, embedding array<float>"))
    found = topk.top_k(rows.where("vec_id in (3, 29)"), rows, 5).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in found] == \
        [(3, n + 1, 29 - n) for n in range(5)] + [(29, n + 1, 28 - n) for n in range(5)]


def test_rollups_count_every_batch_once(spark):
    kind = "source string, lang string, tokenizer string, change string, tokens long, previous_tokens long"
    folder = f"{spark.sparkContext.getCheckpointDir()}/totals-{uuid.uuid4().hex}"
    assert rollups.totals(spark, folder).isEmpty()
    first = spark.createDataFrame([("a", "en", "v1", "insert", 10, None), ("a", "en", "v1", "insert", 5, None),
                                   (None, "en", "v1", "insert", 7, None), ("b", None, "v1", "insert", 3, None)], kind)
    second = spark.createDataFrame([("a", "en", "v1", "revise", 12, 10), ("a", "en", "v1", "delete", 5, None),
                                    ("b", None, "v1", "delete", 3, None), ("a", "en", "v2", "insert", None, None),
                                    ("a", "en", "v1", None, 99, None)], kind)
    assert rollups.commit_changes(first, folder, "1") and rollups.commit_changes(second, folder, "2")
    assert not rollups.commit_changes(second, folder, "2")
    got = {tuple(r) for r in rollups.totals(spark, folder).collect()}
    assert got == {("a", "en", "v1", 1, 12), (None, "en", "v1", 1, 7), ("a", "en", "v2", 1, 0)}


def test_revisits_stand_for_the_latest_earlier_response(spark):
    t = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    url = "http://www.Example.com:80/a/?y=2&x=1#top"

    def row(i, hours, kind, headers, u=url, status=None):
        return i, u, None if hours is None else t + dt.timedelta(hours=hours), kind, status or (200 if kind == "response" else 304), headers

    rows = [
        row(1, 0, "response", [("ETag", '"a"'), ("Content-Type", "text/html"), ("Age", "1"), ("age", "2")]),
        row(2, 30, "response", [("Last-Modified", "mon")], "https://example.com/a?x=1&y=2"),
        row(3, 0.1, "revisit", [("etag", 'W/"a"'), ("Age", "9"), ("Content-Length", "0")]),
        row(4, 29, "revisit", [("ETag", '"b"')]),
        row(5, 31, "revisit", [("Last-Modified", "mon")]),
        row(6, 32, "revisit", [("ETag", '"a"')]),
        row(7, 0, "revisit", []),
        row(8, None, "revisit", None),
        row(9, 5, "revisit", None, None),
        row(10, 33, "response", [], url, 500),
        row(11, 34, "revisit", [("last-modified", "tue")]),
    ]
    records = spark.createDataFrame(rows, "record_id long, url string, fetched_at timestamp, kind string, status int, "
                                          "headers array<struct<name:string,value:string>>")
    got = {r["record_id"]: r for r in warc.resolve_revisits(records).collect()}
    assert {i: (r["outcome"], r["response_id"]) for i, r in got.items()} == {
        3: ("resolved", 1), 4: ("changed", 1), 5: ("resolved", 2), 6: ("unverified", 2), 7: ("missing", None),
        8: ("missing", None), 9: ("missing", None), 11: ("changed", 2)}
    assert [tuple(h) for h in got[3]["headers"]] == [("Content-Type", "text/html"), ("etag", 'W/"a"'), ("Age", "9")]
    assert got[3]["canonical"] == got[5]["canonical"] == "example.com/a?x=1&y=2"


def test_revisits_equal_brute_force(spark):
    """A made-up crawl of a few busy pages."""
    rng, start = random.Random(7), dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    spellings = {"a.org/x": ["http://a.org/x", "https://www.a.org/x/", "HTTP://A.org:80/x#top"], "b.org": ["b.org", "//b.org/"]}
    rows, page_of = [], {}
    for i in range(1500):
        page = rng.choice([*spellings, None])
        page_of[i] = page
        headers = [(n, v) for n, v in (("ETag", rng.choice("pq")), ("Last-Modified", rng.choice("mn")), ("Age", str(i)),
                                       ("Content-Type", str(i))) if rng.random() < 0.6]
        rows.append((i, page and rng.choice(spellings[page]), start + dt.timedelta(minutes=5 * rng.randrange(600)),
                     rng.choice(["response", "revisit", "revisit"]), rng.choice([200, 200, 404]), headers))
    rows += rows[:50]
    names = "record_id long, url string, fetched_at timestamp, kind string, status int, " \
            "headers array<struct<name:string,value:string>>"
    want = []
    for i, _, t, kind, _, own in rows:
        if kind != "revisit":
            continue
        full = [(u, j, h) for j, _, u, k, s, h in rows if k == "response" and s == 200 and u < t and page_of[j] == page_of[i] is not None]
        _, found, stored = max(full, default=(None, None, []))
        both = [(dict(own)[n], dict(stored)[n]) for n in ("ETag", "Last-Modified") if n in dict(own) and n in dict(stored)]
        outcome = "missing" if found is None else "unverified" if not both else "resolved" if both[0][0] == both[0][1] else "changed"
        if outcome == "resolved":
            fresh = [h for h in own if h[0] != "Content-Type"]
            own = [h for h in stored if h[0] not in dict(fresh)] + fresh
        want.append((i, outcome, -1 if found is None else found, own))
    got = warc.resolve_revisits(spark.createDataFrame(rows, names)).collect()
    assert sorted((r["record_id"], r["outcome"], -1 if r["response_id"] is None else r["response_id"],
                   [tuple(h) for h in r["headers"]]) for r in got) == sorted(want)
    assert {o for _, o, _, _ in want} == {"missing", "unverified", "resolved", "changed"}
    assert warc.resolve_revisits(spark.createDataFrame([], names)).isEmpty()


def test_rollups_equal_brute_force(spark):
    rng, folder = random.Random(8), f"{spark.sparkContext.getCheckpointDir()}/totals-{uuid.uuid4().hex}"
    want, seen = Counter(), set()
    for batch in (0, 1, 0, 2, 3, 2):  # some arrive again
        rng.seed(batch)
        n = 0 if batch == 3 else 400
        rows = [(rng.choice(["hot", "hot", "b", None]), rng.choice(["en", None]), rng.choice(["v1", "v2"]),
                 rng.choice(["insert", "delete", "revise", "other", None]), rng.choice([None, 5, 10**12]), rng.choice([None, 3]), "own")
                for _ in range(n)]
        changes = spark.createDataFrame(rows, "source string, lang string, tokenizer string, change string, tokens long, "
                                              "previous_tokens long, documents string")
        assert rollups.commit_changes(changes, folder, str(batch)) == (batch not in seen)
        for *key, change, tokens, before, _ in [] if batch in seen else rows:
            sign, tokens = {"insert": 1, "delete": -1}.get(change, 0), tokens or 0
            want[*key, "documents"] += sign
            want[*key, "tokens"] += tokens - (before or 0) if change == "revise" else sign * tokens
        seen.add(batch)
    got = {(r["source"], r["lang"], r["tokenizer"], c): r[c] for r in rollups.totals(spark, folder).collect() for c in ("documents", "tokens")}
    assert {x: n for x, n in got.items() if n} == {x: n for x, n in want.items() if n}
