"""Phrase counts, conversation prefixes and approximate neighbours against brute force."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.llm import neighbours, phrases, prefixes, radix


def best_phrases(docs, least, most):
    counts = defaultdict(Counter)
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\n-\r]", text or ""):
            words = re.findall(r"[^ \t]+", re.sub("[A-Z]", lambda m: m[0].lower(), piece))
            for n in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, c in counts.items():
        total = sum(n for p, n in c.items() if len(p) == 1)
        found = {p: n for p, n in c.items() if len(p) > 1 and n >= least}
        inside = {q[i:j] for q in found for i in range(len(q)) for j in range(i + 1, len(q) + 1)
                  if j - i < len(q) and c[q[i:j]] <= found[q]}
        rows = []
        for p, a in found.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * total // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]])
                                            for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, total, -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:most], 1)]
    return sorted(out)


def test_collocations_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 3000)
    monkeypatch.setattr(phrases, "RANGE_BYTES", 5000)
    rng = random.Random(4)
    words = ["The", "the", "new", "york", "é", "a\x0bb", "x", "of", "in"] + [f"w{i}" for i in range(40)]
    rows = []
    for i in range(500):  # made-up sentences with a few phrases in common
        some = [rng.choice(words[:12] if rng.random() < .6 else words) for _ in range(rng.randrange(30))]
        some += rng.choice([["in", "New", "York", "city", "hall", "today"], ["x"] * 9, ["be,", "or\tnot", "to", "be"], []])
        rows.append((i, " ".join(some) + rng.choice(["", ".", "\n", "!?"]), rng.choice(["en", "de", None])))
    rows += [(900, None, "en"), (901, "", "en"), (902, " . ", "fr"), (1, rows[1][1], rows[1][2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("n", F.lit("own"))
    for most in (2000, 7):
        got = sorted(tuple(r) for r in phrases.collocations(docs, 12, most).collect())
        assert got == best_phrases([r[1:] for r in rows], 12, most)
    assert phrases.collocations(docs.limit(0)).isEmpty()


def test_radix_tree_finds_all_keys_in_order():
    rng = random.Random(1)
    keys = {bytes(rng.choices(range(256 if i % 3 else 3), k=rng.choice([0, 2, 4, 8]))) for i in range(4000)}
    root = radix.Node(b"")
    for key in rng.sample(sorted(keys), len(keys)):
        radix.insert(root, key, key)

    def visit(node, above):
        key = above + node.path
        if node.value is not None:
            assert node.value == key
            yield key
        for byte, below in node.children():
            assert node.child(byte) is below
            yield from visit(below, key + bytes([byte]))

    assert list(visit(root, b"")) == sorted(keys)


def nodes_of(conversations):
    """Every distinct beginning of ``{conv_id: [(role, text), ...]}`` with its figures."""
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    rows = {}
    for key, convs in members.items():
        below = [k for k in members if k[:len(key)] == key]
        ends = [c for c in convs if len(conversations[c]) == len(key)]
        rows[convs[0], len(key)] = (
            members[key[:-1]][0] if key else None, len(convs), sum(len(k) == len(key) + 1 for k in below),
            sum(not any(len(o) == len(k) + 1 and o[:len(k)] == k for o in below) for k in below),
            sum((len(members[k]) - 1) * len(k[-1][1]) for k in below if k),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    return rows


@pytest.mark.parametrize("tree_turns", [30, 10_000])
def test_prefix_tree_equals_brute_force(spark, monkeypatch, tree_turns):
    monkeypatch.setattr(prefixes, "TREE_TURNS", tree_turns)
    rng = random.Random(3)
    conversations = {}
    for conv in range(-5, 230):  # made-up turns; many conversations begin alike or are equal
        turns = [("user" if d % 2 else "", rng.choice(["", "é" * d, f"t{rng.randrange(3)}"])) for d in range(rng.randrange(7))]
        conversations[conv] = [("user", "hello")] * 3 if conv % 3 == 0 else turns or [("", "")]
    conversations[500] = [("user", f"{d}") for d in range(70)]
    rows = [(c, None if d == 0 else d, role or None, text or None, "own")
            for c, turns in conversations.items() for d, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows + [(None, 1, "user", "lost", "own")],
                                  "conv_id long, turn long, role string, text string, depth string")
    own = prefixes.sequences(table)
    conversations[501] = []
    bare = own.limit(1).select(F.lit(501).cast("long").alias("conv_id"), F.slice("turns", 1, 0).alias("turns"))
    got = prefixes.prefix_tree(own.union(bare)).collect()
    assert {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in got} == nodes_of(conversations)
    assert len(got) == len(nodes_of(conversations))
    assert prefixes.prefix_tree(own.limit(0)).isEmpty()


def test_neighbours_are_found(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 300)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 24))
    m = (centres[rng.integers(30, size=3000)] + 0.5 * rng.normal(size=(3000, 24))).astype(np.float32)
    m *= rng.uniform(0.5, 1.5, size=(3000, 1)).astype(np.float32)
    m[2000:2700] = m[7]  # copies fill more than a cell
    vectors = dict(enumerate(m.tolist()))
    odd = [(5000, None), (5020, [0.0] * 24), (5040, [1.0, None]), (5060, [float("nan")] * 24), (5080, [1.0, 2.0]),
           (5081, [1.0, 1.0]), (5100, []), (None, [1.0] * 24), (0, vectors[0])]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>").withColumn("score", F.lit("own"))
    got = defaultdict(list)
    for r in neighbours.nearest(rows.where("vec_id % 20 = 0"), rows).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
        assert r["rank"] == len(got[r["query_id"]])
    assert got.pop(5080) == [(5081, 3.0)] and set(got) == set(range(0, 3000, 20))
    m, hits = m.astype(float), 0
    for q, found in got.items():
        s = (m * m[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(3000), -s)) if i != q][:20]
        assert len(found) == 20 and found == sorted(found, key=lambda x: (-x[1], x[0]))
        assert all(abs(s[i] - score) < 1e-9 for i, score in found)
        hits += len({i for i, _ in found} & {int(i) for i in order})
    assert hits >= 0.9 * 20 * len(got)
    assert neighbours.nearest(rows.limit(0), rows).isEmpty() and neighbours.nearest(rows, rows.limit(0)).isEmpty()
