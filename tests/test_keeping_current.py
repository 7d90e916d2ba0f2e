"""Jobs that build on an earlier run's results, and what users' choices say about books."""

import datetime as dt
import os
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F
from shelfrank.operators import behaviors as bh
from shelfrank.operators import drift
from shelfrank.operators.profiles import user_profiles
from shelfrank.plans import publish, refresh
from shelfrank.plans import queries as q
from shelfrank.sources import versioned as vt
from shelfrank.sources.named import expose, read_named

BOOKS = "book_id bigint, title string, author string, category_name string, seller_username string, " \
        "price double, rating_avg double, purchase_count int"


def noting(folder):
    """A store's client that notes every batch it gets in a file of its own."""
    def start():
        def write(points):
            os.makedirs(folder, exist_ok=True)
            with open(os.path.join(folder, uuid.uuid4().hex), "w") as out:
                out.write(" ".join(str(p["id"]) for p in points))
        return write
    return start


def noted(folder):
    """Ids of each batch noted since the last look."""
    found = sorted(sorted(int(i) for i in f.read_text().split()) for f in folder.iterdir()) if folder.exists() else []
    if folder.exists():
        folder.rename(folder.with_name(uuid.uuid4().hex))
    return found


def test_refresh_by_name_builds_on_the_last_run(spark, tmp_path):
    books = spark.createDataFrame([(i, f"t{i}", None, None, "s", 1.0, None, 0) for i in (1, 2, 3, 3)], BOOKS)
    cart = spark.createDataFrame([(1, 10, 1, 1, None), (2, 11, 2, 1, None)],
                                 "cart_id bigint, buyer_id bigint, book_id bigint, quantity int, added_at timestamp")
    sales = spark.createDataFrame([(10, 3, 1, None, "paid")], "buyer_id bigint, book_id bigint, order_date bigint, "
                                                              "quantity int, payment_status string")
    where, out = str(tmp_path / "in" / "books"), str(tmp_path / "out")
    books.write.parquet(where)
    cart.createOrReplaceTempView("some_cart")
    sales.createOrReplaceTempView("some_sales")
    names = {"dim_books": where, "fact_cart": "some_cart", "fact_sales": "some_sales"}
    first = refresh.refresh_by_name(spark, names, out, "default", item_store=noting(str(tmp_path / "sent")), batch_size=2)
    assert {r.stage: r.rows for r in first.collect()} == {
        "book_embeddings": 4, "book_points": 6, "user_book_weights": 3, "user_embeddings": 2, "user_points": 2}
    sent = noted(tmp_path / "sent")
    assert sorted(sum(sent, [])) == [1, 2, 3] and max(map(len, sent)) <= 2
    early_reader = read_named(spark, "default.user_book_weights")
    cart.where("buyer_id = 11").createOrReplaceTempView("some_cart")
    sales.limit(0).createOrReplaceTempView("some_sales")
    for _ in range(2):
        refresh.refresh_by_name(spark, names, out, "default")
        assert [r.user_id for r in read_named(spark, "default.user_embeddings").collect()] == [11]
        assert {r.id for r in read_named(spark, f"{out}/collections/users").collect()} == {10, 11}
    assert early_reader.count() == 3
    for bad in (where, f"{tmp_path}/in/"):
        with pytest.raises(ValueError):
            refresh.refresh_by_name(spark, names, bad)
    with pytest.raises(ValueError):
        expose(spark, "default.nothing", str(tmp_path / "nothing"))


def test_only_changed_texts_are_encoded(spark, tmp_path):
    def catalogue(*rows):
        return spark.createDataFrame([(i, t, None, None, "s", p, None, 0) for i, t, p in rows], BOOKS)

    out = str(tmp_path / "out")

    def run(books):
        stages = refresh.refresh_changed_books(books, out, "elsewhere", store=noting(str(tmp_path / "sent")))
        return [r.rows for r in stages.collect()], sum(noted(tmp_path / "sent"), [])

    assert run(catalogue((1, "a", 1.0), (2, "b", 1.0), (2, "b", 2.0), (3, "c", 1.0), (3, "c", 1.0))) == ([4, 0, 4], [1, 2, 3])
    later = catalogue((1, "A", 1.0), (2, "b", 2.0), (4, None, 1.0), (4, None, 1.0))
    assert run(later) == ([2, 3, 2], [1, 4])
    assert run(later) == ([0, 0, 0], [])
    got = sorted((r.book_id, r.run, tuple(r.embedding)) for r in refresh.current_book_vectors(later, out).collect())
    full = sorted((r.book_id, tuple(r.embedding)) for r in refresh.encode_catalogue(later).collect())
    assert [(b, e) for b, _, e in got] == full and [r for _, r, _ in got] == [2, 1, 2, 2]
    assert {r.id for r in vt.read_current(spark, f"{out}/collections/books").collect()} == {1, 2, 4}


def test_only_differences_are_published(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(publish, "STEP_ROWS", 2)

    def points(vectors):
        return spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], "id bigint, vector array<float>, payload string")

    def run(vectors, tolerance=0.0):
        changes = publish.publish_changes(points(vectors), str(tmp_path / "record"), noting(str(tmp_path / "up")),
                                          noting(str(tmp_path / "gone")), tolerance)
        return {r.id: r.change for r in changes.collect()}, *(sorted(sum(noted(tmp_path / n), [])) for n in ("up", "gone"))

    first = {i: [float(i), 1.0] for i in range(6)}
    assert run(first) == (dict.fromkeys(range(6), "insert"), [0, 1, 2, 3, 4, 5], [])
    assert run(first) == ({}, [], [])
    later = {i: v for i, v in first.items() if i != 4} | {5: [5.0, 1.0001], 2: [2.0, 9.0], 7: [0.0, 0.0]}
    assert run(later, 1e-4) == ({2: "update", 4: "delete", 7: "insert"}, [2, 7], [4])
    assert run(later) == ({5: "update"}, [5], [])

    def stops():
        raise OSError("store is away")

    with pytest.raises(Exception):
        publish.publish_changes(points(first), str(tmp_path / "record"), stops, stops)
    assert run(first)[0] == {2: "update", 4: "insert", 5: "update", 7: "delete"}


def test_an_update_from_stored_points_copies_none_of_them(spark, tmp_path, monkeypatch):
    def copied(rows):
        raise AssertionError("the points were copied")

    monkeypatch.setattr(vt, "materialize", copied)
    for moved in (0, 1):
        assert vt.upsert(spark.range(moved, 50).select("id", F.lit(moved).alias("moved")), str(tmp_path), stored=True) == 50 - moved
    assert {r.id: r.moved for r in vt.read_current(spark, str(tmp_path)).collect()} == {0: 0} | dict.fromkeys(range(1, 50), 1)


def test_steps_of_a_publication_write_no_bucket_twice(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(publish, "STEP_ROWS", 40)
    points = spark.range(100).select("id", F.array(F.col("id").cast("float")).alias("vector"), F.lit("x").alias("payload"))
    record = str(tmp_path / "record")
    publish.publish_changes(points, record, lambda: lambda batch: None, lambda: lambda batch: None)
    assert vt.superseded_folders(spark, record).count() == 0
    assert vt.read_current(spark, record).count() == 100


def test_stored_profiles_are_looked_up_by_bucket(spark, small, tmp_path):
    root = str(tmp_path / "users")
    vt.upsert(spark.range(1000).select("id", F.array(F.col("id").cast("float")).alias("vector")), root)
    ids = spark.createDataFrame([(7,), (7,), (None,), (5000,)], "user_id bigint")
    found = q.lookup_user_vectors(spark, small, ids, collection=root)
    assert [(r.user_id, r.embedding) for r in found.collect()] == [(7, [7.0])]
    assert len(found.inputFiles()) <= 3
    with pytest.raises(ValueError):
        q.lookup_user_vectors(spark, small, ids, collection=str(tmp_path / "none"))


def test_profiles_grow_from_stored_sums(spark, tmp_path):
    """Made-up behaviour of a few users, added in three steps."""
    at = lambda day: dt.datetime(2025, 1, day)
    rows = [(1, 1, "cart", 1, at(1)), (1, 2, "cart", 1, None), (2, 1, "purchase", 1, at(2)), (3, 3, "cart", -2, at(2)),
            (1, 1, "cart", -1, at(5)), (3, 3, "purchase", 1, at(6)), (4, 2, "cart", 1, at(7)),
            (2, 1, "purchase", -1, at(9)), (None, 1, "cart", 1, at(9))]
    facts = spark.createDataFrame(rows, "user_id bigint, book_id bigint, action string, quantity int, timestamp timestamp")
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0])], "book_id bigint, embedding array<float>")
    root = str(tmp_path / "state")

    def rebuilt(until):
        early = facts.where(F.col("timestamp").isNull() | (F.col("timestamp") <= F.lit(until)))
        return {r.user_id: r.embedding for r in user_profiles(bh.interaction_weights(early), vectors).collect()}

    for until in (at(2), at(2), at(7), None):
        got = drift.incremental_profiles(facts, vectors, root, until and str(until))
        assert {r.user_id: r.embedding for r in got.collect()} == rebuilt(until or at(30))
    # History that has been counted is not read again: without it, nothing changes.
    kept = drift.incremental_profiles(facts.where(F.col("timestamp") > F.lit(at(7))), vectors, root)
    assert {r.user_id: r.embedding for r in kept.collect()} == rebuilt(at(30))


def test_outputs_replace_the_table_they_name(spark, small, tmp_path):
    output = str(tmp_path / "weights")
    rows = q.user_item_weights(spark, small, output)
    assert rows.exceptAll(q.user_item_weights(spark, small)).isEmpty()
    assert vt.read_current(spark, output).count() == rows.count() > 0
    collection = str(tmp_path / "books")
    vt.upsert(q.upsert_item_points(spark, small).select(F.col("book_id").alias("id"), "embedding"), collection)
    before = vt.read_current(spark, collection).count()
    gone = q.delisted_item_points(spark, small, collection).count()
    assert gone > 0 and vt.read_current(spark, collection).count() == before - gone
    assert q.vector_dimension_check(spark, small, dimension=383).where("length = 384").count() > 0


def test_a_merge_writes_only_what_holds_a_replaced_key(spark, tmp_path):
    root, schema = str(tmp_path / "lines"), "id bigint, value string"

    def merged(*rows):
        before = set(vt.read_current(spark, root).inputFiles()) if vt.latest_version(spark, root) else set()
        n = vt.merge(spark.createDataFrame(rows, schema), root, "id")
        return n, before - set(vt.read_current(spark, root).inputFiles())

    assert merged((1, "a"), (None, "n")) == (2, set())
    assert merged((2, "b"), (3, "c")) == (4, set())
    n, left = merged((3, "d"), (4, "e"))
    assert n == 5 and left and all("merge-" in f for f in left)
    assert merged((3, "d"), (4, "e"))[0] == 5
    rows = sorted((r.id or 0, r.value) for r in vt.read_current(spark, root).collect())
    assert rows == [(0, "n"), (1, "a"), (2, "b"), (3, "d"), (4, "e")]
    assert vt.delete_keys(spark.createDataFrame([(1,)], "id bigint"), root) == 1
    assert sorted(r.value for r in vt.read_current(spark, root).collect()) == ["b", "d", "e", "n"]
