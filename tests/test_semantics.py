"""Semantics on small rows built here, including awkward ones."""

import datetime as dt
import json
import math
import os
import uuid

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfrank.functions.scalars import epoch_to_timestamp
from shelfrank.functions.text import item_text, shortest_double_text
from shelfrank.operators import behaviors as bh
from shelfrank.operators import recommend as rc
from shelfrank.operators.profiles import user_profiles
from shelfrank.operators.similarity import check_k, score_block
from shelfrank.sources import versioned as vt
from shelfrank.sources.export import export_points, send

CART = "cart_id bigint, buyer_id bigint, book_id bigint, quantity int, added_at timestamp"
SALES = ("order_item_id bigint, buyer_id bigint, book_id bigint, order_date bigint, quantity int, "
         "payment_status string")
VECTORS = "book_id bigint, embedding array<float>"
T0 = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def example(spark):
    """The worked example: five item vectors, one item without a vector, mixed facts."""
    cart = spark.createDataFrame([
        (1, 1, 1, 2, T0), (2, 1, 2, None, T0), (3, 2, 1, 1, T0), (4, 2, 1, -1, T0),
        (5, 3, 9, 1, T0), (6, 4, 1, 1, T0), (7, 4, 4, 1, T0),
    ], CART)
    sales = spark.createDataFrame([
        (1, 1, 1, 1700000000, 1, "PAID"), (2, 1, 2, 1700000000, 1, None),
        (3, 1, 3, 1700000000, 5, "refunded"), (4, 1, 3, 1700000000, 1, " paid"),
        (5, 1, 9, 1700000000, 1, "success"), (6, 2, 3, 1700000000, None, "Completed"),
    ], SALES)
    vectors = spark.createDataFrame([
        (1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [3.0, 4.0]), (4, [-1.0, 0.0]), (5, [2.0, 0.0]),
    ], VECTORS)
    return cart, sales, vectors


def test_worked_example_weights(example):
    cart, sales, _ = example
    got = {(r.user_id, r.book_id): r.weight for r in bh.user_item_weights(cart, sales).collect()}
    assert got == {(1, 1): 20, (1, 2): 15, (1, 9): 10, (2, 3): 10, (3, 9): 5, (4, 1): 5, (4, 4): 5}


def test_worked_example_profiles(example):
    cart, sales, vectors = example
    profiles = {r.user_id: r.embedding for r in user_profiles(bh.user_item_weights(cart, sales), vectors).collect()}
    assert set(profiles) == {1, 2, 4}
    assert np.allclose(profiles[1], [4 / 7, 3 / 7], atol=1e-6)
    assert np.allclose(profiles[2], [3, 4])
    assert np.allclose(profiles[4], [0, 0])


def test_worked_example_top_k(example, spark):
    cart, sales, vectors = example
    profiles = user_profiles(bh.user_item_weights(cart, sales), vectors)
    top = rc.recommend_top_k(profiles, vectors, 5).collect()
    lists = {}
    for r in sorted(top, key=lambda r: (r.user_id, r.rank)):
        lists.setdefault(r.user_id, []).append((r.book_id, round(r.score, 6)))
    assert lists[1] == [(3, 0.96), (1, 0.8), (5, 0.8), (2, 0.6), (4, -0.8)]
    assert lists[2] == [(3, 1.0), (2, 0.8), (1, 0.6), (5, 0.6), (4, -0.6)]
    assert lists[4] == [(1, 0.0), (2, 0.0), (3, 0.0), (4, 0.0), (5, 0.0)]
    users = spark.createDataFrame([(1,), (2,), (3,), (4,), (99,)], "user_id bigint")
    responses = {r.user_id: r.recommendations for r in rc.recommendation_responses(users, rc.recommend_top_k(
        profiles, vectors, 20)).collect()}
    assert responses[3] == [] and responses[99] == []
    cold = {r.user_id: r.reason for r in rc.cold_start_users(users, bh.user_item_weights(cart, sales),
                                                             profiles).collect()}
    assert cold == {3: "no_vectors", 99: "no_weights"}


def test_epoch_edges(spark):
    df = spark.createDataFrame([(1700000000,), (1700000000999,), (1000000000001,), (1000000000000,), (None,)],
                               "e bigint")
    got = [r.t for r in df.select(F.unix_seconds(epoch_to_timestamp("e")).alias("t")).collect()]
    assert got == [1700000000, 1700000000, 1000000000, 1000000000000, None]


def test_double_text_many_magnitudes(spark):
    rng = np.random.default_rng(11)
    values = list(rng.standard_normal(200) * 10.0 ** rng.integers(-30, 30, 200))
    values += [0.0, -0.0, 1e16, 1e-5, 1.5e16, 12500000.0, 1e-4, 0.001, 9999999999999998.0, 2.6876061820664272e16,
               1e100, 123456789.123, 5e-324, 1.7976931348623157e308, 4.35, 0.1 + 0.2]
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    for row in df.select("x", shortest_double_text("x").alias("s")).collect():
        assert row.s == repr(row.x)


@settings(max_examples=10, deadline=None)
@given(st.one_of(st.floats(allow_nan=False, allow_infinity=False), st.integers(-10**9, 10**9).map(float),
                 st.sampled_from([0.0, -0.0, 1e16, 1e-5, 1.5e16, 12500000.0, 1e-4, 9999999999999998.0])))
def test_double_text_matches_python_repr(spark, x):
    got = spark.createDataFrame([(x,)], "x double").select(shortest_double_text("x").alias("s")).first().s
    assert got == repr(x)


def test_item_text_layout(spark):
    # Made-up catalogue row with Unicode, a NULL author and a large price.
    books = spark.createDataFrame([(1, "Sách", None, "Fiction", "shop", 12500000.0, 4.5, 3)],
                                  "book_id bigint, title string, author string, category_name string, "
                                  "seller_username string, price double, rating_avg double, purchase_count int")
    text = books.select(item_text(dict(books.dtypes)).alias("t")).first().t
    assert text == ("Title: Sách\nAuthor: None\nCategory: Fiction\nSeller: shop\nPrice: 12500000.0\n"
                    "Rating: 4.5\nPurchase count: 3")


def test_missing_columns_are_tolerated(spark, example):
    cart, sales, _ = example
    no_time = sales.drop("order_date")
    assert bh.sales_behaviors(no_time).count() == 0
    only_required = sales.select("buyer_id", "book_id", "order_date")
    assert bh.sales_behaviors(only_required).count() == sales.count()
    assert {r.quantity for r in bh.cart_behaviors(cart.drop("quantity")).collect()} == {1}


def test_status_filter_rules(spark, example):
    _, sales, _ = example
    kept = {r.order_item_id for r in bh.payment_status_filter(sales).collect()}
    assert kept == {1, 2, 5, 6}
    assert bh.payment_status_filter(sales, allowed=[]).count() == sales.count()
    assert {r.order_item_id for r in bh.payment_status_filter(sales, allowed=["  Refunded ", ""]).collect()} \
        == {2, 3}


def test_k_bounds():
    assert check_k(None, 20, 1, 100) == 20
    for bad in (0, 101, -1):
        with pytest.raises(ValueError):
            check_k(bad, 20, 1, 100)


def _brute(q_ids, q, i_ids, v, k):
    out = {}
    for a, qa in zip(q_ids, q):
        scores = []
        for b, vb in zip(i_ids, v):
            na, nb = np.linalg.norm(qa), np.linalg.norm(vb)
            scores.append((-(0.0 if na == 0 or nb == 0 else float(qa @ vb) / (na * nb)), b))
        out[a] = [b for _, b in sorted(scores)[:k]]
    return out


def test_score_block_matches_brute_force():
    rng = np.random.default_rng(3)
    q = rng.normal(size=(30, 5))
    v = rng.normal(size=(40, 5))
    v[7] = 0.0
    v[11] = v[12]  # exact tie, broken by id
    q_ids, i_ids = np.arange(30), rng.permutation(np.arange(100, 140))
    got = score_block(q_ids, q, i_ids, v, 6)
    lists = {a: list(g.sort_values("rank")["_i"]) for a, g in got.groupby("_q")}
    assert lists == _brute(q_ids, q, i_ids, v, 6)


def test_blocked_join_equals_single_block(spark):
    rng = np.random.default_rng(5)
    users = spark.createDataFrame([(i, [float(x) for x in rng.normal(size=8)]) for i in range(60)],
                                  "user_id bigint, embedding array<float>")
    items = spark.createDataFrame([(i, [float(x) for x in rng.normal(size=8)]) for i in range(90)], VECTORS)
    from shelfrank.operators.similarity import cosine_pairs
    one = cosine_pairs(users, items, 7, query_key="user_id", item_key="book_id", query_block=1000, item_block=1000)
    many = cosine_pairs(users, items, 7, query_key="user_id", item_key="book_id", query_block=7, item_block=11)
    key = lambda rows: sorted((r.user_id, r.rank, r.book_id) for r in rows)
    assert key(one.collect()) == key(many.collect())
    assert one.count() == 60 * 7


def test_top_k_prefix_property(spark):
    rng = np.random.default_rng(9)
    users = spark.createDataFrame([(i, [float(x) for x in rng.normal(size=4)]) for i in range(20)],
                                  "user_id bigint, embedding array<float>")
    items = spark.createDataFrame([(i, [float(x) for x in rng.normal(size=4)]) for i in range(30)], VECTORS)
    k5 = {(r.user_id, r.rank): r.book_id for r in rc.recommend_top_k(users, items, 5).collect()}
    k6 = {(r.user_id, r.rank): r.book_id for r in rc.recommend_top_k(users, items, 6).collect() if r.rank <= 5}
    assert k5 == k6


def test_profiles_ignore_weight_scale(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, -1.0])], VECTORS)
    w1 = spark.createDataFrame([(1, 1, 2), (1, 2, 3)], "user_id bigint, book_id bigint, weight bigint")
    w2 = spark.createDataFrame([(1, 1, 20), (1, 2, 30)], "user_id bigint, book_id bigint, weight bigint")
    a = user_profiles(w1, vectors).first().embedding
    b = user_profiles(w2, vectors).first().embedding
    assert np.allclose(a, b) and np.allclose(a, [(2 * 1 + 3 * 3) / 5, (2 * 2 - 3) / 5])


def test_upsert_keeps_untouched_and_is_idempotent(spark, tmp_path):
    root = str(tmp_path / "collection")
    vt.ensure_collection(spark, root, 2)
    stored = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "id bigint, vector array<float>")
    update = spark.createDataFrame([(2, [5.0, 5.0]), (3, [1.0, 1.0])], "id bigint, vector array<float>")
    vt.upsert(stored, root, dim=2)
    assert vt.upsert(update, root, dim=2) == 2
    state = {r.id: list(r.vector) for r in vt.read_current(spark, root).collect()}
    assert state == {1: [1.0, 0.0], 2: [5.0, 5.0], 3: [1.0, 1.0]}
    vt.upsert(update, root, dim=2)
    assert {r.id: list(r.vector) for r in vt.read_current(spark, root).collect()} == state
    removed = vt.delete_keys(spark.createDataFrame([(1,), (7,)], "id bigint"), root)
    assert removed == 1 and {r.id for r in vt.read_current(spark, root).collect()} == {2, 3}
    with pytest.raises(ValueError):
        vt.ensure_collection(spark, root, 3)
    bad = spark.createDataFrame([(4, [1.0, 2.0, 3.0])], "id bigint, vector array<float>")
    with pytest.raises(Exception):
        vt.upsert(bad, root, dim=2)


def line_writer(folder):
    """Writers that put each batch into a file of its own."""
    def start():
        def write(points):
            os.makedirs(folder, exist_ok=True)
            with open(os.path.join(folder, uuid.uuid4().hex), "w") as out:
                out.writelines(json.dumps(p, default=str) + "\n" for p in points)
        return write
    return start


def test_export_batches(spark, tmp_path):
    points = spark.createDataFrame([(i, [float(i)]) for i in range(2500)], "id bigint, vector array<float>") \
        .coalesce(1)
    folder = str(tmp_path / "out")
    assert export_points(points, line_writer(folder), batch_size=None) == 2500
    sizes = sorted(sum(1 for _ in open(os.path.join(folder, f))) for f in os.listdir(folder))
    assert sizes == [500, 1000, 1000]
    ids = {json.loads(line)["id"] for f in os.listdir(folder) for line in open(os.path.join(folder, f))}
    assert ids == set(range(2500))
    empty_folder = str(tmp_path / "none")
    assert export_points(points.limit(0), line_writer(empty_folder), 0) == 0
    assert not os.path.exists(empty_folder) or os.listdir(empty_folder) == []


def test_export_writes_to_the_folder_a_uri_names(spark, tmp_path):
    points = spark.createDataFrame([(i,) for i in range(7)], "id bigint").coalesce(1)
    for _ in range(2):
        assert send(points, f"file:{tmp_path}/out", 3) == 7
    files = sorted(len(f.read_text().splitlines()) for f in (tmp_path / "out").glob("part-*"))
    assert files == [1, 1, 3, 3, 3, 3]


def test_an_upsert_writes_only_the_buckets_it_touches(spark, tmp_path):
    root = str(tmp_path / "keyed")
    rows = spark.range(5000).select("id", (F.col("id") * 2).alias("twice"))
    assert vt.upsert(rows, root, buckets=50) == 5000
    before = {f: f.stat().st_mtime_ns for f in (tmp_path / "keyed").rglob("*.parquet")}
    files = set(vt.read_current(spark, root).inputFiles())
    assert vt.upsert(spark.createDataFrame([(1, -1), (1, -1), (6000, 0)], "id bigint, twice bigint"), root) == 3
    after = set(vt.read_current(spark, root).inputFiles())
    assert len(files - after) <= 2 and len(after - files) <= 2
    assert before == {f: f.stat().st_mtime_ns for f in before}
    assert vt.read_current(spark, root).where("id = 1").collect() == [(1, -1)]
    assert vt.read_current(spark, root).count() == 5001
    assert vt.delete_keys(spark.range(7000), root) == 5001
    assert vt.read_current(spark, root).isEmpty() and vt.upsert(rows.limit(3), root) == 3
    with pytest.raises(ValueError):
        vt.upsert(rows, root, buckets=7)


def test_append_run_is_idempotent(spark, tmp_path):
    root = str(tmp_path / "runs")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    assert vt.append_run(df, root, "r1") == (2, True)
    assert vt.append_run(df, root, "r1") == (2, False)
    assert vt.read_runs(spark, root, "k bigint, v string").count() == 2


def test_cosine_zero_and_scale():
    q = np.array([[0.0, 0.0], [1.0, 1.0]])
    v = np.array([[2.0, 2.0], [0.0, 0.0], [-3.0, -3.0]])
    s = score_block(np.array([1, 2]), q, np.array([10, 11, 12]), v, None)
    by = {(a, b): sc for a, b, sc in zip(s["_q"], s["_i"], s["score"])}
    assert by[(1, 10)] == 0.0 and by[(2, 11)] == 0.0
    assert math.isclose(by[(2, 10)], 1.0) and math.isclose(by[(2, 12)], -1.0)


def test_hashed_encoder_paths_agree(spark):
    from shelfrank.functions.text import hashed_embedding
    from shelfrank.plans.refresh import encode_catalogue

    # Made-up catalogue rows: Vietnamese diacritics, mixed case, digits and punctuation.
    books = spark.createDataFrame(
        [(1, "Đắc Nhân Tâm", "Dale CARNEGIE", "Kỹ năng", "shop_1", 86000.0, 4.5, 12),
         (2, "  Harry Potter 7: Bảo bối tử thần  ", None, None, "SHOP", None, None, 0),
         (1, "x" * 300, "a-b-c", "Văn học", "s", 1e7, 0.0, 1)],
        "book_id bigint, title string, author string, category_name string, seller_username string, "
        "price double, rating_avg double, purchase_count int")
    text = item_text(dict(books.dtypes))
    expr = books.select("book_id", hashed_embedding(text).alias("e"), text.alias("t")).collect()
    batch = encode_catalogue(books).collect()
    assert sorted((r.book_id, list(r.e)) for r in expr) == sorted((r.book_id, list(r.embedding)) for r in batch)
    assert all(len(r.e) == 384 and sum(r.e) > 0 for r in expr)


def test_source_schema_check(spark, small):
    from shelfrank.plans import queries as q
    from shelfrank.sources.tables import Warehouse, require_weight_step_schema, source_schema_check

    rows = {(r.table_name, r.column_name): r for r in q.source_schema_check_query(spark, small).collect()}
    assert all(r.status == "ok" for r in rows.values()), [r for r in rows.values() if r.status != "ok"]
    w = Warehouse(spark, small)
    tables = {n: w[n] for n in ("dim_books", "dim_users", "dim_date", "fact_cart", "fact_reviews", "fact_sales")}
    tables["fact_cart"] = tables["fact_cart"].drop("quantity").withColumn("Extra", F.lit(1))
    tables["fact_sales"] = tables["fact_sales"].withColumn("buyer_id", F.col("buyer_id").cast("string"))
    got = {(r.table_name, r.column_name): r.status for r in source_schema_check(tables).collect()}
    assert got[("fact_cart", "quantity")] == "missing"
    assert got[("fact_cart", "Extra")] == "extra"
    assert got[("fact_sales", "buyer_id")] == "type"
    with pytest.raises(TypeError):
        require_weight_step_schema(tables)
    refresh_out = "/tmp/never-written"
    from shelfrank.plans.refresh import refresh_users
    with pytest.raises(ValueError):
        refresh_users(w["fact_cart"], w["fact_sales"], w["book_vectors"], small, small)
    with pytest.raises(TypeError):
        refresh_users(tables["fact_cart"], tables["fact_sales"], w["book_vectors"], refresh_out, small)


def test_profiles_with_hot_books_and_many_blocks(spark):
    rng = np.random.default_rng(21)
    vectors = spark.createDataFrame([(b, [float(x) for x in rng.normal(size=6)]) for b in range(40)], VECTORS)
    # Book 0 is hot: every user weighs it; user 0 weighs every book.
    rows = [(u, 0, int(rng.integers(1, 9))) for u in range(300)]
    rows += [(0, b, int(rng.integers(1, 9))) for b in range(1, 40)]
    rows += [(u, int(rng.integers(1, 40)), int(rng.integers(-2, 9))) for u in range(1, 300) for _ in range(3)]
    weights = spark.createDataFrame(rows, "user_id bigint, book_id bigint, weight bigint") \
        .groupBy("user_id", "book_id").agg(F.sum("weight").alias("weight"))
    small = {r.user_id: np.array(r.embedding) for r in
             user_profiles(weights, vectors, rows_per_group=50, min_groups=3).collect()}
    plain = {r.user_id: np.array(r.embedding) for r in user_profiles(weights, vectors).collect()}
    vec = {r.book_id: np.array(r.embedding, dtype=np.float64) for r in vectors.collect()}
    want = {}
    for r in weights.collect():
        if r.weight > 0:
            s = want.setdefault(r.user_id, [np.zeros(6), 0.0])
            s[0] += r.weight * vec[r.book_id]
            s[1] += r.weight
    assert set(small) == set(plain) == set(want)
    for u, (sx, sw) in want.items():
        assert np.allclose(small[u], sx / sw, atol=1e-5) and np.allclose(plain[u], sx / sw, atol=1e-5)


def test_full_refresh_rerun_reaches_the_same_state(spark, small, tmp_path):
    from shelfrank.plans import refresh
    from shelfrank.sources.tables import Warehouse

    w = Warehouse(spark, small)
    out = str(tmp_path / "out")
    first = {r.stage: r.rows for r in refresh.full_refresh(w["dim_books"], w["fact_cart"], w["fact_sales"],
                                                           out, small).collect()}
    state = {name: sorted(map(str, vt.read_current(spark, f"{out}/{name}").collect()))
             for name in ("book_embeddings", "user_book_weights", "user_embeddings",
                          "collections/books", "collections/users")}
    second = {r.stage: r.rows for r in refresh.full_refresh(w["dim_books"], w["fact_cart"], w["fact_sales"],
                                                            out, small).collect()}
    assert first == second
    for name, rows in state.items():
        assert sorted(map(str, vt.read_current(spark, f"{out}/{name}").collect())) == rows, name


def test_incremental_item_run_appends_once(spark, small, tmp_path):
    from shelfrank.plans import refresh
    from shelfrank.sources.tables import Warehouse

    w = Warehouse(spark, small)
    out = str(tmp_path / "out")
    args = (w["dim_books"], w["book_vectors"], out, small, "2026-01-05 00:00:00")
    first = {r.stage: r.rows for r in refresh.refresh_items_incremental(*args).collect()}
    again = {r.stage: r.rows for r in refresh.refresh_items_incremental(*args).collect()}
    assert first["encoded"] == again["encoded"] > 0
    runs = vt.read_runs(spark, f"{out}/item_vector_runs", "book_id bigint, embedding array<float>, encoded_at timestamp")
    assert runs.count() == first["encoded"]


def test_delisted_points_leave_the_collection(spark, small):
    from shelfrank.plans import queries as q

    delisted = {r.book_id for r in q.delisted_item_points(spark, small).collect()}
    catalogue = {r.book_id for r in spark.read.parquet(f"{small}/dim_books.parquet").select("book_id").collect()}
    assert delisted and not (delisted & catalogue)
    state = q.upsert_item_points(spark, small)
    assert {r.book_id for r in state.collect()} >= delisted
    assert q.vector_dimension_check(spark, small).count() > 0


def test_refresh_can_send_points_to_an_external_store(spark, small, tmp_path):
    from shelfrank.plans import refresh
    from shelfrank.sources.tables import Warehouse

    w = Warehouse(spark, small)
    folder = str(tmp_path / "store")
    stages = {r.stage: r.rows for r in refresh.refresh_items(
        w["dim_books"], str(tmp_path / "out"), small, store=line_writer(folder),
        batch_size=5).collect()}
    sizes = [sum(1 for _ in open(os.path.join(folder, f))) for f in os.listdir(folder)]
    ids = {json.loads(line)["id"] for f in os.listdir(folder) for line in open(os.path.join(folder, f))}
    assert max(sizes) <= 5
    assert len(ids) == w["dim_books"].select("book_id").distinct().count() <= stages["book_points"]


def test_the_full_refresh_publishes_items_and_users(spark, small, tmp_path):
    from shelfrank.plans import refresh
    from shelfrank.sources.tables import Warehouse

    w = Warehouse(spark, small)
    items, users = tmp_path / "items", tmp_path / "users"
    stages = {r.stage: r.rows for r in refresh.full_refresh(
        w["dim_books"], w["fact_cart"], w["fact_sales"], str(tmp_path / "out"), small,
        item_store=line_writer(str(items)), user_store=line_writer(str(users))).collect()}
    sent = [sum(len(f.read_text().splitlines()) for f in store.iterdir()) for store in (items, users)]
    assert sent == [w["dim_books"].select("book_id").distinct().count(), stages["user_embeddings"]]


def test_request_shapes(spark, small, caplog):
    import logging

    from shelfrank.plans import queries as q

    assert q.recommend_top_k_in_category(spark, small, category="no such shelf").count() == 0
    ids = spark.createDataFrame([(1,), (1,), (None,), (10**12,)], "user_id bigint")
    got = q.lookup_user_vectors(spark, small, user_ids=ids).collect()
    assert len({r.user_id for r in got}) == len(got) <= 1
    sales = spark.read.parquet(f"{small}/fact_sales.parquet").drop("order_date")
    with caplog.at_level(logging.WARNING, logger="shelfrank.operators.behaviors"):
        assert bh.sales_behaviors(sales).count() == 0
    assert any("order_date" in r.getMessage() and "fact_sales" in r.getMessage() for r in caplog.records)


def test_coverage_finds_the_lists_once(spark):
    runs = spark.sparkContext.accumulator(0)

    def search(batches):
        runs.add(1)
        yield from batches

    lists = spark.createDataFrame([(1, 1, 5, 0.9), (1, 2, 6, 0.8), (2, 1, 5, 0.7)], "user_id long, rank int, book_id long, score double") \
        .coalesce(1).mapInArrow(search, "user_id long, rank int, book_id long, score double")
    row = rc.recommendation_coverage(lists, spark.range(5, 9).withColumnRenamed("id", "book_id")).first()
    assert (row.users, row.candidates, row.distinct_books, row.top_book_id, row.top_book_share) == (2, 4, 2, 5, 1.0)
    assert runs.value == 1


def test_coverage_without_recommendations(spark):
    empty = spark.createDataFrame([], "user_id bigint, rank int, book_id bigint, score double")
    cands = spark.createDataFrame([(1, [1.0])], VECTORS)
    row = rc.recommendation_coverage(empty, cands).first()
    assert (row.users, row.distinct_books) == (0, 0)
    assert row.candidates is None and row.coverage is None and row.top_book_id is None and row.top_book_share is None


def test_compaction_keeps_rows_and_run_keys(spark, tmp_path):
    root = str(tmp_path / "runs")
    schema = "k bigint, v string"
    for i in range(5):
        vt.append_run(spark.createDataFrame([(i, "x"), (i, "y")], schema), root, f"r{i}")
    assert vt.runs_since_compaction(spark, root) == 5
    assert vt.compact_runs(spark, root, schema) == 10
    assert vt.runs_since_compaction(spark, root) == 1
    assert vt.append_run(spark.createDataFrame([(0, "x")], schema), root, "r0") == (2, False)
    vt.append_run(spark.createDataFrame([(9, "z")], schema), root, "r9")
    got = sorted(tuple(r) for r in vt.read_runs(spark, root, schema).collect())
    assert got == sorted([(i, c) for i in range(5) for c in "xy"] + [(9, "z")])


def test_json_export_files_round_trip(spark, small, tmp_path):
    from shelfrank.plans import queries as q

    folder = str(tmp_path / "responses")
    lines = {r.user_id: json.loads(r.json) for r in q.export_recommendations_json(spark, small, folder).collect()}

    def served():
        name = max(r.value for r in spark.read.text(f"{folder}/current").collect())
        return name, [json.loads(r.value) for r in spark.read.text(f"{folder}/{name}").collect()]

    first, written = served()
    assert {d["user_id"]: d for d in written} == lines
    assert len(written) == len(lines) == spark.read.parquet(f"{small}/dim_users.parquet").count()
    assert all(list(d) == ["user_id", "recommendations"] for d in written)
    assert any(d["recommendations"] == [] for d in written) or all(d["recommendations"] for d in written)
    q.export_recommendations_json(spark, small, folder)
    second, again = served()
    assert second > first and {d["user_id"]: d for d in again} == lines


def test_embed_items_and_item_points_shapes(spark, odd):
    from shelfrank.plans import queries as q

    books = spark.read.parquet(f"{odd}/dim_books.parquet")
    emb = q.embed_items(spark, odd).collect()
    assert len(emb) == books.count() and all(len(r.embedding) == 384 for r in emb)
    points = q.item_points(spark, odd).collect()
    ids = [r.id for r in points]
    assert len(ids) == len(set(ids))
    rows = {}
    for b in books.collect():
        rows.setdefault(b.book_id, []).append((b.title, b.category_name, b.author))
    for p in points:
        assert p.payload.book_id == p.id
        assert (p.payload.title, p.payload.category, p.payload.author) in rows[p.id]
        assert len(p.vector) == 384
