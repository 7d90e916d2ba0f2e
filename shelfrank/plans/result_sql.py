"""Plain-SQL statements of what the jobs in ``queries.py`` return.

Each constant is a DuckDB query over the source tables registered as views
under their own names.  They restate the job definitions in ordinary SQL so
tests can compare the Spark jobs with an independent engine on small data.
Vectors are compared as lists; scores and means use double arithmetic.
"""

# Unit weights of the five actions (view 1, click 2, wishlist 3, cart 5, purchase 10).
_ACTION_WEIGHT = (
    "CASE action WHEN 'view' THEN 1 WHEN 'click' THEN 2 WHEN 'wishlist' THEN 3 "
    "WHEN 'cart' THEN 5 WHEN 'purchase' THEN 10 END"
)

_PAID = "(payment_status IS NULL OR lower(payment_status) IN ('paid', 'completed', 'success'))"

_ORDER_TS = (
    "to_timestamp(CASE WHEN order_date > 1000000000000 THEN order_date // 1000 ELSE order_date END)"
)

_CART_BEHAVIORS = """
SELECT buyer_id AS user_id, book_id, 'cart' AS action, added_at AS "timestamp",
       CAST(coalesce(quantity, 1) AS INTEGER) AS quantity
FROM fact_cart WHERE buyer_id IS NOT NULL AND book_id IS NOT NULL"""

_SALES_BEHAVIORS = f"""
SELECT buyer_id AS user_id, book_id, 'purchase' AS action, {_ORDER_TS} AS "timestamp",
       CAST(coalesce(quantity, 1) AS INTEGER) AS quantity
FROM fact_sales WHERE {_PAID} AND buyer_id IS NOT NULL AND book_id IS NOT NULL"""

_BEHAVIORS = f"{_CART_BEHAVIORS}\nUNION ALL{_SALES_BEHAVIORS}"

_WEIGHTS = f"""
SELECT user_id, book_id, CAST(sum({_ACTION_WEIGHT} * CAST(quantity AS BIGINT)) AS BIGINT) AS weight
FROM ({_BEHAVIORS}) b
GROUP BY user_id, book_id
HAVING sum({_ACTION_WEIGHT} * CAST(quantity AS BIGINT)) > 0"""

_LOG_WEIGHTS = f"""
SELECT user_id, book_id, CAST(sum({_ACTION_WEIGHT} * CAST(coalesce(quantity, 1) AS BIGINT)) AS BIGINT) AS weight
FROM behavior_log WHERE user_id IS NOT NULL AND book_id IS NOT NULL
GROUP BY user_id, book_id
HAVING sum({_ACTION_WEIGHT} * CAST(coalesce(quantity, 1) AS BIGINT)) > 0"""

_CURRENT_VECTORS = """
SELECT book_id, arg_max(embedding, encoded_at) AS embedding
FROM book_vectors WHERE embedding IS NOT NULL AND len(embedding) = 384
GROUP BY book_id"""

_CANDIDATES = f"""
SELECT * FROM ({_CURRENT_VECTORS}) cv WHERE book_id IN (SELECT book_id FROM dim_books)"""


def _profiles(weights: str) -> str:
    return f"""
SELECT user_id, list(m ORDER BY pos)::FLOAT[] AS embedding FROM (
  SELECT user_id, pos, sum(weight * CAST(x AS DOUBLE)) / sum(weight) AS m FROM (
    SELECT w.user_id, w.weight, unnest(cv.embedding) AS x, generate_subscripts(cv.embedding, 1) AS pos
    FROM ({weights}) w JOIN ({_CURRENT_VECTORS}) cv USING (book_id)
  ) e GROUP BY user_id, pos
) p GROUP BY user_id"""


_PROFILES = _profiles(_WEIGHTS)


def _cosine(a: str, b: str) -> str:
    da, db = f"CAST({a} AS DOUBLE[])", f"CAST({b} AS DOUBLE[])"
    na, nb = f"sqrt(list_dot_product({da}, {da}))", f"sqrt(list_dot_product({db}, {db}))"
    return f"CASE WHEN {na} = 0 OR {nb} = 0 THEN 0.0 ELSE list_dot_product({da}, {db}) / ({na} * {nb}) END"


def _top_k(queries: str, q_key: str, items: str, i_key: str, k: int, i_as: str | None = None,
           extra: str = "") -> str:
    i_as = i_as or i_key
    return f"""
SELECT {q_key}, CAST(rank AS INTEGER) AS rank, {i_as}, score FROM (
  SELECT q.{q_key} AS {q_key}, i.{i_key} AS {i_as}, {_cosine('q.embedding', 'i.embedding')} AS score,
         row_number() OVER (PARTITION BY q.{q_key}
                            ORDER BY {_cosine('q.embedding', 'i.embedding')} DESC, i.{i_key}) AS rank
  FROM ({queries}) q, ({items}) i {extra}
) s WHERE rank <= {k}"""


ITEM_TEXT_SQL = """
SELECT book_id, trim(concat_ws(chr(10),
  'Title: ' || coalesce(title, 'None'),
  'Author: ' || coalesce(author, 'None'),
  'Category: ' || coalesce(category_name, 'None'),
  'Seller: ' || coalesce(seller_username, 'None'),
  'Price: ' || coalesce(CAST(price AS VARCHAR), 'None'),
  'Rating: ' || coalesce(CAST(rating_avg AS VARCHAR), 'None'),
  'Purchase count: ' || coalesce(CAST(purchase_count AS VARCHAR), 'None'))) AS text
FROM dim_books"""

EMBED_ITEMS_HASHED_SQL = f"""
SELECT book_id, list_transform(range(384),
         lambda i: CAST(len(list_filter(buckets, lambda b: b = i)) AS FLOAT)) AS embedding
FROM (
  SELECT book_id, list_transform(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}]+'),
           lambda t: CAST(('0x' || substr(md5(t), 1, 8))::UBIGINT % 384 AS BIGINT)) AS buckets
  FROM ({ITEM_TEXT_SQL}) t
) b"""

CART_BEHAVIORS_SQL = _CART_BEHAVIORS
SALES_BEHAVIORS_SQL = _SALES_BEHAVIORS
UNION_BEHAVIORS_SQL = _BEHAVIORS
PAYMENT_STATUS_FILTER_SQL = f"SELECT * FROM fact_sales WHERE {_PAID}"
EPOCH_TO_TIMESTAMP_SQL = f"SELECT order_item_id, order_date, {_ORDER_TS} AS order_ts FROM fact_sales"
ACTION_WEIGHTS_SQL = (
    f"SELECT event_id, action, CAST({_ACTION_WEIGHT} * CAST(coalesce(quantity, 1) AS BIGINT) AS BIGINT) AS weight "
    "FROM behavior_log"
)
WEIGHTS_FROM_BEHAVIOR_LOG_SQL = _LOG_WEIGHTS
USER_ITEM_WEIGHTS_SQL = _WEIGHTS
USER_PROFILE_VECTORS_SQL = _PROFILES
PROFILES_FROM_BEHAVIOR_LOG_SQL = _profiles(_LOG_WEIGHTS)
LOOKUP_USER_VECTORS_SQL = f"SELECT * FROM ({_PROFILES}) p WHERE user_id IN (SELECT user_id FROM dim_users)"

ITEM_INTEREST_TOTALS_SQL = f"""
SELECT book_id, count(*) AS users, CAST(sum(weight) AS BIGINT) AS total_weight
FROM ({_WEIGHTS}) w GROUP BY book_id"""

USERS_TO_REFRESH_SQL = f"""
SELECT user_id, max("timestamp") AS latest, count(*) AS behaviours
FROM ({_BEHAVIORS}) b WHERE "timestamp" > TIMESTAMPTZ '2025-12-01 00:00:00+00'
GROUP BY user_id"""

PAYMENT_STATUS_AUDIT_SQL = f"""
SELECT payment_status, count(*) AS lines, bool_or({_PAID}) AS accepted
FROM fact_sales GROUP BY payment_status"""

RECOMMEND_TOP_K_SQL = _top_k(_PROFILES, "user_id", _CANDIDATES, "book_id", 20)

RECOMMEND_FOR_USERS_SQL = _top_k(
    f"SELECT * FROM ({_PROFILES}) p WHERE user_id IN (SELECT user_id FROM dim_users)",
    "user_id", _CANDIDATES, "book_id", 20)

SCORE_USER_ITEM_PAIRS_SQL = f"""
SELECT q.user_id, i.book_id, {_cosine('q.embedding', 'i.embedding')} AS score
FROM ({_PROFILES}) q, ({_CANDIDATES}) i"""

SIMILAR_ITEMS_SQL = _top_k(_CANDIDATES, "book_id", _CANDIDATES, "book_id", 20, i_as="similar_book_id",
                           extra="WHERE q.book_id <> i.book_id")

AUDIENCE_FOR_BOOKS_SQL = _top_k(_CANDIDATES, "book_id", _PROFILES, "user_id", 20)

RECOMMEND_TOP_K_UNSEEN_SQL = _top_k(
    _PROFILES, "user_id", _CANDIDATES, "book_id", 20,
    extra=f"WHERE NOT EXISTS (SELECT 1 FROM ({_WEIGHTS}) w WHERE w.user_id = q.user_id AND w.book_id = i.book_id)")

_TOP_CATEGORY = """
(SELECT category_name FROM dim_books WHERE category_name IS NOT NULL
 GROUP BY category_name ORDER BY count(*) DESC, category_name LIMIT 1)"""

RECOMMEND_TOP_K_IN_CATEGORY_SQL = _top_k(
    _PROFILES, "user_id",
    f"SELECT * FROM ({_CANDIDATES}) c WHERE book_id IN (SELECT book_id FROM dim_books WHERE category_name = {_TOP_CATEGORY})",
    "book_id", 20)

RECOMMENDATION_RESPONSES_SQL = f"""
SELECT u.user_id,
       coalesce(r.recs, CAST([] AS STRUCT(book_id BIGINT, score DOUBLE)[])) AS recommendations
FROM (SELECT DISTINCT user_id FROM dim_users) u
LEFT JOIN (
  SELECT user_id, list({{'book_id': book_id, 'score': round(score, 4) + 0.0}} ORDER BY rank) AS recs
  FROM ({RECOMMEND_TOP_K_SQL}) t GROUP BY user_id
) r USING (user_id)"""

COLD_START_USERS_SQL = f"""
SELECT u.user_id, CASE WHEN u.user_id IN (SELECT user_id FROM ({_WEIGHTS}) w) THEN 'no_vectors'
                       ELSE 'no_weights' END AS reason
FROM (SELECT DISTINCT user_id FROM dim_users) u
WHERE u.user_id NOT IN (SELECT user_id FROM ({_PROFILES}) p)"""

RECOMMENDATION_COVERAGE_SQL = f"""
WITH t AS ({RECOMMEND_TOP_K_SQL}),
     per_book AS (SELECT book_id, count(DISTINCT user_id) AS n FROM t GROUP BY book_id),
     top AS (SELECT book_id, n FROM per_book ORDER BY n DESC, book_id LIMIT 1),
     s AS (SELECT count(DISTINCT user_id) AS users, count(DISTINCT book_id) AS distinct_books FROM t),
     c AS (SELECT count(*) AS candidates FROM ({_CANDIDATES}) x)
SELECT s.users, CASE WHEN s.users > 0 THEN c.candidates END AS candidates, s.distinct_books,
       CASE WHEN s.users > 0 THEN s.distinct_books / c.candidates END AS coverage,
       CASE WHEN s.users > 0 THEN (SELECT book_id FROM top) END AS top_book_id,
       CASE WHEN s.users > 0 THEN (SELECT n FROM top) / s.users END AS top_book_share
FROM s, c"""

VECTOR_DIMENSION_CHECK_SQL = """
SELECT book_id, encoded_at, CAST(len(embedding) AS INTEGER) AS length,
       CASE WHEN embedding IS NULL THEN 'null' ELSE 'dimension' END AS reason
FROM book_vectors WHERE embedding IS NULL OR len(embedding) <> 384"""

VECTOR_RUN_SUMMARY_SQL = """
SELECT CAST(timezone('UTC', encoded_at) AS DATE) AS run_date,
       count(*) AS rows,
       count(*) FILTER (WHERE embedding IS NOT NULL AND len(embedding) = 384) AS valid,
       count(*) FILTER (WHERE embedding IS NOT NULL AND len(embedding) = 384
                        AND list_bool_and(list_transform(embedding, lambda x: x = 0))) AS zero,
       count(DISTINCT book_id) AS books,
       count(DISTINCT book_id) FILTER (WHERE book_id NOT IN (SELECT book_id FROM dim_books)) AS delisted,
       avg(CASE WHEN embedding IS NOT NULL AND len(embedding) = 384
                THEN sqrt(list_dot_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[]))) END) AS mean_norm
FROM book_vectors GROUP BY 1"""

INCREMENTAL_ITEM_VECTORS_SQL = """
SELECT DISTINCT b.book_id,
       CASE WHEN b.book_id IN (SELECT book_id FROM book_vectors) THEN 'invalid_vector' ELSE 'never_encoded' END AS reason
FROM dim_books b
WHERE b.book_id NOT IN (SELECT book_id FROM book_vectors WHERE embedding IS NOT NULL AND len(embedding) = 384)"""

DELISTED_ITEM_POINTS_SQL = """
SELECT book_id, max(encoded_at) AS encoded_at FROM book_vectors
WHERE embedding IS NOT NULL AND len(embedding) = 384 AND book_id NOT IN (SELECT book_id FROM dim_books)
GROUP BY book_id"""

CATALOGUE_DUPLICATE_IDS_SQL = """
SELECT book_id, count(*) AS rows, count(DISTINCT seller_username) AS sellers
FROM dim_books GROUP BY book_id HAVING count(*) >= 2"""

JOIN_VECTORS_METADATA_SQL = f"""
SELECT cv.book_id, cv.embedding, b.title, b.author, b.category_name, b.seller_username, b.price,
       b.rating_avg, b.purchase_count
FROM ({_CURRENT_VECTORS}) cv JOIN dim_books b USING (book_id)"""

USER_POINTS_SQL = f"""
SELECT user_id AS id, embedding AS vector, {{'user_id': user_id}} AS payload FROM ({_PROFILES}) p"""

UPSERT_ITEM_POINTS_SQL = """
SELECT book_id, arg_max(embedding, encoded_at) AS embedding, max(encoded_at) AS encoded_at
FROM book_vectors WHERE embedding IS NOT NULL AND len(embedding) = 384 GROUP BY book_id"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'dim_books' AS table_name, count(*) AS rows FROM dim_books
UNION ALL SELECT 'dim_users', count(*) FROM dim_users
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fact_cart', count(*) FROM fact_cart
UNION ALL SELECT 'fact_reviews', count(*) FROM fact_reviews
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales"""

# ---------------------------------------------------------------- streaming

STREAM_USER_ITEM_WEIGHTS_SQL = _LOG_WEIGHTS

STREAM_HOURLY_ACTION_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS window_end,
       action, count(*) AS events
FROM behavior_log GROUP BY 1, 2, 3"""

STREAM_DEDUP_EVENTS_SQL = """
SELECT DISTINCT ON (event_id) event_id, user_id, book_id, action, quantity, event_time, ingest_time,
       session_id, context
FROM behavior_log"""

STREAM_TRENDING_BOOKS_SQL = f"""
SELECT window_start, CAST(rank AS INTEGER) AS rank, book_id, weight FROM (
  SELECT window_start, book_id, weight,
         row_number() OVER (PARTITION BY window_start ORDER BY weight DESC, book_id) AS rank
  FROM (
    SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, book_id,
           CAST(sum({_ACTION_WEIGHT} * CAST(coalesce(quantity, 1) AS BIGINT)) AS BIGINT) AS weight
    FROM behavior_log WHERE book_id IS NOT NULL AND {_ACTION_WEIGHT} IS NOT NULL
    GROUP BY 1, 2
  ) t WHERE weight > 0
) r WHERE rank <= 10"""

STREAM_USER_SESSIONS_SQL = """
WITH g AS (
  SELECT user_id, book_id, event_time,
         CASE WHEN lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) IS NULL
                OR event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) >= INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS s
  FROM behavior_log WHERE user_id IS NOT NULL
), n AS (
  SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT user_id, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS events, count(DISTINCT book_id) AS books
FROM n GROUP BY user_id, sid"""

STREAM_PROFILE_UPDATES_SQL = PROFILES_FROM_BEHAVIOR_LOG_SQL

STREAM_RECOMMENDATION_REFRESH_SQL = _top_k(PROFILES_FROM_BEHAVIOR_LOG_SQL, "user_id", _CANDIDATES, "book_id", 20)

INGEST_BEHAVIOR_LOG_SQL = """
SELECT DISTINCT ON (event_id) event_id, user_id, book_id, action, quantity, event_time, ingest_time,
       session_id, context
FROM behavior_log
WHERE user_id IS NOT NULL AND book_id IS NOT NULL
  AND action IN ('view', 'click', 'wishlist', 'cart', 'purchase')
  AND ingest_time >= event_time
  AND (context IS NULL OR (json_valid(context) AND json_type(context::JSON) = 'OBJECT'))"""

INGEST_SALES_INCREMENT_SQL = f"""
SELECT DISTINCT ON (order_item_id) *, {_ORDER_TS} AS order_ts FROM fact_sales"""

# ------------------------------------------------------- refreshes and sinks

_BOOK_POINTS = "(SELECT sum(n * n) FROM (SELECT count(*) AS n FROM dim_books GROUP BY book_id) c)"

REFRESH_ITEM_VECTORS_SQL = f"""
SELECT 'book_embeddings' AS stage, CAST(count(*) AS BIGINT) AS rows FROM dim_books
UNION ALL SELECT 'book_points', CAST({_BOOK_POINTS} AS BIGINT)"""

REFRESH_USER_PROFILES_SQL = f"""
SELECT 'user_book_weights' AS stage, CAST(count(*) AS BIGINT) AS rows FROM ({_WEIGHTS}) w
UNION ALL SELECT 'user_embeddings', CAST(count(*) AS BIGINT) FROM ({_PROFILES}) p
UNION ALL SELECT 'user_points', CAST(count(*) AS BIGINT) FROM ({_PROFILES}) p"""

_FULL_REFRESH_USERS = f"""
(SELECT count(DISTINCT user_id) FROM ({_WEIGHTS}) w WHERE book_id IN (SELECT book_id FROM dim_books))"""

FULL_REFRESH_SQL = f"""
{REFRESH_ITEM_VECTORS_SQL}
UNION ALL SELECT 'user_book_weights', CAST(count(*) AS BIGINT) FROM ({_WEIGHTS}) w
UNION ALL SELECT 'user_embeddings', CAST({_FULL_REFRESH_USERS} AS BIGINT)
UNION ALL SELECT 'user_points', CAST({_FULL_REFRESH_USERS} AS BIGINT)"""

_TO_ENCODE = f"""
(SELECT DISTINCT book_id FROM dim_books
 WHERE book_id NOT IN (SELECT book_id FROM book_vectors WHERE embedding IS NOT NULL AND len(embedding) = 384))"""

REFRESH_ITEM_VECTORS_INCREMENTAL_SQL = f"""
SELECT 'encoded' AS stage, CAST(count(*) AS BIGINT) AS rows FROM dim_books WHERE book_id IN {_TO_ENCODE}
UNION ALL SELECT 'book_points', CAST(coalesce((SELECT sum(n * n) FROM (
  SELECT count(*) AS n FROM dim_books WHERE book_id IN {_TO_ENCODE} GROUP BY book_id) c), 0) AS BIGINT)"""

EXPORT_POINTS_BATCHED_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows_sent FROM ({_CANDIDATES}) c"""

EXPORT_USER_POINTS_BATCHED_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows_sent FROM ({_PROFILES}) p"""

_CUTOFF = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"

_EARLY_WEIGHTS = f"""
SELECT user_id, book_id, CAST(sum({_ACTION_WEIGHT} * CAST(quantity AS BIGINT)) AS BIGINT) AS weight
FROM ({_BEHAVIORS}) b WHERE "timestamp" IS NULL OR "timestamp" <= {_CUTOFF}
GROUP BY user_id, book_id
HAVING sum({_ACTION_WEIGHT} * CAST(quantity AS BIGINT)) > 0"""

_EARLY_PROFILES = _profiles(_EARLY_WEIGHTS)

UPSERT_USER_POINTS_SQL = f"""
SELECT user_id, embedding, 'new' AS source FROM ({_PROFILES}) n
UNION ALL
SELECT user_id, embedding, 'kept' FROM ({_EARLY_PROFILES}) o
WHERE user_id NOT IN (SELECT user_id FROM ({_PROFILES}) n2)"""

PROFILE_DRIFT_SQL = f"""
SELECT coalesce(o.user_id, n.user_id) AS user_id,
       CASE WHEN o.user_id IS NOT NULL AND n.user_id IS NOT NULL THEN 'both'
            WHEN n.user_id IS NOT NULL THEN 'new' ELSE 'lost' END AS status,
       CASE WHEN o.user_id IS NOT NULL AND n.user_id IS NOT NULL
            THEN 1.0 - ({_cosine('o.embedding', 'n.embedding')}) END AS drift
FROM ({_EARLY_PROFILES}) o FULL OUTER JOIN ({_PROFILES}) n ON o.user_id = n.user_id"""

INCREMENTAL_USER_PROFILES_SQL = _PROFILES

EXPORT_RECOMMENDATIONS_JSON_SQL = f"""
SELECT user_id, CAST(to_json({{'user_id': user_id, 'recommendations': recommendations}}) AS VARCHAR) AS json
FROM ({RECOMMENDATION_RESPONSES_SQL}) r"""

_BOOK_CATEGORIES = "SELECT book_id, min(category_name) AS category_name FROM dim_books GROUP BY book_id"

RECOMMEND_TOP_K_DIVERSE_SQL = f"""
WITH s AS (
  SELECT p.user_id, p.book_id, p.score, c.category_name,
         row_number() OVER (PARTITION BY p.user_id, c.category_name ORDER BY p.score DESC, p.book_id) AS place
  FROM ({SCORE_USER_ITEM_PAIRS_SQL}) p JOIN ({_BOOK_CATEGORIES}) c USING (book_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, book_id) AS rank FROM s WHERE place <= 3)
SELECT user_id, CAST(rank AS INTEGER) AS rank, book_id, category_name, score FROM r WHERE rank <= 20"""

SELLER_RECOMMENDATION_SHARE_SQL = f"""
WITH t AS ({RECOMMEND_TOP_K_SQL}),
     o AS (SELECT DISTINCT book_id, seller_username FROM dim_books WHERE seller_username IS NOT NULL),
     s AS (SELECT o.*, 1.0::DOUBLE / count(*) OVER (PARTITION BY book_id) AS part FROM o)
SELECT s.seller_username, coalesce(sum(s.part) FILTER (WHERE t.user_id IS NOT NULL), 0) AS slots,
       coalesce(sum(s.part) FILTER (WHERE t.user_id IS NOT NULL), 0) / nullif((SELECT count(*) FROM t), 0) AS share,
       count(DISTINCT t.user_id) AS users
FROM s LEFT JOIN t USING (book_id) GROUP BY s.seller_username"""

REVIEW_SCORE_TRENDS_SQL = """
WITH r AS (SELECT DISTINCT ON (book_id, snapshot_date) * FROM fact_reviews),
     b AS (SELECT *, lag(total_reviews_at_snapshot) OVER (PARTITION BY book_id ORDER BY snapshot_date) AS before FROM r),
     k AS (SELECT * FROM b WHERE coalesce(total_reviews_at_snapshot >= before, true)
                             AND score IS NOT NULL AND NOT isnan(score))
SELECT book_id, snapshot_date, score,
       score - lag(score) OVER (PARTITION BY book_id ORDER BY snapshot_date) AS score_change,
       snapshot_date = max(snapshot_date) OVER (PARTITION BY book_id) AS is_latest
FROM k"""

PURCHASE_SOURCES_SQL = f"""
WITH v AS (
  SELECT DISTINCT ON (event_id) event_id, user_id, book_id, event_time,
         CASE WHEN json_valid(context) AND json_type(context, '$.ref') = 'VARCHAR'
              THEN json_extract_string(context, '$.ref') ELSE 'unknown' END AS source
  FROM behavior_log WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND action IN ('view', 'click')),
p AS (
  SELECT DISTINCT ON (order_item_id) order_item_id, buyer_id, book_id, {_ORDER_TS} AS bought_at, line_total
  FROM fact_sales WHERE {_PAID} AND buyer_id IS NOT NULL AND book_id IS NOT NULL AND order_date IS NOT NULL
                    AND coalesce(quantity, 1) > 0),
c AS (
  SELECT p.order_item_id, any_value(p.line_total) AS line_total,
         coalesce(arg_max(v.source, (v.event_time, v.event_id)), 'none') AS source
  FROM p LEFT JOIN v ON v.user_id = p.buyer_id AND v.book_id = p.book_id AND v.event_time <= p.bought_at
  GROUP BY p.order_item_id)
SELECT source, CAST(sum(visit) AS BIGINT) AS visits, CAST(sum(1 - visit) AS BIGINT) AS purchases,
       coalesce(sum(line_total), 0)::DOUBLE AS revenue
FROM (SELECT source, 1 AS visit, NULL::DOUBLE AS line_total FROM v UNION ALL SELECT source, 0, line_total FROM c) x
GROUP BY source"""

_BACKTEST_DAY = "TIMESTAMPTZ '2025-10-01 00:00:00+00'"
_PAST_WEIGHTS = _WEIGHTS.replace(") b", f") b WHERE \"timestamp\" <= {_BACKTEST_DAY}")

RECOMMENDATION_BACKTEST_SQL = f"""
WITH cand AS ({_CANDIDATES}), past AS ({_PAST_WEIGHTS}), prof AS ({_profiles(_PAST_WEIGHTS)}),
rel AS (
  SELECT DISTINCT user_id, book_id FROM ({_SALES_BEHAVIORS}) s
  WHERE "timestamp" > {_BACKTEST_DAY} AND quantity > 0
    AND book_id IN (SELECT book_id FROM cand) AND user_id IN (SELECT user_id FROM prof)),
shown AS (
  SELECT 'profile' AS method, user_id, rank, book_id
  FROM ({_top_k("SELECT * FROM prof", "user_id", "SELECT * FROM cand", "book_id", 20)}) t
  UNION ALL
  SELECT 'popular', u.user_id, p.rank, p.book_id FROM (SELECT DISTINCT user_id FROM rel) u, (
    SELECT book_id, row_number() OVER (ORDER BY coalesce(sum(weight), 0) DESC, book_id) AS rank
    FROM cand LEFT JOIN past USING (book_id) GROUP BY book_id) p WHERE p.rank <= 20),
each_user AS (
  SELECT m.method, rel.user_id, count(*) AS n, count(shown.rank) AS found, min(shown.rank) AS first
  FROM (VALUES ('profile'), ('popular')) m(method), rel
  LEFT JOIN shown ON shown.method = m.method AND shown.user_id = rel.user_id AND shown.book_id = rel.book_id
  GROUP BY m.method, rel.user_id)
SELECT m.method, count(user_id) AS users, avg(CASE WHEN found > 0 THEN 1.0 ELSE 0.0 END) FILTER (WHERE n > 0) AS hit_rate,
       avg(found / n) AS recall, avg(coalesce(1.0 / first, 0)) FILTER (WHERE n > 0) AS mrr
FROM (VALUES ('profile'), ('popular')) m(method) LEFT JOIN each_user USING (method) GROUP BY m.method"""

ALSO_CHOSEN_BOOKS_SQL = f"""
WITH w AS (SELECT user_id, book_id, CAST(weight AS DOUBLE) AS weight FROM ({_WEIGHTS}) x
           WHERE book_id IN (SELECT book_id FROM dim_books)),
n AS (SELECT book_id, sqrt(sum(weight * weight)) AS norm FROM w GROUP BY book_id),
s AS (SELECT a.book_id, b.book_id AS other_book_id, sum(a.weight * b.weight) AS dot, count(*) AS shared_users
      FROM w a JOIN w b ON a.user_id = b.user_id AND a.book_id <> b.book_id GROUP BY a.book_id, b.book_id),
r AS (SELECT s.book_id, s.other_book_id, least(1.0, dot / (na.norm * nb.norm)) AS score, shared_users
      FROM s JOIN n na ON na.book_id = s.book_id JOIN n nb ON nb.book_id = s.other_book_id)
SELECT book_id, CAST(rank AS INTEGER) AS rank, other_book_id, score, shared_users FROM (
  SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY round(score, 9) DESC, other_book_id) AS rank FROM r) t
WHERE rank <= 20"""

RECOMMENDATION_REASONS_SQL = f"""
WITH h AS (SELECT w.user_id, w.book_id, w.weight, CAST(c.embedding AS DOUBLE[]) AS v
           FROM ({_WEIGHTS}) w JOIN ({_CURRENT_VECTORS}) c USING (book_id)),
p AS (SELECT user_id, sqrt(list_dot_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[]))) AS norm
      FROM ({_PROFILES}) q),
t AS (SELECT user_id, sum(weight) AS total FROM h GROUP BY user_id),
r AS (SELECT x.user_id, x.rank, x.book_id, CAST(c.embedding AS DOUBLE[]) AS v
      FROM ({RECOMMEND_TOP_K_SQL}) x JOIN ({_CURRENT_VECTORS}) c USING (book_id)),
s AS (SELECT r.user_id, r.rank, r.book_id, h.book_id AS reason_book_id,
             CASE WHEN p.norm = 0 OR list_dot_product(r.v, r.v) = 0 THEN 0.0
                  ELSE h.weight * list_dot_product(h.v, r.v) / (t.total * p.norm * sqrt(list_dot_product(r.v, r.v))) END
               AS contribution
      FROM r JOIN h USING (user_id) JOIN p USING (user_id) JOIN t USING (user_id))
SELECT user_id, rank, book_id, CAST(reason AS INTEGER) AS reason, reason_book_id, contribution FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, rank ORDER BY round(contribution, 9) DESC, reason_book_id) AS reason
  FROM s) y WHERE reason <= 3"""

_RATED = """
SELECT user_id, book_id, 5 * (stars - 3) AS w FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, book_id ORDER BY reviewed_at DESC, review_id DESC) AS age
  FROM user_reviews WHERE user_id IS NOT NULL AND book_id IS NOT NULL) r
WHERE age = 1 AND stars BETWEEN 1 AND 5"""

USER_PROFILES_WITH_RATINGS_SQL = _profiles(f"""
SELECT user_id, book_id, sum(w) AS weight FROM (
  SELECT user_id, book_id, {_ACTION_WEIGHT} * quantity AS w FROM ({_BEHAVIORS}) b UNION ALL {_RATED}) a
GROUP BY user_id, book_id HAVING sum(w) > 0""")

# The weight of an action under each of the three maps compared.
_TRIALS = {
    "standard": _ACTION_WEIGHT,
    "equal": "CASE WHEN action IN ('view', 'click', 'wishlist', 'cart', 'purchase') THEN 1 END",
    "purchases": "CASE WHEN action = 'purchase' THEN 1 END",
}


def _trial_profiles(weight: str) -> str:
    return _profiles(f"""
SELECT user_id, book_id, sum({weight} * coalesce(quantity, 1)) AS weight
FROM behavior_log WHERE event_time <= {_BACKTEST_DAY} AND user_id IS NOT NULL AND book_id IS NOT NULL
GROUP BY user_id, book_id HAVING sum({weight} * coalesce(quantity, 1)) > 0""")


def _trial_lists(name: str) -> str:
    best = _top_k(f"SELECT * FROM p_{name}", "user_id", "SELECT * FROM cand", "book_id", 20)
    return f"SELECT '{name}' AS name, user_id, rank, book_id FROM ({best}) t"


ACTION_WEIGHT_TRIALS_SQL = f"""
WITH cand AS ({_CANDIDATES}),
{", ".join(f"p_{name} AS ({_trial_profiles(weight)})" for name, weight in _TRIALS.items())},
rel AS (
  SELECT DISTINCT user_id, book_id FROM behavior_log
  WHERE event_time > {_BACKTEST_DAY} AND action = 'purchase' AND coalesce(quantity, 1) > 0
    AND book_id IN (SELECT book_id FROM cand)
    AND user_id IN ({" UNION ALL ".join(f"SELECT user_id FROM p_{name}" for name in _TRIALS)})),
shown AS ({" UNION ALL ".join(_trial_lists(name) for name in _TRIALS)}),
each_user AS (
  SELECT m.name, rel.user_id, count(*) AS n, count(shown.rank) AS found, min(shown.rank) AS first
  FROM (VALUES ('standard'), ('equal'), ('purchases')) m(name), rel
  LEFT JOIN shown ON shown.name = m.name AND shown.user_id = rel.user_id AND shown.book_id = rel.book_id
  GROUP BY m.name, rel.user_id)
SELECT m.name, count(user_id) AS users, avg(CASE WHEN found > 0 THEN 1.0 ELSE 0.0 END) FILTER (WHERE n > 0) AS hit_rate,
       avg(found / n) AS recall, avg(coalesce(1.0 / first, 0)) FILTER (WHERE n > 0) AS mrr
FROM (VALUES ('standard'), ('equal'), ('purchases')) m(name) LEFT JOIN each_user USING (name) GROUP BY m.name"""
