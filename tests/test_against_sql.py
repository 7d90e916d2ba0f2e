"""Jobs compared with the plain-SQL statement of their result (DuckDB)."""

import pytest

from helpers import assert_same, duck
from shelfrank.plans import learning
from shelfrank.plans import queries as q
from shelfrank.plans import reports
from shelfrank.plans import result_sql as ref

CASES = [
    ("item_text", q.item_text_rows, ref.ITEM_TEXT_SQL, ["book_id", "text"], None),
    ("embed_items_hashed", q.embed_items_hashed, ref.EMBED_ITEMS_HASHED_SQL, None, None),
    ("cart_behaviors", q.cart_behaviors, ref.CART_BEHAVIORS_SQL, None, None),
    ("sales_behaviors", q.sales_behaviors, ref.SALES_BEHAVIORS_SQL, None, None),
    ("union_behaviors", q.union_behaviors, ref.UNION_BEHAVIORS_SQL, None, None),
    ("payment_status_filter", q.payment_status_filter, ref.PAYMENT_STATUS_FILTER_SQL, None, None),
    ("epoch_to_timestamp", q.epoch_to_timestamp, ref.EPOCH_TO_TIMESTAMP_SQL, None, None),
    ("action_weights", q.action_weights, ref.ACTION_WEIGHTS_SQL, None, None),
    ("weights_from_behavior_log", q.weights_from_behavior_log, ref.WEIGHTS_FROM_BEHAVIOR_LOG_SQL,
     None, ["user_id", "book_id"]),
    ("user_item_weights", q.user_item_weights, ref.USER_ITEM_WEIGHTS_SQL, None, ["user_id", "book_id"]),
    ("user_profile_vectors", q.user_profile_vectors, ref.USER_PROFILE_VECTORS_SQL, None, ["user_id"]),
    ("profiles_from_behavior_log", q.profiles_from_behavior_log, ref.PROFILES_FROM_BEHAVIOR_LOG_SQL,
     None, ["user_id"]),
    ("lookup_user_vectors", q.lookup_user_vectors, ref.LOOKUP_USER_VECTORS_SQL, None, ["user_id"]),
    ("item_interest_totals", q.item_interest_totals, ref.ITEM_INTEREST_TOTALS_SQL, None, ["book_id"]),
    ("users_to_refresh", q.users_to_refresh, ref.USERS_TO_REFRESH_SQL, None, ["user_id"]),
    ("payment_status_audit", q.payment_status_audit, ref.PAYMENT_STATUS_AUDIT_SQL, None, None),
    ("recommend_top_k", q.recommend_top_k, ref.RECOMMEND_TOP_K_SQL, None, ["user_id", "rank"]),
    ("recommend_for_users", q.recommend_for_users, ref.RECOMMEND_FOR_USERS_SQL, None, ["user_id", "rank"]),
    ("score_user_item_pairs", q.score_user_item_pairs, ref.SCORE_USER_ITEM_PAIRS_SQL, None,
     ["user_id", "book_id"]),
    ("similar_items", q.similar_items, ref.SIMILAR_ITEMS_SQL, None, ["book_id", "rank"]),
    ("audience_for_books", q.audience_for_books, ref.AUDIENCE_FOR_BOOKS_SQL, None, ["book_id", "rank"]),
    ("recommend_top_k_unseen", q.recommend_top_k_unseen, ref.RECOMMEND_TOP_K_UNSEEN_SQL, None,
     ["user_id", "rank"]),
    ("recommend_top_k_in_category", q.recommend_top_k_in_category, ref.RECOMMEND_TOP_K_IN_CATEGORY_SQL,
     None, ["user_id", "rank"]),
    ("recommendation_responses", q.recommendation_responses, ref.RECOMMENDATION_RESPONSES_SQL, None,
     ["user_id"]),
    ("cold_start_users", q.cold_start_users, ref.COLD_START_USERS_SQL, None, ["user_id"]),
    ("recommendation_coverage", q.recommendation_coverage, ref.RECOMMENDATION_COVERAGE_SQL, None, None),
    ("vector_dimension_check", q.vector_dimension_check, ref.VECTOR_DIMENSION_CHECK_SQL, None, None),
    ("vector_run_summary", q.vector_run_summary, ref.VECTOR_RUN_SUMMARY_SQL, None, ["run_date"]),
    ("incremental_item_vectors", q.incremental_item_vectors, ref.INCREMENTAL_ITEM_VECTORS_SQL, None,
     ["book_id"]),
    ("delisted_item_points", q.delisted_item_points, ref.DELISTED_ITEM_POINTS_SQL, None, ["book_id"]),
    ("catalogue_duplicate_ids", q.catalogue_duplicate_ids, ref.CATALOGUE_DUPLICATE_IDS_SQL, None,
     ["book_id"]),
    ("join_vectors_metadata", q.join_vectors_metadata, ref.JOIN_VECTORS_METADATA_SQL, None, None),
    ("user_points", q.user_points, ref.USER_POINTS_SQL, None, ["id"]),
    ("upsert_item_points", q.upsert_item_points, ref.UPSERT_ITEM_POINTS_SQL, None, ["book_id"]),
    ("table_row_counts", q.table_row_counts_query, ref.TABLE_ROW_COUNTS_SQL, None, ["table_name"]),
    ("stream_user_item_weights", q.stream_user_item_weights, ref.STREAM_USER_ITEM_WEIGHTS_SQL, None,
     ["user_id", "book_id"]),
    ("stream_hourly_action_counts", q.stream_hourly_action_counts, ref.STREAM_HOURLY_ACTION_COUNTS_SQL, None,
     ["window_start", "action"]),
    ("stream_dedup_events", q.stream_dedup_events, ref.STREAM_DEDUP_EVENTS_SQL, None, ["event_id"]),
    ("stream_trending_books", q.stream_trending_books, ref.STREAM_TRENDING_BOOKS_SQL, None,
     ["window_start", "rank"]),
    ("stream_user_sessions", q.stream_user_sessions, ref.STREAM_USER_SESSIONS_SQL, None,
     ["user_id", "session_start"]),
    ("stream_profile_updates", q.stream_profile_updates, ref.STREAM_PROFILE_UPDATES_SQL, None, ["user_id"]),
    ("stream_recommendation_refresh", q.stream_recommendation_refresh, ref.STREAM_RECOMMENDATION_REFRESH_SQL,
     None, ["user_id", "rank"]),
    ("ingest_behavior_log", q.ingest_behavior_log, ref.INGEST_BEHAVIOR_LOG_SQL, None, ["event_id"]),
    ("ingest_sales_increment", q.ingest_sales_increment, ref.INGEST_SALES_INCREMENT_SQL, None,
     ["order_item_id"]),
    ("refresh_item_vectors", q.refresh_item_vectors, ref.REFRESH_ITEM_VECTORS_SQL, None, ["stage"]),
    ("refresh_user_profiles", q.refresh_user_profiles, ref.REFRESH_USER_PROFILES_SQL, None, ["stage"]),
    ("full_refresh", q.full_refresh, ref.FULL_REFRESH_SQL, None, ["stage"]),
    ("refresh_item_vectors_incremental", q.refresh_item_vectors_incremental,
     ref.REFRESH_ITEM_VECTORS_INCREMENTAL_SQL, None, ["stage"]),
    ("export_points_batched", q.export_points_batched, ref.EXPORT_POINTS_BATCHED_SQL, None, None),
    ("export_user_points_batched", q.export_user_points_batched, ref.EXPORT_USER_POINTS_BATCHED_SQL, None, None),
    ("upsert_user_points", q.upsert_user_points, ref.UPSERT_USER_POINTS_SQL, None, ["user_id"]),
    ("profile_drift", q.profile_drift, ref.PROFILE_DRIFT_SQL, None, ["user_id"]),
    ("incremental_user_profiles", q.incremental_user_profiles, ref.INCREMENTAL_USER_PROFILES_SQL, None,
     ["user_id"]),
    ("export_recommendations_json", q.export_recommendations_json, ref.EXPORT_RECOMMENDATIONS_JSON_SQL, None,
     ["user_id"]),
    ("recommend_top_k_diverse", reports.recommend_top_k_diverse, ref.RECOMMEND_TOP_K_DIVERSE_SQL, None,
     ["user_id", "rank"]),
    ("seller_recommendation_share", reports.seller_recommendation_share, ref.SELLER_RECOMMENDATION_SHARE_SQL, None,
     ["seller_username"]),
    ("review_score_trends", reports.review_score_trends, ref.REVIEW_SCORE_TRENDS_SQL, None,
     ["book_id", "snapshot_date"]),
    ("purchase_sources", reports.purchase_sources, ref.PURCHASE_SOURCES_SQL, None, ["source"]),
    ("recommendation_backtest", reports.recommendation_backtest, ref.RECOMMENDATION_BACKTEST_SQL, None, ["method"]),
    ("user_profiles_with_ratings", learning.user_profiles_with_ratings, ref.USER_PROFILES_WITH_RATINGS_SQL, None,
     ["user_id"]),
    ("action_weight_trials", learning.action_weight_trials, ref.ACTION_WEIGHT_TRIALS_SQL, None, ["name"]),
]


@pytest.mark.parametrize("name,job,sql,_cols,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, request, which, name, job, sql, _cols, key):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base, sql), key=key)
