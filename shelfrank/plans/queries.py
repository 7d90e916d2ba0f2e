"""Ready-to-run jobs over a warehouse folder.

Each function takes a session and the folder holding the source tables
(``<base>/<table>.parquet``) and returns the job's result as a DataFrame.
Jobs that write (tables, collections, exports) write under a fresh folder
inside the session's shared ``spark.checkpoint.dir`` and return what they
wrote or counted.
"""

from __future__ import annotations

import datetime
import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.config import DEFAULT_TOP_K, MAX_TOP_K, MIN_TOP_K, VECTOR_DIM
from shelfrank.functions import scalars
from shelfrank.functions.text import item_text
from shelfrank.operators import behaviors as bh
from shelfrank.operators import recommend as rc
from shelfrank.operators import vectors as vx
from shelfrank.operators.profiles import user_profiles
from shelfrank.operators.similarity import check_k
from shelfrank.sources.checkpoints import materialize
from shelfrank.sources.tables import Warehouse, source_schema_check, table_row_counts


# ------------------------------------------------------------------ helpers


def weights_of(w: Warehouse) -> DataFrame:
    return bh.user_item_weights(w["fact_cart"], w["fact_sales"])


def profiles_of(w: Warehouse, weights: DataFrame | None = None) -> DataFrame:
    weights = weights_of(w) if weights is None else weights
    return user_profiles(weights, vx.current_vectors(w["book_vectors"]))


def _profiles_of_users(w: Warehouse, user_ids) -> DataFrame:
    """Profiles of the requested users only (default: every known user), built from their own weights."""
    ids = rc.requested_ids(w.spark, w["dim_users"].select("user_id") if user_ids is None else user_ids)
    return profiles_of(w, weights_of(w).join(ids, "user_id", "left_semi"))


def _kept(rows: DataFrame, output: str | None) -> DataFrame:
    """``rows``; with ``output``, they first replace the table at that location."""
    if output is None:
        return rows
    from shelfrank.sources import versioned as vt

    vt.commit(rows, output)
    return vt.read_current(rows.sparkSession, output)


def candidates_of(w: Warehouse) -> DataFrame:
    return vx.candidate_vectors(w["book_vectors"], w["dim_books"])


# ------------------------------------------------------------- text, vectors


def item_text_rows(spark: SparkSession, base: str) -> DataFrame:
    """Each catalogue row as the seven-line text the encoder reads."""
    books = Warehouse(spark, base)["dim_books"]
    return books.select(F.col("book_id").cast("long"), item_text(dict(books.dtypes)).alias("text"))


def embed_items_hashed(spark: SparkSession, base: str) -> DataFrame:
    """Each catalogue row's item text as 384 hashed token counts."""
    from shelfrank.plans.refresh import encode_catalogue

    return encode_catalogue(Warehouse(spark, base)["dim_books"])


# --------------------------------------------------------------- behaviours


def cart_behaviors(spark: SparkSession, base: str) -> DataFrame:
    """Cart rows as cart behaviours."""
    return bh.cart_behaviors(Warehouse(spark, base)["fact_cart"])


def sales_behaviors(spark: SparkSession, base: str) -> DataFrame:
    """Accepted sales lines as purchase behaviours."""
    return bh.sales_behaviors(Warehouse(spark, base)["fact_sales"])


def payment_status_filter(spark: SparkSession, base: str) -> DataFrame:
    """Sales lines whose payment status counts as paid."""
    return bh.payment_status_filter(Warehouse(spark, base)["fact_sales"])


def epoch_to_timestamp(spark: SparkSession, base: str) -> DataFrame:
    """Each sales line's epoch order date read as a timestamp."""
    sales = Warehouse(spark, base)["fact_sales"]
    return sales.select("order_item_id", "order_date",
                        scalars.epoch_to_timestamp("order_date").alias("order_ts"))


def union_behaviors(spark: SparkSession, base: str) -> DataFrame:
    """Cart and purchase behaviours in one relation."""
    w = Warehouse(spark, base)
    return bh.fact_behaviors(w["fact_cart"], w["fact_sales"])


def action_weights(spark: SparkSession, base: str) -> DataFrame:
    """Each raw behaviour event with its weight."""
    return bh.action_weights(Warehouse(spark, base)["behavior_log"])


def weights_from_behavior_log(spark: SparkSession, base: str) -> DataFrame:
    """Interaction weights from the raw behaviour log."""
    return bh.weights_from_behavior_log(Warehouse(spark, base)["behavior_log"])


def user_item_weights(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Interaction weights from cart and paid sales; with ``output``, they replace the table there."""
    return _kept(weights_of(Warehouse(spark, base)), output)


def users_to_refresh(spark: SparkSession, base: str, cutoff: str = "2025-12-01 00:00:00") -> DataFrame:
    """Users with behaviour after the cutoff."""
    w = Warehouse(spark, base)
    return bh.users_to_refresh(bh.fact_behaviors(w["fact_cart"], w["fact_sales"]), cutoff)


def item_interest_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per book: users weighing it and their total weight."""
    return bh.item_interest_totals(weights_of(Warehouse(spark, base)))


def payment_status_audit(spark: SparkSession, base: str) -> DataFrame:
    """Lines per raw payment status and whether each counts."""
    return bh.payment_status_audit(Warehouse(spark, base)["fact_sales"])


# ---------------------------------------------------------------- profiles


def user_profile_vectors(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Weighted mean of item vectors per user; with ``output``, they replace the table there."""
    return _kept(profiles_of(Warehouse(spark, base)), output)


def profiles_from_behavior_log(spark: SparkSession, base: str) -> DataFrame:
    """Profiles weighted by the raw behaviour log."""
    w = Warehouse(spark, base)
    return profiles_of(w, bh.weights_from_behavior_log(w["behavior_log"]))


def lookup_user_vectors(spark: SparkSession, base: str, user_ids=None, collection: str | None = None) -> DataFrame:
    """Profiles of requested users (default: every known user).

    With the location of a refresh's user ``collection``, they are read from there: only the
    buckets of these users, and no profile is computed.  Otherwise they are built from the facts."""
    w = Warehouse(spark, base)
    if collection is not None:
        from shelfrank.sources import versioned as vt

        ids = rc.requested_ids(spark, w["dim_users"].select("user_id") if user_ids is None else user_ids)
        stored = vt.read_keys(ids.withColumnRenamed("user_id", "id"), collection)
        if stored is None:
            raise ValueError(f"no user collection at {collection}")
        return stored.select(F.col("id").alias("user_id"), F.col("vector").alias("embedding"))
    return _profiles_of_users(w, user_ids)


# ---------------------------------------------------------- recommendations


def recommend_top_k(spark: SparkSession, base: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Every profiled user's k best catalogue books."""
    w = Warehouse(spark, base)
    return rc.recommend_top_k(profiles_of(w), candidates_of(w), k)


def score_user_item_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Cosine of every profile with every candidate book."""
    w = Warehouse(spark, base)
    return rc.score_user_item_pairs(profiles_of(w), candidates_of(w))


def recommend_for_users(spark: SparkSession, base: str, user_ids=None, top_k: int | None = None) -> DataFrame:
    """The per-request service for a list of users (default: every known user)."""
    w = Warehouse(spark, base)
    k = check_k(top_k, DEFAULT_TOP_K, MIN_TOP_K, MAX_TOP_K)
    return rc.recommend_top_k(_profiles_of_users(w, user_ids), candidates_of(w), k)


def recommend_top_k_unseen(spark: SparkSession, base: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Top-k leaving out books the user already carted or bought."""
    w = Warehouse(spark, base)
    weights = weights_of(w)
    return rc.recommend_top_k_unseen(profiles_of(w, weights), candidates_of(w), weights, k)


def recommend_top_k_in_category(spark: SparkSession, base: str, category: str | None = None,
                                k: int = DEFAULT_TOP_K) -> DataFrame:
    """Top-k restricted to one category (default: the category with most catalogue rows)."""
    w = Warehouse(spark, base)
    books = w["dim_books"]
    if category is None:
        top = (books.where(F.col("category_name").isNotNull()).groupBy("category_name").count()
               .orderBy(F.col("count").desc(), F.col("category_name")).first())
        category = top["category_name"] if top else ""
    cands = rc.candidates_in_category(candidates_of(w), books, category)
    return rc.recommend_top_k(profiles_of(w), cands, k)


def similar_items(spark: SparkSession, base: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Each catalogue book's k most similar other books."""
    return rc.similar_items(candidates_of(Warehouse(spark, base)), k)


def audience_for_books(spark: SparkSession, base: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Each catalogue book's k closest user profiles."""
    w = Warehouse(spark, base)
    return rc.audience_for_books(candidates_of(w), profiles_of(w), k)


def recommendation_responses(spark: SparkSession, base: str) -> DataFrame:
    """One nested response per known user."""
    w = Warehouse(spark, base)
    return rc.recommendation_responses(w["dim_users"], rc.recommend_top_k(profiles_of(w), candidates_of(w)))


def cold_start_users(spark: SparkSession, base: str) -> DataFrame:
    """Known users without a profile and why."""
    w = Warehouse(spark, base)
    weights = weights_of(w)
    return rc.cold_start_users(w["dim_users"], weights, profiles_of(w, weights))


def recommendation_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue reach and concentration of the top-20 lists."""
    w = Warehouse(spark, base)
    cands = candidates_of(w)
    return rc.recommendation_coverage(rc.recommend_top_k(profiles_of(w), cands), cands)


# ------------------------------------------------------------- vector audits


def vector_dimension_check(spark: SparkSession, base: str, collection: str | None = None,
                           dimension: int = VECTOR_DIM) -> DataFrame:
    """Stored vectors that do not fit the collection's dimension, written to a quarantine table.

    With ``collection`` given, an existing collection of another dimension or
    metric stops the job first.
    """
    from shelfrank.sources import versioned as vt
    from shelfrank.sources.checkpoints import work_dir

    if collection is not None:
        found = vt.describe_collection(spark, collection)
        if found is not None and found != (dimension, "cosine"):
            raise ValueError(f"collection {collection} has dimension {found[0]} and metric {found[1]}")
    rejected = vx.vector_dimension_check(Warehouse(spark, base)["book_vectors"], dimension)
    root = f"{work_dir(spark, 'vector_quarantine')}/rejected"
    vt.commit(rejected, root)
    return vt.read_current(spark, root)


def vector_run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Quality summary per encoder run (UTC day)."""
    w = Warehouse(spark, base)
    return vx.vector_run_summary(w["book_vectors"], w["dim_books"])


def incremental_item_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue books still needing encoding."""
    w = Warehouse(spark, base)
    return vx.incremental_item_vectors(w["dim_books"], w["book_vectors"])


def delisted_item_points(spark: SparkSession, base: str, collection: str | None = None) -> DataFrame:
    """Stored points whose book left the catalogue; they are deleted from the item ``collection``.

    Without its location, a collection is first made from the stored encoder runs."""
    from shelfrank.sources import versioned as vt
    from shelfrank.sources.checkpoints import materialize, work_dir

    w = Warehouse(spark, base)
    if collection is None:
        root = work_dir(spark, "item_collection")
        _replay_runs(spark, w["book_vectors"], root)
        collection = f"{root}/collection"
    delisted = materialize(vx.delisted_item_points(w["book_vectors"], w["dim_books"]))
    vt.delete_keys(delisted.select(F.col("book_id").alias("id")), collection)
    return delisted


def catalogue_duplicate_ids(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue ids on more than one row."""
    return vx.catalogue_duplicate_ids(Warehouse(spark, base)["dim_books"])


def join_vectors_metadata(spark: SparkSession, base: str) -> DataFrame:
    """Current vectors with their catalogue rows."""
    w = Warehouse(spark, base)
    return vx.join_vectors_metadata(w["book_vectors"], w["dim_books"])


def item_points(spark: SparkSession, base: str) -> DataFrame:
    """Points of the item collection."""
    w = Warehouse(spark, base)
    return vx.item_points(w["book_vectors"], w["dim_books"])


def user_points(spark: SparkSession, base: str) -> DataFrame:
    """Points of the user collection."""
    return vx.user_points(profiles_of(Warehouse(spark, base)))


def _replay_runs(spark: SparkSession, vectors: DataFrame, root: str) -> DataFrame:
    """Apply each stored encoder run (UTC day) as an upsert, in time order, to
    a versioned collection at ``root``; rejected rows go to ``root/quarantine``."""
    from shelfrank.sources import versioned as vt

    vt.ensure_collection(spark, f"{root}/collection", VECTOR_DIM)
    vt.commit(vx.vector_dimension_check(vectors), f"{root}/quarantine")
    run_day = F.to_date("encoded_at")
    days = [r[0] for r in vectors.select(run_day.alias("d")).distinct().orderBy("d").collect()]
    for day in days:
        run = vx.latest_valid_vectors(vectors.where(run_day == F.lit(day)))
        vt.upsert(run.select(F.col("book_id").alias("id"), F.col("embedding").alias("vector"), "encoded_at"),
                  f"{root}/collection", dim=VECTOR_DIM)
    return vt.read_current(spark, f"{root}/collection",
                           "id bigint, vector array<float>, encoded_at timestamp")


def upsert_item_points(spark: SparkSession, base: str) -> DataFrame:
    """Item collection after replaying every stored run as an upsert, in time order."""
    from shelfrank.sources.checkpoints import work_dir

    state = _replay_runs(spark, Warehouse(spark, base)["book_vectors"], work_dir(spark, "item_collection"))
    return state.select(F.col("id").alias("book_id"), F.col("vector").alias("embedding"), "encoded_at")


# ------------------------------------------------------------------- audits


def table_row_counts_query(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of the six source tables."""
    return table_row_counts(spark, base)


def source_schema_check_query(spark: SparkSession, base: str) -> DataFrame:
    """Declared against found column types of the six source tables."""
    w = Warehouse(spark, base)
    names = ("dim_books", "dim_users", "dim_date", "fact_cart", "fact_reviews", "fact_sales")
    return source_schema_check({n: w[n] for n in names})


# ------------------------------------------------------------- vector index


# ----------------------------------------------------- refresh jobs and sinks

# Cutoff used by the incremental jobs when none is given.
DEFAULT_CUTOFF = "2025-07-01 00:00:00"


def refresh_item_vectors(spark: SparkSession, base: str, encoder_factory=None, store=None,
                         output: str | None = None) -> DataFrame:
    """Encode the catalogue, store it and publish item points; stage counts.

    Like every refresh here, it keeps its tables under ``output`` and sends its points to ``store``,
    a folder or a factory of writers.  Both are new folders unless given."""
    from shelfrank.plans import refresh
    from shelfrank.sources.checkpoints import work_dir

    w = Warehouse(spark, base)
    output = output or work_dir(spark, "refresh")
    return refresh.refresh_items(w["dim_books"], output, base, encoder_factory, store=store or f"{output}/sent/books")


def refresh_user_profiles(spark: SparkSession, base: str, store=None, output: str | None = None) -> DataFrame:
    """Rebuild weights and profiles from the facts and stored vectors; publish user points."""
    from shelfrank.plans import refresh
    from shelfrank.sources.checkpoints import work_dir

    w = Warehouse(spark, base)
    output = output or work_dir(spark, "refresh")
    return refresh.refresh_users(w["fact_cart"], w["fact_sales"], vx.current_vectors(w["book_vectors"]),
                                 output, base, store=store or f"{output}/sent/users")


def full_refresh(spark: SparkSession, base: str, encoder_factory=None, item_store=None, user_store=None,
                 output: str | None = None) -> DataFrame:
    """The scheduled job: items, then weights and profiles; five stage counts."""
    from shelfrank.plans import refresh
    from shelfrank.sources.checkpoints import work_dir

    w = Warehouse(spark, base)
    output = output or work_dir(spark, "refresh")
    return refresh.full_refresh(w["dim_books"], w["fact_cart"], w["fact_sales"], output, base, encoder_factory,
                                item_store=item_store or f"{output}/sent/books",
                                user_store=user_store or f"{output}/sent/users")


def refresh_item_vectors_incremental(spark: SparkSession, base: str, run_at: str | None = None,
                                     encoder_factory=None, store=None, output: str | None = None) -> DataFrame:
    """Encode only books without a usable stored vector and append them as a new run."""
    from shelfrank.plans import refresh
    from shelfrank.sources.checkpoints import work_dir

    w = Warehouse(spark, base)
    vectors = w["book_vectors"]
    if run_at is None:
        # One day after the latest stored run.
        latest = vectors.agg(F.max("encoded_at")).first()[0] or datetime.datetime(2026, 1, 1)
        run_at = str(latest + datetime.timedelta(days=1))
    output = output or work_dir(spark, "refresh")
    return refresh.refresh_items_incremental(w["dim_books"], vectors, output, base, run_at, encoder_factory,
                                             store=store or f"{output}/sent/books")


def embed_items(spark: SparkSession, base: str, encoder_factory=None) -> DataFrame:
    """Each catalogue row encoded by the sentence encoder, batched on the executors.

    Without the sentence encoder package, the hashed token encoder runs
    through the same batched path as a stand-in.
    """
    from shelfrank.operators import encode

    if encoder_factory is None:
        encoder_factory = (encode.sentence_encoder() if encode.sentence_encoder_available()
                           else encode.hashed_encoder())
    books = Warehouse(spark, base)["dim_books"]
    with_text = books.select(F.col("book_id").cast("long"), item_text(dict(books.dtypes)).alias("_text"))
    return encode.embed_with(with_text, "_text", encoder_factory).select("book_id", "embedding")


def export_points_batched(spark: SparkSession, base: str, store=None, batch_size: int | None = None) -> DataFrame:
    """Send item points to a store in parallel batches (default: files in a new folder); rows sent."""
    from shelfrank.sources.checkpoints import work_dir
    from shelfrank.sources.export import send

    n = send(item_points(spark, base), store or work_dir(spark, "item_points_export"), batch_size)
    return spark.createDataFrame([(n,)], "rows_sent bigint")


def export_user_points_batched(spark: SparkSession, base: str, store=None,
                               batch_size: int | None = None) -> DataFrame:
    """Send user points to a store in parallel batches (default: files in a new folder); rows sent."""
    from shelfrank.sources.checkpoints import work_dir
    from shelfrank.sources.export import send

    n = send(user_points(spark, base), store or work_dir(spark, "user_points_export"), batch_size)
    return spark.createDataFrame([(n,)], "rows_sent bigint")


def export_recommendations_json(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write every known user's response as a JSON line; return the lines.

    Each export goes to a new folder below ``folder``.  The last line of ``current`` beside it, by
    name, is the export to serve, so readers change over at once and never meet half an export."""
    from shelfrank.sources.checkpoints import work_dir

    folder = folder or work_dir(spark, "recommendations_json")
    name = f"{datetime.datetime.now(datetime.timezone.utc):%Y%m%dT%H%M%S%f}"
    rc.responses_as_json(recommendation_responses(spark, base)).select("json").write.text(f"{folder}/{name}")
    spark.createDataFrame([(name,)], "export string").coalesce(1).write.mode("append").text(f"{folder}/current")
    lines = spark.read.text(f"{folder}/{name}").withColumnRenamed("value", "json")
    return lines.select(F.get_json_object("json", "$.user_id").cast("long").alias("user_id"), "json")


def _split_profiles(w: Warehouse, cutoff: str):
    behaviors = bh.fact_behaviors(w["fact_cart"], w["fact_sales"])
    ts = F.col("timestamp")
    early = behaviors.where(ts.isNull() | (ts <= F.lit(cutoff).cast("timestamp")))
    vectors = vx.current_vectors(w["book_vectors"])
    old = user_profiles(bh.interaction_weights(early), vectors)
    new = user_profiles(bh.interaction_weights(behaviors), vectors)
    return old, new


def upsert_user_points(spark: SparkSession, base: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """User collection after an earlier refresh (up to the cutoff) and a later full one."""
    from shelfrank.sources import versioned as vt
    from shelfrank.sources.checkpoints import work_dir

    old, new = _split_profiles(Warehouse(spark, base), cutoff)
    root = work_dir(spark, "user_collection")
    vt.ensure_collection(spark, root, VECTOR_DIM)
    vt.upsert(vx.user_points(old), root, dim=VECTOR_DIM)
    vt.upsert(vx.user_points(new), root, dim=VECTOR_DIM)
    state = vt.read_current(spark, root)
    fresh = new.select("user_id").withColumn("_new", F.lit(True))
    return (state.select(F.col("id").alias("user_id"), F.col("vector").alias("embedding"))
            .join(fresh, "user_id", "left")
            .select("user_id", "embedding",
                    F.when(F.col("_new"), F.lit("new")).otherwise(F.lit("kept")).alias("source")))


def profile_drift(spark: SparkSession, base: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """How far each profile moved since the cutoff: 1 - cosine(old, new)."""
    from shelfrank.operators.drift import profile_drift as drift

    old, new = _split_profiles(Warehouse(spark, base), cutoff)
    return drift(old, new)


def incremental_user_profiles(spark: SparkSession, base: str, cutoff: str = DEFAULT_CUTOFF,
                              root: str | None = None) -> DataFrame:
    """Profiles refreshed from the per-pair sums stored under ``root`` plus newer behaviour.

    A new ``root`` first gets the state up to the cutoff."""
    from shelfrank.operators.drift import incremental_profiles
    from shelfrank.sources import versioned as vt
    from shelfrank.sources.checkpoints import work_dir

    w = Warehouse(spark, base)
    behaviors, vectors = bh.fact_behaviors(w["fact_cart"], w["fact_sales"]), vx.current_vectors(w["book_vectors"])
    root = root or work_dir(spark, "incremental_profiles")
    if vt.latest_version(spark, f"{root}/profiles") is None:
        incremental_profiles(behaviors, vectors, root, cutoff)
    return incremental_profiles(behaviors, vectors, root)


# ---------------------------------------------------------------- streaming


def _log_source(base: str) -> str:
    from shelfrank.sources.tables import table_path
    from shelfrank.streaming.behavior import single_file_glob

    return single_file_glob(table_path(base, "behavior_log"))


def _stream_job(name: str):
    """A job that keeps its state and results under ``root``; run again with it, it goes on where it was."""
    def run(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
        from shelfrank.sources.checkpoints import work_dir
        from shelfrank.streaming import behavior

        return getattr(behavior, name)(spark, _log_source(base), root or work_dir(spark, name))
    run.__name__ = name
    return run


stream_user_item_weights = _stream_job("stream_user_item_weights")
stream_user_item_weights.__doc__ = "Per-(user, book) weights kept current from the behaviour stream."
stream_hourly_action_counts = _stream_job("stream_hourly_action_counts")
stream_hourly_action_counts.__doc__ = "Behaviour events per hour of event time and action, from the stream."
stream_dedup_events = _stream_job("stream_dedup_events")
stream_dedup_events.__doc__ = "Each behaviour event once, however often it was delivered."
stream_trending_books = _stream_job("stream_trending_books")
stream_trending_books.__doc__ = "Per hour, the ten books with the highest behaviour weight."
stream_user_sessions = _stream_job("stream_user_sessions")
stream_user_sessions.__doc__ = "Each user's behaviour grouped into sessions split by 30 idle minutes."
stream_weights_with_watermark = _stream_job("stream_weights_with_watermark")
stream_weights_with_watermark.__doc__ = "Daily per-(user, book) weights with a 24-hour watermark."


def stream_profile_updates(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Profiles kept current from the behaviour stream."""
    from shelfrank.sources.checkpoints import work_dir
    from shelfrank.streaming import behavior

    vectors = vx.current_vectors(Warehouse(spark, base)["book_vectors"])
    return behavior.stream_profile_updates(spark, _log_source(base), vectors,
                                           root or work_dir(spark, "stream_profiles"))


def stream_recommendation_refresh(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Top-20 lists kept current from the behaviour stream."""
    from shelfrank.sources.checkpoints import work_dir
    from shelfrank.streaming import behavior

    w = Warehouse(spark, base)
    return behavior.stream_recommendation_refresh(spark, _log_source(base), vx.current_vectors(w["book_vectors"]),
                                                  candidates_of(w), root or work_dir(spark, "stream_recommendations"))


def ingest_behavior_log(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Raw behaviour files landed into a clean, de-duplicated events table."""
    from shelfrank.sources.checkpoints import work_dir
    from shelfrank.streaming.ingest import ingest_behavior_log as ingest

    return ingest(spark, _log_source(base), root or work_dir(spark, "ingest_behavior_log"))


def ingest_sales_increment(spark: SparkSession, base: str) -> DataFrame:
    """Sales lines merged quarter by quarter (then the last quarter again) into a clean table."""
    from shelfrank.sources import versioned as vt
    from shelfrank.sources.checkpoints import work_dir
    from shelfrank.streaming.ingest import merge_sales_batch

    sales = Warehouse(spark, base)["fact_sales"]
    root = work_dir(spark, "clean_sales")
    quarter = F.date_trunc("quarter", scalars.epoch_to_timestamp("order_date"))
    keys = [r[0] for r in sales.select(quarter.alias("q")).distinct().orderBy(F.col("q").asc_nulls_last()).collect()]
    for key in keys:
        part = sales.where(quarter.isNull()) if key is None else sales.where(quarter == F.lit(key))
        merge_sales_batch(part, root)
    if keys:
        last = keys[-1]
        merge_sales_batch(sales.where(quarter.isNull()) if last is None else sales.where(quarter == F.lit(last)), root)
    return vt.read_current(spark, root)
