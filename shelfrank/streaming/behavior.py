"""Structured Streaming jobs over the behaviour log.

Every job reads the log as a file stream with its declared schema, keeps
its progress and state in a checkpoint folder, and writes through
``foreachBatch`` into versioned tables.  Running aggregates use update mode,
so each micro-batch delivers the new absolute totals of the keys it touched;
upserting those by key is idempotent, so a micro-batch replayed after a
restart neither loses nor double-counts an event.  Appends are keyed by the
micro-batch id and skipped when already committed.

No watermark is set where the job must not drop late events; the state then
holds one row per key (pair, window or event id), which belongs in a
disk-backed (RocksDB) state store at scale.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.functions.scalars import event_weight
from shelfrank.operators.profiles import user_profiles
from shelfrank.operators.recommend import recommend_top_k
from shelfrank.sources import versioned as vt

# Running weight per (user, book) as kept by the streaming sinks.
_WEIGHT_STATE = "user_id bigint, book_id bigint, total bigint"

# Declared schema of the behaviour log files.
BEHAVIOR_LOG_SCHEMA = (
    "event_id bigint, user_id bigint, book_id bigint, action string, quantity int, "
    "event_time timestamp, ingest_time timestamp, session_id string, context string"
)


def read_behavior_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The behaviour log files at ``path`` (a folder or a glob) as a stream."""
    reader = spark.readStream.schema(BEHAVIOR_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file, so a single Parquet file can be streamed."""
    return path[:-1] + "[" + path[-1] + "]"


def run_to_end(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
               output_mode: str = "update") -> None:
    """Process everything available now through ``on_batch``, then stop."""
    query = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
             .foreachBatch(on_batch).trigger(availableNow=True).start())
    query.awaitTermination()


# Micro-batch runs a keyed sink accumulates before it is compacted.
COMPACT_EVERY = 32


def _upsert(batch: DataFrame, batch_id: int, root: str, key: list[str], schema: str) -> None:
    """Record the new rows of the keys in ``batch`` (merge on read).

    The rows are appended once per micro-batch id, tagged with it; readers
    take the latest row per key.  Each micro-batch writes only its changed
    keys, and the runs are compacted to one row per key now and then.
    """
    spark = batch.sparkSession
    vt.append_run(batch.withColumn("_batch", F.lit(batch_id).cast("long")), root, run=f"batch-{batch_id}")
    if vt.runs_since_compaction(spark, root) > COMPACT_EVERY:
        vt.compact_runs(spark, root, f"{schema}, _batch bigint", key=key, order="_batch")


def _keyed_state(spark: SparkSession, root: str, key: list[str], schema: str) -> DataFrame:
    """Current rows of a keyed sink: the latest row per key."""
    rows = vt.read_runs(spark, root, f"{schema}, _batch bigint")
    return vt.latest_per_key(rows, key, "_batch").drop("_batch")


def weights_stream(events: DataFrame) -> DataFrame:
    """Running weight per (user, book) over a behaviour stream (update mode)."""
    return (events.where(F.col("user_id").isNotNull() & F.col("book_id").isNotNull())
            .select("user_id", "book_id", event_weight("action", "quantity").alias("w"))
            .groupBy("user_id", "book_id").agg(F.sum("w").alias("total")))


def stream_user_item_weights(spark: SparkSession, source: str, root: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep ``root/weights`` current from the stream; return pairs with a positive total."""
    table = f"{root}/weights"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _upsert(batch.select("user_id", "book_id", F.col("total").cast("long")), batch_id, table,
                ["user_id", "book_id"], _WEIGHT_STATE)

    run_to_end(weights_stream(read_behavior_stream(spark, source, max_files_per_trigger)), f"{root}/_checkpoint", on_batch)
    state = _keyed_state(spark, table, ["user_id", "book_id"], _WEIGHT_STATE)
    return state.where(F.col("total") > 0).select("user_id", "book_id", F.col("total").alias("weight"))


def stream_hourly_action_counts(spark: SparkSession, source: str, root: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Events per hour of event time and action, kept current from the stream."""
    table = f"{root}/hourly"
    counts = (read_behavior_stream(spark, source, max_files_per_trigger)
              .groupBy(F.window("event_time", "1 hour"), F.col("action"))
              .agg(F.count(F.lit(1)).alias("events")))

    schema = "window_start timestamp, window_end timestamp, action string, events bigint"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _upsert(batch.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                             "action", "events"), batch_id, table, ["window_start", "action"], schema)

    run_to_end(counts, f"{root}/_checkpoint", on_batch)
    return _keyed_state(spark, table, ["window_start", "action"], schema)


def stream_dedup_events(spark: SparkSession, source: str, root: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Each event id once, appended to ``root/events`` as it first arrives."""
    out = f"{root}/events"
    deduped = read_behavior_stream(spark, source, max_files_per_trigger).dropDuplicates(["event_id"])
    query = (deduped.writeStream.outputMode("append").format("parquet")
             .option("checkpointLocation", f"{root}/_checkpoint").option("path", out)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(BEHAVIOR_LOG_SCHEMA).parquet(out)


def stream_trending_books(spark: SparkSession, source: str, root: str, top: int = 10,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Per hour of event time, the ``top`` books by total behaviour weight."""
    table = f"{root}/hourly_book_weights"
    totals = (read_behavior_stream(spark, source, max_files_per_trigger)
              .where(F.col("book_id").isNotNull())
              .select("book_id", "event_time", event_weight("action", "quantity").alias("w"))
              .where(F.col("w").isNotNull())
              .groupBy(F.window("event_time", "1 hour"), "book_id")
              .agg(F.sum("w").alias("weight")))

    schema = "window_start timestamp, book_id bigint, weight bigint"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _upsert(batch.select(F.col("window.start").alias("window_start"), "book_id",
                             F.col("weight").cast("long")), batch_id, table, ["window_start", "book_id"], schema)

    run_to_end(totals, f"{root}/_checkpoint", on_batch)
    state = _keyed_state(spark, table, ["window_start", "book_id"], schema)
    w = Window.partitionBy("window_start").orderBy(F.col("weight").desc(), F.col("book_id").asc())
    return (state.where(F.col("weight") > 0).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top).select("window_start", F.col("rank").cast("int"), "book_id", "weight"))


def _numbered(rows: DataFrame, within: list[str], begin: str, end: str, gap: int, name: str) -> DataFrame:
    """``rows`` with a number that grows wherever ``gap`` or more lies between one row's end and the next one's begin."""
    order = Window.partitionBy(*within).orderBy(begin)
    fresh = F.when(F.col(begin) - F.lag(end).over(order) < gap, 0).otherwise(1)
    return rows.withColumn("_fresh", fresh).withColumn(
        name, F.sum("_fresh").over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("_fresh")


def sessions_of(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per user: a new session starts after ``gap_minutes`` or more of inactivity.

    Events are first joined into runs within stretches of two gaps, which spreads a very active
    user over tasks.  A stretch has at most three runs; only these are put in order per user.
    """
    gap = gap_minutes * 60_000_000
    at = F.unix_micros("event_time")
    run = ["user_id", "_stretch", "_run"]
    timed = events.select("user_id", "book_id", at.alias("_at"), F.floor(at / (2 * gap)).alias("_stretch"))
    timed = _numbered(timed, ["user_id", "_stretch"], "_at", "_at", gap, "_run")
    runs = timed.groupBy(*run).agg(F.min("_at").alias("_begin"), F.max("_at").alias("_end"))
    runs = _numbered(runs, ["user_id"], "_begin", "_end", gap, "_session").select(*run, "_session")
    return timed.join(runs, run).groupBy("user_id", "_session").agg(
        F.timestamp_micros(F.min("_at")).alias("session_start"),
        F.timestamp_micros(F.max("_at") + gap).alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("book_id").alias("books"),
    ).drop("_session")


def stream_user_sessions(spark: SparkSession, source: str, root: str, gap_minutes: int = 30,
                         max_files_per_trigger: int | None = None, compact_every: int = 32) -> DataFrame:
    """Sessions per user, updated around each micro-batch's new events.

    Events are appended (once per micro-batch id) to ``root/events``.  For
    each touched user, only the stored sessions within ``gap`` of the new
    events' time span can change; their region is bounded by true gaps, so
    the user's stored events inside it are re-sessionised and those sessions
    replaced.  The event store is compacted once more than ``compact_every``
    run folders accumulate.  Late events that bridge or split sessions are handled
    whatever the arrival order, and the work per micro-batch follows the new
    events' time spans, not the users' whole histories.
    """
    events_root, table = f"{root}/events", f"{root}/sessions"
    schema = "user_id bigint, book_id bigint, event_time timestamp"
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("user_id").isNotNull()).select("user_id", "book_id", "event_time").persist()
        vt.append_run(rows, events_root, run=f"batch-{batch_id}")
        if vt.runs_since_compaction(spark, events_root) > compact_every:
            vt.compact_runs(spark, events_root, schema)
        span = rows.groupBy("user_id").agg(F.min("event_time").alias("lo"), F.max("event_time").alias("hi"))
        current = vt.read_current(spark, table)
        if current is None:
            affected = current = spark.createDataFrame(
                [], "user_id bigint, session_start timestamp, session_end timestamp, events bigint, books bigint")
        else:
            affected = current.join(span, "user_id").where(
                (F.col("session_end") > F.col("lo")) & (F.col("session_start") < F.col("hi") + gap)
            ).select(*current.columns)
        region = (span.join(affected.groupBy("user_id").agg(F.min("session_start").alias("s0"),
                                                              F.max("session_end").alias("e0")), "user_id", "left")
                  .select("user_id",
                          F.least("lo", F.coalesce("s0", "lo")).alias("lo"),
                          F.greatest("hi", F.coalesce(F.col("e0") - gap, F.col("hi"))).alias("hi"))
                  .persist())
        bounds = region.agg(F.min("lo"), F.max("hi")).first()
        stored = (vt.read_runs(spark, events_root, schema)
                  .where(F.col("event_time").between(F.lit(bounds[0]), F.lit(bounds[1])))
                  .join(region, "user_id")
                  .where(F.col("event_time").between(F.col("lo"), F.col("hi")))
                  .select("user_id", "book_id", "event_time"))
        fresh = sessions_of(stored, gap_minutes)
        kept = current.join(affected.select("user_id", "session_start"), ["user_id", "session_start"],
                            "left_anti").select(*current.columns)
        vt.commit(kept.unionByName(fresh), table, operation="upsert")
        rows.unpersist()
        region.unpersist()

    run_to_end(read_behavior_stream(spark, source, max_files_per_trigger), f"{root}/_checkpoint", on_batch,
               output_mode="append")
    return vt.read_current(spark, table, "user_id bigint, session_start timestamp, session_end timestamp, "
                                         "events bigint, books bigint")


def stream_weights_with_watermark(spark: SparkSession, source: str, root: str,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily per-(user, book) weights with a 24-hour event-time watermark.

    Windows are emitted once the watermark passes their end, so the last days of
    the log stay open until later events arrive; events later than 24 hours behind
    the latest event time seen are dropped.  Only positive weights are kept.
    """
    out = f"{root}/daily_weights"
    daily = (read_behavior_stream(spark, source, max_files_per_trigger)
             .where(F.col("user_id").isNotNull() & F.col("book_id").isNotNull())
             .withWatermark("event_time", "24 hours")
             .select("user_id", "book_id", "event_time", event_weight("action", "quantity").alias("w"))
             .groupBy(F.window("event_time", "1 day"), "user_id", "book_id")
             .agg(F.sum("w").alias("weight")).where("weight > 0")
             .select(F.col("window.start").alias("day"), "user_id", "book_id", F.col("weight").cast("long")))
    query = (daily.writeStream.outputMode("append").format("parquet")
             .option("checkpointLocation", f"{root}/_checkpoint").option("path", out)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema("day timestamp, user_id bigint, book_id bigint, weight bigint").parquet(out)


def _profile_updates(spark: SparkSession, source: str, root: str, vectors: DataFrame,
                     after_profiles: Callable[[DataFrame, DataFrame], None] | None = None,
                     max_files_per_trigger: int | None = None) -> None:
    """Shared body: keep weights and profiles current; call ``after_profiles``
    with (changed users, their new profiles) for each micro-batch."""
    weights_table, profiles_table = f"{root}/weights", f"{root}/profiles"
    collection = f"{root}/collections/users"
    vt.ensure_collection(spark, collection, 384)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        changed_pairs = batch.select("user_id", "book_id", F.col("total").cast("long")).persist()
        _upsert(changed_pairs, batch_id, weights_table, ["user_id", "book_id"], _WEIGHT_STATE)
        changed = changed_pairs.select("user_id").distinct()
        weights = (_keyed_state(spark, weights_table, ["user_id", "book_id"], _WEIGHT_STATE)
                   .join(changed, "user_id", "left_semi")
                   .where(F.col("total") > 0).select("user_id", "book_id", F.col("total").alias("weight")))
        fresh = user_profiles(weights, vectors)
        current = vt.read_current(spark, profiles_table)
        merged = fresh if current is None else (
            current.join(changed, "user_id", "left_anti").select(*current.columns).unionByName(fresh))
        vt.commit(merged, profiles_table, operation="upsert")
        new_profiles = vt.read_current(spark, profiles_table).join(changed, "user_id", "left_semi")
        vt.upsert(new_profiles.select(F.col("user_id").alias("id"), F.col("embedding").alias("vector"),
                                      F.struct("user_id").alias("payload")), collection, dim=384, stored=True)
        if after_profiles is not None:
            after_profiles(changed, new_profiles)
        changed_pairs.unpersist()

    run_to_end(weights_stream(read_behavior_stream(spark, source, max_files_per_trigger)), f"{root}/_checkpoint", on_batch)


def stream_profile_updates(spark: SparkSession, source: str, vectors: DataFrame, root: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Profiles kept current from the stream; only changed users are recomputed."""
    _profile_updates(spark, source, root, vectors, max_files_per_trigger=max_files_per_trigger)
    return vt.read_current(spark, f"{root}/profiles", "user_id bigint, embedding array<float>")


def stream_recommendation_refresh(spark: SparkSession, source: str, vectors: DataFrame, candidates: DataFrame,
                                  root: str, k: int = 20, max_files_per_trigger: int | None = None) -> DataFrame:
    """Top-k lists kept current: each micro-batch re-ranks only users whose profile changed."""
    table = f"{root}/recommendations"

    def after(changed: DataFrame, new_profiles: DataFrame) -> None:
        fresh = recommend_top_k(new_profiles, candidates, k)
        current = vt.read_current(spark, table)
        merged = fresh if current is None else (
            current.join(changed, "user_id", "left_anti").select(*current.columns).unionByName(fresh))
        vt.commit(merged, table, operation="upsert")

    _profile_updates(spark, source, root, vectors, after, max_files_per_trigger)
    return vt.read_current(spark, table, "user_id bigint, rank int, book_id bigint, score double")
