"""The refresh jobs: item vectors, then weights and profiles, then collections.

Every step reads committed inputs and commits its output as a new version
(``shelfrank.sources.versioned``), so a stopped run leaves each table at its
last committed version and rerunning from the start on unchanged inputs
reaches the same tables, collections and counts.  Counts are observed while
writing; nothing but counts reaches the driver.

Layout under the output location::

    <output>/book_embeddings      <output>/user_book_weights
    <output>/user_embeddings      <output>/collections/books
    <output>/collections/users    <output>/item_vector_runs
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.config import ALLOWED_PAYMENT_STATUSES, METRIC, VECTOR_DIM
from shelfrank.functions.text import item_text
from shelfrank.operators import behaviors as bh
from shelfrank.operators import vectors as vx
from shelfrank.operators.encode import Encoder, embed_with, hashed_encoder
from shelfrank.operators.profiles import user_profiles
from shelfrank.sources import versioned as vt
from shelfrank.sources.checkpoints import materialize
from shelfrank.sources.export import Store, send
from shelfrank.sources.named import expose, is_location, read_named
from shelfrank.sources.tables import check_output_location, require_weight_step_schema

log = logging.getLogger(__name__)

STAGES_SCHEMA = "stage string, rows bigint"


def _stages(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame([(s, int(n)) for s, n in counts], STAGES_SCHEMA)


def encode_catalogue(books: DataFrame, encoder_factory: Callable[[], Encoder] | None = None,
                     dim: int = VECTOR_DIM) -> DataFrame:
    """``book_id, embedding`` for every catalogue row (re-listed ids twice).

    The encoder runs in Arrow batches on the executors; without a factory it
    is the hashed token encoder (the same vectors as ``hashed_embedding``,
    which is slower as Spark lambda expressions).
    """
    text = item_text(dict(books.dtypes))
    if encoder_factory is None:
        log.warning("no encoder given: items get hashed token counts, which match words but not meanings")
    encoder_factory = encoder_factory or hashed_encoder(dim)
    with_text = books.select(F.col("book_id").cast("long"), text.alias("_text"))
    return embed_with(with_text, "_text", encoder_factory, dim=dim).select("book_id", "embedding")


def _publish(points: DataFrame, collection: str, dim: int, store: Store | None, batch_size: int | None) -> int:
    """Upsert points into the versioned collection and, if one is given, send
    them to the external store in batches; return points sent."""
    points = materialize(points)
    sent = vt.upsert(points, collection, dim=dim, stored=True)
    if store is not None:
        send(vt.read_current(points.sparkSession, collection).join(points.select("id"), "id", "left_semi"),
             store, batch_size)
    return sent


def refresh_items(books: DataFrame, output: str, source: str,
                  encoder_factory: Callable[[], Encoder] | None = None, dim: int = VECTOR_DIM,
                  store: Store | None = None, batch_size: int | None = None) -> DataFrame:
    """Encode the catalogue, store ``book_embeddings``, publish item points.

    Points are upserted into the versioned item collection and, with a
    ``store``, sent to an external store in batches of at most
    ``batch_size`` (default 1,000).  Returns the stages ``book_embeddings``
    (rows written) and ``book_points`` (points sent: vectors joined with
    catalogue rows on book_id).
    """
    spark = books.sparkSession
    check_output_location(source, output)
    written = vt.commit(encode_catalogue(books, encoder_factory, dim), f"{output}/book_embeddings")
    stored = vt.read_current(spark, f"{output}/book_embeddings")
    collection = f"{output}/collections/books"
    vt.ensure_collection(spark, collection, dim, METRIC)
    joined = stored.join(books.drop("embedding") if "embedding" in books.columns else books, "book_id", "inner")
    sent = _publish(vx.item_points_from(joined), collection, dim, store, batch_size)
    return _stages(spark, [("book_embeddings", written), ("book_points", sent)])


def refresh_users(cart: DataFrame, sales: DataFrame, item_vectors: DataFrame, output: str, source: str,
                  allowed: Iterable[str] | None = ALLOWED_PAYMENT_STATUSES, dim: int = VECTOR_DIM,
                  store: Store | None = None, batch_size: int | None = None) -> DataFrame:
    """Rebuild weights and profiles, store both, publish user points.

    ``item_vectors`` is ``book_id, embedding``; every row of it takes part
    (pass current vectors, or a freshly written book_embeddings table).
    Returns the stages ``user_book_weights``, ``user_embeddings`` and
    ``user_points``.
    """
    spark = cart.sparkSession
    check_output_location(source, output)
    require_weight_step_schema({"fact_cart": cart, "fact_sales": sales})
    n_weights = vt.commit(bh.user_item_weights(cart, sales, allowed), f"{output}/user_book_weights")
    weights = vt.read_current(spark, f"{output}/user_book_weights")
    n_profiles = vt.commit(user_profiles(weights, item_vectors), f"{output}/user_embeddings")
    profiles = vt.read_current(spark, f"{output}/user_embeddings")
    collection = f"{output}/collections/users"
    vt.ensure_collection(spark, collection, dim, METRIC)
    sent = _publish(vx.user_points(profiles), collection, dim, store, batch_size)
    return _stages(spark, [("user_book_weights", n_weights), ("user_embeddings", n_profiles),
                           ("user_points", sent)])


def full_refresh(books: DataFrame, cart: DataFrame, sales: DataFrame, output: str, source: str,
                 encoder_factory: Callable[[], Encoder] | None = None, dim: int = VECTOR_DIM,
                 item_store: Store | None = None, user_store: Store | None = None, batch_size: int | None = None) -> DataFrame:
    """Items first, then users from the vectors just written; five stage counts.

    ``item_store`` and ``user_store`` are folders or writer factories that also get the points.  The facts' schemas are checked before anything is written."""
    spark = books.sparkSession
    require_weight_step_schema({"fact_cart": cart, "fact_sales": sales})
    items = refresh_items(books, output, source, encoder_factory, dim, item_store, batch_size)
    vectors = vt.read_current(spark, f"{output}/book_embeddings")
    users = refresh_users(cart, sales, vectors, output, source, dim=dim, store=user_store,
                          batch_size=batch_size)
    return items.unionByName(users)


def refresh_by_name(spark: SparkSession, sources: Mapping[str, str], output: str, namespace: str | None = None,
                    encoder_factory: Callable[[], Encoder] | None = None, dim: int = VECTOR_DIM,
                    item_store: Store | None = None, user_store: Store | None = None,
                    batch_size: int | None = None) -> DataFrame:
    """The scheduled refresh: sources read by name, results kept where the next run finds them.

    ``sources`` names dim_books, fact_cart and fact_sales (``shelfrank.sources.named``).  Tables and
    collections stay under ``output``: a later run replaces the tables and adds to the collections.
    With a ``namespace``, the three tables are also views of the catalogue.  Nothing is written if
    the output would fall into a source.  Returns the stage counts of ``full_refresh``."""
    places = [name for name in sources.values() if is_location(name)]
    for place in places:
        check_output_location(place, output)
        check_output_location(place.rstrip("/").rpartition("/")[0], output)
    tables = {name: read_named(spark, where) for name, where in sources.items()}
    stages = full_refresh(tables["dim_books"], tables["fact_cart"], tables["fact_sales"], output, places[0] if places else "",
                          encoder_factory, dim, item_store, user_store, batch_size)
    if namespace is not None:
        for table in ("book_embeddings", "user_book_weights", "user_embeddings"):
            expose(spark, f"{namespace}.{table}", f"{output}/{table}")
    return stages


def refresh_changed_books(books: DataFrame, output: str, source: str,
                          encoder_factory: Callable[[], Encoder] | None = None, dim: int = VECTOR_DIM,
                          store: Store | None = None, batch_size: int | None = None) -> DataFrame:
    """Bring the stored item vectors up to date with a changed catalogue.

    ``<output>/text_vectors`` keeps one vector per book and text, under the text's digest, with the
    number of the run that encoded it.  Only texts that are not there yet are encoded; texts that
    left the catalogue leave the table, and books without any leave the item collection.  Points
    are upserted, and sent to ``store``, only for books with a new text.  Returns the stages
    ``encoded``, ``removed`` (vectors) and ``book_points`` (sent)."""
    spark = books.sparkSession
    check_output_location(source, output)
    table, collection = f"{output}/text_vectors", f"{output}/collections/books"
    with_text = _with_text(books)
    wanted = materialize(with_text.dropDuplicates(["book_id", "text_key"]))
    stored = vt.read_current(spark, table, "book_id bigint, text_key string, embedding array<float>, run int")
    run = (stored.agg(F.max("run")).first()[0] or 0) + 1
    key = ["book_id", "text_key"]
    new = embed_with(wanted.join(stored, key, "left_anti").select(*key, "_text"), "_text",
                     encoder_factory or hashed_encoder(dim), dim=dim).select(*key, "embedding", F.lit(run).alias("run"))
    new = materialize(new)
    removed = vt.delete_keys(stored.join(wanted, key, "left_anti"), table, key)
    encoded = vt.upsert(new, table, key, stored=True)
    vt.ensure_collection(spark, collection, dim, METRIC)
    kept = vt.read_current(spark, collection)
    if kept is not None:
        vt.delete_keys(kept.select("id").join(wanted.select(F.col("book_id").alias("id")), "id", "left_anti"), collection)
    points = vx.item_points_from(new.join(wanted, key).drop("text_key", "_text", "run"))
    sent = _publish(points, collection, dim, store, batch_size)
    return _stages(spark, [("encoded", encoded), ("removed", removed), ("book_points", sent)])


def _with_text(books: DataFrame) -> DataFrame:
    """Catalogue rows with their text and its digest."""
    return books.withColumn("book_id", F.col("book_id").cast("long")).withColumn("_text", item_text(dict(books.dtypes))) \
        .withColumn("text_key", F.sha2("_text", 256))


def current_book_vectors(books: DataFrame, output: str) -> DataFrame:
    """``book_id, embedding, run`` for every row of a catalogue that ``refresh_changed_books`` has seen."""
    stored = vt.read_current(books.sparkSession, f"{output}/text_vectors")
    return _with_text(books).select("book_id", "text_key").join(stored, ["book_id", "text_key"]) \
        .select("book_id", "embedding", "run")


def refresh_items_incremental(books: DataFrame, stored_vectors: DataFrame, output: str, source: str,
                              run_at: str, encoder_factory: Callable[[], Encoder] | None = None,
                              dim: int = VECTOR_DIM, store: Store | None = None,
                              batch_size: int | None = None) -> DataFrame:
    """Encode only catalogue books without a usable vector and append them as one run.

    ``stored_vectors`` is the vector table so far (``book_id, embedding,
    encoded_at``).  The new rows are appended under ``<output>/item_vector_runs``
    with ``encoded_at = run_at``; a run key already committed is not
    appended again.  Their points are upserted into the item collection and, with a
    ``store``, sent to an external store in batches.
    Returns the stages ``encoded`` and ``book_points``.
    """
    spark = books.sparkSession
    check_output_location(source, output)
    runs_root = f"{output}/item_vector_runs"
    schema = "book_id bigint, embedding array<float>, encoded_at timestamp"
    appended = vt.read_runs(spark, runs_root, schema)
    everything = stored_vectors.select("book_id", "embedding", "encoded_at").unionByName(appended)
    todo = vx.incremental_item_vectors(books, everything, dim).select("book_id")
    rows = encode_catalogue(books.join(todo, "book_id", "left_semi"), encoder_factory, dim) \
        .withColumn("encoded_at", F.lit(run_at).cast("timestamp"))
    encoded, _ = vt.append_run(rows, runs_root, run=str(run_at))
    new_rows = vt.read_runs(spark, runs_root, schema).where(F.col("encoded_at") == F.lit(run_at).cast("timestamp"))
    collection = f"{output}/collections/books"
    vt.ensure_collection(spark, collection, dim, METRIC)
    joined = new_rows.select("book_id", "embedding").join(books, "book_id", "inner")
    sent = _publish(vx.item_points_from(joined), collection, dim, store, batch_size)
    return _stages(spark, [("encoded", encoded), ("book_points", sent)])
