"""Versioned Parquet tables: overwrite and upsert without deleting files.

A table lives in one folder.  Every write creates a new, uniquely named data
folder and then appends one row to the folder's commit log (``_commits``);
readers take the data folder of the highest committed version.  A write that
stops before its commit row leaves an unreferenced folder and no change, so
rerunning the same step from the start reaches the same state.  One writer
per table is assumed.

Keyed tables are cut into buckets by a hash of their key.  An upsert or deletion
writes new files only for the buckets that it touches; its commit row lists, for
every bucket, the folder that holds it now.  Tables that grow by ``merge`` keep each
batch in a folder of its own, listed in the same way.  Vector collections also have a
one-row ``_collection`` description with their vector dimension and metric.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from shelfrank.sources.checkpoints import materialize

_COMMITS = "_commits"
_DESCRIPTION = "_collection"
_LOG = ("version bigint, folder string, operation string, rows bigint, run string, columns string, "
        "parts map<int, string>, buckets int")

#: Buckets of a new keyed table; a bucket should hold no more than a few gigabytes.
BUCKETS = 64


def _join(root: str, part: str) -> str:
    return f"{root.rstrip('/')}/{part}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the session's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _latest(spark: SparkSession, root: str) -> Row | None:
    """The newest commit row of a table, or None for a new one."""
    if not path_exists(spark, _join(root, _COMMITS)):
        return None
    return spark.read.schema(_LOG).parquet(_join(root, _COMMITS)).orderBy(F.col("version").desc()).first()


def latest_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """(version, folder written by it) of the current version, or None for a new table."""
    row = _latest(spark, root)
    return None if row is None else (int(row["version"]), row["folder"])


def latest_run(spark: SparkSession, root: str) -> str | None:
    """The name that the last named upsert gave to the state of a keyed table."""
    row = _latest(spark, root)
    return None if row is None else row["run"]


def is_bucketed(spark: SparkSession, root: str) -> bool:
    """Whether a table is keyed and cut into buckets."""
    row = _latest(spark, root)
    return row is not None and row["buckets"] is not None


def superseded_folders(spark: SparkSession, root: str) -> DataFrame:
    """``folder``: data folders that earlier versions of an overwritten or keyed table left behind.

    Nothing reads them any more, but they still hold what was deleted since."""
    held = F.explode(F.coalesce(F.map_values("parts"), F.array("folder"))).alias("folder")
    commits = spark.read.schema(_LOG).parquet(_join(root, _COMMITS))
    current = commits.where(F.col("version") == latest_version(spark, root)[0]).select(held)
    return commits.select(held).distinct().join(current, "folder", "left_anti") \
        .select(F.concat(F.lit(f"{root.rstrip('/')}/"), "folder").alias("folder"))


def _record(spark: SparkSession, root: str, folder: str, operation: str, rows: int | None, columns: StructType,
            parts: dict[int, str] | None = None, buckets: int | None = None, run: str | None = None) -> None:
    """Append a commit row, which makes a written folder part of the table."""
    latest = latest_version(spark, root)
    version = 1 if latest is None else latest[0] + 1
    spark.createDataFrame([(version, folder, operation, rows, run, columns.json(), parts, buckets)], _LOG) \
        .withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(_join(root, _COMMITS))


def _new_folder(kind: str) -> str:
    return f"{kind}-{uuid.uuid4().hex}"


def _rows_of(spark: SparkSession, root: str, commit_row: Row, buckets: list[int] | None = None) -> DataFrame:
    """The rows that a commit row stands for, or those of some buckets."""
    columns = StructType.fromJson(json.loads(commit_row["columns"]))
    if commit_row["parts"] is None:
        folders = [commit_row["folder"]]
    else:
        folders = [f for b, f in commit_row["parts"].items() if buckets is None or b in buckets]
    if not folders:
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(*[_join(root, f) for f in folders])


def read_current(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """The current rows of a versioned table; None (or an empty frame of
    ``schema``) when nothing has been committed yet."""
    latest = _latest(spark, root)
    if latest is None:
        return None if schema is None else spark.createDataFrame([], schema)
    return _rows_of(spark, root, latest)


def commit(df: DataFrame, root: str, operation: str = "overwrite") -> int:
    """Write ``df`` as the next version of the table at ``root``; return its rows.

    The row count is observed during the write, so ``df`` runs once.
    """
    folder, obs = _new_folder("whole"), Observation(f"commit_{uuid.uuid4().hex[:8]}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(_join(root, folder))
    rows = int(obs.get["rows"])
    _record(df.sparkSession, root, folder, operation, rows, df.schema)
    return rows


def merge(incoming: DataFrame, root: str, key: str) -> int:
    """Insert rows with new keys, replace stored ones, keep all others; return the rows of the table.

    ``incoming`` has each key once.  It becomes a folder of its own; only folders that hold one of its keys are
    written anew, so a table costs no more than its batches to build up."""
    spark, latest, written = incoming.sparkSession, _latest(incoming.sparkSession, root), _new_folder("merge")
    if latest is not None and latest["buckets"] is not None:
        raise ValueError(f"the table at {root} is cut into buckets: use upsert")
    incoming.write.parquet(_join(root, written))
    sent = spark.read.schema(incoming.schema).parquet(_join(root, written)).select(key)
    folders = [] if latest is None else [latest["folder"]] if latest["parts"] is None else list(latest["parts"].values())
    if folders:
        rows = _rows_of(spark, root, latest)
        at = F.array_position(F.lit(folders), F.element_at(F.split("_metadata.file_path", "/"), -2)) - 1
        touched = {r[0] for r in rows.select(key, at.alias("_at")).join(sent, key, "left_semi").select("_at").distinct().collect()}
        if touched:
            stored = spark.read.schema(rows.schema).parquet(*[_join(root, folders[n]) for n in touched])
            kept, obs = _new_folder("kept"), Observation(f"merge_{uuid.uuid4().hex[:8]}")
            stored.join(sent, key, "left_anti").select(*rows.columns).observe(obs, F.count(F.lit(1)).alias("rows")) \
                .write.parquet(_join(root, kept))
            folders = [f for n, f in enumerate(folders) if n not in touched] + ([kept] if obs.get["rows"] else [])
    _record(spark, root, written, "merge", None, incoming.schema, dict(enumerate([*folders, written])))
    return read_current(spark, root).count()


def replace_keys(current: DataFrame | None, incoming: DataFrame, key: str | list[str]) -> DataFrame:
    """Rows of ``current`` whose key is not in ``incoming``, then all of ``incoming``.

    Keeps ``current``'s column order (an anti join by column names would put
    the key first).
    """
    if current is None:
        return incoming
    keys = [key] if isinstance(key, str) else list(key)
    kept = current.join(incoming.select(*keys), keys, "left_anti").select(*current.columns)
    return kept.unionByName(incoming)


# ----------------------------------------------------------------- collections


def describe_collection(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """(dimension, metric) of an existing collection, or None."""
    d = _read_or_none(spark, _join(root, _DESCRIPTION))
    if d is None:
        return None
    row = d.first()
    return None if row is None else (int(row["dim"]), row["metric"])


def ensure_collection(spark: SparkSession, root: str, dim: int, metric: str = "cosine") -> bool:
    """Create the collection if absent; fail if it exists with another
    dimension or metric.  Returns True when it was created."""
    found = describe_collection(spark, root)
    if found is not None:
        if found != (int(dim), metric):
            raise ValueError(
                f"collection at {root} has dimension {found[0]} and metric {found[1]}, "
                f"not {dim} and {metric}"
            )
        return False
    spark.createDataFrame([(int(dim), metric)], "dim int, metric string").coalesce(1) \
        .write.mode("append").parquet(_join(root, _DESCRIPTION))
    return True


def checked_points(points: DataFrame, dim: int, vector: str = "vector") -> DataFrame:
    """Points whose vector length is checked against the collection's dimension
    as they flow; a misfit stops the job with an error naming the id."""
    v = F.col(vector)
    return points.withColumn(
        vector,
        F.when(v.isNull() | (F.size(v) != F.lit(dim)),
               F.raise_error(F.concat(F.lit(f"vector of the wrong dimension (expected {dim}) for id "),
                                      F.col("id").cast("string"))))
        .otherwise(v),
    )


def _bucket(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def bucket_of(spark: SparkSession, root: str, key: str | list[str] = "id") -> tuple[Column, int]:
    """The bucket that a key has in the keyed table at ``root``, and the number of buckets."""
    latest = _latest(spark, root)
    n = latest["buckets"] if latest is not None and latest["buckets"] else BUCKETS
    return _bucket([key] if isinstance(key, str) else list(key), n), n


def _change(root: str, incoming: DataFrame, keys: list[str], buckets: int | None, operation: str,
            merge: Callable[[DataFrame | None, Column], DataFrame], run: str | None = None) -> None:
    """Replace the buckets that ``incoming`` touches by what ``merge`` makes of their stored rows.

    ``merge`` also gets the bucket of a row, and returns the rows laid out by it, as the column ``_bucket``."""
    spark, latest = incoming.sparkSession, _latest(incoming.sparkSession, root)
    whole = latest is not None and latest["buckets"] is None  # not in buckets yet: all of it moves
    n = buckets or (latest["buckets"] if latest is not None and latest["buckets"] else BUCKETS)
    if latest is not None and latest["buckets"] and latest["buckets"] != n:
        raise ValueError(f"the table at {root} has {latest['buckets']} buckets, not {n}")
    touched = [r[0] for r in incoming.select(_bucket(keys, n)).distinct().collect()]  # at most n numbers
    if not touched and latest is not None:
        return
    merged = merge(None if latest is None else _rows_of(spark, root, latest, None if whole else touched), _bucket(keys, n))
    folder = _new_folder(operation)
    merged.write.partitionBy("_bucket").parquet(_join(root, folder))
    parts = {} if latest is None or whole else {b: f for b, f in latest["parts"].items() if b not in touched}
    # A bucket that has lost its last row has no folder.
    parts |= {b: f"{folder}/_bucket={b}" for b in (range(n) if whole else touched)
              if path_exists(spark, _join(root, f"{folder}/_bucket={b}"))}
    if run is None and latest is not None:
        run = latest["run"]
    _record(spark, root, folder, operation, None, merged.drop("_bucket").schema, parts, n, run)


def upsert(points: DataFrame, root: str, key: str | list[str] = "id", dim: int | None = None, vector: str = "vector",
           buckets: int | None = None, run: str | None = None, stored: bool = False) -> int:
    """Insert new keys, replace existing ones, keep all others; return rows sent.

    Only the buckets of the given keys are written anew.  Rows of one update that share a
    key are all counted as sent; one of them is kept, chosen by its content, so the order
    of rows never matters.  ``buckets`` is fixed by a table's first upsert.  ``run`` names
    the new state (see ``latest_run``); rows and name take effect together.  The points are
    read several times: they are first computed into the shared folder, unless ``stored`` says
    that they come straight from files.
    """
    keys = [key] if isinstance(key, str) else list(key)
    incoming = points if dim is None else checked_points(points, dim, vector)
    if not stored:
        incoming = materialize(incoming)

    def merge(current: DataFrame | None, bucket: Column) -> DataFrame:
        columns = incoming.columns
        tagged = incoming.withColumn("_priority", F.lit(1))
        if current is not None:
            tagged = current.select(*columns).withColumn("_priority", F.lit(0)).unionByName(tagged)
        # One shuffle, by bucket, serves both: per key, the incoming row wins over the stored one.
        return tagged.withColumn("_bucket", bucket).repartition("_bucket").groupBy("_bucket", *keys).agg(
            F.max_by(F.struct(*columns), F.struct("_priority", F.xxhash64(*columns))).alias("_row")).select("_row.*", "_bucket")

    _change(root, incoming, keys, buckets, "upsert", merge, run)
    return incoming.count()


def read_keys(keys: DataFrame, root: str, key: str | list[str] = "id") -> DataFrame | None:
    """The stored rows of the given keys; only the buckets that can hold them are read."""
    spark, names = keys.sparkSession, [key] if isinstance(key, str) else list(key)
    latest = _latest(spark, root)
    if latest is None:
        return None
    wanted, buckets = keys.select(*names).distinct(), None
    if latest["buckets"]:
        buckets = [r[0] for r in wanted.select(_bucket(names, latest["buckets"])).distinct().collect()]  # at most ``buckets``
    stored = _rows_of(spark, root, latest, buckets)
    return stored.join(wanted, names, "left_semi").select(*stored.columns)


def delete_keys(keys: DataFrame, root: str, key: str | list[str] = "id") -> int:
    """Remove the given keys from a keyed table; return how many stored rows were removed."""
    names = [key] if isinstance(key, str) else list(key)
    stored = read_current(keys.sparkSession, root)
    if stored is None:
        return 0
    gone = materialize(stored.select(*names).join(keys.select(*names).distinct(), names, "left_semi"))
    _change(root, gone, names, None, "delete",
            # Small buckets are joined into one task and large ones split over several.
            lambda rows, bucket: rows.join(gone.distinct(), names, "left_anti").select(*rows.columns, bucket.alias("_bucket"))
            .hint("rebalance", "_bucket"))
    return gone.count()


# ----------------------------------------------------------------- append runs


def committed_runs(spark: SparkSession, root: str) -> dict[str, tuple[str, int]]:
    """run key -> (folder, rows) of every committed append."""
    commits = _read_or_none(spark, _join(root, _COMMITS))
    if commits is None:
        return {}
    return {r["run"]: (r["folder"], int(r["rows"]))
            for r in commits.where(F.col("operation") == "append").select("run", "folder", "rows").collect()}


def append_run(df: DataFrame, root: str, run: str) -> tuple[int, bool]:
    """Append ``df`` to the table at ``root`` as run ``run``, at most once.

    Returns ``(rows, appended)``.  A run key that is already committed is not
    written again, so rerunning a stopped job with the same key appends
    nothing twice.
    """
    spark = df.sparkSession
    done = committed_runs(spark, root)
    if run in done:
        return done[run][1], False
    folder, obs = _new_folder("run"), Observation(f"append_{uuid.uuid4().hex[:8]}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(_join(root, folder))
    rows = int(obs.get["rows"])
    _record(spark, root, folder, "append", rows, df.schema, run=run)
    return rows, True


def _run_log(spark: SparkSession, root: str) -> list[tuple[int, str, str]]:
    """(version, folder, operation) of every append and compaction, oldest first."""
    commits = _read_or_none(spark, _join(root, _COMMITS))
    if commits is None:
        return []
    rows = commits.where(F.col("operation").isin("append", "compact")).select("version", "folder", "operation")
    return sorted((int(r["version"]), r["folder"], r["operation"]) for r in rows.collect())


def _live_folders(log: list[tuple[int, str, str]]) -> list[str]:
    """The latest compaction's folder plus every run appended after it."""
    start, folders = 0, []
    compactions = [e for e in log if e[2] == "compact"]
    if compactions:
        start, folder, _ = compactions[-1]
        folders.append(folder)
    return folders + [f for v, f, op in log if op == "append" and v > start]


def read_runs(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Union of every committed append run (empty frame of ``schema`` if none)."""
    folders = _live_folders(_run_log(spark, root))
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[_join(root, f) for f in folders])


def runs_since_compaction(spark: SparkSession, root: str) -> int:
    """Number of run folders a reader lists beyond the latest compaction."""
    return len(_live_folders(_run_log(spark, root)))


def latest_per_key(rows: DataFrame, key: list[str], order: str) -> DataFrame:
    """The row with the highest ``order`` value for each key (one partial and
    one final aggregate)."""
    others = [c for c in rows.columns if c not in key]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*others), F.col(order)).alias("_r"))
    return latest.select(*key, *[F.col(f"_r.{c}").alias(c) for c in others]).select(*rows.columns)


def compact_runs(spark: SparkSession, root: str, schema: str, key: list[str] | None = None,
                 order: str | None = None) -> int:
    """Rewrite the live runs into one folder and record it; old folders are
    left in place and no longer read.  With ``key`` and ``order``, only the
    latest row per key is kept.  Run keys stay recorded, so appending an
    already committed run is still skipped.  Returns the rows kept."""
    data = read_runs(spark, root, schema)
    if key:
        data = latest_per_key(data, key, order)
    folder, obs = _new_folder("compact"), Observation(f"compact_{uuid.uuid4().hex[:8]}")
    data.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(_join(root, folder))
    rows = int(obs.get["rows"])
    _record(spark, root, folder, "compact", rows, data.schema)
    return rows
