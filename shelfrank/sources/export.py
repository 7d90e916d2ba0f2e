"""Parallel, batched export of points to an external store.

Each Spark task opens its own writer (one client per task), cuts its
partition's rows into batches of at most ``batch_size`` points and hands
every batch to the writer; the executors send in parallel and only the
per-batch counts come back.  A retried task sends its batches again, so
writers must upsert by id.

Without a client at hand, ``export_files`` lets Spark write the same batches as
JSON-lines files to any file system that the session can reach.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfrank.config import DEFAULT_BATCH_SIZE

Writer = Callable[[list[dict]], None]
#: Where points go: a folder for files, or a factory of writers.
Store = str | Callable[[], Writer]


def resolve_batch_size(batch_size: int | None) -> int:
    """0 or None mean the default batch size."""
    return DEFAULT_BATCH_SIZE if not batch_size else int(batch_size)


def export_points(points: DataFrame, writer_factory: Callable[[], Writer], batch_size: int | None = None) -> int:
    """Send every point through a writer opened once per task; return rows sent.

    ``writer_factory`` is called on the executor and returns a callable that
    accepts a list of point dicts.  No writer call is made for an empty
    partition.
    """
    size = resolve_batch_size(batch_size)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, waiting, sent = None, None, 0
        for rb in batches:
            rows = pa.Table.from_batches([rb])
            waiting = rows if waiting is None else pa.concat_tables([waiting, rows])
            while waiting.num_rows >= size:
                writer = writer or writer_factory()
                writer(waiting.slice(0, size).to_pylist())
                waiting, sent = waiting.slice(size), sent + size
        if waiting is not None and waiting.num_rows:
            writer = writer or writer_factory()
            writer(waiting.to_pylist())
            sent += waiting.num_rows
        close = getattr(writer, "close", None)
        if callable(close):
            close()
        yield pa.RecordBatch.from_pydict({"rows_sent": [sent]}, schema=pa.schema([("rows_sent", pa.int64())]))

    counts = points.mapInArrow(send, "rows_sent long")
    row = counts.groupBy().sum("rows_sent").first()
    return int(row[0] or 0)


def export_files(points: DataFrame, folder: str, batch_size: int | None = None) -> int:
    """Add every point to ``folder`` as a line of JSON, at most ``batch_size`` to a file; return rows sent."""
    sent = Observation(f"export_{uuid.uuid4().hex[:8]}")
    points.observe(sent, F.count(F.lit(1)).alias("rows")).select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})) \
        .write.mode("append").option("maxRecordsPerFile", resolve_batch_size(batch_size)).text(folder)
    return int(sent.get["rows"])


def send(points: DataFrame, store: Store, batch_size: int | None = None) -> int:
    """Send every point to a store; return rows sent."""
    to_store = export_files if isinstance(store, str) else export_points
    return to_store(points, store, batch_size)
