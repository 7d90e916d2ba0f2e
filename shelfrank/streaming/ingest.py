"""Landing raw data into clean tables.

* ``ingest_behavior_log`` streams raw behaviour files with the declared
  schema (never inferred), tags each row with the first validation rule it
  breaks, drops repeated deliveries by event id (streaming state, so a
  repeat is recognised however late it arrives), appends accepted rows to
  the clean table and rejected rows with their reason to a quarantine
  table.  Appends are keyed by micro-batch id, so a restart never writes a
  batch twice.
* ``merge_sales_batch`` merges a batch of sales lines into a clean table
  keyed by order line: stored ids are replaced, new ids inserted, nothing
  deleted; merging the same batch twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.config import ACTION_WEIGHTS
from shelfrank.functions.scalars import epoch_to_timestamp
from shelfrank.sources import versioned as vt
from shelfrank.streaming.behavior import BEHAVIOR_LOG_SCHEMA, read_behavior_stream, run_to_end


def rejection_reason(actions=tuple(ACTION_WEIGHTS)) -> F.Column:
    """The first rule a raw behaviour row breaks, or NULL for a valid row."""
    ctx = F.col("context")
    # As the only element of an array, the text is exactly one JSON value; braces make it an object.
    one_value = F.json_array_length(F.concat(F.lit("["), ctx, F.lit("]"))).eqNullSafe(1)
    is_object = one_value & ctx.rlike(r"(?s)\A[ \t\r\n]*\{.*\}[ \t\r\n]*\z")
    return (F.when(F.col("user_id").isNull(), F.lit("null_user_id"))
            .when(F.col("book_id").isNull(), F.lit("null_book_id"))
            .when(~F.col("action").isin(list(actions)) | F.col("action").isNull(), F.lit("unknown_action"))
            .when(F.col("ingest_time") < F.col("event_time"), F.lit("ingested_before_event"))
            .when(ctx.isNotNull() & ~is_object, F.lit("context_not_json_object")))


def ingest_behavior_log(spark: SparkSession, source: str, root: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream raw behaviour files into ``root/events`` and ``root/quarantine``; return the clean events."""
    events_root, quarantine_root = f"{root}/events", f"{root}/quarantine"
    tagged = read_behavior_stream(spark, source, max_files_per_trigger).dropDuplicates(["event_id"]) \
        .withColumn("reason", rejection_reason())

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        vt.append_run(batch.where(F.col("reason").isNull()).drop("reason"), events_root, run=f"batch-{batch_id}")
        vt.append_run(batch.where(F.col("reason").isNotNull()), quarantine_root, run=f"batch-{batch_id}")
        batch.unpersist()

    run_to_end(tagged, f"{root}/_checkpoint", on_batch, output_mode="append")
    return vt.read_runs(spark, events_root, BEHAVIOR_LOG_SCHEMA)


SALES_COLUMNS = (
    "order_item_id", "order_id", "buyer_id", "seller_id", "book_id", "order_date", "quantity", "unit_price",
    "line_total", "order_overall_status", "item_status", "payment_method", "payment_status",
)


def merge_sales_batch(batch: DataFrame, root: str) -> int:
    """Merge one batch of sales lines into the clean table at ``root`` by order_item_id.

    Lines of the batch that share an id are copies; one is kept.  Returns the
    rows of the table after the merge.
    """
    clean = batch.select(*SALES_COLUMNS, epoch_to_timestamp("order_date").alias("order_ts")) \
        .dropDuplicates(["order_item_id"])
    return vt.merge(clean, root, "order_item_id")
