"""Where intermediate results and job outputs are kept.

Jobs that reuse an expensive intermediate result (counted first, then
scored) cut its lineage with a reliable ``checkpoint()`` into the shared
folder the session names in ``spark.checkpoint.dir``, so a lost executor
does not force the whole upstream plan to run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared folder and cut its lineage."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def shared_dir(spark: SparkSession) -> str:
    """The folder that all executors share: ``spark.checkpoint.dir``, else the session's warehouse.

    On a cluster one of the two must be configured, as the default warehouse lies on one machine."""
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base and context.getCheckpointDir():
        base = context.getCheckpointDir().rstrip("/").rpartition("/")[0]  # Spark adds a folder of its own
    if not base:
        if not context.master.startswith("local") and not context.getConf().contains("spark.sql.warehouse.dir"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's outputs under the shared folder."""
    return f"{shared_dir(spark)}/shelfrank/{name}-{uuid.uuid4().hex[:12]}"
