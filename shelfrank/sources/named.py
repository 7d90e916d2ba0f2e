"""Source tables and results by name.

A name with a slash or a colon is a location: a folder of Parquet files or a versioned table
(``shelfrank.sources.versioned``).  Any other name is a table or view of the session's catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources import versioned as vt


def is_location(name: str) -> bool:
    """Whether a name is a storage location rather than a catalogue name."""
    return "/" in name or ":" in name


def read_named(spark: SparkSession, name: str) -> DataFrame:
    """The rows now under ``name``; an unknown name is an error."""
    if not is_location(name):
        return spark.table(name)
    stored = vt.read_current(spark, name)
    return spark.read.parquet(name) if stored is None else stored


def expose(spark: SparkSession, name: str, root: str) -> None:
    """Let the catalogue name ``name`` stand for the current version of the table at ``root``.

    The name becomes a view of that version's files, so readers move from one whole version to
    the next, and those that still read the earlier one are not disturbed.  Only tables written
    as a whole can be exposed.
    """
    latest = vt.latest_version(spark, root)
    if latest is None:
        raise ValueError(f"nothing has been written to {root}")
    quoted = ".".join(f"`{part}`" for part in name.replace("`", "").split("."))
    spark.sql(f"CREATE OR REPLACE VIEW {quoted} AS SELECT * FROM parquet.`{root.rstrip('/')}/{latest[1]}`")
