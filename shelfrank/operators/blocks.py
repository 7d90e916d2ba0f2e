"""Nested loops over two tables in packed blocks.

Where every row of one table meets every row of another, sending copies of the rows through a shuffle costs
rows x blocks of disk.  Here both tables are packed once into rows that hold a whole block, and a cross join
of those few rows lets each task read the blocks it needs; no copy is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.sources.checkpoints import materialize


def packed(rows: DataFrame, key: str, blocks: int, then: str | None = None) -> DataFrame:
    """``number, block``: the rows dealt by ``key`` over ``blocks`` partitions, each packed into one row.

    With ``then``, each partition holds a range of ``key`` and ``then`` instead, so that equal keys lie together."""
    def pack(batches):
        batches = [b for b in batches if b.num_rows]
        if batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batches[0].schema) as out:
                for b in batches:
                    out.write_batch(b)
            yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block"])

    dealt = rows.repartition(blocks, key) if then is None else rows.repartitionByRange(blocks, key, then)
    dealt = dealt.mapInArrow(pack, "block binary")
    return materialize(dealt.select(F.spark_partition_id().alias("number"), "block"))


def _table(block: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(block.as_buffer()).read_all()


def each_with_each(held: DataFrame, passing: DataFrame, scans: int, start: Callable, schema: str) -> DataFrame:
    """Show every block of ``passing`` to every block of ``held`` (both from ``packed``).

    ``start(table)`` gives the state of a held block.  Its ``add(table)`` gets one passing block after the
    other and may yield record batches; ``finish()`` yields what is left.  The passing blocks are
    split into ``scans`` parts; each part starts a state of its own for each held block.
    A task keeps one held block and reads the passing ones one by one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = {}
        for batch in batches:
            for i, number in enumerate(batch.column("number").to_pylist()):
                if number not in states:
                    states[number] = start(_table(batch.column("held")[i]))
                yield from states[number].add(_table(batch.column("passing")[i]))
        for state in states.values():
            yield from state.finish()

    # The cross join keeps the right side's partition, here one block, and streams the left side.
    right = held.select("number", F.col("block").alias("held")).hint("shuffle_replicate_nl")
    left = passing.coalesce(scans).select(F.col("block").alias("passing"))
    return left.crossJoin(right).mapInArrow(run, schema)
