"""Columns computed from texts in Arrow batches, a bounded amount of text at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

#: Input bytes handled at a time; a longer single value is handled alone.
SLICE_BYTES = 2 << 20


def slices(batch: pa.RecordBatch, source: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch whose ``source`` values hold about ``limit`` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch.column(source)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for a, b in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(a, b - a)


def add_columns(df: DataFrame, source: str, kinds: dict[str, str],
                start: Callable[[], Callable[[pa.Array], list[pa.Array]]]) -> DataFrame:
    """``df`` with columns computed from its string or binary column ``source``.

    ``kinds`` gives the new columns' names and SQL types; an input column of the
    same name is replaced.  ``start`` runs once per task and returns the function
    that turns a slice of ``source`` into the new columns.
    """
    kept = [c for c in df.columns if c not in kinds]
    schema = StructType([df.schema[c] for c in kept]
                        + [StructField(n, _parse_datatype_string(k)) for n, k in kinds.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in slices(batch, source):
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in kept] + compute(part.column(source)), names=[*kept, *kinds])

    return df.mapInArrow(run, schema)
