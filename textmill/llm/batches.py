"""Columns computed in Arrow batches of bounded size inside the tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textmill.session import ship_library

# Text that one call of a worker sees; a single longer text is passed alone.
SLICE_BYTES = 2 << 20


def quoted(name: str) -> str:
    """A column name as SQL writes it, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def others(df: DataFrame, taken: Sequence[str]) -> list[str]:
    """The columns of ``df`` whose names, in any case, are not in ``taken``."""
    names = {t.lower() for t in taken}
    return [c for c in df.columns if c.lower() not in names]


def slices(batch: pa.RecordBatch, position: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch where the column at ``position`` passes ``limit`` bytes.

    The column holds texts, arrays, or structs whose first field does.
    """
    if batch.num_rows == 0:
        return
    column = batch.column(position)
    if pa.types.is_struct(column.type):
        column = column.flatten()[0]
    lengths = (pc.list_value_length(column) if pa.types.is_list(column.type)
               else pc.binary_length(column))
    ends = np.cumsum(pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def with_batch_columns(df: DataFrame, column: str, fields: StructType,
                       make_worker: Callable[[], Callable[[pa.Array], Sequence[pa.Array]]],
                       drop: Sequence[str] = (), slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``df`` with the columns ``fields``, computed from ``column`` in Arrow batches.

    ``make_worker`` runs once per task and returns the function that turns one
    array of inputs, of up to ``slice_bytes`` (items, for arrays), into one array per new field. New fields replace columns
    of the same name (in any case); the columns in ``drop`` are left out.
    """
    ship_library(df.sparkSession)
    kept = others(df, [*fields.names, *drop])
    staged = df.select(*[F.col(quoted(c)) for c in kept], F.col(quoted(column)).alias("batch_input"))
    schema = StructType([*staged.schema.fields[:-1], *fields.fields])
    names, width = schema.names, len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = make_worker()
        for batch in batches:
            for part in slices(batch, width, slice_bytes):
                made = worker(part.column(width))
                yield pa.RecordBatch.from_arrays([*part.columns[:width], *made], names)

    return staged.mapInArrow(run, schema)
