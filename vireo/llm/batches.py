"""Helpers shared by the text operators: Arrow batches of documents and safe column names."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Texts are turned into Python strings this many bytes at a time, which bounds a task's memory.
SLICE_BYTES = 2 << 20


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``SLICE_BYTES`` of the column, or one row."""
    values = batch.column(column)
    rows = max(1, int(batch.num_rows * SLICE_BYTES / max(1, values.nbytes)))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def free_name(df: DataFrame, wanted: str) -> str:
    """The wanted column name, with underscores appended while the table already uses it."""
    used = {c.lower() for c in df.columns}
    while wanted.lower() in used:
        wanted += "_"
    return wanted


def add_text_columns(df: DataFrame, column: str, added: T.StructType,
                     start: Callable[[], Callable[[list], list[pa.Array]]]) -> DataFrame:
    """Append columns that a Python function computes from one column of each row.

    ``start`` runs once per task and returns the function, which gets a list of values and
    returns one Arrow array per added column. Columns of the table that have the name of an
    added one are replaced.
    """
    names = {f.name.lower() for f in added}
    kept = [f for f in df.schema if f.name.lower() not in names]
    schema = T.StructType([*kept, *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in slices(batch, column):
                new = compute(part.column(column).to_pylist())
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), *new], schema.names)

    return df.mapInArrow(run, schema)
