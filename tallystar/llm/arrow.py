"""Adding computed columns to a DataFrame through Arrow batches."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tallystar.session import new_run_root

# Rows are handed to the computing function in slices of about this many bytes
# of text, so that its working arrays stay small whatever the text lengths are.
SLICE_BYTES = 4 << 20


def read_table(spark, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(frame: DataFrame, label: str) -> DataFrame:
    """The frame as a table of known size, by which Spark chooses how to join it."""
    path = new_run_root(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def column(name: str) -> F.Column:
    """A column whose name may hold dots or other special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def without(frame: DataFrame, names: list[str]) -> DataFrame:
    """The frame without columns of these names, whatever their case."""
    gone = {name.lower() for name in names}
    return frame.select(*(column(name) for name in frame.columns if name.lower() not in gone))


def as_bytes(values: pa.Array) -> list[bytes | None]:
    """Text or binary values as bytes; null stays None."""
    if pa.types.is_large_string(values.type) or pa.types.is_large_binary(values.type):
        return values.cast(pa.large_binary()).to_pylist()
    return values.cast(pa.binary()).to_pylist()


def slices(batch: pa.RecordBatch, name: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch, each with about `limit` bytes in one column."""
    if not batch.num_rows:
        return
    rows = max(1, int(batch.num_rows * limit / (batch.column(name).nbytes + 1)))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def map_batches(frame: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: T.StructType | str) -> DataFrame:
    """`mapInArrow` that gives memory back when a task ends, as idle workers live on beside later stages."""
    def tidy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
            if trim:
                trim(0)

    return frame.mapInArrow(tidy, schema)


def with_columns(frame: DataFrame, added: T.StructType, text: str,
                 compute: Callable[[list[bytes | None]], list[list]], slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """The frame with columns computed from its text column.

    `compute` gets the texts of some rows as UTF-8 bytes and returns one list
    for each added column; it gets about `slice_bytes` of text at a time.  Columns
    that the frame already has under an added name are replaced.
    """
    base = without(frame, added.fieldNames())
    fields = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, slice_bytes):
                values = compute(as_bytes(part.column(text)))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *(pa.array(v, f.type) for v, f in zip(values, fields, strict=True))],
                    names=[*part.schema.names, *fields.names])

    return map_batches(base, run, T.StructType([*base.schema.fields, *added.fields]))
