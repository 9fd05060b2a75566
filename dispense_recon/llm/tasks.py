"""Helpers for running vectorized Arrow and NumPy code in Spark tasks on size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from dispense_recon.session import configure_worker_python_path
from dispense_recon.sources.workspace import materialize

Columns = Mapping[str, Any]

# Vectorized code needs about 30x the text size in memory, so this keeps a worker near 100 MB.
SLICE_BYTES = 4 << 20
_ROW_BYTES = 64
_ROW_BATCH_SIZE = 256
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def slices(values: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or binary array into slices of about `target_bytes`, keeping values whole."""
    sizes = (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // target_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(values)])
    )


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition's batches through `func`, which yields columns matching `schema`."""
    arrow_schema = prepare_arrow_schema(rows.sparkSession, schema)

    def wrapper(batches):
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
            # Otherwise Arrow's pool retains freed memory while NumPy allocates more outside it.
            pa.default_memory_pool().release_unused()

    return rows.mapInArrow(_copy_function_name(func, wrapper), schema)


def map_text_slices(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to slices of rows that hold about `SLICE_BYTES` of `text` each."""

    def wrapper(batches):
        return (
            func(batch[chunk]) for batch in batches for chunk in slices(batch["text"])
        )

    return map_partitions(rows, _copy_function_name(func, wrapper), schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group of rows. The caller is responsible for bounding group size."""
    arrow_schema = prepare_arrow_schema(rows.sparkSession, schema)

    def wrapper(group):
        return pa.Table.from_pydict(func(group), arrow_schema)

    return rows.groupBy(*keys).applyInArrow(_copy_function_name(func, wrapper), schema)


def apply_to_texts(
    func: Callable[..., Any], result_type: str, text: Column, *extra_columns: Column
) -> Column:
    """Apply `func` as a scalar Arrow UDF to size-bounded slices of `text` and `extra_columns`."""
    configure_worker_python_path(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def wrapper(*arrays: pa.Array) -> pa.Array:
        results = (
            func(*(array[chunk] for array in arrays)) for chunk in slices(arrays[0])
        )
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    return F.arrow_udf(_copy_function_name(func, wrapper), result_type)(
        text, *extra_columns
    )


def prepare_arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    """Configure the workers' Python path and convert a DDL schema to an Arrow schema."""
    configure_worker_python_path(spark)
    return to_arrow_schema(DataType.fromDDL(schema))


def settle(rows: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Materialize rows to the shared scratch directory and clean up the upstream shuffle files.

    Spark would otherwise keep those files on executor disks until the next garbage collection.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(rows, purpose, **options)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of `batches` as dicts, converting `_ROW_BATCH_SIZE` rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            yield from batch.slice(start, _ROW_BATCH_SIZE).to_pylist()


def batch_rows(rows: Iterable[dict], largest_column: str) -> Iterator[Columns]:
    """Group rows into columnar batches with about `SLICE_BYTES` in `largest_column` each."""
    total_size = 0

    def assign_batch(row: dict) -> int:
        nonlocal total_size
        total_size += len(row[largest_column] or "") + _ROW_BYTES
        return total_size // SLICE_BYTES

    for _, group in groupby(rows, assign_batch):
        batch = list(group)
        yield {name: [row[name] for row in batch] for name in batch[0]}


def to_list_array(values: Any, counts: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting `values` into consecutive lists of lengths `counts`."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(counts)].astype(np.int32), values
    )


def _copy_function_name(func: Callable, wrapper: Callable) -> Callable:
    """Give `wrapper` the name of the function it wraps, so that name appears in query plans."""
    wrapper.__name__ = getattr(func, "func", func).__name__
    return wrapper
