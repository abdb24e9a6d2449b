"""Helpers for applying NumPy functions within a partition, for operators that need linear algebra.

These functions take and return `Columns`: one NumPy array per column, with NaN for null. A column
of equal-length arrays becomes a matrix with one row per DataFrame row.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

import tickerloom
from tickerloom.operators.skew import repartition_by_key
from tickerloom.schemas import Schema, to_ddl

# Pickle task functions by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(tickerloom)

Columns = dict[str, np.ndarray]

_ROWS_PER_OUTPUT_BATCH = 10_000
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "array<double>": pa.list_(pa.float64()),
    "array<bigint>": pa.list_(pa.int64()),
}


def map_chunks(
    df: DataFrame, func: Callable[[Columns], Columns], schema: Schema, chunk_size: int
) -> DataFrame:
    """Apply `func` to each partition in chunks of at most `chunk_size` rows."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(map(_from_arrow, batches), chunk_size):
            for start in range(0, n_rows(batch), chunk_size):
                yield _to_arrow(
                    func(take(batch, slice(start, start + chunk_size))), schema
                )

    return df.mapInArrow(process_partition, to_ddl(schema))


def map_groups(
    df: DataFrame,
    key: Sequence[str],
    func: Callable[[Columns], Columns],
    schema: Schema,
) -> DataFrame:
    """Apply `func` to each group, with rows sorted by symbol. Callers must bound the group size.

    Unlike `applyInArrow`, which transfers each group to and from the JVM separately, this transfers
    many groups per batch. That is several times faster for groups of about a dozen rows.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = map(func, _iter_groups(map(_from_arrow, batches)))
        return (
            _to_arrow(batch, schema)
            for batch in _coalesce_batches(results, _ROWS_PER_OUTPUT_BATCH)
        )

    group_start_expr = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY symbol) = 1 AS opens_group"
    return (
        repartition_by_key(df, *key)
        .selectExpr("*", group_start_expr)
        .mapInArrow(process_partition, to_ddl(schema))
    )


def n_rows(columns: Columns) -> int:
    """Return the number of rows in a batch."""
    return len(next(iter(columns.values())))


def take(columns: Columns, indexer: slice | np.ndarray) -> Columns:
    """Select rows by slice, boolean mask or integer indices."""
    return {name: values[indexer] for name, values in columns.items()}


def concat_batches(batches: Sequence[Columns]) -> Columns:
    """Concatenate batches row-wise, preserving their order."""
    return {
        name: np.concatenate([batch[name] for batch in batches]) for name in batches[0]
    }


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Mean-centre and L2-normalize each row, so that the dot product of two rows is their correlation."""
    centred = matrix - matrix.mean(axis=1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def _coalesce_batches(batches: Iterable[Columns], min_rows: int) -> Iterator[Columns]:
    buffer, n_buffered_rows = [], 0
    for batch in filter(n_rows, batches):
        buffer.append(batch)
        n_buffered_rows += n_rows(batch)
        if n_buffered_rows >= min_rows:
            yield concat_batches(buffer)
            buffer, n_buffered_rows = [], 0
    if buffer:
        yield concat_batches(buffer)


def _iter_groups(batches: Iterable[Columns]) -> Iterator[Columns]:
    buffer = []
    for batch in filter(n_rows, batches):
        is_group_start = batch.pop("opens_group")
        for start, end in pairwise(
            sorted({0, *np.flatnonzero(is_group_start), len(is_group_start)})
        ):
            if is_group_start[start] and buffer:
                yield concat_batches(buffer)
                buffer = []
            buffer.append(take(batch, slice(start, end)))
    if buffer:
        yield concat_batches(buffer)


def _from_arrow(batch: pa.RecordBatch) -> Columns:
    def to_numpy_array(column: pa.Array) -> np.ndarray:
        if pa.types.is_list(column.type):
            return to_numpy_array(column.flatten()).reshape(len(column), -1)
        return column.to_numpy(zero_copy_only=False)

    return {name: to_numpy_array(batch[name]) for name in batch.schema.names}


def _to_arrow(columns: Columns, schema: Schema) -> pa.RecordBatch:
    def to_arrow_array(values: np.ndarray, arrow_type: pa.DataType) -> pa.Array:
        if pa.types.is_list(arrow_type):
            offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            return pa.ListArray.from_arrays(
                offsets, to_arrow_array(values.ravel(), arrow_type.value_type)
            )
        return pa.array(values, arrow_type, from_pandas=True)

    return pa.record_batch(
        {
            name: to_arrow_array(columns[name], _ARROW_TYPES[sql_type])
            for name, sql_type in schema.items()
        }
    )
