"""Helpers for processing Arrow batches in Python with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from chargetide.frames import deal_out

MIB = 1024 * 1024
_ROWS_PER_BATCH = 256
_BYTES_PER_BATCH = 16 * MIB

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[list]], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield one list of columns per output batch, in ``schema`` order."""

    def process_partition(batches: Batches) -> Batches:
        return (pa.record_batch(columns, schema=schema) for columns in func(batches))

    return df.mapInArrow(process_partition, from_arrow_schema(schema))


def map_sorted_groups(
    df: DataFrame,
    key: str,
    order: list[Column | str],
    func: Callable[[object, Iterator[dict]], Iterable[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each key and its sorted rows, for inherently sequential computations such as SHA-256.

    Rows are streamed in small chunks, so memory use is constant regardless of group size.
    """

    def process_partition(batches: Batches) -> Iterator[list]:
        chunks = (
            batch[offset:][:_ROWS_PER_BATCH]
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
        )
        groups = groupby(
            (row for chunk in chunks for row in chunk.to_pylist()), itemgetter(key)
        )
        return iter_column_batches(
            result for group in groups for result in func(*group)
        )

    return map_batches(
        deal_out(df, [key]).sortWithinPartitions(key, *order), process_partition, schema
    )


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Iterate over the rows of the batches as tuples, converting one row at a time."""
    return (
        tuple(value.as_py() for value in row)
        for batch in batches
        for row in zip(*batch.columns)
    )


def iter_column_batches(
    rows: Iterable[tuple], size_func: Callable[[tuple], int] = lambda row: 0
) -> Iterator[list]:
    """Buffer rows and yield them as lists of columns, flushing at the row count or byte size limit."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += size_func(row)
        if len(buffer) == _ROWS_PER_BATCH or buffered_bytes >= _BYTES_PER_BATCH:
            yield [list(column) for column in zip(*buffer)]
            buffer, buffered_bytes = [], 0
    if buffer:
        yield [list(column) for column in zip(*buffer)]


def slice_by_bytes(values: pa.Array, limit: int = MIB) -> Iterator[slice]:
    """Split strings into contiguous slices of about ``limit`` bytes. Any excess is smaller than the slice's last value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    offsets = np.cumsum(sizes) - sizes
    boundaries = np.flatnonzero(np.diff(offsets // limit, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*boundaries, len(values)]))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each item's group index and its position within that group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(counts) - counts)[group_indices],
    )


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]
