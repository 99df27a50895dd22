"""Higher-order function helpers for recurrences over arrays, which Spark evaluates inside the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    lit,
    sequence,
    size,
    sqrt,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark has no subexpression elimination in lambdas."""
    return transform(array(value), body)[0]


def scan(
    items: Column, initial: Column, advance: Callable[[Column, Column], Column]
) -> Column:
    """Return every state of a fold over a non-empty array: ``initial``, then the state after each item.

    Spark copies the accumulator at every step, so states are collected in chunks of about the
    square root of the array length, and only whole chunks are appended to the result.
    """
    chunk_size = sqrt(size(items)).cast("int")

    def append_state(states: Column, item: Column) -> Column:
        return concat(
            states,
            transform(F.slice(states, -1, 1), lambda state: advance(state, item)),
        )

    def append_chunk(states: Column, start: Column) -> Column:
        chunk = aggregate(
            F.slice(items, start, chunk_size), F.slice(states, -1, 1), append_state
        )
        return concat(states, F.slice(chunk, 2, chunk_size))

    return aggregate(
        sequence(lit(1), size(items), chunk_size), array(initial), append_chunk
    )
