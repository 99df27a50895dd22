"""Helpers for combining row-level conditions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical AND."""
    return reduce(and_, conditions)


def failed_checks(checks: dict[str, Column]) -> Column:
    """Return the names of the checks that evaluate to false or null, in the order given."""
    return array_compact(
        array(*(when(passed, None).otherwise(name) for name, passed in checks.items()))
    )
