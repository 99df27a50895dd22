"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    shiftrightunsigned,
    struct,
    try_parse_url,
    xxhash64,
)

from chargetide.columns import Keys

_MAX_HOT_KEYS = 10_000
_MIN_HOT_KEY_ROWS = 1_000
_SAMPLE_MARGIN = 100


def skew_aware_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Keys, how: str = "inner"
) -> DataFrame:
    """Join rows with skewed keys to a materialized lookup table that has one narrow row per key.

    ``lookup_df`` holds each key's row count in ``weight``, which is dropped from the result. Up to 10,000
    of the hottest keys use a broadcast join, so their rows are not shuffled. Any key beyond those holds at
    most 1/10,000 of the rows. ``how`` must be ``inner`` or ``left``.
    """
    keys, weight = list(keys), col("weight")
    hot_keys_df = (
        lookup_df.filter(weight >= _MIN_HOT_KEY_ROWS)
        .orderBy(weight.desc(), *keys)
        .limit(_MAX_HOT_KEYS)
    )
    broadcast_df = broadcast(hot_keys_df)
    return (
        rows.join(broadcast_df, keys, "left_anti")
        .join(lookup_df, keys, how)
        .unionByName(rows.join(broadcast_df, keys))
        .drop("weight")
    )


def hash_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows of a materialized DataFrame, taking those with the smallest key hashes."""
    # Pre-filter on the hash so that each task does not send its own top max_rows to the final merge.
    normalized_hash = shiftrightunsigned(xxhash64(key), 11) / 2.0**53
    return (
        rows.filter(normalized_hash * rows.count() <= 2 * max_rows + _SAMPLE_MARGIN)
        .orderBy(normalized_hash, *rows.columns)
        .limit(max_rows)
    )


def nest_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct so that their names cannot collide with the added temporary columns."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_columns.items()),
    )


def unnest_columns(rows: DataFrame, **output_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append the output columns, replacing any column of the same name."""
    row = col("row")
    for name, column in output_columns.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def url_host(url: Column) -> Column:
    """Return the lowercased URL host without a leading ``www.``, or null if there is no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def url_section(url: Column) -> Column:
    """Return the first directory of the URL path, or an empty string for a top-level page."""
    return regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)
