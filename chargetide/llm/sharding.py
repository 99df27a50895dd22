"""Size-bounded sharding with extendible hashing. No Python code runs on the executors.

A bucket holds the rows whose key hashes share its bit prefix. A bucket is split on the next bit only
when it exceeds the byte limit, so rows in other shards keep their assignment as the corpus grows. A
bucket id is a 1 bit followed by the prefix: the root is 1, and the children of n are 2n and 2n + 1.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    call_function,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    overlay,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from chargetide.llm.tables import unnest_columns, nest_columns
from chargetide.operators.skew import route_by_group_size, with_running_total
from chargetide.sources.storage import materialize, scratch

_HASH_BITS = 62
# The first pass goes _SPARE_BITS deeper than a uniform split needs; each later pass adds _BITS_PER_PASS bits.
_SPARE_BITS = 4
_BITS_PER_PASS = 12
_MAX_BROADCAST_ENTRIES = 500_000


def build_directory(
    rows: DataFrame, max_bytes: int, key: Column | str, size: Column
) -> DataFrame:
    """Return each non-empty ``bucket`` with its local ``depth``, ``rows``, ``bytes`` and ``largest`` row size.

    A bucket exceeds ``max_bytes`` only if all its rows have the same hash, so it cannot be split further.
    """
    if max_bytes < 1:
        raise ValueError("Expected max_bytes >= 1")
    bucket, depth = col("bucket"), col("depth")
    agg_funcs = {
        "rows": F.sum,
        "bytes": F.sum,
        "largest": F.max,
        "least_hash": F.min,
        "most_hash": F.max,
    }
    agg_exprs = [func(name).alias(name) for name, func in agg_funcs.items()]
    sibling_window = Window.partitionBy(shiftright(bucket, 1))
    parent_stats = {
        name: func(name).over(sibling_window) for name, func in agg_funcs.items()
    }
    parent_needs_split = (parent_stats["bytes"] > max_bytes) & (
        parent_stats["least_hash"] < parent_stats["most_hash"]
    )
    needs_split = (col("bytes") > max_bytes) & (col("least_hash") < col("most_hash"))

    with scratch(rows.sparkSession) as store:
        pending_df = store(
            rows.select(
                _hash_key(key).alias("least_hash"),
                _non_negative_size(size).alias("bytes"),
            )
        )
        (total_bytes,) = pending_df.agg(F.sum("bytes")).first()
        pending_df = pending_df.withColumns(
            {"rows": lit(1), "largest": col("bytes"), "most_hash": col("least_hash")}
        )
        uniform_depth = math.ceil(math.log2(max((total_bytes or 0) / max_bytes, 1)))
        pass_dfs, min_depth, max_depth = (
            [],
            0,
            min(uniform_depth + _SPARE_BITS, _HASH_BITS),
        )
        while True:
            # Aggregate the rows once at the deepest level of this pass, then roll up to the shallower levels.
            deepest_prefix = shiftright("least_hash", _HASH_BITS - max_depth)
            prefix_stats_df = pending_df.groupBy(deepest_prefix.alias("cell")).agg(
                *agg_exprs
            )
            levels_df = prefix_stats_df.withColumn(
                "depth", explode(sequence(lit(min_depth), lit(max_depth)))
            )
            bucket_stats_df = levels_df.groupBy(
                _hash_prefix(col("least_hash"), depth).alias("bucket"), depth
            ).agg(*agg_exprs)
            pass_dfs.append(
                store(
                    bucket_stats_df.withColumn(
                        "reached", parent_needs_split | (depth == 0)
                    ).filter("reached")
                )
            )
            oversized_df = (
                pass_dfs[-1].filter(needs_split & (depth == max_depth)).select("bucket")
            )
            if oversized_df.isEmpty():
                leaf_buckets_df = reduce(DataFrame.unionByName, pass_dfs).filter(
                    ~needs_split
                )
                return materialize(
                    leaf_buckets_df.select(
                        "bucket", "depth", "rows", "bytes", "largest"
                    )
                )
            pending_df = pending_df.join(
                oversized_df, deepest_prefix == bucket, "left_semi"
            )
            min_depth, max_depth = max_depth + 1, min(
                max_depth + _BITS_PER_PASS, _HASH_BITS
            )


def assign_shards(
    rows: DataFrame,
    max_bytes: int,
    key: Column | str = "doc_id",
    size: Column | None = None,
) -> DataFrame:
    """Add each row's ``n_bytes``, ``bucket``, bucket ``depth`` and ``shard`` name.

    ``size`` is the row size in bytes and defaults to the UTF-8 length of ``text``. A shard exceeds ``max_bytes``
    only if it consists of a single oversized row. Shard names are ``h`` followed by the bucket's bit prefix.

    Null or empty text counts as zero bytes. Rows with the same key, including null, share a bucket; if they
    exceed the limit, the bucket gets overflow shards suffixed ``-1``, ``-2`` and so on. All rows and columns are
    preserved, except that the four output columns replace any of the same name. Empty input gives an empty result.
    """
    size = octet_length("text") if size is None else size
    directory_df = build_directory(rows, max_bytes, key, size)
    overflows = (col("bytes") > max_bytes) & (col("rows") > 1)
    num_buckets, has_overflow = directory_df.agg(count("*"), bool_or(overflows)).first()

    # Index the directory by the first `slot_bits` bits. Shallower buckets span several slots; deeper ones share a slot.
    slot_bits = num_buckets.bit_length()
    bucket = col("bucket")
    depth = col("depth")
    min_hash = call_function("shiftleft", bucket, _HASH_BITS - depth)
    max_hash = min_hash + (
        call_function("shiftleft", lit(1).cast("long"), _HASH_BITS - depth) - 1
    )
    slot = explode(
        sequence(
            _hash_prefix(min_hash, lit(slot_bits)),
            _hash_prefix(max_hash, lit(slot_bits)),
        )
    ).alias("slot")
    rows_per_shard = when(
        overflows, greatest(floor(try_divide(lit(max_bytes), "largest")), lit(1))
    )
    entries_df = directory_df.select(
        slot, struct(bucket, depth, rows_per_shard.alias("per_shard")).alias("entry")
    )
    slots_df = entries_df.groupBy("slot").agg(collect_list("entry").alias("entries"))
    slots_df = (
        broadcast(slots_df)
        if num_buckets + 2**slot_bits <= _MAX_BROADCAST_ENTRIES
        else slots_df
    )

    hashed_df = nest_columns(
        rows,
        hash=_hash_key(key),
        slot=_hash_prefix(_hash_key(key), lit(slot_bits)),
        n_bytes=_non_negative_size(size),
    )
    matching_entries = F.filter(
        "entries",
        lambda entry: _hash_prefix(col("hash"), entry["depth"]) == entry["bucket"],
    )
    bucketed_df = (
        hashed_df.join(slots_df, "slot")
        .withColumn("own", get(matching_entries, 0))
        .select("row", "n_bytes", "own.*")
    )
    needs_paging = isnotnull("per_shard") if has_overflow else None
    paged_df = route_by_group_size(
        bucketed_df,
        needs_paging,
        lambda df: df.withColumn("page", lit(0)),
        _paginate_overflow_rows,
    )
    shard_name = concat_ws(
        "-", overlay(F.bin(bucket), lit("h"), 1), nullif(col("page"), lit(0))
    )
    return unnest_columns(
        paged_df, n_bytes=col("n_bytes"), bucket=bucket, depth=depth, shard=shard_name
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write each shard as one Parquet file under ``path/shard=<name>`` and return the written rows.

    Existing data is never overwritten: ``path`` must not already exist.
    """
    sharded_df.repartition("shard").write.partitionBy("shard").option(
        "maxRecordsPerFile", 0
    ).parquet(path)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _paginate_overflow_rows(rows: DataFrame) -> DataFrame:
    """Split the rows of each overflowing bucket into pages. A materialized row id breaks ties between identical rows."""
    indexed_df = materialize(rows.withColumn("place", monotonically_increasing_id()))
    ranked_df = with_running_total(
        indexed_df, ["bucket"], ["n_bytes", "place"], lit(1), "rank", crowded=lit(True)
    )
    return ranked_df.select(
        *rows.columns, floor((col("rank") - 1) / col("per_shard")).alias("page")
    )


def _hash_key(key: Column | str) -> Column:
    """Hash a key to its bucket id at the maximum depth."""
    return shiftrightunsigned(xxhash64(key), 64 - _HASH_BITS) + (1 << _HASH_BITS)


def _hash_prefix(key_hash: Column, depth: Column) -> Column:
    return call_function("shiftright", key_hash, _HASH_BITS - depth)


def _non_negative_size(size: Column) -> Column:
    return greatest(size.cast("long"), lit(0))
