"""Tests for sharding by extendible hashing, checked against recursive bucket splitting."""

import random
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, octet_length, xxhash64

from chargetide.llm import jobs, sharding
from tests.llm.corpus import make_documents
from tests.support import assert_tables_equal, table, values


def reference_shard_names(
    rows: list[tuple], max_bytes: int, prefix: str = "h"
) -> dict[int, str]:
    """Map each document ID to its expected shard name, given (doc_id, hash bits, size in bytes) rows."""
    if sum(size for *_, size in rows) <= max_bytes or len(rows) == 1:
        return {doc_id: prefix for doc_id, *_ in rows}
    zero_bucket, one_bucket = (
        [row for row in rows if row[1][len(prefix) - 1] == bit] for bit in "01"
    )
    return reference_shard_names(
        zero_bucket, max_bytes, prefix + "0"
    ) | reference_shard_names(one_bucket, max_bytes, prefix + "1")


def test_splits_only_oversized_buckets_and_preserves_prefixes_as_data_grows(spark):
    rng = random.Random(0)
    documents_df = make_documents(
        spark, ["é" * rng.choice([0, 5, 20, 60, 260, 500, 900]) for _ in range(1500)]
    )
    hashed_rows = documents_df.select(
        "doc_id", xxhash64("doc_id"), octet_length("text")
    ).collect()
    expected = reference_shard_names(
        [
            (n, f"{hash_value % 2**64:064b}", size)
            for n, hash_value, size in hashed_rows
        ],
        1000,
    )

    assignments = values(
        sharding.assign_shards(documents_df, 1000),
        "doc_id",
        "shard",
        "depth",
        by="doc_id",
    )
    assert assignments == [
        (n, name, len(name) - 1) for n, name in sorted(expected.items())
    ]
    assert max(map(len, expected.values())) > 17
    subset_assignments = values(
        sharding.assign_shards(documents_df.filter("doc_id < 200"), 1000),
        "doc_id",
        "shard",
        by="doc_id",
    )
    assert all(expected[n].startswith(name) for n, name in subset_assignments)


def test_duplicate_keys_overflow_into_shards_within_size_limit(spark):
    rows = (
        [(7, "x" * 30)] * 10
        + [(None, "y" * 60)] * 2
        + [(1, None), (2, ""), (3, "z" * 500_000), (4, "w" * 100)]
    )
    extra_columns = {
        name: lit("mine") for name in ("row", "hash", "slot", "bytes", "shard")
    }
    assignments = sharding.assign_shards(
        table(spark, "doc_id long, text string", rows).withColumns(extra_columns), 100
    ).collect()
    assert Counter((row.doc_id, row.text) for row in assignments) == Counter(rows)
    assert {(row.row, row.hash, row.slot, row.bytes) for row in assignments} == {
        ("mine",) * 4
    }
    assert sorted(
        Counter(row.shard for row in assignments if row.doc_id == 7).values()
    ) == [1, 3, 3, 3]
    for shard in {row.shard for row in assignments}:
        sizes = [row.n_bytes for row in assignments if row.shard == shard]
        assert sum(sizes) <= 100 or sizes == [500_000]


def test_writes_one_file_per_shard_and_does_not_overwrite(spark, small_dir, tmp_path):
    documents_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    path = tmp_path / "shards"
    sharded_df = sharding.assign_shards(documents_df, 64 * 1024)
    assert_tables_equal(
        sharding.write_shards(sharded_df, str(path)).select(*documents_df.columns),
        documents_df,
    )
    file_counts = Counter(file.parent for file in path.glob("shard=*/part-*"))
    assert len(file_counts) > 4 and set(file_counts.values()) == {1}
    with pytest.raises(AnalysisException):
        sharding.write_shards(sharded_df, str(path))


def test_job_handles_empty_table(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert jobs.document_shards(spark, str(tmp_path)).isEmpty()
