"""Tests for exact top-k inner product search, checked against brute force."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from chargetide.llm import ball_trees, jobs, top_k
from tests.llm.corpus import run_duckdb_query
from tests.support import assert_tables_equal, table, values

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries: dict, vectors: dict, k: int) -> list[tuple]:
    matches = []
    for query_id, query in sorted(queries.items()):
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        matches += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return matches


def collect_ranked_matches(matches_df) -> list[tuple]:
    return values(matches_df, *matches_df.columns, by=["query_id", "rank"])


def test_handles_clusters_ties_and_duplicate_vectors_across_shards_and_blocks(spark):
    rng = np.random.default_rng(0)
    points = rng.integers(-40, 40, (12, 3))[rng.integers(12, size=4000)] + rng.integers(
        -3, 4, (4000, 3)
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist(), -5))
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 8 == 0}
    matches_df = top_k.top_inner_products(
        *(
            table(spark, VECTORS_SCHEMA, list(rows.items()))
            for rows in (queries, vectors)
        ),
        4,
        1200,
    )
    assert collect_ranked_matches(matches_df) == brute_force_top_k(queries, vectors, 4)


def test_handles_edge_case_vectors(spark):
    valid_vectors = {
        1: [2_000_000_001, 5],
        2: [2_000_000_001, 6],
        3: [2_000_000_001, 7, 1],
        4: [],
        5: [0, 0],
        6: [-1],
    }
    ignored_rows = [(None, [1, 1]), (7, None), (8, [1, None]), (6, [-1]), (6, [-2])]
    vectors_df = table(
        spark, VECTORS_SCHEMA, [*valid_vectors.items(), *ignored_rows]
    ).withColumns({"score": lit("x"), "shard": lit(1)})
    assert collect_ranked_matches(
        top_k.top_inner_products(vectors_df, vectors_df)
    ) == brute_force_top_k(valid_vectors, valid_vectors, 10)
    assert top_k.top_inner_products(vectors_df, vectors_df.limit(0)).isEmpty()
    assert top_k.top_inner_products(vectors_df.limit(0), vectors_df).isEmpty()


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = table(
        spark,
        "x array<float>",
        [([0.5, -0.0001, float("nan"), float("-inf"), None, 2.0**127],)],
    )
    assert df.select(top_k.quantize(col("x"))).first()[0] == [
        512,
        -1,
        None,
        None,
        None,
        2**137,
    ]


def test_supports_any_vector_magnitude_and_raises_only_on_result_overflow(spark):
    embeddings = {
        0: [1.0, 0.0],
        1: [3e6, 0.0],
        2: [0.5, 2.0**127],
        3: [-(2.0**127), 0.0],
        4: [0.25, 1.0],
    }
    vectors_df = table(spark, "vec_id long, x array<float>", list(embeddings.items()))
    vectors_df = vectors_df.withColumn("vector", top_k.quantize(col("x")))
    matches_df = top_k.top_inner_products(
        vectors_df.filter("vec_id = 0"), vectors_df, 3
    )
    assert collect_ranked_matches(matches_df) == [
        (0, 1, 1, 3_000_000 * 2**20),
        (0, 2, 2, 2**19),
        (0, 3, 4, 2**18),
    ]
    with pytest.raises(OverflowError, match="of 0 and 3"):
        top_k.top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df, 4)


def test_prunes_most_candidates_for_clustered_64_dimensional_vectors(spark):
    rng = np.random.default_rng(2)
    points = (
        rng.normal(0, 128, (30, 64))[rng.integers(30, size=6000)]
        + rng.normal(0, 48, (6000, 64))
    ).astype(int)
    vectors = dict(enumerate(points.tolist()))
    product_counter = spark.sparkContext.accumulator(0)
    queries = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 200 == 0
    }
    input_dfs = (
        table(spark, VECTORS_SCHEMA, list(rows.items())) for rows in (queries, vectors)
    )
    assert collect_ranked_matches(
        top_k.top_inner_products(*input_dfs, products=product_counter)
    ) == brute_force_top_k(queries, vectors, 10)
    assert 0 < product_counter.value < 0.1 * len(queries) * len(vectors)


def test_bounds_and_shared_score_threshold_prune_ball_tree():
    points = np.random.default_rng(1).integers(-1000, 1000, (2**14, 2))
    tree = ball_trees.build_tree(
        pa.table(
            {"shard": [0] * 2**14, "vec_id": range(2**14), "vector": points.tolist()}
        ),
        2,
    )

    def count_inner_products(kth_score) -> int:
        threshold = {"score": pa.array([kth_score], pa.int64()), "vec_id": [0]}
        search = ball_trees.BallTreeSearch(
            tree, pa.table({"query_id": [-1], "vector": [[3, 4]], **threshold}), 5, 2
        )
        search.matches()
        return search.products

    assert 0 < count_inner_products(None) <= 1024 and count_inner_products(8000) == 0


def test_job_matches_reference_sql(spark, medium_dir):
    expected = run_duckdb_query(medium_dir, "embeddings", jobs.NEAREST_EMBEDDINGS_SQL)
    assert_tables_equal(jobs.nearest_embeddings(spark, medium_dir), expected)
