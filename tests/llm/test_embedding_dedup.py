import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sectorscope.llm import queries
from sectorscope.llm.embedding_dedup import mark_near_duplicate_vectors, plan_lsh_tables
from tests.llm.support import (
    collect_and_check,
    reference_connected_components,
    with_colliding_columns,
)
from tests.support.compare import assert_frame_equal, assert_rows_equal


def collect_dedup_results(spark, rows, **options):
    df = with_colliding_columns(
        spark.createDataFrame(
            list(rows), "vec_id long, embedding array<double>"
        ).coalesce(2)
    )
    marked_df = mark_near_duplicate_vectors(
        df.withColumns({"n_links": F.lit("old"), "vector": F.lit(0)}), **options
    )
    return [
        (row.vec_id, row.n_links, row.component_id, row.kept)
        for row in collect_and_check(marked_df)
    ]


def brute_force_dedup(ids, vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    components = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    return [
        (vec_id, int(row.sum()) - 1, components[vec_id], components[vec_id] == vec_id)
        for vec_id, row in zip(ids, adjacency)
    ]


def test_dedup_matches_brute_force_with_skewed_buckets(spark, like_a_cluster):
    rng = np.random.default_rng(8)
    base_vectors = rng.normal(size=(400, 32))
    near_threshold = base_vectors[:150] + rng.normal(scale=0.33, size=(150, 32))
    dense_cluster = base_vectors[-1] + rng.normal(scale=0.15, size=(200, 32))
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                near_threshold,
                dense_cluster,
                np.tile(dense_cluster[0], (300, 1)),
                3 * base_vectors[:5],
            ]
        )
    )
    actual = collect_dedup_results(spark, enumerate(vectors.tolist()), block_rows=32)
    assert_rows_equal(actual, brute_force_dedup(range(len(vectors)), vectors))


def test_handles_large_cluster_of_distinct_near_duplicates(spark):
    # Comparing these 20,000 near-duplicates pairwise in every LSH table would take many minutes.
    noise = F.transform(
        F.sequence(F.lit(1), F.lit(32)), lambda dim: F.xxhash64("id", dim) / 2.0**63
    )
    near_duplicate = F.transform(noise, lambda component: 1 + component / 10)
    vectors_df = spark.range(60_000).select(
        F.col("id").alias("vec_id"),
        F.when(F.col("id") % 3 == 0, near_duplicate)
        .otherwise(noise)
        .alias("embedding"),
    )
    counts_df = (
        mark_near_duplicate_vectors(vectors_df)
        .groupBy("n_links", F.col("component_id") == 0)
        .count()
    )
    assert_frame_equal(counts_df, [(19_999, True, 20_000), (0, False, 40_000)])


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 1.0]),
        (21, [1e200, 1e200]),
        (22, [1e-200, 1e-200]),
        (23, [1.0, 1.0, 0.0]),
    ]
    rows += [(24, [-1.0, 0.0]), (24, [-1.0, 0.0]), (None, [-1.0, -0.0])]
    expected = [(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))] + [
        (24, 2, 24, True)
    ] * 2
    expected += [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (23, 0, 23, True),
        (None, 2, 24, False),
    ]
    assert_rows_equal(collect_dedup_results(spark, rows), expected)
    assert collect_dedup_results(spark, []) == []


@pytest.mark.parametrize("vectors", [1000, 10**9])
def test_lsh_plan_meets_target_miss_rate_at_any_scale(vectors):
    plan = plan_lsh_tables(vectors, 0.95, 0.02)
    flipped_bits = (
        np.random.default_rng(9).random((20_000, 256)) < math.acos(0.95) / math.pi
    )
    differences = np.packbits(flipped_bits, axis=1).view("<i8")
    shares_bucket = np.any(
        [~(differences & mask).any(axis=1) for mask in plan.masks], axis=0
    )
    assert (
        np.mean(shares_bucket & (flipped_bits.sum(axis=1) <= plan.max_sketch_distance))
        >= 0.975
    )


def test_report_matches_brute_force(spark, sample_dir):
    ids, vectors = zip(
        *spark.read.parquet(f"{sample_dir}/embeddings.parquet")
        .select("vec_id", "embedding")
        .collect()
    )
    assert_frame_equal(
        queries.embedding_components(spark, sample_dir),
        brute_force_dedup(ids, np.array(vectors)),
    )
