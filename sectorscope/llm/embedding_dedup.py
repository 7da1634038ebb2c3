"""Detect near-duplicate vectors with random-hyperplane LSH (Charikar, 2002) and exact cosine similarity.

Each distinct vector gets a sketch of 256 sign bits, one per random hyperplane. Each hash table is
keyed by its own random subset of those bits. Candidate generation uses only sketches; a full vector
is joined only into tiles where it has a candidate, for verification by exact cosine similarity. A pair
is assigned to the first table in which it collides, so each edge is verified and counted once.

Large clusters of near duplicates would still require all-pairs comparison, so the mean direction of
each hot bucket is used as a pivot. Vectors within half the threshold angle of the same pivot are
guaranteed to form a clique. Its edges are counted directly, and members are compared only with non-members.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.llm.batches import lists_to_matrix, map_slices, matrix_to_lists
from sectorscope.llm.buckets import (
    BLOCK_ROWS,
    UnionFind,
    iter_candidate_pairs,
    assign_component_ids,
    map_tiles,
    assign_tiles,
)
from sectorscope.llm.rows import left_join_by_key, collection_literal
from sectorscope.operators.joins import join_skewed
from sectorscope.scratch import materialize

_SKETCH_BITS = 256
_MIN_KEY_BITS = 10
_MAX_TABLES = 2000
# Only this many of the largest clusters get a pivot. The rest are compared pairwise, with the same result.
_MAX_PIVOTS = 256
# Target number of unrelated vectors per bucket, used to choose the key width.
_EXPECTED_BUCKET_ROWS = 16


class LshPlan(NamedTuple):
    """The key bitmask for each LSH table and the maximum Hamming distance between candidate sketches."""

    masks: np.ndarray
    max_sketch_distance: int


def mark_near_duplicate_vectors(
    embeddings_df: DataFrame,
    min_cosine: float = 0.95,
    miss_rate: float = 1e-4,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Mark near-duplicate vectors by adding `n_links`, `component_id` and `kept` columns.

    Rows match if their double-precision cosine similarity is at least `min_cosine`. `miss_rate` is the
    false-negative rate for pairs exactly at the threshold; it is much lower for more similar pairs.
    `n_links` counts the other rows that match directly, `component_id` is the smallest ID in the
    connected component, and `kept` is true for rows with that ID.

    Vectors that are null, empty or zero, or contain a null or non-finite element, match nothing.
    Vectors of different dimensions never match. Duplicate rows match each other, and non-null IDs take
    precedence over null IDs. Existing columns with these three names are overwritten.
    """
    vector = _valid_vector_or_null(F.col(vector_column))
    valid_df = embeddings_df.select(
        F.col(id_column).alias("id"), vector.alias("vector")
    ).dropna(subset="vector")
    distinct_df = valid_df.groupBy("vector").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies")
    )
    sketch = map_slices(
        F.col("vector"),
        lambda vectors: _compute_sketches(vectors, seed),
        "array<bigint>",
    )
    nodes_df = materialize(
        distinct_df.withColumns(
            {"node": F.monotonically_increasing_id(), "sketch": sketch}
        )
    )

    plan = plan_lsh_tables(nodes_df.count(), min_cosine, miss_rate, seed)
    nodes_df = _with_cliques(
        nodes_df, _select_pivots(nodes_df, plan, min_cosine, block_rows), min_cosine
    )
    edges_df = materialize(
        _build_verified_edges(nodes_df, plan, min_cosine, block_rows).unionByName(
            _build_clique_edges(nodes_df)
        )
    )
    match_counts_df = edges_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = assign_component_ids(
        nodes_df.select("node", "first_id"), edges_df.select("node", "root")
    )
    results_df = nodes_df.join(
        components_df.join(match_counts_df, "node", "left"), "node"
    ).select(
        "vector",
        (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        "component_id",
    )
    component_id = F.coalesce("component_id", id_column)
    return left_join_by_key(embeddings_df, vector, results_df).withColumns(
        {
            "n_links": F.zeroifnull("n_links"),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(F.col(id_column)),
        }
    )


def plan_lsh_tables(
    num_vectors: int, min_cosine: float, miss_rate: float, seed: int = 0
) -> LshPlan:
    """Choose the key width for `num_vectors` and the number of LSH tables needed to meet `miss_rate`.

    The error budget is split evenly between pairs that never collide and pairs that exceed the Hamming distance limit.
    """
    if not (0 < min_cosine < 1 and 0 < miss_rate < 1):
        raise ValueError("min_cosine and miss_rate must lie between 0 and 1")
    key_bits = max(_MIN_KEY_BITS, (num_vectors // _EXPECTED_BUCKET_ROWS).bit_length())
    flip_prob = math.acos(min_cosine) / math.pi
    distances = range(_SKETCH_BITS + 1)
    distance_probs = np.array(
        [
            math.comb(_SKETCH_BITS, d)
            * flip_prob**d
            * (1 - flip_prob) ** (_SKETCH_BITS - d)
            for d in distances
        ]
    )
    possible_masks = math.comb(_SKETCH_BITS, key_bits)
    collision_probs = np.array(
        [math.comb(_SKETCH_BITS - d, key_bits) / possible_masks for d in distances]
    )
    feasible_counts = (
        count
        for count in range(2, _MAX_TABLES)
        if distance_probs @ (1 - collision_probs) ** count <= miss_rate / 2
    )
    num_tables = next(feasible_counts, None)
    if num_tables is None:
        raise ValueError(
            f"a cosine of {min_cosine} at a miss rate of {miss_rate} needs over {_MAX_TABLES} tables"
        )
    selected_bits = np.random.default_rng(seed).permuted(
        np.tile(np.arange(_SKETCH_BITS) < key_bits, (num_tables, 1)), axis=1
    )
    return LshPlan(
        _pack_bits(selected_bits),
        int(np.searchsorted(np.cumsum(distance_probs), 1 - miss_rate / 2)),
    )


def _valid_vector_or_null(vector: Column) -> Column:
    """Return the vector if it is finite and nonzero, otherwise null. Spark orders NaN above infinity."""
    is_finite = F.forall(
        vector, lambda component: component.isNotNull() & (F.abs(component) < math.inf)
    )
    return F.when(
        is_finite & F.exists(vector, lambda component: component != 0), vector
    )


def _bucket_hash(mask: Column) -> Column:
    return F.xxhash64(
        *(
            F.col("sketch")[word].bitwiseAND(mask[word])
            for word in range(_SKETCH_BITS // 64)
        )
    )


def _select_pivots(
    nodes_df: DataFrame, plan: LshPlan, min_cosine: float, block_rows: int
) -> list[np.ndarray]:
    """Return the mean directions of the first table's hottest buckets, one per near-duplicate cluster."""
    bucketed_df = nodes_df.withColumn(
        "bucket",
        _bucket_hash(collection_literal(plan.masks[0].tolist(), "array<bigint>")),
    )
    bucket_sizes_df = (
        bucketed_df.groupBy("bucket").count().where(F.col("count") > block_rows / 2)
    )
    hot_buckets = [
        row.bucket
        for row in bucket_sizes_df.orderBy(F.desc("count"), "bucket")
        .limit(_MAX_PIVOTS)
        .collect()
    ]
    if not hot_buckets:
        return []
    unit_vector = map_slices(
        F.col("vector"),
        lambda vectors: matrix_to_lists(_to_unit_vectors(vectors)),
        "array<double>",
    )
    members_df = bucketed_df.where(F.col("bucket").isin(hot_buckets)).withColumn(
        "unit", unit_vector
    )
    sums_df = (
        members_df.select("bucket", F.posexplode("unit"))
        .groupBy("bucket", "pos")
        .agg(F.sum("col").alias("total"))
    )
    directions = (
        sums_df.toArrow()
        .to_pandas()
        .pivot(index="bucket", columns="pos", values="total")
        .fillna(0)
    )
    pivots: list[np.ndarray] = []
    for direction in filter(np.any, directions.loc[hot_buckets].to_numpy()):
        pivot = direction / np.linalg.norm(direction)
        if all(pivot @ existing_pivot < min_cosine for existing_pivot in pivots):
            pivots.append(pivot)
    return pivots


def _with_cliques(
    nodes_df: DataFrame, pivots: list[np.ndarray], min_cosine: float
) -> DataFrame:
    """Add a `clique` ID encoding the nearest pivot and vector dimension, or null beyond half the threshold angle."""
    if not pivots:
        return nodes_df.withColumn("clique", F.lit(None).cast("long"))
    # The margin is far above any rounding error, so the triangle inequality holds for computed cosines too.
    min_pivot_cosine = math.cos(math.acos(min_cosine) / 2) + 1e-9

    def assign_cliques(vectors: pa.Array) -> pa.Array:
        unit_vectors = _to_unit_vectors(vectors)[:, : len(pivots[0])]
        cosines = unit_vectors @ np.array(pivots)[:, : unit_vectors.shape[1]].T
        clique_ids = (
            cosines.argmax(axis=1) << 32 | pc.list_value_length(vectors).to_numpy()
        )
        return pa.array(clique_ids, mask=cosines.max(axis=1) < min_pivot_cosine)

    return materialize(
        nodes_df.withColumn(
            "clique", map_slices(F.col("vector"), assign_cliques, "long")
        )
    )


def _build_clique_edges(nodes_df: DataFrame) -> DataFrame:
    cliques_df = nodes_df.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    return join_skewed(nodes_df, cliques_df, ["clique"]).select(
        "node", "root", (F.col("rows") - F.col("copies")).alias("links")
    )


def _build_verified_edges(
    nodes_df: DataFrame, plan: LshPlan, min_cosine: float, block_rows: int
) -> DataFrame:
    """Return `(node, root, links)` rows: a spanning forest of verified matches, with partial match counts per node."""
    masks = F.posexplode(
        collection_literal(plan.masks.tolist(), "array<array<bigint>>")
    ).alias("table", "mask")
    bucketed_df = nodes_df.select("node", "sketch", "clique", masks).withColumn(
        "bucket", _bucket_hash(F.col("mask"))
    )
    tiled_df = assign_tiles(bucketed_df.drop("mask"), block_rows, F.col("clique"))

    def filter_candidate_rows(tiles: pa.RecordBatch) -> pa.RecordBatch:
        has_candidate = np.zeros(len(tiles), bool)
        for left, right in _iter_filtered_candidates(tiles, plan):
            has_candidate[left] = has_candidate[right] = True
        return tiles.filter(has_candidate)

    candidates_df = map_tiles(tiled_df, filter_candidate_rows, tiled_df.schema.toDDL())
    candidate_vectors_df = candidates_df.join(
        nodes_df.select("node", "copies", "vector"), "node"
    )
    return map_tiles(
        candidate_vectors_df,
        lambda tiles: _verify_candidates(tiles, plan, min_cosine),
        "node long, root long, links long",
    )


def _iter_filtered_candidates(
    tiles: pa.RecordBatch, plan: LshPlan, chunk: int = 2**16
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs within the Hamming distance limit that first collide in this table, excluding same-clique pairs."""
    sketch_words = np.ascontiguousarray(lists_to_matrix(tiles["sketch"]).T).view(
        np.uint64
    )
    table_ids = tiles["table"].to_numpy()
    clique_ids = tiles["clique"].fill_null(-1).to_numpy()
    for left, right in iter_candidate_pairs(tiles, chunk):
        differing_bits = sketch_words[:, left] ^ sketch_words[:, right]
        is_close = (
            np.bitwise_count(differing_bits).sum(axis=0, dtype=np.int16)
            <= plan.max_sketch_distance
        )
        pending_pairs = np.flatnonzero(
            is_close
            & ((clique_ids[left] != clique_ids[right]) | (clique_ids[left] < 0))
        )
        is_first_collision = np.zeros(len(left), bool)
        for table_id, mask in enumerate(plan.masks.view(np.uint64)):
            if not len(pending_pairs):
                break
            key_differs = (differing_bits[:, pending_pairs] & mask[:, None]).any(axis=0)
            colliding_pairs = pending_pairs[~key_differs]
            pending_pairs = pending_pairs[key_differs]
            is_first_collision[colliding_pairs] = (
                table_ids[left[colliding_pairs]] == table_id
            )
        yield left[is_first_collision], right[is_first_collision]


def _verify_candidates(
    tiles: pa.RecordBatch, plan: LshPlan, min_cosine: float
) -> pa.RecordBatch:
    vectors, lengths = _to_scaled_matrix(tiles["vector"])
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    row_counts = tiles["copies"].to_numpy()
    union_find = UnionFind(tiles)
    match_counts = np.zeros(len(union_find.nodes), np.int64)
    for left, right in _iter_filtered_candidates(
        tiles, plan, chunk=2**20 // vectors.shape[1] + 1
    ):
        cosines = np.einsum("ij,ij->i", vectors[left], vectors[right]) / (
            norms[left] * norms[right]
        )
        is_match = (cosines >= min_cosine) & (lengths[left] == lengths[right])
        left, right = left[is_match], right[is_match]
        union_find.link(left, right)
        np.add.at(
            match_counts,
            union_find.node_of_row[np.r_[left, right]],
            row_counts[np.r_[right, left]],
        )
    return pa.record_batch(
        {"node": union_find.nodes, "root": union_find.roots(), "links": match_counts}
    ).filter(match_counts > 0)


def _compute_sketches(vectors: pa.Array, seed: int) -> pa.Array:
    matrix, _ = _to_scaled_matrix(vectors)
    # The RNG fills in row-major order, so each dimension gets the same coefficients regardless of the matrix width.
    hyperplanes = np.random.default_rng(seed).standard_normal(
        (matrix.shape[1], _SKETCH_BITS)
    )
    return matrix_to_lists(_pack_bits(matrix @ hyperplanes > 0))


def _to_scaled_matrix(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as a zero-padded float64 matrix, along with their original lengths.

    Each row is scaled by a power of two, which is exact, to avoid overflow and underflow when squaring.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents), lengths


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    matrix, _ = _to_scaled_matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view("<i8")
