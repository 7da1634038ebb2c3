"""Skew-tolerant pairwise comparison within hash buckets, and grouping of matches into connected components.

An oversized bucket is split into blocks, and each pair of blocks forms a tile that any task can process.
Candidate pairs are verified within the task and never shuffled. Only a spanning forest of the matches
is emitted, so a group of n near-duplicates yields about n rows per tile instead of n squared.
"""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.operators.components import connected_components
from sectorscope.operators.joins import join_skewed
from sectorscope.scratch import materialize
from sectorscope.session import shuffle_partitions

BLOCK_ROWS = 256
TILE_KEY = ("table", "bucket", "low_block", "high_block")


def assign_tiles(
    entries: DataFrame, block_rows: int, clique: Column | None = None
) -> DataFrame:
    """Assign entries `(table, bucket, node, ...)` to tiles so each pair in a bucket is compared in exactly one tile.

    Entries with the same non-null `clique` are already connected and need no comparison. An oversized bucket's
    largest clique (its core) gets dedicated blocks, which are paired only with the non-core blocks.
    """
    with_clique = entries.withColumn(
        "own_clique", F.lit(None).cast("long") if clique is None else clique
    )
    clique_counts = with_clique.groupBy("bucket", "table", "own_clique").count()
    clique_rows = F.when(F.isnotnull("own_clique"), F.col("count"))
    core_rows = F.zeroifnull(F.max(clique_rows))
    bucket_stats = clique_counts.groupBy("bucket", "table").agg(
        (F.sum("count") > block_rows).alias("is_crowded"),
        F.max_by("own_clique", clique_rows).alias("core"),
        F.ceil(core_rows / block_rows).cast("int").alias("core_blocks"),
        F.ceil((F.sum("count") - core_rows) / block_rows)
        .cast("int")
        .alias("loose_blocks"),
    )

    is_core = F.coalesce(F.col("own_clique") == F.col("core"), F.lit(False))
    non_core_blocks = F.coalesce("loose_blocks", F.lit(1))
    core_blocks = F.zeroifnull("core_blocks")
    node_hash = F.hash("node")
    block = F.when(is_core, non_core_blocks + F.pmod(node_hash, core_blocks)).otherwise(
        F.pmod(node_hash, non_core_blocks)
    )
    tile_count = non_core_blocks + F.when(is_core, 0).otherwise(core_blocks)
    other_block = F.col("other_block")
    return (
        join_skewed(
            with_clique,
            materialize(bucket_stats.where("is_crowded")),
            ["bucket", "table"],
            "left",
        )
        .where(non_core_blocks > 0)
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), tile_count - 1)))
        .withColumns(
            {
                "low_block": F.least(block, other_block),
                "high_block": F.greatest(block, other_block),
                "is_high": block > other_block,
            }
        )
        .select(*entries.columns, "low_block", "high_block", "is_high")
    )


def map_tiles(
    entries: DataFrame, compare: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `compare` to batches of complete tiles."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            rows = pa.concat_batches([*buffered, batch])
            last_start = _find_tile_starts(rows)[-1]
            buffered = [rows.slice(last_start)]
            if last_start:
                yield compare(rows.slice(0, last_start))
        yield from map(compare, buffered)

    partitioned = entries.repartition(
        shuffle_partitions(entries.sparkSession), *TILE_KEY
    )
    return partitioned.sortWithinPartitions(*TILE_KEY, "is_high").mapInArrow(
        process_batches, schema
    )


def iter_candidate_pairs(
    tiles: pa.RecordBatch, chunk_size: int = 2**16
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the candidate pairs in `tiles`, about `chunk_size` pairs at a time."""
    starts = _find_tile_starts(tiles)
    sizes = np.diff(starts, append=len(tiles))
    is_low = ~tiles["is_high"].to_numpy(zero_copy_only=False)
    low_counts = np.add.reduceat(is_low, starts, dtype=np.int64)
    is_diagonal = tiles["low_block"].to_numpy() == tiles["high_block"].to_numpy()
    right_starts = np.where(
        is_diagonal, np.arange(len(tiles)) + 1, np.repeat(starts + low_counts, sizes)
    )
    pair_counts = (np.repeat(starts + sizes, sizes) - right_starts) * is_low
    pair_offsets = np.cumsum(pair_counts) - pair_counts
    bounds = [
        *np.flatnonzero(np.diff(pair_offsets // chunk_size, prepend=-1)),
        len(tiles),
    ]
    for start, end in itertools.pairwise(bounds):
        left = np.repeat(np.arange(start, end), pair_counts[start:end])
        yield left, right_starts[left] + np.arange(len(left)) - (
            pair_offsets[left] - pair_offsets[start]
        )


class UnionFind:
    """Tracks connected components among the nodes of one batch."""

    def __init__(self, tiles: pa.RecordBatch):
        self.nodes, self.node_of_row = np.unique(
            tiles["node"].to_numpy(), return_inverse=True
        )
        self._root = np.arange(len(self.nodes))

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        left = self.node_of_row[left_rows]
        right = self.node_of_row[right_rows]
        while (is_disjoint := self._root[left] != self._root[right]).any():
            left = self._root[left[is_disjoint]]
            right = self._root[right[is_disjoint]]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents

    def roots(self) -> np.ndarray:
        """Return the smallest node in the component of each of `nodes`."""
        return self.nodes[self._root]


def assign_component_ids(first_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each `(node, first_id)` row to its `node` and `component_id`, the minimum `first_id` in its component."""
    components = connected_components(first_ids.select("node"), edges).select(
        "node", "component"
    )
    labelled = materialize(first_ids.join(components, "node"))
    min_ids = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return join_skewed(labelled, min_ids, ["component"]).select("node", "component_id")


def _find_tile_starts(rows: pa.RecordBatch) -> np.ndarray:
    keys = [rows[name].to_numpy() for name in TILE_KEY]
    return np.flatnonzero(
        np.r_[True, np.logical_or.reduce([key[1:] != key[:-1] for key in keys])]
    )
