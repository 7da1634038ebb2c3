"""Near-duplicate text detection using 64-bit SimHash with pigeonring filtering (Qin and Xiao, 2018).

The bits of a fingerprint form a ring of m segments. If two fingerprints differ in at most d bits,
there is a start segment from which every chain of l consecutive segments differs in at most l*d/m bits.
This property is used twice. For candidate generation, only a few segments of such a chain can differ,
so the rest serve as a hash key, with one table per start and segment combination. For filtering, pairs
that collide in a table are compared along the chain and pruned as soon as they exceed the threshold.
The full Hamming distance is computed only for the remaining pairs.

The search is exact. Each distinct fingerprint is searched once, however many documents share it.
"""

import itertools
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.llm.batches import map_slices, text_of
from sectorscope.llm.buckets import (
    BLOCK_ROWS,
    UnionFind,
    iter_candidate_pairs,
    assign_component_ids,
    map_tiles,
    assign_tiles,
)
from sectorscope.llm.rows import (
    left_join_by_key,
    collection_literal,
    deduplicate_by_key,
    row_key,
)
from sectorscope.operators.joins import join_skewed
from sectorscope.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
# Hash keys are sized so that roughly this many unrelated fingerprints share a bucket.
_TARGET_BUCKET_ROWS = 16


class ChainTable(NamedTuple):
    """A hash table for the chains that begin at segment `start`, keyed by the bits of `mask`."""

    start: int
    mask: int


class Ring(NamedTuple):
    segments: tuple[int, ...]
    max_distance: int
    tables: tuple[ChainTable, ...]


def mark_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Label near-duplicates by adding `fingerprint`, `component_id` and `kept` columns.

    Documents are linked if their fingerprints differ in at most `max_distance` bits. `component_id`
    is the smallest id in the connected component, and `kept` is true for rows with that id. Null, empty
    and blank texts have fingerprint zero and are linked like any other. Duplicate rows get the same
    labels, and non-null ids take precedence over nulls. Existing columns with these three names are overwritten.
    """
    key = row_key(id_column, text_column)
    labels_df = _label_duplicates(
        documents, key, fingerprint(text_column, shingle_words), max_distance
    )
    return left_join_by_key(documents, key, labels_df.drop("repeats"))


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one copy of each row that `mark_near_duplicates` marks as `kept`, with its columns unchanged."""
    key = row_key(id_column, text_column)
    return deduplicate_by_key(
        documents,
        key,
        _label_duplicates(
            documents, key, fingerprint(text_column, shingle_words), max_distance
        ),
    )


def fingerprint(text_column: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of the text as a signed long.

    A bit is set if it is set in the XXH64 of more than half of the shingles. Words are split on ASCII
    whitespace and lowercased (A-Z only). Every occurrence of a shingle counts, and text with fewer
    than `shingle_words` words forms a single shingle.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return map_slices(text_of(text_column).cast("binary"), fingerprint_batch, "long")


def plan_ring(num_fingerprints: int, max_distance: int) -> Ring:
    """Choose the ring with the fewest tables whose hash keys are wide enough for `num_fingerprints`.

    Every ring finds the same pairs. More segments give smaller buckets at the cost of more tables.
    """
    if not 0 <= max_distance <= 16:
        raise ValueError("max_distance must be between 0 and 16")
    target_bits = math.log2(max(num_fingerprints / _TARGET_BUCKET_ROWS, 1))
    for num_matching in range(1, 5):
        ring = _build_ring(max_distance + num_matching, max_distance)
        if min(table.mask.bit_count() for table in ring.tables) >= target_bits:
            break
    return ring


def hamming_edges(
    nodes_df: DataFrame, ring: Ring, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return `(node, root)` edges over the distinct fingerprints in `node`.

    The edges form the same connected components as the full set of near-duplicate pairs.
    """
    masks = (
        np.array([table.mask for table in ring.tables], np.uint64)
        .view(np.int64)
        .tolist()
    )
    exploded_df = nodes_df.select(
        "node",
        F.posexplode(collection_literal(masks, "array<bigint>")).alias("table", "mask"),
    )
    bucketed_df = exploded_df.select(
        "table", F.col("node").bitwiseAND(F.col("mask")).alias("bucket"), "node"
    )
    return map_tiles(
        assign_tiles(bucketed_df, block_rows),
        lambda tiles: _link_tiles(tiles, ring),
        "node long, root long",
    )


def _label_duplicates(
    documents: DataFrame, key: Column, fingerprint_expr: Column, max_distance: int
) -> DataFrame:
    fingerprints_df = materialize(
        documents.select(key.alias("document"), fingerprint_expr.alias("node"))
    )
    nodes_df = materialize(
        fingerprints_df.groupBy("node").agg(F.min("document.id").alias("first_id"))
    )
    edges_df = hamming_edges(nodes_df, plan_ring(nodes_df.count(), max_distance))
    is_representative = F.col("document.id").eqNullSafe(F.col("component_id"))
    distinct_df = fingerprints_df.groupBy("document", "node").agg(
        F.count("*").alias("repeats")
    )
    return join_skewed(
        distinct_df, assign_component_ids(nodes_df, edges_df), ["node"]
    ).select(
        "document",
        "repeats",
        F.col("node").alias("fingerprint"),
        "component_id",
        is_representative.alias("kept"),
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(itertools.islice(words, offset, None) for offset in range(width))),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while len(
        chunk := np.fromiter(itertools.islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")
    ):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1).tobytes(),
        "little",
        signed=True,
    )


def _build_ring(num_segments: int, max_distance: int) -> Ring:
    """Build a ring with one hash table for each possible placement of a viable chain's first matching segments.

    A chain of l segments within its distance threshold has at least l - l*d/m matching segments.
    This bounds how far along the chain each of the m - d matching segments can occur.
    """
    bounds = [64 * i // num_segments for i in range(num_segments + 1)]
    segments = tuple(2**high - 2**low for low, high in itertools.pairwise(bounds))

    def is_viable(matching_offsets: tuple[int, ...]) -> bool:
        mismatch_counts = itertools.accumulate(
            offset not in matching_offsets for offset in range(num_segments)
        )
        return all(
            count * num_segments <= length * max_distance
            for length, count in enumerate(mismatch_counts, 1)
        )

    viable_combinations = list(
        filter(
            is_viable,
            itertools.combinations(range(num_segments), num_segments - max_distance),
        )
    )
    tables = (
        ChainTable(
            start,
            sum(
                segments[(start + offset) % num_segments] for offset in matching_offsets
            ),
        )
        for start in range(num_segments)
        for matching_offsets in viable_combinations
    )
    return Ring(segments, max_distance, tuple(tables))


def _link_tiles(tiles: pa.RecordBatch, ring: Ring) -> pa.RecordBatch:
    num_segments = len(ring.segments)
    rotated_segments = [
        ring.segments[table.start :] + ring.segments[: table.start]
        for table in ring.tables
    ]
    chain_masks = np.cumsum(np.array(rotated_segments, np.uint64), axis=1)[
        tiles["table"].to_numpy()
    ].T
    fingerprints = tiles["node"].to_numpy().view(np.uint64)
    union_find = UnionFind(tiles)
    for left, right in iter_candidate_pairs(tiles):
        diff_bits = fingerprints[left] ^ fingerprints[right]
        for length in range(2, num_segments):
            threshold = length * ring.max_distance // num_segments
            is_viable = (
                np.bitwise_count(diff_bits & chain_masks[length - 1][left]) <= threshold
            )
            left = left[is_viable]
            right = right[is_viable]
            diff_bits = diff_bits[is_viable]
        is_match = np.bitwise_count(diff_bits) <= ring.max_distance
        union_find.link(left[is_match], right[is_match])
    roots = union_find.roots()
    return pa.record_batch({"node": union_find.nodes, "root": roots}).filter(
        union_find.nodes != roots
    )
