"""Byte-level BPE encoding and decoding that matches the output of the `tokenizers` library.

Texts are split at forced boundaries (see `fragments`). Each distinct fragment in a batch is encoded
once, independently, and the fragments' ids are concatenated. Neither operation requires a shuffle.
"""

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.llm.batches import flatten_to_bytes, to_list_array, map_slices, text_of
from sectorscope.llm.fragments import find_fragment_bounds
from sectorscope.llm.rows import with_struct_fields
from sectorscope.llm.vocabulary import NO_MERGE, Vocabulary

# Vectorised merging takes one pass per merge, so fragments over this many bytes use a heap instead.
_LONG_FRAGMENT = 64
_SLICE_BYTES = 2**21


def encode(
    documents: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Encode the text into `token_ids`, replacing any existing column of that name.

    No tokens are inserted and there is no truncation or padding; special tokens in the text map to their ids.
    Null or empty text yields no ids. Invalid UTF-8 is replaced with U+FFFD. Duplicate rows are preserved.
    """
    ids = map_slices(
        F.make_valid_utf8(text_of(text_column)),
        Codec(vocabulary).encode,
        "array<int>",
        _SLICE_BYTES,
    )
    return documents.withColumn("token_ids", ids)


def decode(
    documents: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into `decoded`, replacing any existing column of that name.

    Special tokens are included, null and unknown ids are skipped, and invalid UTF-8 is replaced
    with U+FFFD. A null or empty list yields an empty string.
    """
    ids = F.coalesce(F.col(ids_column), F.array())
    return documents.withColumn(
        "decoded", map_slices(ids, Codec(vocabulary).decode, "string")
    )


def round_trip(
    documents: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Encode and then decode in a single UDF, which avoids sending the ids to the JVM and back in between."""
    codec = Codec(vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.decode(ids)], ["token_ids", "decoded"]
        )

    text = F.make_valid_utf8(text_of(text_column))
    result = map_slices(
        text,
        encode_and_decode,
        "struct<token_ids:array<int>,decoded:string>",
        _SLICE_BYTES,
    )
    return with_struct_fields(documents, result, ["token_ids", "decoded"])


class Codec:
    """Encodes and decodes one batch of texts."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._merges = pd.Index(vocabulary.merge_pairs.to_numpy())

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_to_bytes(texts)
        bounds = find_fragment_bounds(data, offsets, self._vocabulary)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        fragments = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        ).dictionary_encode()
        encoded = self._encode_fragments(fragments.dictionary).take(fragments.indices)
        return to_list_array(
            encoded.offsets.to_numpy()[np.searchsorted(bounds, offsets)], encoded.values
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = pc.list_flatten(id_lists)
        is_known = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(self._vocabulary.token_bytes))
        )
        data, token_offsets = flatten_to_bytes(
            self._vocabulary.token_bytes.take(pc.if_else(is_known, ids, None))
        )
        bounds = token_offsets[
            np.r_[0, np.cumsum(pc.list_value_length(id_lists).to_numpy())]
        ].tolist()
        texts = [
            data[start:end].tobytes().decode(errors="replace")
            for start, end in zip(bounds, bounds[1:])
        ]
        return pa.array(texts, pa.string())

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        is_special = pc.is_in(
            fragments, pa.array(list(self._vocabulary.special_ids), fragments.type)
        )
        needs_fallback = pc.or_(
            is_special, pc.greater(pc.binary_length(fragments), _LONG_FRAGMENT)
        )
        batch_ids = self._merge_in_step(fragments.filter(pc.invert(needs_fallback)))
        fallback_ids = pa.array(
            map(self._encode_alone, fragments.filter(needs_fallback).to_pylist()),
            batch_ids.type,
        )
        return pa.concat_arrays([batch_ids, fallback_ids]).take(
            pc.sort_indices(pc.sort_indices(needs_fallback))
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = self._merges.get_indexer(left << 32 | right)
        return np.where(indices < 0, NO_MERGE, indices)

    def _merge_in_step(self, fragments: pa.Array) -> pa.Array:
        """Encode a batch of short fragments with vectorised merges.

        Fragments with the same token count form the rows of a matrix. Each pass merges every row's
        leftmost lowest-rank pair, then appends the fragments whose byte length equals the new width.
        """
        data, offsets = flatten_to_bytes(fragments)
        lengths = np.diff(offsets)
        result = np.full(len(data), -1, np.int32)
        max_length = lengths.max(initial=0)
        starts = np.empty(0, np.int64)
        ids = np.empty((0, max_length), np.int64)
        for width in range(max_length, 0, -1):
            columns = np.arange(width)
            new_starts = offsets[:-1][lengths == width]
            starts = np.concatenate([starts, new_starts])
            ids = np.concatenate(
                [ids, self._vocabulary.byte_ids[data[new_starts[:, None] + columns]]]
            )
            ranks = np.full(ids.shape, NO_MERGE)
            ranks[:, :-1] = self._ranks(
                ids[:, :-1].ravel(), ids[:, 1:].ravel()
            ).reshape(len(ids), width - 1)
            merge_pos = ranks.argmin(axis=1)
            rank = ranks[np.arange(len(ids)), merge_pos]

            is_done = rank == NO_MERGE
            result[starts[is_done, None] + columns] = ids[is_done]
            starts = starts[~is_done]
            ids = ids[~is_done]
            merge_pos = merge_pos[~is_done]
            rank = rank[~is_done]
            ids = np.where(columns[:-1] < merge_pos[:, None], ids[:, :-1], ids[:, 1:])
            ids[np.arange(len(ids)), merge_pos] = self._vocabulary.merged_ids[rank]
        is_token = result >= 0
        return to_list_array(np.r_[0, np.cumsum(is_token)][offsets], result[is_token])

    def _encode_alone(self, fragment: bytes) -> list[int]:
        """Encode one fragment of any length in O(n log n), using a heap of merges over a linked list."""
        if fragment in self._vocabulary.special_ids:
            return [self._vocabulary.special_ids[fragment]]
        byte_ids = self._vocabulary.byte_ids[np.frombuffer(fragment, np.uint8)]
        ids = byte_ids.tolist()
        ranks = [*self._ranks(byte_ids[:-1], byte_ids[1:]).tolist(), NO_MERGE]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank != NO_MERGE)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            ids[pos], ids[right], ranks[right] = (
                int(self._vocabulary.merged_ids[rank]),
                None,
                NO_MERGE,
            )
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos) if prev_pos[pos] >= 0 else (pos,):
                pair = (
                    ids[left] << 32 | ids[next_pos[left]]
                    if next_pos[left] < len(ids)
                    else -1
                )
                ranks[left] = (
                    self._merges.get_loc(pair) if pair in self._merges else NO_MERGE
                )
                if ranks[left] != NO_MERGE:
                    heapq.heappush(heap, (ranks[left], left))
        return [token for token in ids if token is not None]
