"""A Bloom filter cascade: exact set membership over a known universe of keys, using only built-in expressions.

Level 0 encodes the member keys. Level 1 encodes the non-members in the universe that pass level
0, level 2 the members that pass level 1, and so on until a level has no false positives. A key
is a member if it passes an odd number of levels. See Larisch et al., "CRLite" (2017).

Level 0 is sized to produce about as many false positives as there are members. The cascade's size
therefore grows with the member count, and only logarithmically with the size of the universe.
"""

import functools
import itertools
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.llm.rows import collection_literal
from sectorscope.scratch import materialize

MAX_LEVEL_BITS = 2**28
_DEEPER_LEVEL_BITS_PER_KEY = 8


class BloomFilter(NamedTuple):
    seed: int
    bits: int
    hashes: int
    words: tuple[int, ...] = ()

    def positions(self, key: Column) -> Column:
        hashed = (
            F.xxhash64(F.lit(self.seed), F.lit(index), key)
            for index in range(self.hashes)
        )
        return F.array(
            *(F.pmod(value, F.lit(self.bits)).cast("int") for value in hashed)
        )

    def passes(self, key: Column) -> Column:
        words = collection_literal(self.words, "array<bigint>")
        return F.forall(
            self.positions(key),
            lambda bit: F.getbit(words[F.shiftright(bit, 6)], bit % 64) == 1,
        )


class BloomCascade(NamedTuple):
    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Return whether `key` is a member. The result is exact for every key in the universe."""
        return functools.reduce(
            lambda acc, level: level.passes(key) & ~acc,
            reversed(self.levels),
            F.lit(False),
        )


def build_cascade(members: DataFrame, universe: DataFrame) -> BloomCascade:
    """Build the cascade for `members` over `universe`. Each must have one non-null column; duplicates are allowed.

    The universe is scanned twice, and only its keys that pass level 0 are shuffled. Only the filters'
    bits are collected to the driver. Raises ValueError if a level needs more than `MAX_LEVEL_BITS`.
    """
    key = F.col("key")
    members = materialize(members.toDF("key").distinct())
    universe = universe.toDF("key")
    member_count = members.count()
    if not member_count:
        return BloomCascade(())
    universe_count = universe.agg(F.approx_count_distinct(key)).first()[0]
    bits_per_key = math.log2(max(universe_count / member_count, 4)) / math.log(2)
    levels = [_build_bloom_filter(members, member_count, bits_per_key, seed=0)]

    positives = universe.where(levels[0].passes(key)).withColumn("listed", F.lit(False))
    labelled = positives.unionByName(members.withColumn("listed", F.lit(True)))
    candidates = materialize(
        labelled.groupBy("key").agg(F.max("listed").alias("listed"))
    )
    for depth in itertools.count(1):
        false_positives = candidates.where(F.col("listed") == (depth % 2 == 0))
        false_positive_count = false_positives.count()
        if not false_positive_count:
            return BloomCascade(tuple(levels))
        levels.append(
            _build_bloom_filter(
                false_positives,
                false_positive_count,
                _DEEPER_LEVEL_BITS_PER_KEY,
                seed=depth,
            )
        )
        candidates = candidates.where(levels[-1].passes(key))


def _build_bloom_filter(
    keys: DataFrame, count: int, bits_per_key: float, seed: int
) -> BloomFilter:
    level = BloomFilter(
        seed, math.ceil(count * bits_per_key), round(bits_per_key * math.log(2))
    )
    if level.bits > MAX_LEVEL_BITS:
        raise ValueError(
            f"{count} keys need a filter of {level.bits} bits; at most {MAX_LEVEL_BITS} go into a plan"
        )
    bits = keys.select(F.explode(level.positions(F.col("key"))).alias("bit"))
    words = dict(
        bits.groupBy(F.shiftright("bit", 6))
        .agg(F.bit_or(F.expr("shiftleft(1L, bit % 64)")))
        .collect()
    )
    return level._replace(
        words=tuple(words.get(index, 0) for index in range(math.ceil(level.bits / 64)))
    )
