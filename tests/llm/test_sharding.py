import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sectorscope.llm import queries
from sectorscope.llm.sharding import assign_shards, write_shards
from tests.llm.support import collect_and_check, make_documents, physical_plan


def shard_sizes(rows):
    """Return the total size of each shard, asserting that its slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size or 0
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_splits_only_hot_key_across_shards(spark, tmp_path):
    id_col = F.col("id")
    group_col = F.when(id_col % 3 == 0, "hot").otherwise(
        F.md5((id_col % 5000).cast("string"))
    )
    df = spark.range(30_000).select(
        "id", group_col.alias("group"), (1 + id_col % 10 * (id_col % 97)).alias("size")
    )
    sharded_df = assign_shards(df, 12, F.col("group"), id_col, F.col("size"))
    assert physical_plan(sharded_df).count("Exchange") == 1
    write_shards(
        sharded_df.withColumn("task", F.spark_partition_id()), str(tmp_path / "shards")
    )
    rows = (
        spark.read.parquet(str(tmp_path / "shards")).orderBy("shard", "slot").collect()
    )

    sizes = shard_sizes(rows)
    assert len(rows) == 30_000 and sorted(sizes) == list(range(12))
    assert list(sizes.values()) == pytest.approx([sizes.total() / 12] * 12, rel=0.02)
    assert rows == sorted(rows, key=lambda row: (row.group, row.id))
    shards_per_group = Counter(
        group for group, _ in {(row.group, row.shard) for row in rows}
    )
    assert [group for group, n_shards in shards_per_group.items() if n_shards > 1] == [
        "hot"
    ]
    assert max(Counter(row.task for row in rows).values()) < 30_000 / 5


def test_splits_heavily_duplicated_row_across_shards(spark):
    skewed_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(9000).select(skewed_id.alias("id"), F.lit(10).alias("size"))
    sharded_df = assign_shards(df, 12, F.xxhash64("id"), F.col("id"), F.col("size"))
    assert sharded_df.columns == ["id", "size", "shard", "slot"]
    rows = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row.id for row in rows) == Counter(
        n if n % 3 else 0 for n in range(9000)
    )
    assert list(shard_sizes(rows).values()) == pytest.approx(
        [90_000 / 12] * 12, rel=0.02
    )
    assert max(Counter(row.task for row in rows).values()) < 9000 / 5


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (None, None), (3, "x" * 500_000), (4, "b")] + [
        (5, "repeated")
    ] * 50
    df = make_documents(spark, rows).withColumns(
        {"size": F.length("text"), "shard": F.lit("old")}
    )
    sharded_rows = collect_and_check(
        assign_shards(df, 4, F.col("text"), F.col("doc_id"), F.col("size"))
    )
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert set(shard_sizes(sharded_rows)) <= set(range(4))
    assert (
        collect_and_check(
            assign_shards(df.limit(0), 4, F.col("text"), F.col("doc_id"), F.col("size"))
        )
        == []
    )


def test_report_assigns_all_documents_to_balanced_shards(
    spark, sample_dir, sample_texts
):
    rows = queries.shard_assignments(spark, sample_dir).collect()
    encoded_texts = {doc_id: text.encode() for doc_id, text in sample_texts.items()}
    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(raw) + 16, zlib.crc32(raw))
        for doc_id, raw in encoded_texts.items()
    )
    assert {(row.law, row.grown_shard) for row in rows} == {("bytes", None)}
    sizes = shard_sizes(rows)
    assert list(sizes.values()) == pytest.approx(
        [sizes.total() / 40] * 40, abs=max(row.size for row in rows)
    )
