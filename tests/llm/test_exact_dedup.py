import random
from collections import defaultdict

from pyspark.sql import functions as F

from sectorscope.llm import queries
from sectorscope.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.support import collect_and_check, make_documents
from tests.support.compare import assert_frame_equal, assert_rows_equal


def collect_dedup_results(df, **options):
    marked_rows = collect_and_check(
        mark_exact_duplicates(df.withColumn("kept", F.lit("old")), **options)
    )
    return [(row.doc_id, row.keep_id, row.group_size, row.kept) for row in marked_rows]


def test_report_matches_reference_sql(spark, sample_dir, corpus_sql):
    assert_frame_equal(
        queries.exact_duplicates(spark, sample_dir),
        corpus_sql(queries.EXACT_DUPLICATES_SQL),
    )


def test_matches_reference_grouping_with_small_blocks_and_hot_key(
    spark, like_a_cluster
):
    rng = random.Random(7)
    texts = [
        "".join(rng.choices("aAbé", [4, 4, 1, 1], k=rng.randrange(9)))
        for _ in range(2000)
    ]
    texts += ["abAbaba"] * 1000
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[text.replace("A", "a")].append(doc_id)
    expected = [
        (doc_id, ids[-1], len(ids), doc_id == ids[-1])
        for ids in groups.values()
        for doc_id in ids
    ]
    assert_rows_equal(
        collect_dedup_results(make_documents(spark, enumerate(texts)), block_bytes=2),
        expected,
    )


def test_handles_edge_case_rows(spark):
    long_text = "long text " * 100_000
    rows = [
        (1, None),
        (2, ""),
        (3, "É"),
        (4, "é"),
        (5, long_text + "a"),
        (6, long_text.upper() + "A"),
        (7, long_text + "b"),
    ]
    rows += [
        (8, "twice"),
        (8, "twice"),
        (7, long_text + "b"),
        (None, "TWICE"),
        (None, "no id"),
        (3, "id reused"),
    ]
    expected = [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 6, 2, False),
        (6, 6, 2, True),
    ]
    expected += [(7, 7, 2, True), (8, 8, 3, True)] * 2 + [
        (None, 8, 3, False),
        (None, None, 1, True),
        (3, 3, 1, True),
    ]
    df = make_documents(spark, rows)
    assert_rows_equal(collect_dedup_results(df, block_bytes=300_000), expected)

    deduplicated_df = drop_exact_duplicates(df, block_bytes=300_000)
    assert deduplicated_df.columns == df.columns
    assert sorted(row.doc_id or 0 for row in collect_and_check(deduplicated_df)) == [
        0,
        2,
        3,
        3,
        4,
        6,
        7,
        8,
    ]


def test_handles_empty_input(spark):
    assert collect_dedup_results(make_documents(spark, [])) == []
