from pyspark.sql import functions as F

from sectorscope.llm.corpus import read_table
from sectorscope.llm.rows import left_join_by_key, deduplicate_by_key, row_key
from sectorscope.scratch import materialize
from tests.llm.support import collect_and_check, make_documents, physical_plan


def key():
    return row_key("doc_id", "text")


def build_filter_results(df, keep_condition):
    counts_df = df.groupBy(key().alias("document")).agg(F.count("*").alias("repeats"))
    return materialize(counts_df.withColumn("kept", keep_condition))


def test_text_is_shuffled_once_for_dedup_and_never_for_left_join(
    spark, like_a_cluster, sample_dir
):
    df = read_table(spark, sample_dir, "documents")
    filter_results_df = build_filter_results(df, F.col("document.id") % 2 == 0)
    assert (
        physical_plan(deduplicate_by_key(df, key(), filter_results_df)).count(
            "Exchange"
        )
        == 2
    )
    join_plan = physical_plan(
        left_join_by_key(df, key(), filter_results_df).select("doc_id", "kept")
    )
    assert not any(
        "text#" in line
        for line in join_plan.splitlines()
        if "Exchange" in line or "Join" in line
    )


def test_duplicate_rows_are_kept_once_or_all_dropped(spark):
    rows = [(1, "a"), (2, "b"), (None, None)] + [(3, "c"), (4, "d"), (None, "e")] * 3
    df = make_documents(spark, rows).withColumn(
        "tags", F.create_map(F.lit("id"), "doc_id")
    )
    deduplicated_df = deduplicate_by_key(
        df,
        key(),
        build_filter_results(
            df, F.coalesce(F.col("document.id") % 2 == 1, F.lit(True))
        ),
    )
    assert deduplicated_df.columns == df.columns
    actual = sorted(
        (row.text or "", row.tags["id"]) for row in collect_and_check(deduplicated_df)
    )
    assert actual == [("", None), ("a", 1), ("c", 3), ("e", None)]
