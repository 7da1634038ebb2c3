"""Test generic operators against brute-force results on inputs with skewed groups, ties and long chains."""

import collections
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sectorscope.operators import baskets, frames, joins, keys, slices
from sectorscope.operators.components import connected_components
from sectorscope.operators.loops import iterate
from sectorscope.operators.ranking import top_k_per_group
from sectorscope.scratch import materialize
from tests.support.compare import assert_frame_equal, to_tuples

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def skewed(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot"] * 8 + ["a", "b", None]),
            row_no,
            rng.choice([7, rng.randrange(-50, 500)]),
        )
        for row_no in range(900)
    ]
    return spark.createDataFrame(
        [*rows, ("single", 900, 3)], "name string, row_no int, value int"
    )


def test_running_totals_match_window_function(skewed):
    window = Window.partitionBy("name")
    expected_df = skewed.select(
        "*",
        F.sum("value").over(window.orderBy(F.desc("row_no"))),
        F.sum("value").over(window),
    )
    assert_frame_equal(
        slices.running_totals(skewed, ["name"], [F.desc("row_no")], ["value"]),
        to_tuples(expected_df),
    )


def test_running_totals_distribute_skewed_group_across_partitions(skewed):
    totals_df = slices.running_totals(
        skewed, ["name"], ["row_no"], ["value"]
    ).withColumn("task", F.spark_partition_id())
    assert len({row.task for row in totals_df.collect() if row.name == "hot"}) > 2


def test_number_rows_without_group_columns(skewed):
    numbered_df = slices.number_rows(skewed, [], ["row_no"], "place").select(
        "row_no", "place", "group_rows"
    )
    assert_frame_equal(
        numbered_df, [(row_no, row_no + 1, 901) for row_no in range(901)]
    )


@pytest.mark.parametrize(
    "value", ["value", "7", "value % 3"], ids=["half tied", "all tied", "five ties"]
)
def test_ranks_match_window_function_when_ties_span_slices(skewed, value):
    df = skewed.withColumn("value", F.expr(value))
    window = Window.partitionBy("name")
    desc_window = window.orderBy(F.desc("value"))
    expected_df = df.select(
        "*",
        F.rank().over(desc_window),
        F.sum("value").over(desc_window),
        F.sum("value").over(window),
    )
    assert_frame_equal(
        slices.rank_amounts(df, ["name"], "value"), to_tuples(expected_df)
    )


def test_rank_amounts_preserves_order_beyond_double_precision(spark):
    df = spark.range(50).selectExpr("id", "9999999999999999.00 + id * 0.01 AS amount")
    assert_frame_equal(
        slices.rank_amounts(df, [], "amount").select("id", "rank_no"),
        zip(range(50), range(50, 0, -1)),
    )


def test_exact_percentiles_match_numpy(skewed):
    fractions = {"least": 0.0, "low": 0.1, "middle": 0.5, "high": 0.97, "most": 1.0}
    groups = collections.defaultdict(list)
    for name, _, value in to_tuples(skewed):
        groups[name].append(value)
    expected = [
        (
            name,
            len(values),
            sum(values),
            *np.quantile(values, list(fractions.values())).tolist(),
        )
        for name, values in groups.items()
    ]
    assert_frame_equal(
        slices.exact_percentiles(skewed, ["name"], "value", fractions), expected
    )


def test_ids_are_consecutive_across_uneven_and_empty_partitions(spark):
    df = (
        spark.range(0, 1000, numPartitions=10)
        .toDF("value")
        .where("value BETWEEN 150 AND 320 OR value % 450 = 449")
    )
    numbered_df, ids = keys.assign_consecutive_ids(
        materialize(keys.with_monotonic_ids(df)), after=2**40
    )
    keys.check_unique_ids(numbered_df)
    assert (
        sorted(row.id for row in numbered_df.collect())
        == list(ids)
        == list(range(2**40 + 1, 2**40 + 174))
    )
    assert_frame_equal(numbered_df.select("value"), to_tuples(df))


def test_assign_consecutive_ids_handles_empty_input_and_rejects_duplicate_monotonic_ids(
    spark,
):
    monotonic_ids_df = materialize(
        keys.with_monotonic_ids(spark.range(100).toDF("value"))
    )
    assert not keys.assign_consecutive_ids(monotonic_ids_df.limit(0), after=7)[1]
    with pytest.raises(keys.KeyViolation):
        keys.assign_consecutive_ids(
            monotonic_ids_df.union(monotonic_ids_df.where("value = 50"))
        )


@pytest.mark.parametrize("rows", [[("a", 1), ("a", 1)], [("a", 1), ("b", None)]])
def test_check_primary_key_rejects_nulls_and_duplicates(spark, rows):
    with pytest.raises(keys.KeyViolation):
        keys.check_primary_key(
            frames.create_literal_df(spark, rows, {"x": "string", "y": "int"}),
            ["x", "y"],
        )


@pytest.mark.parametrize("ids", [[1, 63, 64, 63], [1, None], [2**40, 2**40]])
def test_check_unique_ids_rejects_nulls_and_duplicates(spark, ids):
    with pytest.raises(keys.KeyViolation):
        keys.check_unique_ids(
            frames.create_literal_df(
                spark, [[row_id] for row_id in ids], {"id": "bigint"}
            )
        )


def test_join_skewed_allows_aqe_to_split_skewed_partition(spark, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    ids_df = spark.range(0, 60_000, numPartitions=8)
    skewed_df = ids_df.select(
        F.when(F.col("id") % 5 > 0, 0).otherwise(F.col("id")).alias("key"),
        F.xxhash64("id").alias("noise"),
    )
    lookup_df = ids_df.groupBy(F.col("id").cast("int").alias("key")).count()
    result_df = joins.join_skewed(skewed_df, lookup_df, ["key"], "left").agg(
        F.sum("count"), F.max("noise")
    )
    assert result_df.collect()[0][0] == 60_000
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("times", [0, 1, 25])
def test_iterate_applies_step_requested_number_of_times(spark, times):
    doubled_df = iterate(
        lambda df: df.withColumn("id", F.col("id") * 2), spark.range(1, 3), times
    )
    assert_frame_equal(doubled_df, [[2**times], [2 * 2**times]])


def test_collect_distinct_values_raises_above_limit(spark):
    with pytest.raises(ValueError, match="different values"):
        frames.collect_distinct_values(
            spark.range(frames.MAX_DISTINCT_VALUES + 1), "id"
        )


def test_connected_components_with_long_chains_hubs_and_isolated_nodes(spark):
    rng = random.Random(2)
    chain = rng.sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *itertools.pairwise(range(300, 500)),
        *((599, node) for node in range(500, 600)),
    ]
    edges += [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(170)]
    component_by_node = {node: {node} for node in range(910)}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)
    result_df = connected_components(
        spark.range(910), spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert_frame_equal(
        result_df,
        [
            (node, min(members), len(members))
            for node, members in component_by_node.items()
        ],
    )


def test_pairs_are_counted_once_across_basket_chunks(spark):
    basket_items = [
        [f"{i:03d}" for i in range(size)]
        for size in (1, 2, 63, 64, 64, 65, 128, 129, 200)
    ]
    rows = [
        (owner, item) for owner, basket in enumerate(basket_items) for item in basket
    ]
    counts = collections.Counter(
        pair for basket in basket_items for pair in itertools.combinations(basket, 2)
    )
    result_df = baskets.pair_counts(
        baskets.weighted_baskets(
            spark.createDataFrame(rows, "o int, i string"), "o", "i"
        )
    )
    assert_frame_equal(result_df, [(*pair, count) for pair, count in counts.items()])


def test_frequent_itemsets_when_one_basket_contains_all_items(spark):
    rng = random.Random(3)
    items = [f"{i:03d}" for i in range(700)]
    small_baskets = [rng.sample(items[:9], rng.randrange(1, 8)) for _ in range(60)] + [
        items[20:27]
    ] * 3
    counts = collections.Counter(
        itemset
        for basket in small_baskets
        for size in range(2, 8)
        for itemset in itertools.combinations(sorted(basket), size)
    )
    df = spark.createDataFrame(
        [
            (owner, item)
            for owner, basket in enumerate([*small_baskets, items])
            for item in basket
        ],
        "o int, i string",
    )
    result_df = baskets.frequent_itemsets(
        baskets.weighted_baskets(df, "o", "i"), min_owners=4
    )
    assert_frame_equal(
        result_df,
        [(list(itemset), count + 1) for itemset, count in counts.items() if count >= 3],
    )


def test_top_k_per_group_with_large_k(spark):
    df = spark.range(30_000).selectExpr("id % 2 AS market", "id")
    top_df = top_k_per_group(df, ["market"], ["id"], 1500)
    assert_frame_equal(top_df, [(i % 2, i, i // 2 + 1) for i in range(3000)])


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_join_by_hash_uses_single_sort_key_and_handles_collisions(spark, capsys, how):
    # Spark's hash functions skip nulls, so ("a", null) and (null, "a") collide.
    left_rows = [
        ("a", None),
        (None, "a"),
        (None, None),
        ("a", "b"),
        ("a", "b"),
        ("c", "d"),
    ]
    left_df = spark.createDataFrame(left_rows, "x string, y string")
    right_df = spark.createDataFrame(
        [("a", None, 1), (None, None, 2), ("a", "b", 3)], "x string, y string, z int"
    )
    joined_df = joins.join_by_hash(left_df, right_df, ["x", "y"], how)
    joined_df.explain()
    sort_lines = [
        line for line in capsys.readouterr().out.splitlines() if "Sort [" in line
    ]
    assert [line.count(" ASC ") for line in sort_lines] == [1, 1]
    assert_frame_equal(
        joined_df, to_tuples(joins.join_null_safe(left_df, right_df, ["x", "y"], how))
    )
