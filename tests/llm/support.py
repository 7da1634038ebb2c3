"""Helpers for building small test corpora, and shared reference implementations."""

from pyspark.sql import functions as F

# Names that the operators use for their own intermediate columns.
COLLIDING_COLUMNS = (
    "_work",
    "_WORK_",
    "value",
    "name",
    "node",
    "key",
    "count",
    "position",
    "document",
    "bucket",
    "rank",
)


def make_documents(spark, rows):
    """Build a DataFrame of `(doc_id, text)` rows, with extra columns that operators must pass through unchanged."""
    return with_colliding_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)
    )


def with_colliding_columns(df):
    return df.withColumns({name: F.lit(name) for name in COLLIDING_COLUMNS})


def collect_and_check(df):
    """Collect the rows, asserting that column names are unique and the pass-through columns are unchanged."""
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    rows = df.collect()
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
    return rows


def reference_connected_components(node_ids, edges):
    labels = {node: node for node in node_ids}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
