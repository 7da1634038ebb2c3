"""Data quality and reconciliation checks for the star schema and its inputs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.functions.amounts import sum_where
from sectorscope.functions.periods import is_before
from sectorscope.operators.frames import create_literal_df
from sectorscope.operators.joins import join_null_safe, join_skewed
from sectorscope.operators.keys import has_null
from sectorscope.operators.ranking import min_row_per_key
from sectorscope.operators.slices import number_rows
from sectorscope.sources.inputs import Delivery
from sectorscope.star.facts import (
    COMPANY_YEAR,
    LINE_KEY,
    LINE_VALUES,
    MARKET,
    dated_facts,
)

# Audit size classes as (minimum revenue, N), where one in N reports is sampled.
AUDIT_CLASSES = {
    "large": (1_000_000, 10),
    "medium": (100_000, 50),
    "small": (None, 100),
}


def describe_columns(df: DataFrame) -> DataFrame:
    """Return the name, position and data type of each column."""
    columns = [
        (name, position, data_type)
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    schema = {"column_name": "string", "column_no": "int", "data_type": "string"}
    return create_literal_df(df.sparkSession, columns, schema)


def profile_columns(df: DataFrame) -> DataFrame:
    """Extend `describe_columns` with exact row, null and distinct counts per column, computed in one scan."""
    string_df = df.select(*(F.col(name).cast("string") for name in df.columns))
    value_counts = (
        string_df.unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    column_stats = value_counts.groupBy("column_name").agg(
        F.sum("count").alias("row_count"),
        sum_where(F.isnull("value"), "count").alias("null_count"),
        F.count("value").alias("distinct_count"),
    )
    return describe_columns(df).join(column_stats, "column_name", "left").fillna(0)


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Find null or duplicate keys, labelled 'null_key', 'conflict' (differing rows) or 'repeat' (identical rows)."""
    variants = df.groupBy(df.columns).count()
    key_counts = variants.groupBy(*key).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("variants")
    )
    violation = (
        F.when(has_null(key), "null_key")
        .when(F.col("variants") > 1, "conflict")
        .when(F.col("row_count") > 1, "repeat")
    )
    return key_counts.select(
        *key, violation.alias("problem"), "row_count", "variants"
    ).dropna(subset=["problem"])


def reconcile_lines(delivery: Delivery) -> DataFrame:
    """Reconcile revenue lines by activity and outcome, so that counts and sums match the input totals.

    Outcomes are 'no_report' (orphaned, never becomes a fact), 'repeat' (duplicate of another line),
    'no_company' (no match in the tax data, so excluded from rankings) and 'counted' (fully included).
    """
    tax_companies = (
        delivery.tax.select("registry_code").distinct().withColumn("taxed", F.lit(True))
    )
    reports = (
        join_skewed(delivery.reports, tax_companies, ["registry_code"], "left")
        .groupBy("report_id")
        .agg(F.bool_or(F.isnotnull("taxed")).alias("has_company"))
    )
    lines = join_skewed(
        delivery.lines.groupBy(LINE_VALUES).count(), reports, ["report_id"], "left"
    )
    orphaned = F.when(F.isnull("has_company"), "no_report")
    first_outcome = orphaned.when(F.col("has_company"), "counted").otherwise(
        "no_company"
    )
    outcomes = F.stack(
        F.lit(2),
        first_outcome,
        F.lit(1).cast("bigint"),
        orphaned.otherwise("repeat"),
        F.col("count") - 1,
    )
    return (
        lines.select("activity_code", "revenue", outcomes.alias("outcome", "lines"))
        .where(F.col("lines") > 0)
        .groupBy("activity_code", "outcome")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(F.col("revenue") * F.col("lines")).alias("revenue"),
        )
    )


def compute_source_coverage(delivery: Delivery) -> DataFrame:
    """Report which sources cover each company-year and how many of its reports have no lines."""
    with_lines = (
        delivery.lines.select("report_id")
        .distinct()
        .withColumn("has_lines", F.lit(True))
    )
    reports = (
        delivery.reports.dropna(subset=COMPANY_YEAR)
        .select(*COMPANY_YEAR, "report_id")
        .distinct()
    )
    register_counts = (
        join_skewed(reports, with_lines, ["report_id"], "left")
        .groupBy("registry_code", F.col("report_year").alias("data_year"))
        .agg(
            F.count("report_id").alias("report_count"),
            (F.count("report_id") - F.count("has_lines")).alias(
                "reports_without_lines"
            ),
        )
    )
    tax_counts = (
        delivery.tax.dropna(subset=["registry_code", "tax_year"])
        .groupBy("registry_code", F.col("tax_year").alias("data_year"))
        .agg(F.count("*").alias("tax_rows"))
    )
    no_tax = F.isnull("tax_rows")
    no_report = F.isnull("report_count")
    coverage = (
        F.when(no_tax, "register_only").when(no_report, "tax_only").otherwise("both")
    )
    counts = (
        F.zeroifnull(name).alias(name)
        for name in ("report_count", "reports_without_lines", "tax_rows")
    )
    join_key = ["registry_code", "data_year"]
    return register_counts.join(tax_counts, join_key, "full").select(
        *join_key, coverage.alias("coverage"), *counts
    )


def find_double_counts(delivery: Delivery, cutoff: str) -> DataFrame:
    """Find, per market, the revenue that an append-only refresh of a star schema built at `cutoff` would double-count.

    A stored fact becomes stale when late-arriving rows change its tax total, and the refresh appends
    it again with the new total. `rebuilt_revenue` is the market's revenue after a full rebuild.
    """
    is_unchanged = F.sum("turnover").eqNullSafe(
        sum_where(is_before(cutoff), "turnover")
    )
    totals = delivery.tax.groupBy(
        "registry_code", F.col("tax_year").alias("report_year")
    ).agg((~is_unchanged).alias("changed"))
    facts = join_skewed(
        dated_facts(delivery.lines, delivery.reports),
        totals.where("changed"),
        COMPANY_YEAR,
        "left",
    )
    is_stale = F.col("changed") & is_before(cutoff, "known_at")
    markets = facts.groupBy(MARKET).agg(
        F.count_if(is_stale).alias("stale_rows"),
        sum_where(is_stale, "revenue").alias("double_counted_revenue"),
        F.sum("revenue").alias("rebuilt_revenue"),
    )
    return markets.where(F.col("stale_rows") > 0)


def compute_deletion_impact(
    facts_before: DataFrame, facts_after: DataFrame
) -> DataFrame:
    """Compute the fact row count and revenue retained and removed by a deletion, per market."""

    def aggregate_totals(facts: DataFrame, prefix: str) -> DataFrame:
        return facts.groupBy(MARKET).agg(
            F.count("*").alias(f"{prefix}_rows"),
            F.sum("revenue").alias(f"{prefix}_revenue"),
        )

    def build_impact_columns(metric: str) -> list[Column]:
        retained = F.zeroifnull(f"kept_{metric}")
        return [
            retained.alias(f"kept_{metric}"),
            (F.zeroifnull(f"all_{metric}") - retained).alias(f"deleted_{metric}"),
        ]

    joined = join_null_safe(
        aggregate_totals(facts_before, "all"),
        aggregate_totals(facts_after, "kept"),
        MARKET,
        "left",
    )
    return joined.select(
        *MARKET, *build_impact_columns("rows"), *build_impact_columns("revenue")
    )


def find_restatements(lines: DataFrame) -> DataFrame:
    """Find the load dates on which a line's amount changed from its previous load.

    If a line has several amounts on the same date, the maximum is used.
    """
    daily_revenue = (
        lines.dropna(subset=LINE_VALUES)
        .groupBy(*LINE_KEY, F.col("loaded_at").cast("date").alias("load_date"))
        .agg(F.max("revenue").alias("new_revenue"))
    )
    line_window = Window.partitionBy(LINE_KEY).orderBy("load_date")
    changes = daily_revenue.select(
        *LINE_KEY,
        "load_date",
        F.lag("load_date").over(line_window).alias("previous_date"),
        F.lag("new_revenue").over(line_window).alias("old_revenue"),
        "new_revenue",
    )
    return changes.withColumn(
        "difference", F.col("new_revenue") - F.col("old_revenue")
    ).where(F.col("difference") != 0)


def compute_publication_delays(reports: DataFrame, months_allowed: int) -> DataFrame:
    """Compute the median, p90 and maximum days from a report's period end to its first load, per report year.

    A report is late if it was first loaded more than `months_allowed` calendar months after its period end.
    """
    sort_columns = ["loaded_at", "period_end", "report_year"]
    first_loads = min_row_per_key(
        reports.select("report_id", *sort_columns).dropna(), ["report_id"], sort_columns
    )
    load_date = F.col("loaded_at").cast("date")
    delay_months = (
        (F.year(load_date) - F.year("period_end")) * 12
        + F.month(load_date)
        - F.month("period_end")
    )
    # Pre-aggregate by delay so that each window partition has at most one row per calendar day.
    delays = first_loads.groupBy(
        "report_year", F.datediff(load_date, "period_end").alias("days")
    ).agg(
        F.count("*").alias("reports"),
        F.count_if(delay_months > months_allowed).alias("late_reports"),
    )
    year_window = Window.partitionBy("report_year")
    count = F.sum("reports")
    cumulative = delays.withColumns(
        {
            "so_far": count.over(year_window.orderBy("days")),
            "total": count.over(year_window),
        }
    )

    def compute_delay_percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * F.col("so_far") >= percent * F.col("total"), F.col("days"))
        )

    return cumulative.groupBy("report_year").agg(
        count.alias("reports"),
        compute_delay_percentile(50).alias("median_days"),
        compute_delay_percentile(90).alias("p90_days"),
        F.max("days").alias("max_days"),
        F.sum("late_reports").alias("late_reports"),
    )


def draw_audit_sample(facts: DataFrame, seed: int) -> DataFrame:
    """Draw an exact-size random sample of reports, stratified by year and the size classes in `AUDIT_CLASSES`.

    Reports are ordered by a seeded hash, so the sample is deterministic for a given seed and
    dataset, regardless of row order or partitioning.
    """
    size_class = F.coalesce(
        *(
            (
                F.lit(name)
                if min_revenue is None
                else F.when(F.sum("revenue") >= min_revenue, name)
            )
            for name, (min_revenue, _) in AUDIT_CLASSES.items()
        )
    )
    valid_facts = facts.dropna(subset=["report_year"])
    reports = valid_facts.groupBy("report_year", "report_id").agg(
        size_class.alias("size_class")
    )
    stratum = ["report_year", "size_class"]
    hash_order = [F.xxhash64(F.lit(seed), "report_year", "report_id"), "report_id"]
    sampling_interval = F.coalesce(
        *(
            F.when(F.col("size_class") == name, interval)
            for name, (_, interval) in AUDIT_CLASSES.items()
        )
    )
    sample = number_rows(reports, stratum, hash_order, "draw_no").where(
        (F.col("draw_no") - 1) * sampling_interval < F.col("group_rows")
    )
    return sample.select(
        *stratum, "draw_no", F.col("group_rows").alias("stratum_size"), "report_id"
    )
