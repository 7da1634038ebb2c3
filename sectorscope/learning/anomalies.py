"""Detect likely errors in tax declarations, such as misplaced decimal points, wrong signs or the wrong company."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.analytics.markets import largest_activity
from sectorscope.analytics.quarters import (
    QUARTER_COLUMNS,
    aggregate_annual_turnover,
    is_fully_active,
    find_tax_groups,
)
from sectorscope.functions.codes import division_code
from sectorscope.functions.periods import quarter_number
from sectorscope.learning.linear import clip
from sectorscope.operators.joins import join_null_safe, join_skewed
from sectorscope.operators.ranking import max_row_per_key
from sectorscope.operators.slices import number_rows
from sectorscope.scratch import checkpoint, materialize
from sectorscope.star.facts import COMPANY_YEAR

_NEARBY_QUARTERS = 4
# Weight of the prior, in quarters, when shrinking a filer's spread toward the typical spread.
_PRIOR_QUARTERS = 8
_TYPICAL_SPREAD = 0.2
_TYPICAL_ZERO_SHARE = 0.03
_MEDIAN_TO_STANDARD_DEVIATION = 1.4826
# Fixed log-scale penalty for a negative amount, regardless of its magnitude.
_NEGATIVE_PENALTY = 1.5

_FILER_KEY = ["registry_code", "unit"]
_QUARTER_KEY = ["tax_year", "quarter_no"]


def detect_anomalous_declarations(
    tax: DataFrame, facts: DataFrame, min_score: float
) -> DataFrame:
    """Return the latest declarations with a robust z-score of at least `min_score`, ranked highest first.

    The expected value is the filer's rolling median times its division's seasonal factor, and
    deviations are scaled by the filer's own spread. Medians prevent an outlier from masking itself.
    A deviation is reduced by any change in the same direction in the annual report. The shorter the
    history, the more the spread shrinks toward the prior. Zero has no logarithm, so it gets the
    z-score of a normally distributed value that is as rare as zeros are for that filer.
    """
    profiles = materialize(_build_register_profiles(facts))
    with_profiles = join_skewed(
        _get_latest_declarations(tax), profiles, ["registry_code"], "left"
    )
    declarations = join_null_safe(
        with_profiles,
        materialize(_estimate_seasonal_effects(tax, profiles)),
        ["division"],
        "left",
    ).select(
        *_FILER_KEY,
        *_QUARTER_KEY,
        "company_name",
        "turnover",
        F.log(F.abs("turnover")).alias("size"),
        F.zeroifnull(F.element_at("seasons", F.col("quarter_no"))).alias("season"),
        F.try_element_at("reported_moves", "tax_year").alias("reported_move"),
    )

    deviation = F.col("deviation")
    is_negative = F.col("turnover") < 0
    explained_deviation = F.greatest(
        F.signum(deviation) * F.col("reported_move"), F.lit(0.0)
    )
    penalty = F.when(is_negative, _NEGATIVE_PENALTY).otherwise(0.0)
    is_zero = F.col("turnover") == 0
    reason = (
        F.when(is_zero, "zero")
        .when(is_negative, "negative")
        .when(deviation > 0, "too_high")
        .otherwise("too_low")
    )
    z_score = (
        F.greatest(F.abs(deviation) - explained_deviation, F.lit(0.0)) + penalty
    ) / F.col("spread")
    scored = _with_deviations(declarations).select(
        "registry_code",
        "company_name",
        *_QUARTER_KEY,
        "turnover",
        F.exp(F.col("usual_level") + F.col("season")).alias("expected_turnover"),
        reason.alias("reason"),
        F.when(is_zero, F.sqrt(-2 * F.log("zero_share")))
        .otherwise(z_score)
        .alias("score"),
    )
    anomalies = checkpoint(scored.where(F.col("score") >= min_score))
    rank_order = [F.desc("score"), "registry_code", "company_name", *_QUARTER_KEY]
    return number_rows(anomalies, [], rank_order, "rank_no").select(
        "rank_no", *scored.columns
    )


def _get_latest_declarations(tax: DataFrame) -> DataFrame:
    """Return the latest declaration for each filer and quarter.

    A company remains one filer across name changes, except in tax groups, where each name is a separate `unit`.
    """
    valid_rows = tax.withColumn("quarter_no", quarter_number()).dropna(
        subset=["registry_code", "quarter_no", "turnover"]
    )
    tax_groups = materialize(find_tax_groups(tax)).withColumn("is_group", F.lit(True))
    unit = F.when(F.col("is_group"), F.col("company_name")).alias("unit")
    declarations = join_skewed(
        valid_rows, tax_groups, ["registry_code"], "left"
    ).select(
        "registry_code", unit, *_QUARTER_KEY, "loaded_at", "turnover", "company_name"
    )
    return max_row_per_key(
        declarations, [*_FILER_KEY, *_QUARTER_KEY], ["loaded_at", "turnover"]
    )


def _build_register_profiles(facts: DataFrame) -> DataFrame:
    """Return each company's `division` and `reported_moves`, a map of year to log(revenue / median revenue)."""
    annual_revenue = (
        facts.dropna(subset=[*COMPANY_YEAR, "activity_code"])
        .where(F.col("revenue") > 0)
        .groupBy(COMPANY_YEAR)
        .agg(
            F.sum(F.col("revenue").cast("double")).alias("revenue"),
            largest_activity().alias("activity_code"),
        )
    )
    log_ratio = F.log("revenue") - F.percentile(F.log("revenue"), 0.5).over(
        Window.partitionBy("registry_code")
    )
    return (
        annual_revenue.withColumn("move", log_ratio)
        .groupBy("registry_code")
        .agg(
            division_code(largest_activity()).alias("division"),
            F.map_from_entries(F.collect_list(F.struct("report_year", "move"))).alias(
                "reported_moves"
            ),
        )
    )


def _estimate_seasonal_effects(tax: DataFrame, profiles: DataFrame) -> DataFrame:
    """Estimate each division's four `seasons`: the typical log-scale offset of each quarter from the annual mean."""
    annual_turnover = join_skewed(
        aggregate_annual_turnover(tax).where(is_fully_active()),
        profiles,
        ["registry_code"],
        "left",
    )
    annual_mean = sum(map(F.col, QUARTER_COLUMNS)) / 4
    shrinkage_factor = F.count("*") / (F.count("*") + _PRIOR_QUARTERS)
    seasonal_effects = F.array(
        *(
            shrinkage_factor * F.avg(clip(F.col(name) - annual_mean, 1))
            for name in QUARTER_COLUMNS
        )
    )
    log_turnover = annual_turnover.withColumns(
        {name: F.log(name) for name in QUARTER_COLUMNS}
    )
    return log_turnover.groupBy("division").agg(seasonal_effects.alias("seasons"))


def _with_deviations(declarations: DataFrame) -> DataFrame:
    """Add the `deviation` from the rolling median `usual_level`, the filer's `spread` and a leave-one-out `zero_share`.

    A filer has at most one row per calendar quarter, so the window partitions are small.
    """
    filer_window = Window.partitionBy(_FILER_KEY)
    offsets = range(-_NEARBY_QUARTERS, _NEARBY_QUARTERS + 1)
    nearby_levels = F.array(
        *(
            F.lead("level", offset).over(filer_window.orderBy(_QUARTER_KEY))
            for offset in offsets
        )
    )
    seasonally_adjusted = declarations.withColumn(
        "level", F.col("size") - F.col("season")
    )
    # Sort descending so that nulls, such as those beyond the filer's first and last quarter, come last.
    with_nearby = seasonally_adjusted.withColumn(
        "nearby", F.sort_array(nearby_levels, asc=False)
    )
    non_null_count = sum(
        F.isnotnull(F.get("nearby", index)).cast("int") for index in range(len(offsets))
    )
    median = (
        F.get("nearby", F.shiftright(non_null_count - 1, 1))
        + F.get("nearby", F.shiftright(non_null_count, 1))
    ) / 2

    # Subtract the two quarters on either side of the median: their deviations say nothing about the spread.
    effective_quarters = F.greatest(F.count("level").over(filer_window) - 2, F.lit(0))
    observed_spread = F.zeroifnull(
        _MEDIAN_TO_STANDARD_DEVIATION
        * F.percentile(F.abs("deviation"), 0.5).over(filer_window)
    )
    spread = (
        effective_quarters * observed_spread + _PRIOR_QUARTERS * _TYPICAL_SPREAD
    ) / (effective_quarters + _PRIOR_QUARTERS)
    other_zeros = F.count_if(F.isnull("level")).over(filer_window) - 1
    other_rows = F.count("*").over(filer_window) - 1
    zero_share = (other_zeros + _PRIOR_QUARTERS * _TYPICAL_ZERO_SHARE) / (
        other_rows + _PRIOR_QUARTERS
    )
    with_baseline = with_nearby.withColumn("usual_level", median).drop("nearby")
    deviations = with_baseline.withColumn(
        "deviation", F.col("level") - F.col("usual_level")
    )
    return deviations.withColumns({"spread": spread, "zero_share": zero_share})
