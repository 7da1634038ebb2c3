"""Sector size, growth and trend metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.functions.amounts import ratio, sum_where
from sectorscope.functions.codes import division_code, nace_code
from sectorscope.operators.frames import collect_distinct_values
from sectorscope.operators.joins import join_skewed
from sectorscope.operators.ranking import previous_year_value
from sectorscope.scratch import checkpoint
from sectorscope.star.facts import LINE_VALUES, MARKET

# Stakes have at most one row per year for this key, so window partitions stay small.
_COMPANY_ACTIVITY_KEY = ["registry_code", "activity_code"]


def compute_revenue_trend(facts: DataFrame) -> DataFrame:
    """Return total revenue per activity and year, sorted by both with nulls last."""
    totals = facts.groupBy(MARKET).agg(F.sum("revenue").alias("total_revenue"))
    return totals.orderBy(*map(F.asc_nulls_last, MARKET))


def compute_trend_for_activities(
    facts: DataFrame, activity_codes: Sequence[str], first_year: int, last_year: int
) -> DataFrame:
    """Return yearly revenue and company counts for the given activities over an inclusive year range."""
    in_scope = F.col("activity_code").isin(list(activity_codes)) & F.col(
        "report_year"
    ).between(first_year, last_year)
    aggregations = [
        F.sum("revenue").alias("total_revenue"),
        F.count_distinct("registry_code").alias("companies"),
    ]
    return facts.where(in_scope).groupBy(MARKET).agg(*aggregations).orderBy(MARKET)


def compute_trend_by_load_date(dated_facts: DataFrame) -> DataFrame:
    """Return each sector's running total by load date, and its share of the current total."""
    daily_totals = (
        dated_facts.dropna(subset=[*MARKET, "revenue"])
        .groupBy(*MARKET, F.col("known_at").cast("date").alias("load_date"))
        .agg(F.count("*").alias("new_facts"), F.sum("revenue").alias("revenue"))
    )
    market_window = Window.partitionBy(MARKET)
    running_total = F.sum("revenue").over(market_window.orderBy("load_date"))
    metrics = {
        "revenue_to_date": running_total,
        "share_of_final": ratio(running_total, F.sum("revenue").over(market_window)),
    }
    return daily_totals.withColumns(metrics).drop("revenue")


def roll_up_by_classification(facts: DataFrame) -> DataFrame:
    """Aggregate yearly revenue and distinct companies by activity, NACE class, division and overall."""
    levels = {
        "activity": F.col("activity_code"),
        "nace": nace_code(),
        "division": division_code(),
        "all": F.lit(""),
    }
    codes_by_level = F.map_from_arrays(F.lit(list(levels)), F.array(*levels.values()))
    # Spark counts distinct companies by grouping on them first, which avoids skew at the 'all' level.
    return (
        facts.dropna(subset=MARKET)
        .select(
            "report_year",
            "registry_code",
            "revenue",
            F.explode(codes_by_level).alias("level_name", "level_code"),
        )
        .groupBy("report_year", "level_name", "level_code")
        .agg(
            F.sum("revenue").alias("total_revenue"),
            F.count_distinct("registry_code").alias("companies"),
        )
    )


def main_activity_bias(lines: DataFrame, reports: DataFrame) -> DataFrame:
    """Compare actual sector revenue with the usual attribution of a whole report to its main activity.

    The main activity is the largest line flagged as main, or the largest line if none is flagged.
    `hidden_revenue` is the sector's revenue in reports attributed to another activity.
    """
    is_flagged = F.col("main_activity").rlike(r"(?i)\Ajah\z").eqNullSafe(True)
    distinct_lines = (
        lines.dropna(subset=LINE_VALUES)
        .groupBy(LINE_VALUES)
        .agg(F.bool_or(is_flagged).alias("flagged"))
    )
    precedence = F.struct(~F.col("flagged"), -F.col("revenue"), "activity_code")
    per_report = distinct_lines.groupBy("report_id").agg(
        F.min(precedence).alias("main_line"), F.sum("revenue").alias("report_revenue")
    )
    report_years = reports.select("report_id", "report_year").dropna().distinct()
    enriched_lines = join_skewed(
        distinct_lines, per_report.join(report_years, "report_id"), ["report_id"]
    )
    is_secondary_activity = F.col("activity_code") != F.col("main_line.activity_code")
    return enriched_lines.groupBy(MARKET).agg(
        F.sum("revenue").alias("split_revenue"),
        F.zeroifnull(sum_where(is_secondary_activity, "revenue")).alias(
            "hidden_revenue"
        ),
        F.zeroifnull(
            sum_where(precedence == F.col("main_line"), "report_revenue")
        ).alias("main_only_revenue"),
    )


def compute_sector_growth(stakes: DataFrame) -> DataFrame:
    """Compute each sector's year-over-year, like-for-like and compound annual growth factors."""
    with_previous_year = stakes.withColumn(
        "earlier", previous_year_value("revenue", _COMPANY_ACTIVITY_KEY)
    )
    totals = with_previous_year.groupBy(MARKET).agg(
        F.sum("revenue").alias("total_revenue"),
        ratio(sum_where(F.isnotnull("earlier"), "revenue"), F.sum("earlier")).alias(
            "like_for_like_factor"
        ),
    )
    activity_window = Window.partitionBy("activity_code").orderBy("report_year")
    cumulative_growth = ratio(
        "total_revenue", F.first("total_revenue").over(activity_window)
    )
    years_elapsed = F.col("report_year") - F.first("report_year").over(activity_window)
    return totals.select(
        *MARKET,
        "total_revenue",
        ratio(
            "total_revenue", previous_year_value("total_revenue", ["activity_code"])
        ).alias("growth_factor"),
        "like_for_like_factor",
        F.pow(cumulative_growth, ratio(F.lit(1), years_elapsed)).alias(
            "compound_factor"
        ),
    )


def compute_entry_and_exit(stakes: DataFrame) -> DataFrame:
    """Break down each sector's year-over-year change by entrants, leavers and stayers.

    A year is compared only if the data covers both it and the previous year; otherwise every
    company would appear to enter or exit.
    """
    year = F.col("report_year")
    revenue = F.col("revenue")
    # Emit each stake twice: as `now` in its own year and as `before` in the following year.
    null_revenue = F.lit(None).cast(stakes.schema["revenue"].dataType)
    stacked = F.stack(
        F.lit(2), year, revenue, null_revenue, year + 1, null_revenue, revenue
    ).alias("report_year", "now", "before")
    revenue_pairs = (
        stakes.select(*_COMPANY_ACTIVITY_KEY, stacked)
        .groupBy(*_COMPANY_ACTIVITY_KEY, "report_year")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
    )
    is_entrant = F.isnull("before")
    is_leaver = F.isnull("now")
    changes = checkpoint(
        revenue_pairs.groupBy(MARKET).agg(
            F.count_if(is_entrant).alias("entrants"),
            F.count_if(is_leaver).alias("leavers"),
            F.count_if(~is_entrant & ~is_leaver).alias("stayers"),
            F.zeroifnull(sum_where(is_entrant, "now")).alias("entrant_revenue"),
            F.zeroifnull(sum_where(is_leaver, "before")).alias("leaver_revenue"),
            F.zeroifnull(F.sum(F.col("now") - F.col("before"))).alias("stayer_change"),
        )
    )
    covered_years = collect_distinct_values(
        changes.where(F.col("entrants") + F.col("stayers") > 0), "report_year"
    )
    return changes.where(
        year.isin([y for y in covered_years if y - 1 in covered_years])
    )


def compute_cohort_survival(stakes: DataFrame) -> DataFrame:
    """Count the companies in each sector's entry cohorts that are active there in each later year.

    Companies present in the first year of the data are excluded, since their entry year is unknown.
    """
    cohort_key = ["activity_code", "cohort_year"]
    cohort_totals = checkpoint(
        stakes.withColumn(
            "cohort_year",
            F.min("report_year").over(Window.partitionBy(_COMPANY_ACTIVITY_KEY)),
        )
        .groupBy(*cohort_key, "report_year")
        .agg(F.count("*").alias("active"), F.sum("revenue").alias("revenue"))
    )
    years = sorted(collect_distinct_values(cohort_totals, "report_year"))[1:]
    cohort_spine = (
        cohort_totals.where(
            (F.col("report_year") == F.col("cohort_year"))
            & F.col("cohort_year").isin(years)
        )
        .select(*cohort_key, F.col("active").alias("cohort_size"))
        .withColumn("report_year", F.explode(F.lit(years).cast("array<int>")))
        .where(F.col("report_year") >= F.col("cohort_year"))
    )
    return cohort_spine.join(
        cohort_totals, [*cohort_key, "report_year"], "left"
    ).select(
        *cohort_key,
        "report_year",
        "cohort_size",
        F.zeroifnull("active").alias("active"),
        ratio(F.zeroifnull("active"), "cohort_size").alias("survival_rate"),
        F.zeroifnull("revenue").alias("revenue"),
    )


def compute_county_specialisation(stakes: DataFrame, tax: DataFrame) -> DataFrame:
    """Aggregate by county, NACE class and year. A `location_quotient` above 1 indicates specialisation.

    Each company is assigned to its latest declared county; companies without one are excluded.
    """
    latest_county = F.max(F.struct("tax_year", "loaded_at", "county"))["county"]
    counties = (
        tax.dropna(subset=["county"])
        .groupBy("registry_code")
        .agg(F.upper(latest_county).alias("county"))
    )
    markets = (
        stakes.join(counties, "registry_code")
        .groupBy("county", nace_code().alias("nace_code"), "report_year")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.count_distinct("registry_code").alias("companies"),
        )
    )
    # These window partitions hold one row per county and class, regardless of the company count.
    county_total, sector_total, national_total = (
        F.sum("revenue").over(Window.partitionBy("report_year", *keys))
        for keys in (["county"], ["nace_code"], [])
    )
    return markets.withColumn(
        "location_quotient",
        ratio("revenue", county_total) / ratio(sector_total, national_total),
    )


def forecast_exponential_trend(
    facts: DataFrame, first_year: int, last_year: int, years_ahead: int
) -> DataFrame:
    """Forecast each sector's yearly revenue with a log-linear least-squares regression.

    A sector needs at least three years of positive revenue in the inclusive range.
    """
    totals = (
        facts.where(
            F.isnotnull("activity_code")
            & F.col("report_year").between(first_year, last_year)
        )
        .groupBy(MARKET)
        .agg(F.sum("revenue").alias("revenue"))
        .where(F.col("revenue") > 0)
    )
    regression_args = F.log("revenue"), F.col("report_year") - last_year
    coefficients = totals.groupBy("activity_code").agg(
        F.count("*").cast("int").alias("years_used"),
        F.regr_slope(*regression_args).alias("slope"),
        F.regr_intercept(*regression_args).alias("level"),
    )
    steps = F.explode(F.sequence(F.lit(1), F.lit(years_ahead), F.lit(1)))
    forecast_inputs = coefficients.where(F.col("years_used") >= 3).withColumn(
        "step", steps
    )
    return forecast_inputs.select(
        "activity_code",
        (F.col("step") + last_year).alias("forecast_year"),
        "years_used",
        F.exp("slope").alias("yearly_factor"),
        F.exp(F.col("level") + F.col("slope") * F.col("step")).alias(
            "forecast_revenue"
        ),
    )
