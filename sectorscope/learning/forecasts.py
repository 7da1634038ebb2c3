"""Out-of-time predictions for a target year. Models are never trained on the values they are evaluated on."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.analytics.quarters import (
    QUARTER_COLUMNS,
    aggregate_annual_turnover,
    is_fully_active,
)
from sectorscope.functions.amounts import ratio
from sectorscope.functions.periods import QUARTERS
from sectorscope.learning.linear import clip, fit_probability, fit_regression
from sectorscope.operators.ranking import previous_year_value
from sectorscope.scratch import checkpoint
from sectorscope.star.facts import COMPANY_YEAR, yearly_revenue


def predict_revenue(facts: DataFrame, tax: DataFrame, year: int) -> DataFrame:
    """Predict each company's revenue in `year` from that year's tax turnover and its earlier reports.

    Turnover is first scaled to four declarations to correct for missing and duplicate quarters. A
    regression trained on earlier years then predicts a company's ratio of revenue to scaled
    turnover from its past ratios. Only years with positive revenue and turnover are included.
    """
    annual_tax = tax.groupBy(
        "registry_code", F.col("tax_year").alias("report_year")
    ).agg(
        F.sum("turnover").alias("tax_turnover"),
        F.count_if(F.col("turnover") > 0).alias("declarations"),
    )
    # A tax group has far more than eight declarations every year; its historical ratios account for that.
    log_scale = F.log(ratio(F.lit(4), F.least("declarations", F.lit(8))))
    history_window = (
        Window.partitionBy("registry_code")
        .orderBy("report_year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    examples = checkpoint(
        yearly_revenue(facts)
        .join(annual_tax, COMPANY_YEAR)
        .where(
            (F.col("revenue") > 0)
            & (F.col("tax_turnover") > 0)
            & (F.col("report_year") <= year)
        )
        .withColumn("log_ratio", F.log(ratio("revenue", "tax_turnover")) - log_scale)
        .withColumns(
            {
                "past_years": F.count("*").over(history_window),
                "past_median": F.percentile("log_ratio", 0.5).over(history_window),
                "past_spread": F.stddev_pop("log_ratio").over(history_window),
            }
        )
    )
    baseline = F.zeroifnull("past_median")
    past_years = F.col("past_years")
    clipped_baseline = clip(baseline, 1)
    features = [
        past_years == 0,
        clipped_baseline,
        ratio(clipped_baseline, past_years),
        F.col("past_spread"),
        log_scale,
    ]
    residual = clip(F.col("log_ratio") - baseline, 0.3)
    correction = fit_regression(
        examples.where(F.col("report_year") < year), features, residual
    )
    return examples.where(F.col("report_year") == year).select(
        "registry_code",
        "tax_turnover",
        F.col("revenue").alias("actual_revenue"),
        (
            F.col("tax_turnover") * F.exp(log_scale + baseline + clip(correction, 1))
        ).alias("predicted_revenue"),
    )


def forecast_turnover(tax: DataFrame, year: int) -> DataFrame:
    """Forecast quarterly turnover in `year` for companies with positive turnover in every prior-year quarter.

    Log turnover is modelled as the company's level plus a seasonal component. A regression trained
    on earlier year-over-year transitions estimates how much of the seasonality, recent quarterly
    deviations and past growth persists.
    """
    level = F.col("level")
    company_window = Window.partitionBy("registry_code").orderBy("tax_year")
    next_year = F.first(F.array(*QUARTER_COLUMNS)).over(
        company_window.rangeBetween(1, 1)
    )
    deviations = [clip(F.log(name) - level, 1) for name in QUARTER_COLUMNS]
    examples = checkpoint(
        aggregate_annual_turnover(
            tax.where(F.isnotnull("registry_code") & (F.col("tax_year") <= year))
        )
        .withColumn("next_year", next_year)
        .where(is_fully_active() & (F.col("tax_year") < year))
        .withColumn("level", sum(map(F.log, QUARTER_COLUMNS)) / 4)
        .select(
            "registry_code",
            "tax_year",
            "level",
            "next_year",
            F.array(*deviations).alias("swings"),
            F.array(
                *(F.avg(deviation).over(company_window) for deviation in deviations)
            ).alias("seasons"),
            F.count("*").over(company_window).alias("years_seen"),
            (level - previous_year_value("level", ["registry_code"], "tax_year")).alias(
                "growth"
            ),
        )
    ).withColumn("quarter_no", F.explode(F.lit(list(QUARTERS))))

    quarter = F.col("quarter_no")
    deviation, seasonal, actual = (
        F.element_at(name, quarter) for name in ("swings", "seasons", "next_year")
    )
    features = [
        deviation - seasonal,
        seasonal,
        seasonal / F.col("years_seen"),
        clip(F.col("growth"), 1),
        *(F.col(name)[index] for name in ("swings", "seasons") for index in (1, 2, 3)),
        *(quarter == quarter_no for quarter_no in QUARTERS[1:]),
    ]
    residual = clip(F.log(actual) - level - seasonal, 1)
    correction = fit_regression(
        examples.where(F.col("tax_year") < year - 1), features, residual
    )
    return examples.where(F.col("tax_year") == year - 1).select(
        "registry_code",
        "quarter_no",
        actual.alias("actual_turnover"),
        F.exp(level + seasonal + clip(correction, 1)).alias("forecast_turnover"),
    )


def predict_stopping(reports: DataFrame, tax: DataFrame, year: int) -> DataFrame:
    """Predict the probability that each company with a report for `year` files none for the next year.

    The result includes the actual outcome, `stopped`. Next year's tax data is published long before
    that year's report is due, so using it is not leakage. Companies missing from it rarely file again.
    """
    company_window = Window.partitionBy("registry_code").orderBy("report_year")
    filings = (
        reports.select(COMPANY_YEAR)
        .dropna()
        .distinct()
        .withColumns(
            {
                "stopped": F.count("*").over(company_window.rangeBetween(1, 1)) == 0,
                "years_filed": F.count("*").over(company_window),
                "years_known": F.col("report_year")
                - F.min("report_year").over(company_window)
                + 1,
            }
        )
    )
    annual_tax = checkpoint(
        aggregate_annual_turnover(tax.where(F.col("tax_year") <= year + 1))
    )
    examples = filings.where(F.col("report_year") <= year)
    for name, years_ahead in (("now", 0), ("next", 1)):
        tax_features = annual_tax.select(
            "registry_code",
            (F.col("tax_year") - years_ahead).alias("report_year"),
            F.struct("turnover", "quarters_filled", "q4").alias(name),
        )
        examples = examples.join(tax_features, COMPANY_YEAR, "left")
    examples = checkpoint(examples)

    features = [
        F.isnull("now"),
        F.isnull("next"),
        F.col("next.quarters_filled"),
        F.col("next.q4") > 0,
        F.log(F.col("now.turnover")),
        clip(F.log(ratio("next.turnover", "now.turnover")), 2),
        F.col("years_filed") == 1,
        F.col("years_filed") < F.col("years_known"),
    ]
    probability = fit_probability(
        examples.where(F.col("report_year") < year), features, F.col("stopped")
    )
    holdout = examples.where(F.col("report_year") == year)
    return holdout.select(
        "registry_code", "stopped", probability.alias("stop_probability")
    )
