"""Jobs that train and apply models. Ground truth is returned alongside predictions where available."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.learning import (
    anomalies,
    forecasts,
    imputation,
    recommendations,
    segments,
)
from sectorscope.operators.frames import cast_decimals_to_double
from sectorscope.plans.common import (
    LAST_REPORT_YEAR,
    load_facts,
    load_revenue_lines,
    load_annual_reports,
    load_stakes,
    load_tax_rows,
)
from sectorscope.scratch import checkpoint


def learn_revenue_from_tax(
    spark: SparkSession, data_dir: str, *, year: int = LAST_REPORT_YEAR
) -> DataFrame:
    """Predict each company's revenue for `year` from its tax turnover and earlier reports."""
    return cast_decimals_to_double(
        forecasts.predict_revenue(
            load_facts(spark, data_dir), load_tax_rows(spark, data_dir), year
        )
    )


def forecast_quarterly_turnover(
    spark: SparkSession, data_dir: str, *, year: int = LAST_REPORT_YEAR + 1
) -> DataFrame:
    """Forecast each active company's quarterly tax turnover for `year` from prior years."""
    return cast_decimals_to_double(
        forecasts.forecast_turnover(load_tax_rows(spark, data_dir), year)
    )


def predict_missing_reports(
    spark: SparkSession, data_dir: str, *, year: int = LAST_REPORT_YEAR - 1
) -> DataFrame:
    """Predict the probability that each company that reported for `year` files no report for the next year."""
    return forecasts.predict_stopping(
        load_annual_reports(spark, data_dir), load_tax_rows(spark, data_dir), year
    )


def segment_companies(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = LAST_REPORT_YEAR,
    segment_count: int = 6,
    seed: int = 0
) -> DataFrame:
    """Cluster companies into segments by their size and diversification in `year`."""
    return cast_decimals_to_double(
        segments.segment_companies(
            load_stakes(spark, data_dir, year), segment_count, seed
        )
    )


def recommend_activities(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Recommend new activities for each company, and include one actual activity held out for evaluation."""
    company_activities = checkpoint(
        recommendations.with_holdout_activity(
            recommendations.get_company_activities(load_facts(spark, data_dir))
        )
    )
    is_holdout = F.col("activity_code").eqNullSafe(F.col("hidden_code"))
    recommendations_df = recommendations.recommend_activities(
        company_activities.where(~is_holdout), k
    )
    return recommendations_df.join(
        company_activities.where(is_holdout).drop("activity_code"),
        "registry_code",
        "left",
    )


def flag_unusual_declarations(
    spark: SparkSession, data_dir: str, *, min_score: float = 4.0
) -> DataFrame:
    """Return likely erroneous tax declarations with their expected amounts, most anomalous first."""
    flagged = anomalies.detect_anomalous_declarations(
        load_tax_rows(spark, data_dir), load_facts(spark, data_dir), min_score
    )
    return cast_decimals_to_double(flagged)


def fill_missing_activity_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the most likely activity for each revenue line with a missing or malformed code."""
    return cast_decimals_to_double(
        imputation.infer_activity_codes(
            load_revenue_lines(spark, data_dir), load_annual_reports(spark, data_dir)
        )
    )
