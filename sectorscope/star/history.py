"""An SCD Type 2 company dimension that tracks name and county changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.functions.periods import (
    quarter_index,
    quarter_number,
    quarter_of,
    year_of,
)
from sectorscope.operators.ranking import max_row_per_key
from sectorscope.warehouse import TableSpec

COMPANY_HISTORY = TableSpec(
    "dim_company_history",
    {
        "registry_code": "string",
        "version_no": "int",
        "company_name": "string",
        "county": "string",
    }
    | dict.fromkeys(("from_year", "from_quarter", "to_year", "to_quarter"), "int")
    | {"is_current": "boolean"},
    key=("registry_code", "version_no"),
)


def company_versions(tax: DataFrame) -> DataFrame:
    """Return one version per sequence of declared quarters in which a company's name and county are unchanged.

    Each quarter is first deduplicated to its latest complete row. That leaves one row per
    calendar quarter even for a tax group, so the per-company window partitions stay small.
    """
    quarter = quarter_index(F.col("tax_year"), quarter_number()).alias("quarter")
    complete_rows = tax.select(
        "registry_code", quarter, "loaded_at", "company_name", "county"
    ).dropna()
    quarters = max_row_per_key(
        complete_rows,
        ["registry_code", "quarter"],
        ["loaded_at", "company_name", "county"],
    )

    company_window = Window.partitionBy("registry_code").orderBy("quarter")
    tracked_attributes = F.struct("company_name", "county")
    flagged = quarters.withColumns(
        {
            "starts_version": ~tracked_attributes.eqNullSafe(
                F.lag(tracked_attributes).over(company_window)
            ),
            "is_last": F.lead("quarter").over(company_window).isNull(),
        }
    )
    versions = flagged.withColumn(
        "version_no", F.count_if("starts_version").over(company_window).cast("int")
    )
    first_quarter = F.min("quarter")
    last_quarter = F.max("quarter")
    return versions.groupBy(
        "registry_code", "version_no", "company_name", "county"
    ).agg(
        year_of(first_quarter).alias("from_year"),
        quarter_of(first_quarter).alias("from_quarter"),
        year_of(last_quarter).alias("to_year"),
        quarter_of(last_quarter).alias("to_quarter"),
        F.bool_or("is_last").alias("is_current"),
    )
