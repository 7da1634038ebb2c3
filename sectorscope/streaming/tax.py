"""Streaming aggregations over tax rows.

Each aggregation keeps constant-size state per group. Spark partially aggregates each batch before
the shuffle, so a tax group with millions of rows costs no more than any other company. Read
the tables with `logs.read_current_rows`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.functions.periods import QUARTERS, quarter_index, quarter_number
from sectorscope.schemas import MONEY_SUM
from sectorscope.streaming.runner import write_streaming_aggregate
from sectorscope.warehouse import TableSpec, Warehouse

_COMPANY_YEAR_COLUMNS = {"registry_code": "string", "tax_year": "int"}

ANNUAL_TOTALS = TableSpec(
    "annual_tax_totals",
    _COMPANY_YEAR_COLUMNS
    | {"row_count": "bigint", "turnover": MONEY_SUM, "last_load_date": "date"},
    key=tuple(_COMPANY_YEAR_COLUMNS),
    partition="tax_year",
)
CURRENT_COMPANIES = TableSpec(
    "current_companies",
    dict.fromkeys(("registry_code", "company_name", "county"), "string"),
    key=("registry_code",),
)
COMPLETED_YEARS = TableSpec(
    "completed_tax_years",
    _COMPANY_YEAR_COLUMNS | {"completed_on": "date", "last_quarter": "int"},
    key=tuple(_COMPANY_YEAR_COLUMNS),
    partition="tax_year",
)
LOAD_WINDOWS = TableSpec(
    "tax_load_windows",
    {"window_start": "string"}
    | dict.fromkeys(
        ("row_count", "null_codes", "null_amounts", "bad_quarters", "late_rows"),
        "bigint",
    ),
    key=("window_start",),
)


def track_annual_totals(warehouse: Warehouse, tax: DataFrame) -> None:
    """Maintain each company's annual turnover in `ANNUAL_TOTALS`."""
    totals = (
        tax.dropna(subset=["registry_code"])
        .groupBy(*_COMPANY_YEAR_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.sum("turnover").alias("turnover"),
            F.max("loaded_at").cast("date").alias("last_load_date"),
        )
    )
    write_streaming_aggregate(warehouse, ANNUAL_TOTALS, totals)


def track_companies(warehouse: Warehouse, tax: DataFrame) -> None:
    """Maintain each company's latest non-null name and county in `CURRENT_COMPANIES`.

    Values are ordered by declared quarter first, so a late row for an old quarter never overwrites a newer value.
    """

    def latest_non_null(column: str) -> Column:
        version = F.struct(
            "tax_year", F.zeroifnull(quarter_number()), "loaded_at", column
        )
        return F.max(F.when(F.isnotnull(column), version))[column].alias(column)

    companies = tax.dropna(subset=["registry_code"]).groupBy("registry_code")
    write_streaming_aggregate(
        warehouse,
        CURRENT_COMPANIES,
        companies.agg(latest_non_null("company_name"), latest_non_null("county")),
    )


def track_completed_years(warehouse: Warehouse, tax: DataFrame) -> None:
    """Track company-years with all four quarters in `COMPLETED_YEARS`, with completion date and last quarter to arrive."""

    def first_load_time(quarter: int) -> Column:
        return F.min(F.when(F.col("quarter_no") == quarter, F.col("loaded_at"))).alias(
            f"q{quarter}"
        )

    valid_rows = tax.withColumn("quarter_no", quarter_number()).dropna(
        subset=["registry_code", "quarter_no", "turnover"]
    )
    complete_years = (
        valid_rows.groupBy(*_COMPANY_YEAR_COLUMNS)
        .agg(*map(first_load_time, QUARTERS))
        .dropna()
    )
    arrivals = [
        F.struct(F.col(f"q{quarter}").alias("at"), F.lit(quarter).alias("number"))
        for quarter in QUARTERS
    ]
    last_arrival = F.greatest(*arrivals)
    completion_columns = {
        "completed_on": last_arrival["at"].cast("date"),
        "last_quarter": last_arrival["number"],
    }
    write_streaming_aggregate(
        warehouse, COMPLETED_YEARS, complete_years.withColumns(completion_columns)
    )


def monitor_loads(
    warehouse: Warehouse, tax: DataFrame, window_duration: str = "10 minutes"
) -> None:
    """Maintain row counts and data quality metrics per load-time window in `LOAD_WINDOWS`.

    A quarter's data is due in the following quarter; rows loaded after that count as late.
    """
    load_date = F.col("loaded_at").cast("date")
    declared_quarter = quarter_index(F.col("tax_year"), quarter_number())
    lag_quarters = (
        quarter_index(F.year(load_date), F.quarter(load_date)) - declared_quarter
    )
    metrics = tax.groupBy(F.window("loaded_at", window_duration)).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("registry_code")).alias("null_codes"),
        F.count_if(F.isnull("turnover")).alias("null_amounts"),
        F.count_if(quarter_number().isNull()).alias("bad_quarters"),
        F.count_if(lag_quarters > 1).alias("late_rows"),
    )
    # `date_format` would convert through the session time zone and shift timestamps that fall in a DST gap.
    start_minute = F.substring(
        F.col("window.start").cast("string"), 1, len("yyyy-MM-dd HH:mm")
    )
    write_streaming_aggregate(
        warehouse,
        LOAD_WINDOWS,
        metrics.withColumn("window_start", start_minute).drop("window"),
    )
