"""Staging and star schema table definitions. Tables used by a single job are declared in that job's module."""

from sectorscope.schemas import (
    ANNUAL_REPORT,
    LOADED_AT,
    REVENUE_FACT,
    REVENUE_LINE,
    SOURCE_FILE,
    TAX_ROW,
    TURNOVER_FACT,
)
from sectorscope.warehouse.table import TableSpec

RUN_COLUMN = {"run_no": "int"}

# Staged rows record their source file.
STG_TAX = TableSpec("stg_tax", SOURCE_FILE | TAX_ROW, partition="tax_year")
STG_REVENUE = TableSpec("stg_revenue", SOURCE_FILE | REVENUE_LINE)
STG_REPORT = TableSpec("stg_report", SOURCE_FILE | ANNUAL_REPORT)
STAGING_TABLES = (STG_TAX, STG_REVENUE, STG_REPORT)

# Write label that marks a staging table as complete, since a complete table may legitimately be empty.
STAGED = "staged"

DIM_COMPANY = TableSpec(
    "dim_company",
    {"registry_code": "string"}
    | RUN_COLUMN
    | {"company_name": "string", "county": "string"},
    key=("registry_code",),
    sort=("registry_code",),
)
DIM_ACTIVITY = TableSpec(
    "dim_activity",
    {"activity_code": "string", "nace_code": "string"} | RUN_COLUMN,
    key=("activity_code",),
)

# Queries filter by year and lookups by company, so this layout enables partition pruning and data skipping.
FACT_TURNOVER = TableSpec(
    "fact_turnover",
    {"id": "bigint"} | RUN_COLUMN | TURNOVER_FACT,
    key=("id",),
    partition="report_year",
    sort=("registry_code",),
    clustered=True,
)
STAR_SCHEMA_TABLES = (DIM_COMPANY, DIM_ACTIVITY, FACT_TURNOVER)

# The latest delivered quarterly tax rows for each year, so tax data stays queryable after staging is dropped.
FACT_TAX = TableSpec("fact_tax", TAX_ROW | LOADED_AT, partition="tax_year")

# Facts derived from the register alone, for jobs that have no tax data.
FACT_REVENUE = TableSpec("fact_revenue", REVENUE_FACT, partition="report_year")
