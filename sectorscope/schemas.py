"""Schema definitions shared by the input and warehouse tables."""

from collections.abc import Mapping

Columns = Mapping[str, str]

# Keep monetary values as decimals until the final output, so sums are exact regardless of partitioning.
MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"

TAX_ROW = {
    "registry_code": "string",
    "company_name": "string",
    "turnover": MONEY,
    "county": "string",
    "tax_year": "int",
    "tax_quarter": "string",
}
REVENUE_LINE = {
    "report_id": "string",
    "activity_code": "string",
    "revenue": MONEY,
    "main_activity": "string",
}
ANNUAL_REPORT = {
    "report_id": "string",
    "registry_code": "string",
    "report_year": "int",
    "period_end": "date",
}

REVENUE_FACT = {
    "report_id": "string",
    "activity_code": "string",
    "revenue": MONEY,
    "registry_code": "string",
    "report_year": "int",
    "period_end": "date",
}
TURNOVER_FACT = REVENUE_FACT | {"tax_turnover": MONEY_SUM}

LOADED_AT = {"loaded_at": "timestamp_ntz"}
SOURCE_FILE = {"file_id": "bigint", "file_name": "string"}
DOWNLOAD = SOURCE_FILE | {"fetched_at": "timestamp_ntz", "content": "binary"}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
