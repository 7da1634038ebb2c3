"""Read the star schema as a denormalized DataFrame or query it with SQL."""

from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.schemas import TURNOVER_FACT
from sectorscope.sources.inputs import Delivery
from sectorscope.star.dimensions import activities, companies
from sectorscope.star.facts import turnover_facts
from sectorscope.warehouse import Warehouse
from sectorscope.warehouse.layout import STAR_SCHEMA_TABLES


class Star(NamedTuple):
    """The three star schema tables. Field names are also the SQL view names."""

    dim_company: DataFrame
    dim_activity: DataFrame
    fact_turnover: DataFrame


def read_star(warehouse: Warehouse) -> Star:
    """Read the current star schema tables from the warehouse."""
    return Star(**{spec.name: warehouse.read(spec) for spec in STAR_SCHEMA_TABLES})


def derive_star(delivery: Delivery) -> Star:
    """Build a star schema from a delivery, without ids. Nothing is written, and filters push down to the input scans."""
    return Star(
        companies(delivery.tax), activities(delivery.lines), turnover_facts(delivery)
    )


def denormalize_star(star: Star) -> DataFrame:
    """Left-join a stored star schema's facts to their dimensions. `has_company` is false without tax data."""
    flagged_companies = star.dim_company.withColumn("has_company", F.lit(True))
    joined = star.fact_turnover.join(star.dim_activity, "activity_code", "left").join(
        flagged_companies, "registry_code", "left"
    )
    columns = [
        "id",
        *TURNOVER_FACT,
        "nace_code",
        "has_company",
        "company_name",
        "county",
    ]
    return joined.select(columns).fillna({"has_company": False})


def query_star(
    star: Star, sql: str, parameters: dict[str, Any] | list[Any] | None = None
) -> DataFrame:
    """Register the tables as temporary views and run the SQL query.

    Values for `:name` or `?` markers are bound as parameters, never interpolated into the query text.
    """
    for name, df in star._asdict().items():
        df.createOrReplaceTempView(name)
    return star.fact_turnover.sparkSession.sql(sql, args=parameters)
