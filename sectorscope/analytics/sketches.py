"""Approximate distinct counts and quantiles from sketches whose size is independent of the row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.functions.codes import nace_code
from sectorscope.star.facts import MARKET
from sectorscope.warehouse import TableSpec

QUANTILES = {"p25": 0.25, "p50": 0.50, "p75": 0.75, "p90": 0.90, "p99": 0.99}

COMPANY_SKETCHES = TableSpec(
    "sector_company_sketches",
    {"nace_code": "string", "report_year": "int", "sketch": "binary"},
    key=("nace_code", "report_year"),
)


def build_company_sketches(facts: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog `sketch` of the companies in each NACE class and year.

    A sketch has `2 ** precision` registers; the default gives a standard error of 0.8% in at most 16 KB.
    """
    valid_facts = facts.dropna(subset=[*MARKET, "registry_code"])
    # Hash first so that empty codes are counted; the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("registry_code"), precision)
    return valid_facts.groupBy(nace_code().alias("nace_code"), "report_year").agg(
        sketch.alias("sketch")
    )


def estimate_company_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct companies per NACE class from sketches, by year and across all years (null year)."""
    all_years = sketches.groupBy("nace_code").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    combined = sketches.unionByName(all_years, allowMissingColumns=True)
    return combined.select(
        "nace_code",
        "report_year",
        F.hll_sketch_estimate("sketch").alias("approx_companies"),
    )


def estimate_turnover_quantiles(tax: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate turnover percentiles per county and year, as observed values within `rank_error` of the exact rank."""
    percentiles = F.percentile_approx(
        F.col("turnover").cast("double"),
        list(QUANTILES.values()),
        round(1 / rank_error),
    )
    return (
        tax.dropna(subset=["turnover"])
        .groupBy("county", "tax_year")
        .agg(
            F.count("*").alias("row_count"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES))
        )
    )
