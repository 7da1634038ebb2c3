"""Extract metadata from the names of downloaded files. Matching is case-sensitive."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def tax_dataset(file_name: Column) -> Column:
    """Return 'tax' for a quarterly tax board file, or null for any other name."""
    return F.when(
        file_name.endswith(".csv") & file_name.contains("tasutud_maksud"), "tax"
    )


def register_dataset(file_name: Column, suffix: str = ".zip") -> Column:
    """Classify a register file as 'revenue' or 'reports'; null for any other name."""
    dataset = F.when(file_name.contains("EMTAK"), "revenue").when(
        file_name.contains("yldandmed"), "reports"
    )
    return F.when(file_name.endswith(suffix), dataset)


def tax_period(file_name: Column) -> dict[str, Column]:
    """Year and quarter of a name like `tasutud_maksud_2023_iv_kvartal.csv`; null where it has none."""
    tokens = F.split(F.regexp_replace(file_name, r"\.csv\z", ""), "_")
    year = F.get(tokens, 2)
    return {
        "tax_year": F.when(year.rlike(r"\A[0-9]{4}\z"), year.try_cast("int")),
        "tax_quarter": F.get(tokens, 3),
    }
