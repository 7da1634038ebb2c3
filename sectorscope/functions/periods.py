"""Column expressions for years, quarters and dates."""

import itertools
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTERS = (1, 2, 3, 4)

# Date formats that the register uses for the end of a financial year.
DATE_PATTERNS = ("dd.MM.yyyy", "yyyy-MM-dd")

_ROMAN_QUARTERS = ("i", "ii", "iii", "iv")


def quarter_number(token: Column | str = "tax_quarter") -> Column:
    """Parse a quarter (1 to 4) from a digit or a case-insensitive Roman numeral; null if invalid."""

    def get_variants(quarter: int) -> list[str]:
        # Matching against every case variant is several times faster than normalising each row's case.
        roman = _ROMAN_QUARTERS[quarter - 1]
        return [
            *map("".join, itertools.product(*zip(roman, roman.upper()))),
            str(quarter),
        ]

    text = F.col(token) if isinstance(token, str) else token
    return F.coalesce(
        *(F.when(text.isin(get_variants(quarter)), quarter) for quarter in QUARTERS)
    )


def quarter_index(year: Column, quarter: Column) -> Column:
    """Return a sequential quarter index that is contiguous across year boundaries."""
    return year.cast("bigint") * 4 + quarter - 1


def year_of(index: Column) -> Column:
    """Return the year of a `quarter_index`."""
    return F.floor(index / 4).cast("int")


def quarter_of(index: Column) -> Column:
    """Return the quarter (1 to 4) of a `quarter_index`."""
    return (F.pmod(index, F.lit(4)) + 1).cast("int")


def parse_year(text: Column) -> Column:
    """Parse a four-digit year, including the `2023.0` form exported by spreadsheets; null if invalid."""
    return F.when(
        text.rlike(r"\A[0-9]{4}(\.0)?\z"), F.substring(text, 1, 4).try_cast("int")
    )


def parse_date(text: Column, patterns: Sequence[str] = DATE_PATTERNS) -> Column:
    """Parse a date that exactly matches one of the numeric `patterns`; null if invalid."""

    def try_parse(pattern: str) -> Column:
        regex = re.sub(
            "[dMy]", "[0-9]", re.escape(pattern).replace("yyyy", "(?!0000)yyyy")
        )
        return F.when(text.rlike(rf"\A{regex}\z"), F.try_to_date(text, pattern))

    return F.coalesce(*map(try_parse, patterns))


def is_before(cutoff: str, column: str = "loaded_at") -> Column:
    """Check whether a `timestamp_ntz` column precedes an ISO date or time, regardless of session time zone."""
    return F.col(column) < F.lit(cutoff).cast("timestamp_ntz")
