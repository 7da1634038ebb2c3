"""Levels of the activity classification. Codes are strings, which preserves leading zeros."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ACTIVITY_CODE_LENGTH = 5


def nace_code(activity_code: Column | str = "activity_code") -> Column:
    """Extract the European NACE class (first four characters) from a national activity code."""
    return F.substring(activity_code, 1, 4)


def division_code(activity_code: Column | str = "activity_code") -> Column:
    """Extract the division (first two characters) from an activity code."""
    return F.substring(activity_code, 1, 2)
