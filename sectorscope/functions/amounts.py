"""Parsing, aggregation and arithmetic for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sectorscope.schemas import MONEY

# Placeholders that the sources use for a missing amount, year or date.
MISSING_MARKERS = ("", "NA", "NULL")

_PLAIN_NUMBER = r"\A-?[0-9]{1,15}(\.[0-9]+)?\z"


def is_missing(text: Column) -> Column:
    """Check whether the text is null or a missing-value marker, as opposed to malformed."""
    return text.isNull() | text.isin(*MISSING_MARKERS)


def to_decimal_point(text: Column) -> Column:
    """Normalise `1 234,56` to `1234.56`. No-break spaces are also accepted as thousands separators."""
    return F.translate(text, ", \N{NO-BREAK SPACE}", ".")


def parse_amount(text: Column) -> Column:
    """Parse a number like `-1234.567`, rounding to cents with ties away from zero; null for other text."""
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast(MONEY))


def to_decimal_string(number: Column) -> Column:
    """Format a double as its shortest plain decimal string, such as `12` or `0.00005`; null if not finite."""
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(number.cast("string"), r"(-?)(\d+)\.(\d+)E?(.*)", group)
        for group in (1, 2, 3, 4)
    )
    shift = F.zeroifnull(exponent.try_cast("int"))
    digits = F.concat(
        F.repeat(F.lit("0"), -shift),
        integer_part,
        fraction,
        F.repeat(F.lit("0"), shift),
    )
    point_position = F.length(integer_part) + F.greatest(shift, F.lit(0))
    formatted = F.concat(sign, F.overlay(digits, F.lit("."), point_position + 1, 0))
    return F.when(number == 0, "0").when(
        integer_part != "",
        F.regexp_replace(formatted, r"\.0*\z|(\.\d*[1-9])0*\z", "$1"),
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return F.try_divide(_as_double(numerator), _as_double(denominator))


def round_score(score: Column) -> Column:
    """Round a sum of small doubles to 12 decimal places, so that summation order doesn't break ties."""
    return F.rint(score * 1e12) / 1e12


def sum_where(condition: Column, amount_col: str) -> Column:
    """Sum `amount_col` over the rows that match `condition`; null if they have no non-null values."""
    return F.sum(F.when(condition, F.col(amount_col)))


def _as_double(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")
