"""Parse numbers, flags and dates from raw strings. Invalid input returns null and never raises.

The parsers take the name of a string column. They are written in SQL because they are applied to
dozens of columns at a time, and one parsed expression is much faster to build than a Column tree.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from goingconcern.functions.names import quoted

# A decimal number with optional sign, exponent and surrounding spaces. Spark's casts alone would
# also accept "NaN", "inf", "1d", "0x1p3" and numbers padded with control characters.
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_ISO_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"


def parse_double(col_name: str) -> Column:
    """Parse a string column as a finite double."""
    quoted_col = quoted(col_name)
    # Modulo infinity leaves finite values unchanged and turns an overflow into NaN.
    finite_expr = f"nanvl(try_cast({quoted_col} AS double) % double('inf'), NULL)"
    return F.expr(
        f"CASE WHEN {quoted_col} RLIKE r'{_NUMBER_PATTERN}' THEN {finite_expr} END"
    )


def parse_doubles(col_names: Iterable[str]) -> list[Column]:
    """Parse each string column as a finite double, preserving its name."""
    return [parse_double(name).alias(name) for name in col_names]


def parse_decimal(col_name: str, decimal_type: str) -> Column:
    """Parse a string column as a decimal, rounding half away from zero; null on overflow."""
    quoted_col = quoted(col_name)
    # Rescaling "1e-999999999" digit by digit would stall a task, and it is zero at every scale.
    value_expr = f"if(abs(try_cast({quoted_col} AS double)) < 1e-39, '0', {quoted_col})"
    return F.expr(
        f"CASE WHEN {quoted_col} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast({value_expr} AS {decimal_type}) END"
    )


def parse_flag(col_name: str) -> Column:
    """Parse "0" or "1" as an integer flag."""
    trimmed = F.trim(col_name)
    return F.when(trimmed == "1", 1).when(trimmed == "0", 0)


def parse_date(col_name: str) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return F.when(
        F.col(col_name).rlike(_ISO_DATE_PATTERN), F.col(col_name).try_cast("date")
    )


def count_nulls(col_names: Iterable[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    return F.expr(
        " + ".join(["0", *(f"int({quoted(name)} IS NULL)" for name in col_names)])
    )


def bin_index(value: Column, num_bins: int) -> Column:
    """Return the equal-width bin index over [0, 1); -1 if below 0, ``num_bins`` if 1 or above."""
    return (
        F.when(value < 0, -1)
        .when(value >= 1, num_bins)
        .otherwise(F.floor(value * num_bins))
        .cast("int")
    )
