"""Expressions for parsing and validating numeric columns.

Spark sorts NaN above every number, so ``NaN >= 0`` is true. These helpers treat NaN as missing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_CELSIUS_IN_KELVIN = 273.15

# Inclusive physical bounds of the weather readings: kelvin, millimetres, millimetres, percent.
READING_BOUNDS = {
    "temp": (180, 340),
    "rain_1h": (0, 500),
    "snow_1h": (0, 200),
    "clouds_all": (0, 100),
}

_NUMBER_PATTERN = (
    r"\A *[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf|infinity)) *\z"
)


def parse_number(column: str) -> Column:
    """Parse decimal or scientific notation and infinities. A plain cast would also accept ``1d``."""
    return F.expr(
        f"CASE WHEN {column} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast({column} AS double) END"
    )


def nan_to_null(column: str) -> Column:
    """Cast the column to double, replacing NaN and non-numeric values with null."""
    return F.expr(f"nanvl(try_cast({column} AS double), NULL)")


def is_finite(column: str) -> Column:
    """Return true for finite values and false for null, NaN and infinities."""
    return F.expr(f"(abs({column}) < double('inf')) IS TRUE")


def is_valid_volume() -> Column:
    """Return true if ``traffic_volume`` is non-negative and fits in a bigint, otherwise false."""
    return F.expr("(traffic_volume >= 0 AND traffic_volume < pow(2, 63)) IS TRUE")


def null_if_out_of_bounds(column: str) -> Column:
    """Replace readings outside the column's ``READING_BOUNDS`` with null."""
    low, high = READING_BOUNDS[column]
    return F.expr(f"CASE WHEN {column} BETWEEN {low} AND {high} THEN {column} END")


def is_out_of_bounds(column: str) -> Column:
    """Return whether a reading is outside its bounds, or null if it is missing."""
    low, high = READING_BOUNDS[column]
    return F.expr(f"nanvl({column}, NULL) NOT BETWEEN {low} AND {high}")


def floor_at_zero(value: Column) -> Column:
    """Clamp negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < 0, 0.0).otherwise(value)
