"""Locale-independent number formatting for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_VALUE = "N/A"


def format_count(count: Column) -> Column:
    """Format an integer with thousands separators, as in ``1,234,567``."""
    return F.coalesce(F.format_number(count, 0), F.lit(NO_VALUE))


def format_two_decimals(value: Column) -> Column:
    """Format a double to two decimal places, applying half-even rounding to its binary value.

    Spark formats a double from its shortest decimal representation, which loses the cents of large
    amounts, so the integer and fractional parts are converted separately. An integer part that
    overflows a long is formatted as an arbitrary-precision decimal.
    """
    magnitude = F.abs(value)
    fraction = magnitude % 1
    # The double nearest to 0.005 is slightly larger, but Java's formatter treats it as a rounding tie.
    cents = (
        F.when(fraction == 0.005, "0.01")
        .otherwise(_format_number(fraction))
        .cast("decimal(3,2)")
    )
    decimal_text = (
        (magnitude - fraction).cast("long").cast("decimal(19,0)") + cents
    ).cast("string")
    big_decimal_text = F.concat(
        F.reflect(F.lit("scala.math.BigDecimal"), F.lit("exact"), magnitude),
        F.lit(".00"),
    )
    digits = (
        F.when(magnitude == float("inf"), "inf")
        .when(magnitude < 2.0**63, decimal_text)
        .otherwise(big_decimal_text)
    )
    sign = F.when(value.cast("string").startswith("-"), "-").otherwise("")
    return (
        F.when(value.isNull(), NO_VALUE)
        .when(F.isnan(value), "nan")
        .otherwise(F.concat(sign, digits))
    )


def _format_number(value: Column) -> Column:
    return F.call_function("format_number", value, F.lit("0.00"))
