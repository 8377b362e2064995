"""Features shared by several models."""

from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column
from pyspark.sql import functions as F

# The meter's resolution, in miles.
_METER_STEP = 0.01

_NULL_ZONE_KEY = -(2**63)


def log_miles() -> Column:
    """Return the log distance, offset so that it is roughly linear below the meter's resolution."""
    return F.ln(F.col("trip_distance") + _METER_STEP)


def pickup_zone() -> Column:
    """Return the pickup zone as a null-safe join key, mapping nulls to a sentinel value."""
    return F.coalesce("pu_location_id", F.lit(_NULL_ZONE_KEY))


def one_hot(input_cols: Sequence[str], output_col: str, slots: int) -> FeatureHasher:
    """Build a categorical feature hasher, which needs no fitting pass and accepts unseen and null values."""
    return FeatureHasher(
        inputCols=input_cols,
        categoricalCols=input_cols,
        outputCol=output_col,
        numFeatures=slots,
    )


def bin_index(value: Column, width: float) -> Column:
    """Return the index of the bin of size ``width`` that contains ``value``."""
    return F.floor(value / width)
