"""Exact order statistics that avoid sorting all of a group's rows in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    weight: str | None = None,
) -> DataFrame:
    """Return each group's size ``n`` and one column per entry in ``percentiles``.

    Percentile p is the value at rank ``ceil(p * n / 100)`` in ascending order (nearest-rank method).
    Rows are pre-aggregated by value, so regardless of group size a task only sorts the distinct values,
    such as whole seconds or amounts in cents. ``weight`` optionally names a column of frequency weights.
    """
    group_window = Window.partitionBy(*keys)
    cumulative_window = group_window.orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_counts = (
        df.groupBy(*keys, value_col)
        .agg((F.sum(weight) if weight else F.count("*")).alias("count"))
        .withColumns(
            {
                "last": F.sum("count").over(cumulative_window),
                "n": F.sum("count").over(group_window),
            }
        )
    )
    percentile_exprs = [
        F.min(
            F.when(F.col("last") * 100 >= F.col("n") * percentile, F.col(value_col))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return cumulative_counts.groupBy(*keys).agg(
        F.max("n").alias("n"), *percentile_exprs
    )
