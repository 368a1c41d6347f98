"""Range-partition a DataFrame into contiguous slices, with each row in exactly one slice."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, when

_QUANTILE_ACCURACY = 1000


def quantile_boundaries(
    df: DataFrame, column: Column | str, n_slices: int
) -> list[int]:
    """Return approximate quantiles of a numeric column that split ``df`` into ``n_slices`` of similar size."""
    probabilities = [i / n_slices for i in range(1, n_slices)]
    if not probabilities:
        return []
    return df.agg(percentile_approx(column, probabilities, _QUANTILE_ACCURACY)).first()[
        0
    ] or [0] * len(probabilities)


def slice_conditions(column: Column, boundaries: Sequence) -> list[Column]:
    """Return one range predicate per slice. Simple comparisons can be pushed down to skip files and row groups."""
    lower_conditions = [lit(True), *(column >= boundary for boundary in boundaries)]
    upper_conditions = [
        *((column < boundary) | column.isNull() for boundary in boundaries),
        lit(True),
    ]
    return [lower & upper for lower, upper in zip(lower_conditions, upper_conditions)]


def slice_no(column: Column, boundaries: Sequence) -> Column:
    """Return each row's zero-based slice index. Nulls are assigned to the first slice."""
    return sum(
        (when(column >= boundary, 1).otherwise(0) for boundary in boundaries), lit(0)
    )
