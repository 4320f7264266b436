"""Splitting inputs by arrival time.

A load that appends to an existing table is tested and replayed by cutting the
input at its median arrival time. The median is exact and computed without
collecting values: each pass counts rows per bucket of a shrinking value range
(a small, map-side combined aggregation), so only bucket counts reach the
Spark driver, however many rows or however skewed the arrival times are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Buckets per narrowing pass; each pass returns at most this many counts.
BUCKETS = 4096


def kth_smallest(values: DataFrame, k: int, buckets: int = BUCKETS) -> int:
    """The k-th smallest (0-based) of the non-NULL bigint column ``x`` of ``values``."""
    x = F.col("x")
    lo, hi = values.agg(F.min(x), F.max(x)).first()
    if lo is None:
        raise ValueError("no values")
    while lo < hi:
        width = -(-(hi - lo + 1) // buckets)
        b = F.floor((x - F.lit(lo)) / F.lit(width)).cast("bigint")
        counts = sorted(
            (r[0], r[1]) for r in values.where(x.between(lo, hi))
            .groupBy(b.alias("b")).count().collect())
        for bucket, n in counts:
            if k < n:
                lo, hi = lo + bucket * width, min(hi, lo + (bucket + 1) * width - 1)
                break
            k -= n
        else:
            raise ValueError("rank beyond the number of values")
        if width == 1:
            return lo
    return lo


def median_bounds(df: DataFrame, column: Column) -> tuple[int, int]:
    """The two middle values (equal when the count is odd) of a bigint column."""
    values = df.select(column.cast("bigint").alias("x")).where(F.col("x").isNotNull())
    n = values.count()
    if n == 0:
        raise ValueError("no values")
    low = kth_smallest(values, (n - 1) // 2)
    if n % 2 == 1:
        return low, low
    at_most, above = values.agg(F.count(F.when(F.col("x") <= low, 1)),
                                F.min(F.when(F.col("x") > low, F.col("x")))).first()
    high = low if at_most > n // 2 else above
    return low, high


def before_median(df: DataFrame, time_column: str = "arrived_at") -> Column:
    """Predicate: the row arrived strictly before the median arrival time.

    For an even count the median is the midpoint of the two middle values;
    comparing doubled microseconds keeps the test exact.
    """
    micros = F.unix_micros(F.col(time_column))
    low, high = median_bounds(df, micros)
    return micros * F.lit(2) < F.lit(low + high)
