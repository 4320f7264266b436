"""Exact median arrival by bucket narrowing, against sorting in Python."""

import datetime as dt
import random

from pyspark.sql import functions as F

from placeframe.operators.arrivals import before_median, kth_smallest, median_bounds

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def frame(spark, micros):
    rows = [(T0 + dt.timedelta(microseconds=m),) for m in micros]
    return spark.createDataFrame(rows, "arrived_at timestamp")


def test_kth_smallest_matches_sorting(spark):
    rng = random.Random(5)
    values = [rng.randrange(-10**12, 10**12) for _ in range(500)] + [7] * 50
    df = spark.createDataFrame([(v,) for v in values], "x bigint")
    ordered = sorted(values)
    for k in (0, 1, 249, 250, 299, len(values) - 1):
        assert kth_smallest(df, k, buckets=16) == ordered[k]


def test_median_and_split(spark):
    rng = random.Random(9)
    for n in (1, 2, 7, 100, 101):
        micros = [rng.randrange(0, 90 * 86_400_000_000) for _ in range(n)]
        df = frame(spark, micros)
        low, high = median_bounds(df, F.unix_micros("arrived_at"))
        base = int(T0.timestamp()) * 1_000_000
        ordered = sorted(m + base for m in micros)
        assert (low, high) == (ordered[(n - 1) // 2], ordered[n // 2])
        early = df.where(before_median(df)).count()
        assert early == sum(1 for m in ordered if 2 * m < low + high)
