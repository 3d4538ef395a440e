"""Exact selection by rank without bringing all values to one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 1024
# So few values are sorted in one place.
SORTED_AT_ONCE = 10_000


def nth_largest(df: DataFrame, column: str, n: int) -> float | None:
    """The ``n``-th largest value of a numeric column (1 is the largest); None if there are fewer.

    Each pass counts the values in equal bins of the range that must hold the
    answer and narrows it to one bin, until its values are equal or few.
    NULL values do not count. ``df`` is read once per pass, so it should be a
    written table.
    """
    values = df.select(F.col(column).cast("double").alias("v")).where("v IS NOT NULL")
    low, high, count = values.agg(F.min("v"), F.max("v"), F.count("*")).first()
    if n < 1 or n > count:
        return None
    while low < high and count > SORTED_AT_ONCE:
        width = (high - low) / BINS
        inside = values.where(F.col("v").between(low, high))
        bins = inside.groupBy(F.least(F.lit(BINS - 1), F.floor((F.col("v") - low) / width)).alias("bin")).agg(
            F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
        for row in bins.orderBy(F.desc("bin")).collect():
            if n <= row["n"]:
                break
            n -= row["n"]
        low, high, count = row["low"], row["high"], row["n"]
    if low == high:
        return low
    return values.where(F.col("v").between(low, high)).orderBy(F.desc("v")).limit(n).agg(F.min("v")).first()[0]
