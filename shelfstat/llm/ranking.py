"""Row numbers over groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, group: Column, part: Column, order: list[Column], name: str) -> DataFrame:
    """``df`` with ``name``: the number from 0 of each row within its group, and ``<name>_of``, the group's size.

    Rows are ordered by ``part`` (a number of at most some thousands of values)
    and then by ``order``. Only one part of a group is ever sorted in one
    place; the parts' sizes give where each begins. NULL is a group too.
    """
    rows = df.withColumn("_group", F.struct(group)).withColumn("_part", part)
    sizes = rows.groupBy("_group", "_part").agg(F.count("*").alias("_size"))
    whole = Window.partitionBy("_group")
    before = F.sum("_size").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_group", "_part", F.coalesce(before, F.lit(0)).alias("_start"), F.sum("_size").over(whole).alias(f"{name}_of"))
    inside = F.row_number().over(Window.partitionBy("_group", "_part").orderBy(*order))
    joined = rows.withColumn("_inside", inside).alias("r").join(starts.alias("s"), F.expr("r._group <=> s._group AND r._part = s._part"))
    return joined.select(*(F.col(f"r.`{c}`") for c in df.columns), (F.col("_start") + F.col("_inside") - 1).alias(name), f"{name}_of")
