"""Places of rows in an order, for groups that no single task could sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thematica.session import materialize

# monotonically_increasing_id keeps the partition above this bit and the row within it below.
PARTITION_BIT = 33


def number_rows(df: DataFrame, group: list[str], order: list[Column], name: str) -> DataFrame:
    """Add ``name``: each row's place, from 0, in the order of its group.

    Rows are dealt out in ranges, so a group of any size is spread over tasks;
    a range's first place is the number of the group's rows in the ranges
    before it.  The columns of ``group`` hold no nulls.  Rows alike in every
    column of ``order`` get consecutive places, in any order.
    """
    ranges = df.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
    placed = materialize(ranges.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    placed = placed.withColumn("_range", F.shiftright("_row", PARTITION_BIT))
    counts = placed.groupBy(*group, "_range").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select(*group, "_range",
                           (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return (placed.join(shifts, [*group, "_range"])
            .select(*df.columns, (F.col("_row") + F.col("_shift")).alias(name)))
