"""Positions and running totals over a whole table in a global order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgewatch.llm.tables import stored

ROW_BITS = 33  # monotonically_increasing_id keeps the row of a partition in its low 33 bits


def with_positions(df: DataFrame, order: list[Column], size: str | None = None) -> DataFrame:
    """Add `position` (0 for the first row) and, given a column `size`,
    `size_before`, the sum of that column over all earlier rows.

    The table is sorted by ranges and written once; each range then only needs
    the totals of the ranges before it, a table of one row per range. No key,
    however frequent, meets in one task as long as `order` ends in a column
    that tells its rows apart. Rows that are equal in `order` get consecutive
    positions in any order. An empty table gives an empty result."""
    at = F.monotonically_increasing_id()
    rows = stored(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__at", at), "ordered")
    rows = rows.withColumn("__part", F.shiftright("__at", ROW_BITS))
    total = F.sum(size) if size else F.lit(0).cast("long")
    parts = rows.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"), total.alias("__s"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        "__part",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__n0"),
        F.coalesce(F.sum("__s").over(before), F.lit(0)).alias("__s0"),
    )
    # One row per sorted range, so the table is as small as the list of tasks.
    rows = rows.join(F.broadcast(starts), "__part")
    row = F.col("__at").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    out = rows.withColumn("position", F.col("__n0") + row)
    if size:
        earlier = Window.partitionBy("__part").orderBy("__at").rowsBetween(Window.unboundedPreceding, -1)
        out = out.withColumn("size_before", F.col("__s0") + F.coalesce(F.sum(size).over(earlier), F.lit(0)))
    return out.drop("__part", "__at", "__n0", "__s0")
