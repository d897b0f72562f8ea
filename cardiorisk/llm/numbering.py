"""Numbers rows within groups of any size, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardiorisk.session import written


def numbered(rows: DataFrame, group: str, order: list[str], place: str = "place", size: str = "size") -> DataFrame:
    """``rows`` with their place in their group, from 0 in ``order``, and the group's size.

    Rows are dealt to tasks by range of group and order, so a large group covers
    many tasks; a small table tells how many rows of a group lie in earlier
    ranges.  Written once, because the ranges must not change between the two
    uses.  ``group`` must not be null.  Rows equal in ``order`` get some order.
    """
    dealt = written(rows.repartitionByRange(group, *order).withColumn("__range", F.spark_partition_id()), "numbered")
    counts = dealt.groupBy(group, "__range").agg(F.count(F.lit(1)).alias("__n"))
    ranges = Window.partitionBy(group)
    earlier = F.sum("__n").over(ranges.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(group, "__range", F.coalesce(earlier, F.lit(0)).alias("__before"), F.sum("__n").over(ranges).alias(size))
    inside = F.row_number().over(Window.partitionBy(group, "__range").orderBy(*order))
    placed = dealt.withColumn("__inside", inside).join(offsets, [group, "__range"])
    return placed.withColumn(place, F.col("__before") + F.col("__inside") - 1).drop("__range", "__before", "__inside")
