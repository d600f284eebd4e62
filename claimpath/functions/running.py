"""Running totals over all rows of a table, without a window in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimpath.session import shared_dir


def with_total_before(df: DataFrame, value: str, order: list[Column], name: str) -> DataFrame:
    """Adds the sum of ``value`` over all rows that come before a row in ``order``.

    ``order`` must leave no ties.  Rows are dealt out in ranges of that order, so
    each range is summed up by itself; the ranges' own totals, one number each,
    give what lies before a range.  The sum is exact for whole numbers.
    """
    shared_dir(df.sparkSession)
    # The checkpoint keeps the borders of the ranges as they are.
    parts = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    totals = parts.groupBy("_part").agg(F.sum(value).alias("_sum"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return parts.join(F.broadcast(starts), "_part") \
        .withColumn(name, F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0))) \
        .drop("_part", "_start")
