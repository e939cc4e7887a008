"""Gap-free global ranking without funnelling all rows through one task.

Rows are range-partitioned and sorted on the sort key, which numbers the rows of
each partition, and a tiny per-partition count table (one row per partition, so the
window over it is bounded by the partition count) turns local positions into
global ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carewatch.session import materialize


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n following ``order``, which must be a total order."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The generated id holds the partition above bit 33 and the row's place below it.
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    # Written once: the counts and the join below must see the same partition
    # ids, which two separate evaluations of the range shuffle need not give.
    local = materialize(ranged.select("*", F.shiftright("_id", 33).alias("_part"),
                                      (F.col("_id").bitwiseAND((1 << 33) - 1) + 1).alias("_local")).drop("_id"), "ranked")
    counts = local.groupBy("_part").agg(F.max("_local").alias("_n"))
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_part", "_local", "_offset"))
