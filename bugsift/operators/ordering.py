"""A 0-based row index over a global order, without a single-task window.

The rows are range-partitioned and sorted, each row records its partition and
its position within it, and the table is materialised so those values stay
fixed. A small table of per-partition counts then gives every partition its
offset; it has one row per partition, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bugsift.session import materialize

_PARTITION_SHIFT = 2 ** 33   # monotonically_increasing_id puts the partition above bit 33


def with_global_index(df: DataFrame, order: list[Column], index_col: str = "row_index",
                      start: int = 0) -> DataFrame:
    """Add ``index_col``: start + the row's 0-based position in ``order``.

    Rows that tie in ``order`` get distinct, consecutive indexes in some order.
    """
    # The last sort column spreads fully equal rows over several tasks.
    tagged = materialize(df.withColumn("_tie", F.monotonically_increasing_id())
                         .orderBy(*order, "_tie").drop("_tie")
                         .withColumn("_part", F.spark_partition_id())
                         .withColumn("_pos", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    within = F.col("_pos") - F.col("_part").cast("long") * _PARTITION_SHIFT
    return (tagged.join(F.broadcast(offsets.select("_part", "_offset")), on="_part", how="inner")
            .withColumn(index_col, (F.lit(start) + F.col("_offset") + within).cast("long"))
            .drop("_part", "_pos", "_offset"))
