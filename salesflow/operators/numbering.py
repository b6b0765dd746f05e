"""Gap-free row numbering in a given order, without a single-task window.

``row_number() over (order by pos)`` moves every row into one task. Here the
rows are range-partitioned on the order column and sorted within partitions;
each row's index inside its partition and the partition sizes give its global
position. The ranged rows are stored with both in the shared work folder, so
the counts and the numbering read the same partitioning, and a lost executor
recomputes nothing upstream. Only one row per partition goes through a
broadcast, a size bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.session import stored

# The documented layout of monotonically_increasing_id: the partition index in
# the upper 31 bits, the record number within the partition in the lower 33.
_RECORD_BITS = 33


def dense_number(df: DataFrame, order_col: str = "row_pos", out: str = "id", start: int | Column = 1,
                 partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order_col`` order (ties broken arbitrarily).

    Without ``partitions``, adaptive execution joins neighbouring ranges to the size it aims at.
    """
    ranged = stored(
        df.repartitionByRange(*([partitions] if partitions else []), order_col)
        .sortWithinPartitions(order_col)
        .withColumns({"_part": F.spark_partition_id(), "_mono": F.monotonically_increasing_id()}),
        "numbered-rows",
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna({"_offset": 0})
    start_col = start if isinstance(start, Column) else F.lit(start)
    local_index = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), _RECORD_BITS)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(out, (start_col + F.col("_offset") + local_index).cast("bigint"))
        .drop("_part", "_mono", "_offset")
    )
