"""Assign global row numbers without moving all rows to a single partition."""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snowline.llm.expressions import array_literal
from snowline.runtime import materialize

# monotonically_increasing_id() stores the row index in this many low bits and the partition id in the upper bits.
_ROW_BITS = 33


def with_position(
    df: DataFrame, *sort_cols: str, counted: str | None = None
) -> DataFrame:
    """Add a `position` column counting the preceding rows, or only those where the `counted` column is true.

    Rows are range-partitioned and sorted, and each partition is offset by the total count of earlier partitions.
    `sort_cols` should uniquely identify rows to avoid partition skew. Also adds a `serial` column, which increases
    in sort order but is not consecutive.
    """
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    numbered_df = materialize(
        sorted_df.withColumn("serial", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("serial", _ROW_BITS).cast("int")
    increment = F.lit(1)
    local_position = F.col("serial") % 2**_ROW_BITS
    if counted:
        increment = F.col(counted).cast("int")
        local_position = (
            F.sum(increment).over(Window.partitionBy(partition_id).orderBy("serial"))
            - increment
        )
    sizes = dict(numbered_df.groupBy(partition_id).agg(F.sum(increment)).collect())
    offsets = list(
        accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0)
    )
    return numbered_df.withColumn(
        "position", array_literal(offsets, "long")[partition_id] + local_position
    )
