"""Dense numbering 0..n-1 in a given order without a single-partition window.

Rows are range-partitioned on the order columns and sorted within each partition; each row's
number is its position inside its partition plus the number of rows in all earlier partitions.
The per-partition counts form a table of one row per partition, which is the only thing that is
broadcast.  Range bounds come from a sample whose outcome depends on the input's row order, so
the partitioned rows are checkpointed once: counts and numbers are then read from the same
files, and a lost executor re-reads them instead of re-sampling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lobbyrank.session import cut_lineage

_PID = "__pid"
_MID = "__mid"


def dense_number(df: DataFrame, order: list[Column | str], name: str,
                 partitions: int | None = None) -> DataFrame:
    """Add column ``name`` (bigint) numbering the rows 0..n-1 in ``order``.  The order should be
    total (unique keys) for the numbers to be reproducible.  Without ``partitions`` adaptive
    execution sizes the range partitions (merging neighbours keeps the order)."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged_input = (df.repartitionByRange(int(partitions), *order_cols) if partitions
                    else df.repartitionByRange(*order_cols))
    ranged = cut_lineage(
        ranged_input
        .sortWithinPartitions(*order_cols)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"), F.min(_MID).alias("__first"))
    offsets = counts.select(
        _PID,
        "__first",
        (F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"),
    ).fillna(0, subset=["__offset"])
    return (
        ranged.join(F.broadcast(offsets), _PID)
        .withColumn(name, (F.col("__offset") + F.col(_MID) - F.col("__first")).cast("bigint"))
        .drop(_PID, _MID, "__first", "__offset")
    )
