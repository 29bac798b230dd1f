"""Running totals over window partitions too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Column,
    block: Column,
    totals: Mapping[str, str],
) -> DataFrame:
    """Add an inclusive running sum for each ``name: column`` entry in ``totals``.

    ``block`` splits each key's rows into contiguous blocks and must be non-decreasing in ``order``.
    Blocks are summed independently, and only one subtotal per block is sorted to compute its
    offset from the preceding blocks. Rows that tie in ``order`` get the same total.
    """
    df = df.withColumn("block", block)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = df.groupBy(*keys, "block").agg(
        *(
            F.coalesce(F.sum(F.sum(column)).over(preceding_window), F.lit(0)).alias(
                name
            )
            for name, column in totals.items()
        )
    )
    block_window = Window.partitionBy(*keys, "block").orderBy(order)
    return (
        df.join(block_offsets, [*keys, "block"])
        .withColumns(
            {
                name: F.col(name) + F.sum(column).over(block_window)
                for name, column in totals.items()
            }
        )
        .drop("block")
    )
