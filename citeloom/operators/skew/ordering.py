"""Row numbers, running totals and lag/lead values within groups of any size.

A window function processes each group in a single task, so these operators measure group sizes first. If a
group is too large, or the whole table is one group, they range-partition the table into blocks by (keys, order),
apply the window within each block, and join in carry-over values from the other blocks. Only groups that span
a block boundary need a carry-over, so there are at most two per block regardless of table size.

``keys`` must be non-null, and ``order`` must be ascending and unique within each group. The input
is read more than once, so materialize it first if it is expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeloom.operators.skew.blocks import BLOCK_COLUMN, GroupSizes, with_range_block


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Add ``output_column`` with consecutive 1-based row numbers within each group."""
    return running_total(df, keys, order, F.lit(1), output_column)


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    amount: Column,
    output_column: str,
) -> DataFrame:
    """Add ``output_column`` with the cumulative sum of ``amount`` within each group, including the current row."""
    with_blocks, is_split = _assign_blocks(df, keys, order)
    block_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(*order)
    total = F.sum(amount).over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    if is_split:
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy(BLOCK_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carries = (
            with_blocks.groupBy(*keys, BLOCK_COLUMN)
            .agg(F.sum(amount).alias("_amount"))
            .select(
                *keys,
                BLOCK_COLUMN,
                F.sum("_amount").over(preceding_window).alias("_carry"),
            )
            .filter(F.col("_carry").isNotNull())
        )
        with_blocks = _join_block_carries(with_blocks, carries, keys)
        total = total + F.coalesce("_carry", F.lit(0))
    return with_blocks.select(*df.columns, total.alias(output_column))


def with_neighbours(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based ``position``, its ``group_size``, and the values of its adjacent rows.

    ``previous`` and ``next`` are structs of ``columns``, null for a group's first and last row respectively.
    """
    with_blocks, is_split = _assign_blocks(df, keys, order)
    block_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(*order)
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    values = F.struct(*columns)
    position = F.row_number().over(block_window).cast("bigint")
    group_size = F.count("*").over(block_window.rowsBetween(*unbounded_frame))
    previous_row = F.lag(values).over(block_window)
    next_row = F.lead(values).over(block_window)
    if is_split:
        group_window = Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
        block_summaries = with_blocks.groupBy(*keys, BLOCK_COLUMN).agg(
            F.count("*").alias("_rows"),
            F.min_by(values, F.struct(*order)).alias("_first"),
            F.max_by(values, F.struct(*order)).alias("_last"),
        )
        carries = block_summaries.withColumns(
            {
                "_carry": F.sum("_rows").over(group_window) - F.col("_rows"),
                "_group_size": F.sum("_rows").over(
                    group_window.rowsBetween(*unbounded_frame)
                ),
                "_before": F.lag("_last").over(group_window),
                "_after": F.lead("_first").over(group_window),
            }
        ).filter(F.col("_group_size") > F.col("_rows"))
        with_blocks = _join_block_carries(with_blocks, carries, keys)
        position = position + F.coalesce("_carry", F.lit(0))
        group_size = F.coalesce("_group_size", group_size)
        previous_row = F.coalesce(previous_row, "_before")
        next_row = F.coalesce(next_row, "_after")
    return with_blocks.select(
        *df.columns,
        position.alias("position"),
        group_size.alias("group_size"),
        previous_row.alias("previous"),
        next_row.alias("next"),
    )


def _assign_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> tuple[DataFrame, bool]:
    """Return ``df`` with block IDs, and whether it had to be split into multiple blocks."""
    sizes = GroupSizes.measure(df, keys)
    if sizes.has_hot_group or (sizes.total > 1 and not keys):
        return with_range_block(df, [*keys, *order], sizes), True
    return df.withColumn(BLOCK_COLUMN, F.lit(0)), False


def _join_block_carries(
    df: DataFrame, carries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Safe to broadcast: at most two narrow rows per block, and the number of blocks is capped.
    return df.join(F.broadcast(carries), [*keys, BLOCK_COLUMN], "left")
