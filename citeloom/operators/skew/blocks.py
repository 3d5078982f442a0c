"""Range-partition rows into blocks that each fit in a single task."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from citeloom.functions.arrays import let

BLOCK_COLUMN = "_block"
BLOCK_ROWS_SETTING = "spark.citeloom.blockRows"
DEFAULT_BLOCK_ROWS = 50_000
MAX_BLOCKS = 2**15
_SAMPLES_PER_BLOCK = 16


@dataclass(frozen=True)
class GroupSizes:
    """A table's total row count, largest group size and target rows per task."""

    total: int
    largest: int
    block_rows: int

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> "GroupSizes":
        """Compute the group sizes of ``df``, reading only the key columns."""
        total, largest = (
            df.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
        )
        block_rows = df.sparkSession.conf.get(
            BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)
        )
        return cls(total or 0, largest or 0, int(block_rows))

    @property
    def has_hot_group(self) -> bool:
        """Whether any group is too large for a single task."""
        return self.largest > self.block_rows

    @property
    def levels(self) -> int:
        """The number of times to halve the table to get task-sized blocks."""
        return max(
            1, math.ceil(math.log2(min(MAX_BLOCKS, self.total / self.block_rows)))
        )


def with_range_block(
    df: DataFrame, order: Sequence[Column | str], sizes: GroupSizes
) -> DataFrame:
    """Add ``BLOCK_COLUMN``, an evenly distributed ID below ``MAX_BLOCKS`` that is non-decreasing along ``order``.

    Block boundaries come from a sample, which affects only balance, never correctness. They are embedded
    in the plan as literals, so a row gets the same block when a task is retried. The block is found by
    binary search, with one projection per level to keep the search in generated code.
    """
    sort_cols = [F.col(col) if isinstance(col, str) else col for col in order]
    # Make the fields nullable to match the boundaries, or Spark would cast and copy the sort key at every level.
    sort_key = F.struct(
        *(
            F.when(col.isNotNull(), col).alias(f"part_{index}")
            for index, col in enumerate(sort_cols)
        )
    )
    keyed = df.withColumns({"_place": sort_key, BLOCK_COLUMN: F.lit(0)})
    boundaries = _sample_block_boundaries(
        keyed.select("_place"), 2**sizes.levels, sizes.total
    )
    boundaries_type = ArrayType(keyed.schema["_place"].dataType)
    for stride in (2**level for level in reversed(range(sizes.levels))):
        level_boundaries = F.from_json(
            F.lit(json.dumps(boundaries[stride :: 2 * stride])), boundaries_type
        )
        in_upper_half = F.when(
            F.get(level_boundaries, BLOCK_COLUMN) <= F.col("_place"), 1
        ).otherwise(0)
        keyed = keyed.withColumn(BLOCK_COLUMN, 2 * F.col(BLOCK_COLUMN) + in_upper_half)
    return keyed.drop("_place")


def repartition_in_order(
    df: DataFrame, num_partitions: int, order: Sequence[str]
) -> DataFrame:
    """Range-partition into about ``num_partitions`` partitions, or more if they would be too large for a task.

    ``repartitionByRange`` computes every column of every row just to draw its sample. This function counts
    and samples a large table using only the ``order`` columns.
    """
    sizes = GroupSizes.measure(df, [])
    if not sizes.has_hot_group:
        return df.repartitionByRange(num_partitions, *order)
    sizes = replace(
        sizes, block_rows=min(sizes.block_rows, math.ceil(sizes.total / num_partitions))
    )
    return (
        with_range_block(df, order, sizes)
        .repartitionById(2**sizes.levels, BLOCK_COLUMN)
        .drop(BLOCK_COLUMN)
    )


def _sample_block_boundaries(
    sort_keys: DataFrame, num_blocks: int, total_rows: int
) -> list:
    """Estimate each block's lower bound from a sample of a few rows per block."""
    sample = sort_keys.sample(
        fraction=min(1.0, num_blocks * _SAMPLES_PER_BLOCK / total_rows), seed=0
    )

    def select_boundaries(sorted_keys: Column) -> Column:
        block_ids = F.sequence(F.lit(0), F.lit(num_blocks - 1))
        return F.transform(
            block_ids,
            lambda i: F.get(
                sorted_keys, (i / num_blocks * F.size(sorted_keys)).cast("int")
            ),
        )

    boundaries = let(F.sort_array(F.collect_list("_place")), select_boundaries)
    return json.loads(sample.agg(F.to_json(boundaries)).first()[0])
