"""Select the top-k rows per group.

Spark executes a filter on ``row_number`` as a window group limit on both sides of the shuffle. Each map task
emits at most ``k`` rows per group, so a skewed group never ends up whole in one task. When ``k`` exceeds the
threshold for that optimization, groups are salted and only the top ``k`` rows of each salt bucket are merged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeloom.session import get_parallelism

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_SIEVE_WORDS = 2**19


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return each group's first ``k`` rows by ``order``, with a 1-based rank in ``rank_column``."""
    if k > 1 and k > int(rows.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        rows = _filter_top_k(
            rows,
            [*keys, F.pmod(F.xxhash64("*"), F.lit(get_parallelism(rows.sparkSession)))],
            order,
            k,
            rank_column,
        )
    return _filter_top_k(rows, keys, order, k, rank_column)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return each group's entire first row by ``order``, including any null values."""
    return top_per_group(rows, keys, order, 1, "_place").drop("_place")


def first_large_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Like :func:`first_per_group`, for stored rows that are too large to sort, such as full responses.

    The first scan adds each group's minimum sort key to a bounded, single-hash Bloom filter. The second scan drops
    rows that are not in the filter, so only the first rows and the false positives are sorted. The false positive
    rate is about 3% per million groups. ``order`` must be ascending.
    """
    keyed = rows.withColumn("_order", F.struct(*order))
    key_hash = F.xxhash64(*keys, "_order")
    word_index = F.pmod(key_hash, F.lit(_SIEVE_WORDS))
    bit_index = F.shiftrightunsigned(key_hash, 58).cast("int")
    bitmap = (
        keyed.groupBy(*keys)
        .agg(F.min("_order").alias("_order"))
        .groupBy(word_index.alias("_word"))
        .agg(
            F.bit_or(
                F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
            ).alias("_bits")
        )
    )
    is_bit_set = (word_index == F.col("_word")) & (F.getbit("_bits", bit_index) == 1)
    return first_per_group(
        keyed.join(F.broadcast(bitmap), is_bit_set, "left_semi"), keys, ["_order"]
    ).drop("_order")


def _filter_top_k(
    rows: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_column, row_number).filter(F.col(rank_column) <= k)
