"""A many-to-one join structured so that Spark can split skewed partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY_HASH_COLUMN = "_key_hash"


def attach(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup``, which has few rows per key.

    Adaptive query execution broadcasts ``lookup`` if its runtime size allows, and otherwise splits each
    skewed partition of ``df`` across tasks. Splitting requires both sides to come directly from a shuffle,
    which is not the case when ``lookup`` was just aggregated by the join key. Adding the key's hash to the
    join keys forces a separate shuffle on each side and provides a cheap leading sort key.
    """
    key_hash = F.xxhash64(*on)
    joined = df.withColumn(_KEY_HASH_COLUMN, key_hash).join(
        lookup.withColumn(_KEY_HASH_COLUMN, key_hash), [_KEY_HASH_COLUMN, *on], how
    )
    return joined.drop(_KEY_HASH_COLUMN)
