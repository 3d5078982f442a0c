"""A Parquet table hash-partitioned by key, where an upsert rewrites only the affected partitions."""

import math
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citeloom.session import get_parallelism
from citeloom.sources import filesystem
from citeloom.sources.schemas import empty_table
from citeloom.sources.sinks import NO_CHECKSUM_OPTIONS, create_overwrite_writer

SHARD_BYTES_SETTING = "spark.citeloom.shardBytes"
DEFAULT_SHARD_BYTES = 128 * 1024 * 1024
MIN_SHARDS, MAX_SHARDS = 2**4, 2**18


class KeyedTable:
    """A single-writer, current-state table maintained with Spark's dynamic partition overwrite.

    Rows are stored in ``rows/shards=N/shard=K`` and can be read by any Parquet reader. If a write would grow the
    shards beyond ``spark.citeloom.shardBytes``, the table is rewritten with more shards.

    Partition overwrite is not atomic, so the new content of the affected shards is fully staged first. Every
    read or write starts by recovering any write that was interrupted or failed after staging.

    Args:
        spark: The Spark session.
        path: The table's root directory.
        schema: The table schema.
        keys: The columns hashed to assign a row to a shard.
        merge: Reduces rows to their current state. It must be associative, commutative and idempotent, so that
            batching and duplicate input do not affect the result. Without it, the table can only be replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.keys = keys
        self._merge = merge
        self._rows = f"{path}/rows"
        self._staging = f"{path}/staged"
        self._finish_stopped_loads()

    @property
    def shards(self) -> int:
        """The number of shards, or 0 if the table is empty."""
        names = filesystem.list_child_names(self.spark, self._rows)
        return max(
            (
                int(name.removeprefix("shards="))
                for name in names
                if name.startswith("shards=")
            ),
            default=0,
        )

    def read(self) -> DataFrame:
        """Read all rows. Consume the result before the next write, which replaces the underlying files."""
        self._finish_stopped_loads()
        num_shards = self.shards
        return self._scan([f"{self._rows}/shards={num_shards}"] if num_shards else [])

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the shards that the keys in ``df`` hash to."""
        self._finish_stopped_loads()
        return self._scan(self._folders(self._touched(df)))

    def upsert(self, df: DataFrame) -> None:
        """Merge ``df`` into the table, inserting new keys. ``df`` is evaluated only once."""
        self._finish_stopped_loads()
        num_shards = self.shards
        if not num_shards:
            self.replace(self._merge(df))
            return
        changes = df.select(*self.schema.names).persist()
        try:
            affected_shards = self._touched(changes)
            if not affected_shards:
                return
            staging_path = self._stage(
                self._merge(self._scan(self._folders(affected_shards)).union(changes)),
                num_shards,
            )
        finally:
            changes.unpersist()
        if self._is_outgrown(
            num_shards,
            filesystem.get_total_bytes(self.spark, staging_path),
            len(affected_shards),
        ):
            self._withdraw(staging_path)
            self.replace(
                self._scan(
                    [
                        staging_path,
                        *self._folders(set(range(num_shards)) - set(affected_shards)),
                    ]
                )
            )
        else:
            self._publish(staging_path, num_shards)
        self._discard(staging_path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, choosing the shard count from its size."""
        self._finish_stopped_loads()
        staging_path = self._stage(df, 0)
        self._publish(staging_path, 0)
        self._discard(staging_path)

    def _finish_stopped_loads(self) -> None:
        for name in filesystem.list_child_names(self.spark, self._staging):
            staging_path = f"{self._staging}/{name}"
            is_complete = filesystem.exists(self.spark, f"{staging_path}/_SUCCESS")
            if is_complete and not filesystem.exists(
                self.spark, f"{staging_path}/_published"
            ):
                self._publish(staging_path, int(name.partition("-")[0]))
                filesystem.create_marker(self.spark, f"{staging_path}/_published")

    def _stage(self, df: DataFrame, num_shards: int) -> str:
        staging_path = f"{self._staging}/{num_shards}-{uuid.uuid4().hex}"
        df.select(*self.schema.names).write.options(**NO_CHECKSUM_OPTIONS).parquet(
            staging_path
        )
        return staging_path

    def _withdraw(self, staging_path: str) -> None:
        """Remove the success marker so recovery never publishes this data, for example after a partial delete."""
        filesystem.remove(self.spark, f"{staging_path}/_SUCCESS")

    def _discard(self, staging_path: str) -> None:
        self._withdraw(staging_path)
        filesystem.remove(self.spark, staging_path)

    def _publish(self, staging_path: str, num_shards: int) -> None:
        """Overwrite the shards that have staged rows, or the whole table if ``num_shards`` is 0."""
        target_shards = num_shards or self._shards_for(
            filesystem.get_total_bytes(self.spark, staging_path)
        )
        sharded = self._scan([staging_path]).withColumns(
            {"shards": F.lit(target_shards), "shard": self._shard(target_shards)}
        )
        if self._merge:
            sharded = sharded.repartitionById(
                min(target_shards, get_parallelism(self.spark)),
                F.col("shard").cast("int"),
            )
        else:
            # Without a merge function, keys may be heavily skewed. Rebalancing splits a large shard across tasks.
            sharded = sharded.hint("rebalance", "shard")
        dynamic_writer = sharded.write.mode("overwrite").options(
            partitionOverwriteMode="dynamic", **NO_CHECKSUM_OPTIONS
        )
        (
            dynamic_writer
            if num_shards
            else create_overwrite_writer(sharded, self._rows)
        ).partitionBy("shards", "shard").parquet(self._rows)

    def _is_outgrown(
        self, num_shards: int, staged_bytes: int, num_affected: int
    ) -> bool:
        """Check whether the table needs more shards.

        Hashing keeps shard sizes similar, so the whole table is measured only if the affected shards are too large.
        """
        if num_shards == MAX_SHARDS or staged_bytes <= num_affected * self._shard_bytes:
            return False
        return (
            staged_bytes + filesystem.get_total_bytes(self.spark, self._rows)
            > num_shards * self._shard_bytes
        )

    def _shards_for(self, size_bytes: int) -> int:
        """Return a power-of-two shard count that leaves each shard room to double in size."""
        return min(
            MAX_SHARDS,
            2
            ** math.ceil(
                math.log2(max(MIN_SHARDS, 2 * size_bytes / self._shard_bytes))
            ),
        )

    @property
    def _shard_bytes(self) -> int:
        return int(self.spark.conf.get(SHARD_BYTES_SETTING, str(DEFAULT_SHARD_BYTES)))

    def _shard(self, num_shards: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(num_shards))

    def _touched(self, df: DataFrame) -> list[int]:
        return df.agg(F.collect_set(self._shard(self.shards or 1))).first()[0]

    def _folders(self, shard_ids: Iterable[int]) -> list[str]:
        root = f"{self._rows}/shards={self.shards}"
        existing_dirs = {f"shard={shard_id}" for shard_id in shard_ids} & set(
            filesystem.list_child_names(self.spark, root)
        )
        return [f"{root}/{name}" for name in sorted(existing_dirs)]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )
