"""An append-only Parquet table for jobs that resume by appending the missing rows."""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from citeloom.sources import filesystem
from citeloom.sources.schemas import empty_table
from citeloom.sources.sinks import create_append_writer


class AppendOnlyTable:
    """A table with one folder per load, written using Spark's commit protocol.

    The rows are the only record of progress. A load never lists or reads earlier loads, so its cost does
    not grow with the table. Columns missing from a load are filled with nulls.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self._path = path

    def read(self) -> DataFrame:
        """Return a snapshot of the table; later loads do not change the result."""
        return self._scan(self._path)

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` and return the stored rows. Nothing is committed if any task fails."""
        folder = self._new_folder()
        df.to(self.schema).write.parquet(folder)
        return self._scan(folder)

    def append_at_once(self, df: DataFrame) -> DataFrame:
        """Like :meth:`append`, for rows that must become visible atomically.

        Spark commits file by file, so the load is written to a hidden staging folder and published with one rename.
        """
        staging_folder = f"{self._path}/_unfinished-{uuid.uuid4()}"
        folder = self._new_folder()
        df.to(self.schema).write.parquet(staging_folder)
        filesystem.rename(self.spark, staging_folder, folder)
        return self._scan(folder)

    def append_by_task(self, batches: Iterable[DataFrame]) -> DataFrame:
        """Append batches sequentially and return the stored rows. Output of completed tasks survives an interruption."""
        folder = self._new_folder()
        for batch in batches:
            create_append_writer(batch.to(self.schema)).parquet(folder)
        return self._scan(folder)

    def _new_folder(self) -> str:
        return f"{self._path}/load={uuid.uuid4()}"

    def _scan(self, folder: str) -> DataFrame:
        if not filesystem.exists(self.spark, folder):
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            folder, recursiveFileLookup=True
        )
