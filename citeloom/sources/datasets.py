"""Storage for the enriched datasets of all runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.operators.enrichment import DATASET_COLUMNS, DATASET_TYPES
from citeloom.operators.hits import ROW_NUMBER_COLUMN
from citeloom.operators.skew import attach
from citeloom.sources import sinks
from citeloom.sources.growing import AppendOnlyTable


class DatasetStore:
    """Stores the 23-column dataset of each run. Rewriting a run replaces all of its rows.

    Most runs have a few dozen rows, so partitioning by run would create millions of small files. Runs share
    one Parquet table, sorted by run within each file, and :meth:`export` writes per-run files on demand.
    A write appends only its own rows, and reads select each run's latest ``revision``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        columns_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in DATASET_TYPES.items()
        )
        self._table = AppendOnlyTable(
            spark, path, f"run_id bigint, {columns_ddl}, revision bigint"
        )

    def replace_runs(self, dataset: DataFrame) -> DataFrame:
        """Write a new revision of the runs in ``dataset`` in one commit, and return the stored rows."""
        revision = (self._table.read().agg(F.max("revision")).first()[0] or 0) + 1
        revision_df = dataset.sortWithinPartitions(
            "run_id", ROW_NUMBER_COLUMN
        ).withColumn("revision", F.lit(revision).cast("bigint"))
        return self._table.append_at_once(revision_df).drop("revision")

    def read(self) -> DataFrame:
        """Read the latest revision of every run, with ``run_id`` followed by the 23 dataset columns."""
        return _get_latest_revisions(self._table.read()).select(
            "run_id", *DATASET_COLUMNS
        )

    def read_run(self, run_id: int) -> DataFrame:
        """Read the 23 dataset columns for one run."""
        return self.read().filter(F.col("run_id") == run_id).drop("run_id")

    def export(self, path: str, file_format: str = "csv") -> None:
        """Apply :func:`export_datasets` to all stored runs."""
        export_datasets(self.read(), path, file_format)


def export_datasets(dataset: DataFrame, path: str, file_format: str = "csv") -> None:
    """Write each run's 23 columns in row order as CSV or Parquet, overwriting its ``run_id=N`` partition."""
    write = {"csv": sinks.write_csv, "parquet": sinks.write_parquet}[file_format]
    write(dataset, path, DATASET_COLUMNS, per=["run_id"], order=[ROW_NUMBER_COLUMN])


def _get_latest_revisions(df: DataFrame) -> DataFrame:
    latest_revisions = df.groupBy("run_id").agg(F.max("revision").alias("revision"))
    return attach(df, latest_revisions, ["run_id", "revision"], "left_semi")
