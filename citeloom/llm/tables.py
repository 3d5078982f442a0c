"""The input tables of the corpus queries."""

from pyspark.sql import DataFrame, SparkSession

from citeloom.session import configure


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``benchmark``, ``labels``, ``conversations`` or ``embeddings``."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")
