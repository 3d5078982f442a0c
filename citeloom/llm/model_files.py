"""Persistence of fitted models as single-row Parquet tables containing arrays and parameters, but no code."""

import io
import json

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def save_model(
    spark: SparkSession, path: str, params: dict, **arrays: np.ndarray
) -> None:
    """Write a model to a new directory on any file system that Spark can access."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    spark.createDataFrame(
        pa.table({"params": [json.dumps(params)], "arrays": [buffer.getvalue()]})
    ).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> tuple[dict, dict[str, np.ndarray]]:
    """Load the parameters and arrays exactly as written by :func:`save_model`."""
    row = spark.read.parquet(path).first()
    return json.loads(row["params"]), dict(np.load(io.BytesIO(row["arrays"])))
