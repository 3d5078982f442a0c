"""Tests that exports for many runs are written directly from Spark tasks. The rows are synthetic."""

import pytest

from citeloom.operators.enrichment import DATASET_COLUMNS, conform_dataset
from citeloom.sources.datasets import export_datasets
from tests.support import read_csv


@pytest.mark.usefixtures("without_partitioned_commits")
def test_export_avoids_per_run_commits(spark, tmp_path):
    df = spark.range(1500).selectExpr(
        "id % 500 AS run_id", "3 - id div 500 AS _prov_csv_row"
    )
    export_datasets(conform_dataset(df), str(tmp_path))
    expected = [
        list(DATASET_COLUMNS),
        *([*[""] * 21, row_number, ""] for row_number in "123"),
    ]
    assert all(
        read_csv(tmp_path / f"run_id={run_id}") == expected for run_id in range(500)
    )
