"""Tests for writing and overwriting per-run screening sheets from Spark tasks. Uses synthetic rows."""

import pytest
from pyspark.sql import functions as F

from citeloom.jobs.selection import write_screening_sheets
from citeloom.operators.enrichment import SHEET_COLUMNS
from citeloom.operators.skew.blocks import BLOCK_ROWS_SETTING
from tests.support import read_csv, settings


@pytest.mark.usefixtures("without_partitioned_commits")
def test_sheets_are_written_and_overwritten_without_partitioned_commits(
    spark, tmp_path
):
    for title in ("first", "again"):
        df = spark.range(500).selectExpr(
            "id AS run_id", "1 AS _prov_csv_row", f"'{title}' AS title"
        )
        write_screening_sheets(df, str(tmp_path))
        expected = [list(SHEET_COLUMNS), ["", "", title, *[""] * 18]]
        assert all(
            read_csv(tmp_path / f"sheet/run_id={run_id}") == expected
            for run_id in range(500)
        )


def test_large_sheets_are_computed_once_and_split_into_ordered_part_files(
    spark, tmp_path
):
    udf_calls = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def make_title(row_id):
        udf_calls.add(1)
        return f"title {row_id}"

    df = spark.range(2000).selectExpr(
        "if(id % 2 = 0, 0, id % 10) AS run_id", "2000 - id AS _prov_csv_row", "id"
    )
    with settings(spark, {BLOCK_ROWS_SETTING: "64"}):
        write_screening_sheets(df.withColumn("title", make_title("id")), str(tmp_path))
    assert udf_calls.value == 2000
    assert len(list(tmp_path.glob("sheet/run_id=0/part-*"))) > 8
    for run_id in (0, 1, 3, 5, 7, 9):
        expected = [
            f"title {row_id}"
            for row_id in reversed(range(run_id, 2000, 10 if run_id else 2))
        ]
        assert [
            row[2] for row in read_csv(tmp_path / f"sheet/run_id={run_id}")[1:]
        ] == expected
