"""Helpers for building small tables and comparing results."""

import csv
import json
import math
import os
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citeloom.plans.statements import build_statement
from citeloom.sources.tables import TABLES


def get_data_folder(name: str) -> str:
    """Return the path of the named data folder under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write the given input tables to ``folder`` as Parquet and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(TABLES[name].schema, rows), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    """Write the given text files to ``folder`` and return its path."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_csv(folder: Path) -> list[list[str]]:
    """Read CSV part files in name order and return the header followed by the data rows."""
    all_rows = []
    for part_file in sorted(folder.glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as stream:
            header, *rows = csv.reader(stream)
        assert header == (all_rows or [header])[0]
        all_rows = (all_rows or [header]) + rows
    return all_rows


def read_lines(folder: Path) -> list[str]:
    """Read the lines from the part files of a text or JSON table."""
    return [
        line.decode()
        for part_file in sorted(folder.glob("part-*"))
        for line in part_file.read_bytes().splitlines()
    ]


def read_json(folder: Path) -> list[dict]:
    """Read the records from the part files of a JSON table."""
    return [json.loads(line) for line in read_lines(folder)]


def to_csv_cells(rows: Iterable[Sequence]) -> list[list[str]]:
    """Convert row values to CSV strings, with nulls as empty strings."""
    return [["" if value is None else str(value) for value in row] for row in rows]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables of a data folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_statement(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL statement over the tables of a data folder."""
    return run_sql(data_dir, build_statement(name))


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the result's rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows match, ignoring order and comparing floats to nine digits."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = (
        to_sorted_tuples(expected)
        if isinstance(expected, (DataFrame, pa.Table))
        else _sort_rows(expected)
    )
    for row, other in zip(actual_rows, expected_rows):
        assert row == other or (
            len(row) == len(other) and all(map(_values_match, row, other))
        ), f"{row} != {other}"
    assert len(actual_rows) == len(expected_rows)


def assert_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that the column names, column types and rows match."""
    table = actual.toArrow()
    assert [(f.name, f.type) for f in table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows(table, expected)


def get_final_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]


@contextmanager
def measured(spark: SparkSession) -> Iterator[dict]:
    """Yield a metrics dict, populated on exit with ``tasks``, rows ``read``, bytes ``shuffled`` and peak stage ``memory``."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = {}
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = (
        sc.statusTracker().getJobInfo(job_id)
        for job_id in jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    # Spark evicts skipped stages from the status store first.
    retained_stage_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    stages = [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in retained_stage_ids
    ]
    metrics["tasks"] = sum(stage.numCompleteTasks() for stage in stages)
    metrics["read"] = sum(stage.inputRecords() for stage in stages)
    metrics["shuffled"] = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics["memory"] = max(stage.peakExecutionMemory() for stage in stages)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return [repr(value) for value in row if not isinstance(value, float)], repr(row)

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1.5e-9)
    return value == other
