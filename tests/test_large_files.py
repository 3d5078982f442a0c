"""Test that reads of large CSV files and skewed folders are split into bounded-size tasks, using synthetic files."""

import csv
import random
import tracemalloc
from io import StringIO

import pytest
from pyspark.sql import functions as F

from citeloom.errors import InputError
from citeloom.sources import csv_records
from citeloom.sources.files import scan_file_tree, scan_manifest
from citeloom.sources.folders import TASK_BYTES_SETTING, folder_entries
from citeloom.workspace import materialize
from tests.support import assert_rows, settings, to_sorted_tuples, write_files

CELLS = [
    "plain",
    "",
    '""',
    '"a,b"',
    '"say ""hi"""',
    '5" disk',
    '"\n"',
    '"one\r\n\n""two"",\rthree\n"',
    '",\n,"',
    "é😀",
]


def generate_random_csv(seed: int, num_rows: int) -> str:
    rng = random.Random(seed)
    lines = [",".join([f"p{i}", *rng.choices(CELLS, k=3)]) for i in range(num_rows)]
    lines[num_rows // 2] = 'long,u,"' + "a line without any quote\n" * 300 + '",x'
    header = 'paperId,open_access_pdf_url,title,"further\nnotes"'
    return "".join(
        line + rng.choice(["\n", "\r\n", "\r", "\n\n"]) for line in ["", header, *lines]
    )


def test_multiline_csv_is_read_in_multiple_splits(spark, tmp_path, monkeypatch):
    split_counts = []

    def materialize_and_count_splits(lines_df):
        materialized_df = materialize(lines_df)
        split_counts.extend(
            to_sorted_tuples(
                materialized_df.groupBy("file_path").agg(
                    F.count_distinct("block_start")
                )
            )
        )
        return materialized_df

    monkeypatch.setattr(csv_records, "materialize", materialize_and_count_splits)
    files = {
        "a.csv": generate_random_csv(0, 1500),
        "b.csv": "paperId,open_access_pdf_url",
        "c.csv": generate_random_csv(1, 300).rstrip(),
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        manifest_df = scan_manifest(spark, write_files(tmp_path, files))
    records = [
        row
        for text in files.values()
        for row in list(filter(None, csv.reader(StringIO(text, ""))))[1:]
    ]
    assert_rows(
        manifest_df,
        [
            (row_idx, *(cell or None for cell in row[:3]))
            for row_idx, row in enumerate(records)
        ],
    )
    assert split_counts[0][1] > 40


def test_csv_with_unterminated_quote_is_rejected(spark, tmp_path):
    with pytest.raises(InputError, match="cut.csv ends inside a quoted cell"):
        scan_manifest(
            spark,
            write_files(
                tmp_path, {"cut.csv": 'paperId,open_access_pdf_url\np1,"u\np2,v\n'}
            ),
        )


def test_bytes_per_task_are_bounded_for_skewed_folders(spark, tmp_path):
    files = {f"large/{i}": "x" * 200_000 for i in range(40)} | {
        f"small/{n}": "x" for n in range(200)
    }
    with settings(spark, {TASK_BYTES_SETTING: "400000"}):
        files_df = scan_file_tree(spark, write_files(tmp_path, files)).withColumn(
            "bytes", F.octet_length("payload")
        )
        partition_stats = to_sorted_tuples(
            files_df.groupBy(F.spark_partition_id()).agg(F.sum("bytes"), F.count("*"))
        )
    assert max(size for _, size, _ in partition_stats) <= 400_000 + 200_000
    assert sum(count for _, _, count in partition_stats) == len(files)


def test_listing_large_flat_folder_uses_constant_memory(tmp_path):
    for i in range(30_000):
        (tmp_path / f"references_{i:040d}.json").touch()
    tracemalloc.start()
    try:
        assert sum(1 for _ in folder_entries([{"file_path": str(tmp_path)}])) == 30_000
        assert tracemalloc.get_traced_memory()[1] < 100_000
    finally:
        tracemalloc.stop()
