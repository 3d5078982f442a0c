"""Test reading and writing one file per run across many runs, using synthetic rows and files."""

import csv
import gzip
from io import StringIO
from pathlib import Path

import pytest

from citeloom.errors import InputError
from citeloom.sources import csv_records, sinks
from citeloom.sources.files import scan_hits_csv, scan_manifest
from tests.support import assert_rows, make_df, measured, read_csv, write_files
from tests.test_large_files import generate_random_csv

TITLES = [
    ' a "b", c ',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "back\\slash\\",
    '"',
    "é😀",
    "#hash",
    "end \t",
    "",
    None,
]


def read_folder_contents(folder: Path) -> dict[Path, list[bytes]]:
    contents = {}
    for part_file in sorted(folder.rglob("part-*")):
        contents.setdefault(part_file.parent.relative_to(folder), []).append(
            part_file.read_bytes()
        )
    return contents


def test_direct_write_matches_committed_write_layout_and_bytes(
    spark, tmp_path, monkeypatch
):
    keys = [None, "../up", "a b", "50%", "k=v:[1]", "1", "2", "3", "4", "5", "6"]
    df = make_df(
        spark,
        "key STRING, first STRING, last STRING",
        zip(keys, TITLES, TITLES, strict=True),
    )
    sinks.write_csv(df, str(tmp_path / "tasks"), ["first", "last"], ["key"])
    monkeypatch.setattr(sinks, "mounted_path", lambda *_: None)
    sinks.write_csv(df, str(tmp_path / "commit"), ["first", "last"], ["key"])
    assert len(read_folder_contents(tmp_path / "tasks")) == len(keys)
    assert read_folder_contents(tmp_path / "tasks") == read_folder_contents(
        tmp_path / "commit"
    )


def test_rerun_overwrites_only_partitions_present_in_input(spark, tmp_path):
    expected = {}
    for label, partition_sizes in [
        ("first", {1: 200, 2: 1, 3: 1, 4: 2}),
        ("again", {1: 1, 2: 200, 3: 2, 5: 1}),
    ]:
        rows = [
            (run_id, i, label)
            for run_id, size in partition_sizes.items()
            for i in range(size)
        ]
        df = make_df(spark, "run_id INT, no INT, label STRING", rows)
        sinks.write_csv(df, str(tmp_path), ["no", "label"], ["run_id"], ["no"])
        expected |= {
            run_id: [[str(i), label] for i in range(size)]
            for run_id, size in partition_sizes.items()
        }
        assert {
            run_id: read_csv(tmp_path / f"run_id={run_id}")[1:] for run_id in expected
        } == expected
    write_files(tmp_path, {"run_id=3/notes.txt": "keep me"})
    with pytest.raises(InputError, match="left untouched"):
        sinks.write_csv(df, str(tmp_path), ["no", "label"], ["run_id"], ["no"])


@pytest.mark.usefixtures("without_partitioned_commits")
def test_task_count_is_bounded_for_thousands_of_hit_files(spark, tmp_path):
    df = spark.range(3000).selectExpr(
        "id AS run_id", "'broad.csv' AS file", "concat('p', id) AS paperId"
    )
    with measured(spark) as metrics:
        sinks.write_csv(df, str(tmp_path), ["paperId"], ["run_id", "file"])
        hits_df = scan_hits_csv(spark, str(tmp_path))
    assert_rows(hits_df.select("run_id", "paper_id"), df.drop("file"))
    assert metrics["tasks"] < 300


def test_scan_manifest_handles_mix_of_small_large_compressed_and_hidden_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "_WHOLE_FILE_BYTES", 10_000)
    files = {
        f"{i:03d} [a+b]%.csv": generate_random_csv(i, 400 if i == 7 else 5)
        for i in range(300)
    }
    files |= {
        "empty.csv": "",
        "header.csv": "paperId,open_access_pdf_url",
        "marked.csv": generate_random_csv(0, 3).strip(),
    }
    hidden_files = dict.fromkeys(
        ["_SUCCESS", ".draft.csv", "_temporary/a.csv"], generate_random_csv(0, 1)
    )
    write_files(
        tmp_path, files | hidden_files | {"marked.csv": "﻿" + files["marked.csv"]}
    )
    files["packed.csv.gz"] = generate_random_csv(1, 3)
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(files["packed.csv.gz"].encode())
    )
    records = [
        row
        for text in files.values()
        for row in list(filter(None, csv.reader(StringIO(text, ""))))[1:]
    ]
    expected = [
        (row_idx, *(cell or None for cell in row[:3]))
        for row_idx, row in enumerate(records)
    ]
    assert_rows(scan_manifest(spark, str(tmp_path)), expected)
    with pytest.raises(InputError, match="cut.csv ends inside a quoted cell"):
        scan_manifest(
            spark,
            write_files(
                tmp_path, {"cut.csv": 'paperId,open_access_pdf_url\np1,"u\np2,v\n'}
            ),
        )
