"""Tests for the selection stage: its dataset, outputs and parameters."""

import json
from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from citeloom.errors import InputError
from citeloom.jobs.selection import run_selection
from citeloom.operators.enrichment import DATASET_COLUMNS, SHEET_COLUMNS, conform_sheet
from citeloom.operators.hits import ENTERED_COLUMN_TYPES
from citeloom.params import DEFAULT_WEIGHTS, METRICS, SelectionParams
from citeloom.plans.metadata.queries import canonical_external_ids
from citeloom.plans.selection import queries
from citeloom.sources.datasets import DatasetStore
from citeloom.sources.files import scan_manifest
from tests import odd_rows
from tests.support import (
    assert_rows,
    make_df,
    read_csv,
    read_json,
    read_lines,
    to_sorted_tuples,
    write_files,
    write_tables,
)


def test_conform_sheet_adds_missing_columns_and_drops_extra_columns(spark):
    schema = "extra INT, mean_author_hindex DOUBLE, _prov_csv_row BIGINT, title STRING"
    df = make_df(spark, schema, [(1, 0.00025, 1, "NA")])
    [sheet_row] = conform_sheet(df, keys=()).toArrow().to_pylist()
    mean = sheet_row["mean_author_hindex"]
    assert list(sheet_row) == ["sheet_row", *SHEET_COLUMNS]
    assert sheet_row == dict.fromkeys(SHEET_COLUMNS, "") | {
        "sheet_row": 2,
        "title": "NA",
        "mean_author_hindex": mean,
    }
    assert mean.rstrip("0") == "0.00025"


def test_rerun_overwrites_only_runs_in_its_input(spark, odd_folder, tmp_path):
    output = tmp_path / "out"
    timestamps = (datetime(2027, 1, day, tzinfo=UTC) for day in range(1, 5))
    rerun_hits = [{"hit_id": 1, "run_id": 1, "search_mode": "BROAD", "paper_id": "p2"}]
    for data_dir in (
        odd_folder,
        write_tables(tmp_path / "again", **odd_rows.TABLES | {"hit_rows": rerun_hits}),
    ):
        run_selection(spark, data_dir, str(output), clock=lambda: next(timestamps))

    store = DatasetStore(spark, str(output / "dataset"))
    assert_rows(
        store.read().groupBy("run_id").count(), [(1, 1), (2, 1), (3, 2), (4, 205)]
    )
    assert tuple(store.read_run(1).columns) == DATASET_COLUMNS
    store.export(str(output / "csv"))
    assert [row[1] for row in read_csv(output / "csv" / "run_id=3")] == [
        "paperId",
        "p1",
        "p3",
    ]

    records = [row for row in read_json(output / "run_stats") if row["run_id"] == 1]
    stats = sorted((row["timestamp_utc"], row["records_out"]) for row in records)
    assert stats == [
        ("2027-01-01T00:00:00+00:00", 10),
        ("2027-01-03T00:00:00+00:00", 1),
    ]
    log = sorted(line.split(": ")[::-1] for line in read_lines(output / "provenance"))
    assert [event for _, event in log] == ["Run start", "Run end"] * 2


def test_ranking_uses_custom_params(spark, odd_folder):
    weights = dict.fromkeys(METRICS, 0) | {"references_count": 1}
    config = {
        "weights": weights,
        "q05": 0,
        "q95": 1,
        "shortlist_size": 2,
        "as_of": "2030-01-02",
    }
    params = SelectionParams.from_json(json.dumps(config))
    assert params.as_of == date(2030, 1, 2)
    ranked_df = queries.rank_papers(spark, odd_folder, params).filter("run_id = 1")
    assert to_sorted_tuples(ranked_df.select("paper_rank", "paper_id", "score")) == [
        (1, "p2", 1.0),
        (2, " p1", 0.0),
    ]


@pytest.mark.parametrize(
    "wrong",
    [
        {"weights": DEFAULT_WEIGHTS | {"typo": 1}},
        {"low_quantile": 0.99},
        {"batch_size": 0},
    ],
)
def test_rejects_invalid_params(wrong):
    with pytest.raises(InputError):
        SelectionParams(**wrong)


def test_shortlist_is_readable_as_download_manifest(spark, odd_folder, tmp_path):
    manifest_df = queries.shortlist_manifest(spark, odd_folder, str(tmp_path))
    assert_rows(
        scan_manifest(spark, str(tmp_path / "manifest.csv")),
        manifest_df.drop("runs", "best_rank"),
    )


def test_manual_values_are_overridden_only_by_valid_fetched_values(spark, tmp_path):
    record = {
        "record_seq": 1,
        "paper_id": "p1",
        "citation_count": 0,
        "journal": {"pages": "e7"},
    }
    write_tables(
        tmp_path, paper_records=[record], author_records=[], reference_lists=[]
    )
    header = "paperId,citation_count,open_access_pdf_url,journal_pages_range,pages_total,is_open_access"
    lines = [header, "p1,5,u1,1-3,3.0,TRUE", "p1,,,,,", "p2,7,u2,1-4,4,FALSE"]
    data_dir = write_files(tmp_path, {"hits/broad.csv": "\n".join(lines)})
    assert_rows(
        queries.build_paper_set(spark, data_dir).select(*header.split(",")),
        [
            ("p1", 0, "u1", "e7", 3, True),
            ("p1", 0, None, "e7", None, None),
            ("p2", 7, "u2", "1-4", 4, False),
        ],
    )


def test_reads_batch_size_from_service_config():
    assert SelectionParams.from_json('{"service": {"batch_size": 7}}').batch_size == 7


def test_reads_retry_settings_from_service_config():
    service_config = {
        "max_retries": 5,
        "retry_sleep_seconds": 0.5,
        "timeout_seconds": 9,
    }
    params = SelectionParams.from_json(json.dumps({"service": service_config}))
    assert (params.attempt_limit, params.retry_wait, params.timeout) == (5, 0.5, 9)


@pytest.mark.parametrize("kind", ["csv", "text", "typed"])
def test_selection_preserves_all_manually_entered_columns(spark, tmp_path, kind):
    entered = dict(
        zip(
            ENTERED_COLUMN_TYPES,
            [5, '{"Hand": 1}', True, "u1", "1-3", 3, 7, 1999, "2; 3", 2.5],
            strict=True,
        )
    )
    data_dir = write_tables(
        tmp_path, paper_records=[], author_records=[], reference_lists=[]
    )
    if kind == "csv":
        lines = [["paperId", *entered], ["p1", *map(str, entered.values())], ["p2"]]
        write_files(tmp_path, {"hits/broad.csv": "\n".join(map(",".join, lines))})
    else:
        fields = {
            name: value if kind == "typed" else str(value)
            for name, value in entered.items()
        }
        for hit_id, extra_fields in ((1, fields), (2, {})):
            hit = {
                "hit_id": hit_id,
                "run_id": 0,
                "search_mode": "BROAD",
                "paper_id": f"p{hit_id}",
                **extra_fields,
            }
            pq.write_to_dataset(
                pa.Table.from_pylist([hit]), tmp_path / "hit_rows.parquet"
            )
    dataset_df = queries.build_paper_set(spark, data_dir)
    assert_rows(
        dataset_df.select("paperId", *entered),
        [("p1", *entered.values()), ("p2", *[None] * 10)],
    )
