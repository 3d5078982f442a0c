"""Tests for the output of the collect stage and corpus searches, and for the end-to-end review funnel."""

import json
import re

import pytest
from citeloom.plans.collect import queries
from citeloom.plans.search.queries import harvest_corpus, run_saved_searches
from citeloom.sources.files import scan_hits_csv
from citeloom.sources.sinks import HIT_COLUMNS
from tests import odd_rows
from tests.support import (
    to_csv_cells,
    assert_rows,
    read_csv,
    read_json,
    read_lines,
    run_statement,
    write_tables,
)

HEADER = list(HIT_COLUMNS)


def read_json_document(folder) -> dict:
    return json.loads("\n".join(read_lines(folder)))


def build_expected_hit_csv(
    rows: list[dict], sort_column: str, **filters
) -> list[list[str]]:
    matching_rows = sorted(
        (row for row in rows if filters.items() <= row.items()),
        key=lambda row: row[sort_column],
    )
    return [
        HEADER,
        *to_csv_cells([row[name] for name in HEADER] for row in matching_rows),
    ]


@pytest.mark.usefixtures("at_scale")
def test_writes_files_per_harvest_and_overwrites_on_rerun(spark, odd_folder, tmp_path):
    output_dir = tmp_path / "out"
    harvest_ledgers = (
        queries.collect_harvest_ledger(spark, odd_folder, str(output_dir))
        .toArrow()
        .to_pylist()
    )
    hits = run_statement(odd_folder, "collect_search_hits").to_pylist()
    expected_ledgers = run_statement(odd_folder, "mode_ledger").to_pylist()
    ledgers_by_run_mode = {
        (row.pop("run_id"), row["search_mode"]): row for row in expected_ledgers
    }
    for (run_id, mode), ledger in ledgers_by_run_mode.items():
        csv_rows = read_csv(
            output_dir / f"hits/run_id={run_id}/file={mode.lower()}.csv"
        )
        assert csv_rows == build_expected_hit_csv(
            hits, "hit_no", run_id=run_id, mode=mode
        )
        assert read_json(
            output_dir / f"logs/run_id={run_id}/file=ledger_{mode.lower()}.json"
        ) == [ledger]
        merged_json = read_json_document(
            output_dir / f"raw/run_id={run_id}/file={ledger['merged_file']}"
        )
        assert len(merged_json["data"]) == ledger["hits_retrieved"]
    for row in harvest_ledgers:
        run_id = row.pop("run_id")
        mode_ledgers = [
            ledgers_by_run_mode[key]
            for key in sorted(ledgers_by_run_mode)
            if key[0] == run_id
        ]
        assert read_json(
            output_dir / f"logs/run_id={run_id}/file=harvest_ledger.json"
        ) == [row | {"mode_ledgers": mode_ledgers}]

    failed_pages = [
        (1, "broad-bulk-p01.json", 1, odd_rows.at(0), '{"http_status": 503}')
    ]
    rerun_dir = write_tables(
        tmp_path / "again", search_pages=failed_pages, saved_searches=[]
    )
    queries.collect_harvest_ledger(spark, rerun_dir, str(output_dir))
    assert read_csv(output_dir / "hits/run_id=1/file=broad.csv") == [HEADER]
    assert read_json_document(output_dir / "raw/run_id=1/file=broad-bulk-raw.json") == {
        "data": []
    }
    assert [
        row["total_hits"]
        for row in read_json(output_dir / "logs/run_id=1/file=harvest_ledger.json")
    ] == [0]
    assert len(read_csv(output_dir / "hits/run_id=2/file=broad.csv")) == 3


def test_merged_json_preserves_raw_hits_in_order(spark, odd_folder, tmp_path):
    queries.collect_search_hits(spark, odd_folder, str(tmp_path))
    raw_hits = [
        hit for row in odd_rows.SEARCH_PAGES[:3] for hit in json.loads(row[-1])["data"]
    ]
    assert read_json_document(tmp_path / "raw/run_id=1/file=broad-bulk-raw.json") == {
        "data": raw_hits
    }


def test_large_harvest_writes_one_json_document_across_part_files(spark, tmp_path):
    hits = [{"paperId": f"p{index}"} for index in range(21_000)]
    pages = [
        json.dumps({"token": "t", "data": hits[start : start + 1000]})
        for start in range(0, len(hits), 1000)
    ]
    rows = [
        (1, f"broad-bulk-p{page_no:02d}.json", 1, odd_rows.at(0), page)
        for page_no, page in enumerate(pages, 1)
    ]
    queries.collect_search_hits(
        spark, write_tables(tmp_path, search_pages=rows), str(tmp_path)
    )
    merged_dir = tmp_path / "raw/run_id=1/file=broad-bulk-raw.json"
    assert len(list(merged_dir.glob("part-*"))) > 1
    assert read_json_document(merged_dir) == {"data": hits}


def test_rerun_removes_stale_output_of_missing_mode(spark, tmp_path):
    def run_collect(dir_name: str, *harvests: tuple[int, str]) -> None:
        rows = [
            (run_id, f"{mode}-bulk-p01.json", 1, odd_rows.at(0), '{"data": [{}]}')
            for run_id, mode in harvests
        ]
        data_dir = write_tables(
            tmp_path / dir_name, search_pages=rows, saved_searches=[]
        )
        queries.collect_harvest_ledger(spark, data_dir, str(tmp_path / "out"))

    run_collect("first", (1, "broad"), (1, "precise"), (2, "precise"))
    run_collect("again", (1, "broad"))
    assert not list(tmp_path.glob("out/*/run_id=1/*precise*"))
    assert len(list(tmp_path.glob("out/*/run_id=2/*precise*"))) == 3
    hits_df = scan_hits_csv(spark, str(tmp_path / "out/hits"))
    assert_rows(hits_df.select("run_id", "search_mode"), [(1, "BROAD"), (2, "PRECISE")])


def test_corpus_searches_write_ordered_hit_tables(spark, odd_folder, tmp_path):
    hits = (
        harvest_corpus(spark, odd_folder, str(tmp_path / "standing"))
        .toArrow()
        .to_pylist()
    )
    for mode in ("BROAD", "PRECISE"):
        assert read_csv(
            tmp_path / f"standing/hits/file={mode.lower()}.csv"
        ) == build_expected_hit_csv(hits, "paperId", mode=mode)
    hits = run_saved_searches(spark, odd_folder, str(tmp_path)).toArrow().to_pylist()
    for search_id, *_ in odd_rows.SAVED_SEARCHES:
        [folder] = tmp_path.glob(f"hits/search_id={search_id}/*")
        assert read_csv(folder) == build_expected_hit_csv(
            hits, "hit_no", search_id=search_id
        )
