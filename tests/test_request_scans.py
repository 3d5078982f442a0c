"""Test that the lookup stage assigns row numbers to hits only once, using synthetic hits and a stub service."""

from contextlib import closing
from pathlib import Path

from citeloom.jobs.requests import run_request_batches, run_requests
from citeloom.operators.batches import Pace
from citeloom.operators.calls import ServiceCall, ServiceResponse, Service
from citeloom.params import SelectionParams
from citeloom.sources.tables import load_table
from citeloom.workspace import get_shared_folder
from tests.support import assert_rows, measured, write_tables


def refuse_bad_ids(call: ServiceCall) -> ServiceResponse:
    return (
        ServiceResponse(400)
        if "bad" in call.ids
        else ServiceResponse(200, [None] * len(call.ids))
    )


def make_hits_df(spark, data_dir: Path, rows: list[tuple]):
    hits = [
        dict(zip(("hit_id", "run_id", "search_mode", "paper_id"), row)) for row in rows
    ]
    return load_table(spark, write_tables(data_dir, hit_rows=hits), "hit_rows")


def test_hits_are_not_rescanned_for_failures_or_references(spark, tmp_path):
    num_hits = 5000
    hits_df = make_hits_df(
        spark,
        tmp_path,
        [(0, 0, None, "good"), *((i, 1, None, "bad") for i in range(1, num_hits))],
    )
    with measured(spark) as metrics:
        log_df = run_requests(hits_df, Service(refuse_bad_ids), str(tmp_path))
    assert_rows(log_df.groupBy("endpoint").count(), [("paper", 51), ("references", 1)])
    assert metrics["read"] < 3.5 * num_hits


def test_references_are_requested_in_row_order_across_batches(spark, tmp_path):
    rows = [
        (1, 1, "BROAD", "a"),
        (2, 1, None, None),
        (3, 1, "PRECISE", "b"),
        (4, 1, "BROAD", ""),
        (5, 1, None, "a"),
    ]
    rows += [
        (6, 1, "BROAD", "c"),
        (6, 1, "BROAD", "c"),
        (7, 2, None, None),
        (8, 3, None, "bad"),
        (9, None, None, "d"),
    ]
    hits_df = make_hits_df(spark, tmp_path, rows)
    log_df = run_requests(
        hits_df, Service(refuse_bad_ids), str(tmp_path), SelectionParams(batch_size=2)
    )
    requests_df = log_df.filter("endpoint = 'references'").select(
        "run_id", "request_no", "ids"
    )
    assert_rows(
        requests_df,
        [(1, request_no, [paper_id]) for request_no, paper_id in enumerate("baacc")],
    )


def test_closing_generator_early_cleans_up_materialized_batches(spark, tmp_path):
    hits_df = make_hits_df(spark, tmp_path, [(1, 1, None, "a")])
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    initial_entries = set(shared_dir.iterdir())
    with closing(
        run_request_batches(
            hits_df, Service(refuse_bad_ids, Pace(connections=1)), str(tmp_path)
        )
    ) as waves:
        assert next(waves) == "paper"
    assert set(shared_dir.iterdir()) <= initial_entries
