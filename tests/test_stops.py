"""Tests for failure recovery and service load in lookups, downloads and conversions.

Services, responses and failures are simulated. No test accesses the network.
"""

import os
import time
from collections import Counter, defaultdict
from contextlib import closing
from functools import partial
from http.client import IncompleteRead
from itertools import islice
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter

from citeloom.errors import InputError
from citeloom.jobs.convert import TeiStore, run_conversion
from citeloom.jobs.download import PdfStore, run_downloads
from citeloom.jobs.lookup import MetadataService, fetch_metadata
from citeloom.jobs.requests import read_call_log, run_request_batches, run_requests
from citeloom.operators import fetching
from citeloom.operators.batches import Pace
from citeloom.operators.calls import ServiceCall, ServiceResponse, Service
from citeloom.operators.conversion import remote_converter
from citeloom.operators.fetching import Fetcher, Network, FetchRequest, FetchResponse
from citeloom.operators.lookups import remote_lookup
from citeloom.operators.responses import FetchRule
from citeloom.params import SelectionParams
from citeloom.plans.downloads.queries import resume_downloads
from citeloom.plans.metadata.queries import lookup_retry_report
from citeloom.plans.selection.queries import gate_enrichment
from citeloom.sources import schemas
from citeloom.sources.datasets import DatasetStore
from citeloom.sources.http import HttpClient
from citeloom.sources.tables import load_table
from tests.odd_rows import PDF, at
from tests.support import (
    assert_rows,
    make_df,
    read_json,
    to_sorted_tuples,
    write_tables,
)
from tests.test_remote import note, make_stub_client

PARAMS = SelectionParams(batch_size=2, attempt_limit=2, retry_wait=0.25)


def answer(call: ServiceCall, key: str) -> dict:
    return {
        "paper": {
            "paperId": key,
            "citationCount": 7,
            "authors": [{"authorId": f"of-{key}"}],
        },
        "author": {"authorId": key, "hIndex": 3},
        "references": {"data": [{"year": 2001}]},
    }[call.endpoint]


def moody(folder: Path, call: ServiceCall) -> ServiceResponse:
    """Rate-limit run 1's first paper batch, and time out run 2's author calls until the `mended` marker exists."""
    note(folder / "calls", "/".join(map(str, call[:4])))
    if call[:3] == (1, "paper", 0) and call.attempt < 4:
        return ServiceResponse(429)
    if call[:2] == (2, "author") and not (folder / "mended").exists():
        raise TimeoutError("no answer")
    return ServiceResponse(200, [answer(call, key) for key in call.ids])


def test_call_log_matches_calls_across_restarts_and_feeds_selection(spark, tmp_path):
    indexed_hits = enumerate([(1, "a"), (1, "b"), (1, "a"), (2, "c"), (3, None)])
    rows = [
        {"hit_id": i, "run_id": run_id, "search_mode": "BROAD", "paper_id": key}
        for i, (run_id, key) in indexed_hits
    ]
    data_dir = write_tables(tmp_path, hit_rows=rows)
    service = Service(
        partial(moody, tmp_path),
        Pace(connections=2, task_rows=1),
        partial(note, tmp_path / "pauses"),
    )
    job_args = load_table(spark, data_dir, "hit_rows"), service, data_dir, PARAMS

    def assert_log_and_enrichment(log_df, expected_run2_rows: list[tuple]) -> None:
        calls = (tmp_path / "calls").read_text().split()
        assert len(calls) == len(set(calls))
        assert_rows(
            log_df.selectExpr("concat_ws('/', run_id, endpoint, request_no, attempt)"),
            zip(calls),
        )
        assert to_sorted_tuples(
            lookup_retry_report(spark, data_dir).groupBy().sum("calls")
        ) == [(len(calls),)]
        result_df = gate_enrichment(spark, data_dir).select(
            "run_id", "enriched", "_max_cited_year", "mean_author_hindex"
        )
        assert_rows(
            result_df.distinct(),
            [(1, True, 2001, 3.0), *expected_run2_rows, (3, True, None, None)],
        )
        assert load_table(spark, data_dir, "paper_records").count() == 3

    for num_waves, endpoints in [(1, ["paper"]), (2, ["paper", "author"])]:
        with closing(run_request_batches(*job_args)) as committed_waves:
            assert list(islice(committed_waves, num_waves)) == endpoints
    assert read_call_log(spark, data_dir).filter("answers IS NOT NULL").count() == 4
    log_df = run_requests(*job_args)
    assert_log_and_enrichment(log_df, [(2, False, None, None)])
    assert to_sorted_tuples(
        log_df.filter("run_id = 2").select(
            "endpoint", "attempt", "outcome", "error_text"
        )
    ) == [
        ("author", 1, "retry", "TimeoutError: no answer"),
        ("author", 2, "failed", "TimeoutError: no answer"),
        ("paper", 1, "ok", None),
    ]
    assert (tmp_path / "pauses").read_text().split() == ["0.25"] * 4

    (tmp_path / "mended").touch()
    assert_log_and_enrichment(
        run_requests(*job_args, retry_failed=True), [(2, True, 2001, 3.0)]
    )


def test_run_resumes_after_removing_hits_of_failed_request(spark, tmp_path):
    def send(call: ServiceCall) -> ServiceResponse:
        return (
            ServiceResponse(400)
            if "bad" in call.ids
            else ServiceResponse(200, [answer(call, key) for key in call.ids])
        )

    rows = [
        {"hit_id": i, "run_id": 1, "paper_id": key}
        for i, key in enumerate(["a", "b", "bad"])
    ]
    for hits in (rows, rows[:2]):
        log_df = run_requests(
            make_df(spark, schemas.HIT_ROWS, hits), Service(send), str(tmp_path), PARAMS
        )
    expected_counts = [
        ("author", "ok", 1),
        ("paper", "failed", 1),
        ("paper", "ok", 1),
        ("references", "ok", 2),
    ]
    assert (
        to_sorted_tuples(log_df.groupBy("endpoint", "outcome").count())
        == expected_counts
    )


def test_interrupted_dataset_commit_preserves_previous_revision(
    spark, tmp_path, monkeypatch
):
    def interrupt_commit(writer: DataFrameWriter, path: str) -> None:
        writer.save(path, "parquet")
        for uncommitted in (Path(path, "_SUCCESS"), max(Path(path).glob("part-*"))):
            uncommitted.unlink()
        raise KeyboardInterrupt

    def make_revision(title: str):
        return spark.range(1, 5, numPartitions=2).selectExpr(
            "7L AS run_id", "id AS _prov_csv_row", f"'{title}' title"
        )

    store = DatasetStore(spark, str(tmp_path))
    store.replace_runs(make_revision("first"))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DataFrameWriter, "parquet", interrupt_commit)
        store.replace_runs(make_revision("stopped"))
    assert to_sorted_tuples(store.read_run(7).groupBy("title").count()) == [
        ("first", 4)
    ]
    store.replace_runs(make_revision("rerun"))
    assert to_sorted_tuples(store.read_run(7).groupBy("title").count()) == [
        ("rerun", 4)
    ]


def test_task_crash_preserves_calls_completed_by_other_tasks(spark, tmp_path):
    def send(call: ServiceCall) -> ServiceResponse:
        if call.request_no == 1 and not (tmp_path / "restarted").exists():
            deadline = time.monotonic() + 30
            while (
                len(list(tmp_path.glob("lookup_calls.parquet/part-*"))) < 2
                and time.monotonic() < deadline
            ):
                time.sleep(0.05)
            os._exit(1)
        note(tmp_path / "calls", call.request_no)
        return ServiceResponse(404)

    hits_df = make_df(
        spark,
        schemas.HIT_ROWS,
        [{"hit_id": i, "run_id": 1, "paper_id": "p"} for i in range(4)],
    )
    job_args = hits_df, Service(send, Pace(connections=2)), str(tmp_path), PARAMS
    with pytest.raises(Exception, match="worker exited"):
        run_requests(*job_args)
    (tmp_path / "restarted").touch()
    assert to_sorted_tuples(
        run_requests(*job_args).select("request_no", "outcome")
    ) == [(0, "failed"), (1, "failed")]
    assert (tmp_path / "calls").read_text().split() == ["0", "1"]


def test_lookup_retries_only_failed_batch_after_crash(spark, tmp_path):
    def fetch_papers(ids: list[str]) -> list[dict]:
        if (
            len((tmp_path / "calls").read_text().split()) == 4
            and not (tmp_path / "restarted").exists()
        ):
            os._exit(1)
        note(tmp_path / "calls", ",".join(ids))
        return [{"paperId": key} for key in ids]

    service = MetadataService(
        remote_lookup(
            fetch_papers,
            schemas.SERVICE_PAPER,
            schemas.PAPER_FIELDS,
            connections=1,
            batches_per_task=1,
        ),
        remote_lookup(list, schemas.SERVICE_AUTHOR, schemas.AUTHOR_FIELDS),
        remote_lookup(
            lambda ids: [None] * len(ids),
            schemas.SERVICE_REFERENCES,
            schemas.REFERENCE_FIELDS,
        ),
    )
    hits_df = make_df(spark, "paper_id STRING", zip("abcdefghij"))
    (tmp_path / "calls").touch()
    with pytest.raises(Exception, match="worker exited"):
        fetch_metadata(hits_df, service, str(tmp_path), PARAMS)
    assert len(read_json(tmp_path / "answers/paper.jsonl")) == 8
    (tmp_path / "restarted").touch()
    assert ("paper", 10, 10, 0) in to_sorted_tuples(
        fetch_metadata(hits_df, service, str(tmp_path), PARAMS)
    )
    assert len((tmp_path / "calls").read_text().split()) == 5
    assert_rows(
        load_table(spark, str(tmp_path), "paper_records").select("paper_id"), hits_df
    )


def test_truncated_response_is_retried_without_failing_other_requests():
    stub_client, _ = make_stub_client(
        (200, b"{}"), (200, b"[null]"), (200, b'{"data": []}'), (502, b"<html>")
    )
    attempts = []

    def opener(request, timeout):
        if request.full_url.endswith("cut"):
            attempts.append(request)
            raise IncompleteRead(b"{")
        return stub_client.opener(request, timeout)

    client = HttpClient(wait=0, tries=3, opener=opener)
    url_template = "http://a.example/{id}"
    truncated_result, complete_result = client.get_each(url_template, ["cut", "whole"])
    assert (type(truncated_result), complete_result, len(attempts)) == (
        ConnectionError,
        {},
        3,
    )
    urls = {"paper": "http://a.example/", "references": url_template}
    endpoints = ("paper", "references", "paper")
    responses = [
        client.ask(urls, ServiceCall(1, endpoint, 0, 1, ["p1"]))
        for endpoint in endpoints
    ]
    assert responses == [
        ServiceResponse(200, [None]),
        ServiceResponse(200, [{"data": []}]),
        ServiceResponse(502),
    ]


def test_hot_host_downloads_respect_concurrency_and_task_size_limits(spark, tmp_path):
    def fetch(request: FetchRequest) -> FetchResponse:
        task_context = TaskContext.get()
        note(
            tmp_path / "calls",
            f"{task_context.stageId()} {task_context.partitionId()} {request.url}",
        )
        return FetchResponse(404 if request.url.endswith("gone") else 200, None, PDF)

    hot_urls = ["https://hot.example", "http://HOT.example:80"]
    urls = [
        f"{hot_urls[i % 2]}/{i}" if i % 10 else f"https://host{i}.example/"
        for i in range(200)
    ]
    rows = [(i, f"p{i}", url, None) for i, url in enumerate(urls)]
    rows += [
        (200 + i, "p", url, "Shared")
        for i, url in enumerate([f"{hot_urls[0]}/gone", "http://b.example", *hot_urls])
    ]
    network = Network(
        [Fetcher(fetch, FetchRule(statuses=[200]))],
        connections=8,
        per_host=3,
        task_rows=10,
    )
    store = PdfStore(spark, str(tmp_path / "store"))
    run = run_downloads(
        make_df(spark, schemas.MANIFEST_ROWS, rows), store, str(tmp_path), network
    )
    assert to_sorted_tuples(run.outcomes.groupBy("outcome").count()) == [
        ("failed", 1),
        ("fetched", 201),
        ("skipped", 2),
    ]

    calls = [line.split() for line in (tmp_path / "calls").read_text().splitlines()]
    hot_tasks_by_stage = defaultdict(set)
    for stage_id, partition_id, url in calls:
        if "hot." in url.lower():
            hot_tasks_by_stage[stage_id].add(partition_id)
    assert len(calls) == 202
    assert (
        max(map(len, hot_tasks_by_stage.values())) == 3 and len(hot_tasks_by_stage) <= 7
    )
    assert (
        max(
            Counter(
                (stage_id, partition_id) for stage_id, partition_id, _ in calls
            ).values()
        )
        == 10
    )


def test_downloads_respect_per_host_quotas(spark, tmp_path):
    def fetch(request: FetchRequest) -> FetchResponse:
        task_context = TaskContext.get()
        note(
            tmp_path / "calls",
            f"{request.origin} {task_context.stageId()} {task_context.partitionId()}",
        )
        return FetchResponse(200, None, PDF)

    hosts = ["archive"] * 160 + ["other"] * 20 + ["strict"] * 20
    rows = [
        (i, f"p{i}", f"https://{host}.example/{i}", None)
        for i, host in enumerate(hosts)
    ]
    quotas = {"Archive.example": 6, "strict.example": 1, "absent.example": 1}
    network = Network([Fetcher(fetch)], connections=8, task_rows=10, host_quotas=quotas)
    store = PdfStore(spark, str(tmp_path / "store"))
    run_downloads(
        make_df(spark, schemas.MANIFEST_ROWS, rows), store, str(tmp_path), network
    )

    calls = (tmp_path / "calls").read_text().splitlines()
    max_concurrency = Counter()
    for (origin, _), num_tasks in Counter(
        tuple(call.split()[:2]) for call in set(calls)
    ).items():
        max_concurrency[origin] = max(max_concurrency[origin], num_tasks)
    assert len(calls) == store.read().count() == len(rows)
    assert max_concurrency == {
        "https://archive.example": 6,
        "https://other.example": 1,
        "https://strict.example": 1,
    }
    with pytest.raises(InputError, match="at least one"):
        Network([], host_quotas={"strict.example": 0})


def test_unlogged_attempts_are_backfilled_on_restart(spark, tmp_path, monkeypatch):
    def fetch(request: FetchRequest) -> FetchResponse:
        note(tmp_path / "calls", request.url)
        return FetchResponse(payload=PDF if int(request.url) % 2 else None)

    def raise_interrupt(_attempts):
        raise KeyboardInterrupt

    manifest_df = make_df(
        spark, schemas.MANIFEST_ROWS, [(i, f"p{i}", str(i), None) for i in range(6)]
    )
    job_args = (
        manifest_df,
        PdfStore(spark, str(tmp_path / "store")),
        str(tmp_path),
        Network([Fetcher(fetch)], 1, task_rows=4),
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(fetching, "attempt_log", raise_interrupt)
        run_downloads(*job_args)
    for expected_total_calls in (8, 11):
        run_downloads(*job_args)
        calls = (tmp_path / "calls").read_text().split()
        assert len(calls) == expected_total_calls
        assert_rows(
            spark.read.parquet(str(tmp_path / "attempts")).select("url"), zip(calls)
        )


def test_resumed_run_logs_success_for_every_fetched_file(spark, data_dir, tmp_path):
    fetched_count = (
        resume_downloads(spark, data_dir, str(tmp_path))
        .filter("source = 'fetched'")
        .count()
    )
    assert (
        spark.read.parquet(str(tmp_path / "reports/attempts"))
        .filter("succeeded")
        .count()
        == fetched_count
        > 0
    )


def make_pdfs_df(spark, **suffixes: bytes):
    return make_df(
        spark,
        schemas.STORED_PDFS,
        [(f"{name}.pdf", at(0), PDF + suffix) for name, suffix in suffixes.items()],
    )


def test_conversion_does_not_resend_pdfs_after_crash(spark, tmp_path):
    def convert(pdfs: list[bytes]) -> list[bytes]:
        if (
            len((tmp_path / "calls").read_text().splitlines()) == 2
            and not (tmp_path / "restarted").exists()
        ):
            os._exit(1)
        suffixes = [pdf.removeprefix(PDF) for pdf in pdfs]
        note(tmp_path / "calls", b" ".join(suffixes).decode())
        return suffixes

    suffixes = {
        f"{prefix}{i}": b"%d" % i for i in range(8) for prefix in ("first", "second")
    }
    job_args = (
        make_pdfs_df(spark, **suffixes),
        remote_converter(convert, batch_size=2, connections=1),
        str(tmp_path),
    )
    store = TeiStore(spark, str(tmp_path))
    (tmp_path / "calls").touch()
    with pytest.raises(Exception, match="worker exited"):
        run_conversion(*job_args)
    assert store.read().count() == len((tmp_path / "calls").read_text().split()) > 0
    (tmp_path / "restarted").touch()
    assert to_sorted_tuples(
        run_conversion(*job_args).groupBy("tei_bytes", "error_text").count()
    ) == [(1, None, 16)]
    assert sorted((tmp_path / "calls").read_text().split()) == list("01234567")
    assert_rows(
        store.read().select("file_path", "payload"),
        [(f"{name}.tei.xml", suffix) for name, suffix in suffixes.items()],
    )


def test_conversion_deduplicates_pdfs_by_content_across_runs(spark, tmp_path):
    def convert(pdfs: list[bytes]) -> list[bytes]:
        note(tmp_path / "calls", len(pdfs))
        return [pdf.removeprefix(PDF) for pdf in pdfs]

    for name in ("preprint", "renamed"):
        report_df = run_conversion(
            make_pdfs_df(spark, **{name: b"text"}),
            remote_converter(convert),
            str(tmp_path),
        )
        assert to_sorted_tuples(report_df) == [
            (f"{name}.pdf", "converted", f"{name}.tei.xml", 4, None)
        ]
    assert (tmp_path / "calls").read_text().split() == ["1"]


def test_pdf_import_is_resumable_idempotent_and_readable_as_parquet(spark, tmp_path):
    store = PdfStore(spark, str(tmp_path))
    pdfs_df = make_pdfs_df(spark, a=b"1", b=b"2")
    for batch_df in (pdfs_df.filter("file_name = 'a.pdf'"), pdfs_df, pdfs_df):
        store.adopt(batch_df)
    for stored_df in (store.read(), spark.read.parquet(str(tmp_path))):
        assert_rows(
            stored_df.select("file_name", "payload"), pdfs_df.drop("modified_at")
        )
