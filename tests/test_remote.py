"""Test downloads, lookups and conversions with injected stubs. No test accesses the network."""

import hashlib
import json
import re
from email.message import Message
from functools import partial
from io import BytesIO
from pathlib import Path
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest
from pyspark import TaskContext

from citeloom.jobs.convert import TeiStore, run_conversion
from citeloom.jobs.download import PdfStore, run_downloads
from citeloom.jobs.lookup import (
    MetadataService,
    fetch_metadata,
    get_reference_store,
    run_lookups,
)
from citeloom.operators.conversion import remote_converter
from citeloom.operators.fetching import (
    Fetcher,
    Network,
    RecordedNetwork,
    FetchRequest,
    FetchResponse,
    resolve_task_outcomes,
)
from citeloom.operators.hits import paper_id_batches
from citeloom.operators.lookups import remote_lookup
from citeloom.operators.responses import DEFAULT_RULES
from citeloom.plans.fulltext.queries import convert_pdfs_to_tei
from citeloom.plans.metadata.queries import (
    author_hindex_stats,
    lookup_paper_batches,
    lookup_reference_lists,
    scan_reference_edges,
)
from citeloom.sources import schemas
from citeloom.sources.http import HttpClient
from citeloom.sources.tables import load_table
from tests.odd_rows import HTML, PDF, at, tei
from tests.support import (
    assert_rows,
    make_df,
    read_csv,
    read_json,
    read_lines,
    to_sorted_tuples,
    write_files,
)

URL = "http://example.com/doc.pdf"


def note(log: Path, line: object) -> None:
    with log.open("a") as stream:
        stream.write(f"{line}\n")


def unavailable(_request: FetchRequest) -> FetchResponse:
    return FetchResponse(503, "text/html", HTML)


def silent(_request: FetchRequest) -> None:
    return None


def good(_request: FetchRequest) -> FetchResponse:
    return FetchResponse(200, "application/pdf", PDF)


def broken(_request: FetchRequest) -> FetchResponse:
    raise TimeoutError("no answer")


def download(
    spark, output_dir: Path, *fetchers, rows=((0, "paper-1", URL, None),), instalments=1
):
    store = PdfStore(spark, str(output_dir / "store"))
    network = Network(list(map(Fetcher, fetchers, DEFAULT_RULES)), 2)
    manifest_df = make_df(spark, schemas.MANIFEST_ROWS, rows)
    return (
        run_downloads(manifest_df, store, str(output_dir), network, instalments),
        store,
    )


@pytest.mark.parametrize("status", [503, 429])
def test_download_retries_transient_http_errors(spark, tmp_path, status):
    def fail_first_attempt(request: FetchRequest) -> FetchResponse:
        assert (request.origin, request.referer) == (
            "http://example.com",
            "http://example.com/",
        )
        return (
            FetchResponse(status, "text/html", HTML)
            if request.attempt == 1
            else good(request)
        )

    run, _ = download(spark, tmp_path, fail_first_attempt, broken, broken)
    assert to_sorted_tuples(
        run.attempts.select("attempt", "http_status", "succeeded")
    ) == [(1, status, False), (2, 200, True)]


def test_download_falls_back_to_second_fetcher_and_skips_third(spark, tmp_path):
    run, store = download(spark, tmp_path, unavailable, good, broken)
    assert to_sorted_tuples(run.attempts.select("fetcher", "attempt")) == [
        (1, 1),
        (1, 2),
        (1, 3),
        (1, 4),
        (2, 1),
    ]
    assert to_sorted_tuples(store.read()) == [("paper-1.pdf", "paper-1", len(PDF), PDF)]


def test_failures_are_reported_until_a_later_run_succeeds(spark, tmp_path):
    run, store = download(spark, tmp_path, unavailable, broken, silent)
    header = ["paperId", "url", "reason"]
    assert store.read().isEmpty()
    failure = ["paper-1", URL, f"download failed (all retries) for {URL}"]
    assert read_csv(tmp_path / "failures_summary.csv") == [header, failure]
    assert read_lines(tmp_path / "failures_ids.txt") == ["paper-1"]
    no_response_df = run.attempts.filter("NOT answered").select("fetcher", "error_text")
    assert to_sorted_tuples(no_response_df) == [
        (2, "TimeoutError: no answer"),
        (3, None),
    ]
    assert_rows(spark.read.parquet(str(tmp_path / "attempts")), run.attempts)

    download(spark, tmp_path, good)
    assert read_csv(tmp_path / "failures_summary.csv") == [header]
    assert read_lines(tmp_path / "failures_ids.txt") == []


def test_rejected_skipped_and_stored_rows_are_not_fetched(spark, tmp_path):
    def log_and_fetch(request: FetchRequest) -> FetchResponse:
        note(tmp_path / "calls", request.url)
        return good(request)

    rows = [
        (0, "a", "u0", "Same"),
        (1, "b", "u1", "Same"),
        (2, "", "u2", "X"),
        (3, "c", "nan", "Y"),
        (4, "d", "u4", "Z"),
    ]
    for first_occurrence_outcome in ("fetched", "skipped"):
        expected = [
            first_occurrence_outcome,
            "skipped",
            "rejected",
            "rejected",
            first_occurrence_outcome,
        ]
        run, store = download(spark, tmp_path, log_and_fetch, rows=rows, instalments=2)
        assert [
            outcome
            for _, outcome in to_sorted_tuples(
                run.outcomes.select("row_idx", "outcome")
            )
        ] == expected
        assert sorted((tmp_path / "calls").read_text().split()) == ["u0", "u4"]
        assert to_sorted_tuples(store.read().select("file_name", "paper_id")) == [
            ("Same.pdf", "a"),
            ("Z.pdf", "d"),
        ]


def test_skewed_file_name_with_many_failures_is_processed_in_waves(spark, tmp_path):
    def fail_most_urls(request: FetchRequest) -> FetchResponse:
        return (
            FetchResponse(200, None, PDF + request.url.encode())
            if request.url in ("50", "70")
            else unavailable(request)
        )

    rows = [
        (row_idx, "p", str(row_idx), "hot.pdf" if row_idx < 90 else "hopeless.pdf")
        for row_idx in range(100)
    ]
    tasks_df = make_df(
        spark, "row_idx BIGINT, paper_id STRING, url STRING, file_name STRING", rows
    )
    store = PdfStore(spark, str(tmp_path))
    attempts_df = Network([Fetcher(fail_most_urls)], wave_turns=10).fetch(
        tasks_df, store.add
    )
    outcomes_df = resolve_task_outcomes(tasks_df, attempts_df)
    expected = ["failed"] * 50 + ["fetched"] + ["skipped"] * 39 + ["failed"] * 10
    assert_rows(outcomes_df.select("row_idx", "outcome"), enumerate(expected))
    assert to_sorted_tuples(store.read().select("file_name", "payload")) == [
        ("hot.pdf", PDF + b"50")
    ]


def test_attempt_log_matches_actual_calls_for_skewed_file_name(spark, tmp_path):
    def log_and_fetch(request: FetchRequest) -> FetchResponse:
        note(tmp_path / "calls", request.url)
        return good(request) if request.url == "u50" else unavailable(request)

    rows = [(row_idx, "p", f"u{row_idx // 2}", "Same") for row_idx in range(1000)]
    run, _ = download(
        spark, tmp_path, log_and_fetch, log_and_fetch, log_and_fetch, rows=rows
    )
    calls = (tmp_path / "calls").read_text().split()
    assert len(calls) == 601
    assert_rows(run.attempts.select("url"), [(url,) for url in calls])
    assert to_sorted_tuples(run.outcomes.groupBy("outcome").count()) == [
        ("failed", 100),
        ("fetched", 1),
        ("skipped", 899),
    ]


@pytest.mark.parametrize(
    ("fetchers", "reason"),
    [
        (2, f"download failed (all retries) for {URL}"),
        (3, "save_failed_or_invalid_pdf for paper-1.pdf"),
    ],
)
def test_error_page_is_reported_as_invalid_pdf_only_if_fetcher_accepts_any_body(
    spark, tmp_path, fetchers, reason
):
    run, _ = download(
        spark, tmp_path, *[lambda _: FetchResponse(404, "text/html", HTML)] * fetchers
    )
    assert to_sorted_tuples(run.outcomes.select("reason")) == [(reason,)]


@pytest.mark.usefixtures("at_scale")
def test_replay_avoids_payload_shuffles_and_python_udfs(spark, odd_folder, capsys):
    tasks_df = make_df(
        spark,
        "row_idx BIGINT, paper_id STRING, url STRING, file_name STRING",
        [(0, "p", URL, "p.pdf")],
    )
    RecordedNetwork(load_table(spark, odd_folder, "fetch_responses")).replay(
        tasks_df
    ).explain("formatted")
    plan = capsys.readouterr().out
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert shuffle_inputs and not any(
        "payload" in columns for columns in shuffle_inputs
    )
    assert "Arrow" not in plan


def test_failed_batch_is_logged_without_aborting_other_batches(
    spark, odd_folder, tmp_path
):
    def fetch_papers(ids: list[str]) -> list[dict | None]:
        note(tmp_path / "calls", len(ids))
        if "p150" in ids:
            raise ConnectionError("gave up")
        return [
            None if paper_id == "p3" else {"paperId": paper_id, "citationCount": 2}
            for paper_id in ids
        ]

    lookup = remote_lookup(
        fetch_papers, schemas.SERVICE_PAPER, schemas.PAPER_FIELDS, connections=2
    )
    batches_df = paper_id_batches(
        load_table(spark, odd_folder, "hit_rows").filter("run_id = 4"), 100
    )
    responses_df = run_lookups(batches_df, lookup, str(tmp_path / "audit"))
    summary_df = responses_df.groupBy(
        "batch_no", "ok", "error_text", "record.citation_count"
    ).count()
    assert to_sorted_tuples(summary_df) == [
        (0, True, None, 2, 99),
        (0, True, None, None, 1),
        (1, False, "ConnectionError: gave up", None, 100),
        (2, True, None, 2, 5),
    ]
    assert sorted(map(int, (tmp_path / "calls").read_text().split())) == [5, 100, 100]
    assert len(read_json(tmp_path / "audit")) == 205
    assert (
        lookup_paper_batches(spark, odd_folder, lookup=lookup)
        .filter("run_id = 4 AND found")
        .count()
        == 104
    )


def test_metadata_rerun_retries_only_failed_lookups(spark, tmp_path):
    def make_service(authors_available: bool) -> MetadataService:
        def fetch_records(records: dict | None, ids: list[str]) -> list:
            note(tmp_path / "calls", ",".join(ids))
            return [records.get(key) for key in ids]

        papers = {
            "p1": {"paperId": "p1", "authors": [{"authorId": "a"}]},
            "p2": {"paperId": "p2"},
        }
        authors = {"a": {"authorId": "a", "hIndex": 9}} if authors_available else None
        references = {
            "p1": {"data": [{"citedPaper": {"year": 2001}}]},
            "p2": {"data": []},
        }
        return MetadataService(
            remote_lookup(
                partial(fetch_records, papers),
                schemas.SERVICE_PAPER,
                schemas.PAPER_FIELDS,
            ),
            remote_lookup(
                partial(fetch_records, authors),
                schemas.SERVICE_AUTHOR,
                schemas.AUTHOR_FIELDS,
            ),
            remote_lookup(
                partial(fetch_records, references),
                schemas.SERVICE_REFERENCES,
                schemas.REFERENCE_FIELDS,
            ),
        )

    hits_df = make_df(spark, "paper_id STRING", [("p1",), ("p2",), ("p1",), ("",)])
    data_dir = str(tmp_path)
    first_run_summary = to_sorted_tuples(
        fetch_metadata(hits_df, make_service(False), data_dir)
    )
    assert first_run_summary == [
        ("author", 1, 0, 1),
        ("paper", 2, 2, 0),
        ("references", 2, 2, 0),
    ]
    assert to_sorted_tuples(fetch_metadata(hits_df, make_service(True), data_dir)) == [
        ("author", 1, 1, 0)
    ]
    assert (tmp_path / "calls").read_text().split() == ["p1,p2", "a", "p1,p2", "a"]
    assert to_sorted_tuples(author_hindex_stats(spark, data_dir)) == [
        ("p1", 1, 1, "9", 9.0),
        ("p2", 0, 0, None, None),
    ]
    assert to_sorted_tuples(scan_reference_edges(spark, data_dir)) == [
        ("p1", 1, None, 2001)
    ]


def test_records_in_raw_logs_are_imported_and_not_refetched(spark, tmp_path):
    def raise_connection_error(ids: list[str]) -> list:
        note(tmp_path / "calls", ",".join(ids))
        raise ConnectionError("down")

    papers = [
        {"paperId": paper_id, "authors": [{"authorId": f"of-{paper_id}"}]}
        for paper_id in ("p1", "unlisted")
    ]
    files = {
        "papers.jsonl": "\n".join(map(json.dumps, papers)),
        "references/references_p1.json": '{"data": []}',
    }
    service = MetadataService(
        remote_lookup(
            raise_connection_error, schemas.SERVICE_PAPER, schemas.PAPER_FIELDS
        ),
        remote_lookup(
            raise_connection_error, schemas.SERVICE_AUTHOR, schemas.AUTHOR_FIELDS
        ),
        remote_lookup(
            raise_connection_error, schemas.SERVICE_REFERENCES, schemas.REFERENCE_FIELDS
        ),
    )
    fetch_metadata(
        make_df(spark, "paper_id STRING", [("p1",), ("p2",)]),
        service,
        write_files(tmp_path, files),
    )
    assert (tmp_path / "calls").read_text().split() == ["p2", "of-p1", "p2"]
    assert to_sorted_tuples(
        load_table(spark, str(tmp_path), "paper_records").select("paper_id")
    ) == [("p1",), ("unlisted",)]
    assert to_sorted_tuples(
        load_table(spark, str(tmp_path), "reference_lists").select("paper_id")
    ) == [("p1",)]


@pytest.mark.parametrize("connections", [None, 2])
def test_lookup_isolates_failed_id_limits_task_size_and_logs_full_responses(
    spark, tmp_path, connections
):
    def fetch_references(ids: list[str]) -> list:
        note(tmp_path / "tasks", TaskContext.get().taskAttemptId())
        return [
            (
                ValueError("refused")
                if paper_id == "7"
                else {"data": [], "unread": paper_id}
            )
            for paper_id in ids
        ]

    batches_df = make_df(
        spark,
        "batch_no INT, ids ARRAY<STRING>",
        [(n, [str(2 * n), str(2 * n + 1)]) for n in range(12)],
    )
    lookup = remote_lookup(
        fetch_references,
        schemas.SERVICE_REFERENCES,
        schemas.REFERENCE_FIELDS,
        connections,
        batches_per_task=2,
    )
    responses_df = run_lookups(batches_df.coalesce(1), lookup, str(tmp_path / "audit"))
    assert to_sorted_tuples(
        responses_df.filter("NOT ok").select("requested_id", "error_text")
    ) == [("7", "ValueError: refused")]
    ok_rows = [row for row in read_json(tmp_path / "audit") if row["ok"]]
    assert len(ok_rows) == 23 and all(
        json.loads(row["answer"])["unread"] == row["requested_id"] for row in ok_rows
    )
    assert len(set((tmp_path / "tasks").read_text().split())) == 6


def test_failed_lookup_does_not_overwrite_stored_reference_list(
    spark, odd_folder, tmp_path
):
    for response, status in [
        ({"data": [{"year": 2001}], "next": 5}, "found"),
        (OSError("down"), "failed"),
    ]:
        fetch_references = partial(
            lambda stub_response, ids: [stub_response if ids == ["p1"] else None],
            response,
        )
        lookup = remote_lookup(
            fetch_references, schemas.SERVICE_REFERENCES, schemas.REFERENCE_FIELDS
        )
        result_df = lookup_reference_lists(spark, odd_folder, str(tmp_path), lookup)
        assert to_sorted_tuples(
            result_df.filter("status <> 'unknown'")
            .select("paper_id", "status")
            .distinct()
        ) == [("p1", status)]
        stored_df = (
            get_reference_store(spark, str(tmp_path))
            .read()
            .select("paper_id", "answer")
        )
        assert to_sorted_tuples(stored_df) == [
            ("p1", '{"data": [{"year": 2001}], "next": 5}')
        ]


def test_conversion_skips_converted_files_and_isolates_failures(spark, tmp_path):
    def convert_batch(payloads: list[bytes]) -> list[bytes]:
        note(tmp_path / "calls", len(payloads))
        if any(pdf.endswith(b"poison") for pdf in payloads):
            raise RuntimeError("crashed")
        return [tei(f"<p>{len(pdf)}</p>") for pdf in payloads]

    files = {
        "a.pdf": PDF,
        "copy.pdf": PDF,
        "bad.pdf": PDF + b"poison",
        "page.pdf": HTML,
        "empty.pdf": b"",
    }
    pdfs_df = make_df(
        spark,
        schemas.STORED_PDFS,
        [(name, at(0), payload) for name, payload in files.items()],
    )
    failures = [
        ["bad.pdf", "RuntimeError: crashed"],
        ["empty.pdf", "empty file"],
        ["page.pdf", "not a PDF"],
    ]
    for status in ("converted", "skipped"):
        report_df = run_conversion(
            pdfs_df, remote_converter(convert_batch, connections=1), str(tmp_path)
        )
        completed_df = report_df.filter("status <> 'failed'").select(
            "file_path", "status"
        )
        assert to_sorted_tuples(completed_df) == [
            ("a.tei.xml", status),
            ("copy.tei.xml", status),
        ]
        assert sorted(read_csv(tmp_path / "failures.csv")[1:]) == failures
    assert (tmp_path / "calls").read_text().split() == ["2", "1", "1", "1"]
    assert TeiStore(spark, str(tmp_path)).read().count() == 2


def test_chunked_conversion_processes_all_files_in_bounded_batches(spark, tmp_path):
    def convert_batch(payloads: list[bytes]) -> list[bytes]:
        note(tmp_path / "calls", len(payloads))
        return [pdf.removeprefix(PDF) for pdf in payloads]

    pdfs_df = make_df(
        spark,
        schemas.STORED_PDFS,
        [(f"{i}.pdf", at(0), PDF + b"%d" % i) for i in range(20)],
    )
    run_conversion(
        pdfs_df,
        remote_converter(convert_batch, batch_size=3, connections=1),
        str(tmp_path),
        instalments=2,
    )
    store = TeiStore(spark, str(tmp_path))
    load_dirs = list(tmp_path.glob("converted/load=*"))
    assert (len(load_dirs), max((tmp_path / "calls").read_text().split())) == (2, "3")
    assert_rows(
        store.read().select("file_name", "payload"),
        [(f"{n}.pdf", b"%d" % n) for n in range(20)],
    )


def make_stub_client(*responses: tuple[int, bytes]) -> tuple[HttpClient, list]:
    """Return a client that receives the given responses in order, and a list that records its requests."""
    sent_requests, headers = [], Message()
    headers["Content-Type"] = "made/up"

    def opener(request, timeout):
        status, body = responses[len(sent_requests)]
        sent_requests.append(request)
        if status >= 400:
            raise HTTPError(request.full_url, status, "", headers, BytesIO(body))
        return addinfourl(BytesIO(body), headers, request.full_url, status)

    return HttpClient(wait=0, tries=3, opener=opener), sent_requests


def test_http_fetch_returns_error_status_and_rejects_non_http_urls():
    client, sent_requests = make_stub_client((404, HTML))
    request = FetchRequest("http://a.example/x y", "http://a.example", None, 1, 1, None)
    assert client.fetch(request) == FetchResponse(404, "made/up", HTML)
    assert (sent_requests[0].full_url, sent_requests[0].get_header("Origin")) == (
        "http://a.example/x%20y",
        "http://a.example",
    )
    with pytest.raises(ValueError, match="not an HTTP URL"):
        client.fetch(FetchRequest("file:///made/up", None, None, 1, 1, None))


def test_http_client_retries_only_transient_errors_up_to_limit():
    lookup_responses = [
        (429, b""),
        (200, b"[null]"),
        (404, b""),
        (400, b""),
        (200, b"{}"),
    ]
    conversion_responses = [
        (400, b""),
        (503, b""),
        (503, b""),
        (503, b""),
        (200, b"<TEI/>"),
    ]
    client, sent_requests = make_stub_client(*lookup_responses, *conversion_responses)
    assert client.post_ids(URL, ["p1"]) == [None]
    assert json.loads(sent_requests[1].data) == {"ids": ["p1"]}
    not_found, bad_request, found = client.get_each(
        "http://a.example/{id}/cited", ["p/1", "bad", "p2"]
    )
    assert (not_found, str(bad_request)[:8], found) == (None, "HTTP 400", {})
    assert sent_requests[2].full_url == "http://a.example/p%2F1/cited"
    client_error, server_error, converted = client.convert(URL, [PDF] * 3)
    assert (str(client_error)[:8], str(server_error)[:8], converted) == (
        "HTTP 400",
        "HTTP 503",
        b"<TEI/>",
    )
    assert PDF in sent_requests[-1].data
