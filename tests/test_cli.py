"""End-to-end CLI tests, from raw files through the pipeline stages."""

import json

from citeloom import cli
from citeloom.operators.calls import ServiceResponse
from citeloom.operators.fetching import FetchResponse
from citeloom.plans.catalog import discover_queries
from tests.odd_rows import PDF, page, tei
from tests.support import read_csv, read_json, read_rows, to_sorted_tuples, write_files


class FakeClient:
    """Fake HTTP client that returns synthetic responses for all remote services."""

    def __init__(self, **_options) -> None:
        pass

    def post_ids(self, url, ids):
        paper = {
            "openAccessPdf": {"url": "https://a.example/x"},
            "authors": [{"authorId": "a"}],
        }
        return [
            (
                {"paperId": key, **paper}
                if url == "papers"
                else {"authorId": key, "hIndex": 4}
            )
            for key in ids
        ]

    def get_each(self, _url, ids):
        return [{"data": [{"year": 2019}, {"year": 2031}]} for _ in ids]

    def ask(self, urls, call):
        handler = self.get_each if call.endpoint == "references" else self.post_ids
        return ServiceResponse(200, handler(urls[call.endpoint], call.ids))

    def fetch(self, _request):
        return FetchResponse(200, None, PDF)

    def convert(self, _url, pdfs):
        return [tei("<p>Full text [3].</p>") for _ in pdfs]


def test_pipeline_runs_from_landed_pages_to_text_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "HttpClient", FakeClient)
    hit = {"paperId": "p1", "title": "[A] title", "publicationDate": "2024-01-02"}
    files = {
        "searches/broad.json": json.dumps({"mode": "BROAD", "query": "a"}),
        "pages/broad-bulk-p01.json": page(hit),
    }
    folder = write_files(tmp_path, files)
    commands = [
        ["follow", folder, folder, "--quiet-seconds", "0"],
        ["collect", folder, folder],
        [
            "lookup",
            folder,
            "--paper-url",
            "papers",
            "--author-url",
            "authors",
            "--references-url",
            "{id}",
        ],
        ["select", folder, folder, "--export", "csv"],
        [
            "download",
            f"{folder}/manifest.csv",
            folder,
            "--as-files",
            "--quota",
            "a.example=1",
        ],
        ["convert", "converter", folder],
        ["parse", folder, "--remove-citations", "--as-files"],
    ]
    assert [cli.main(command) for command in commands] == [0] * len(commands)
    assert to_sorted_tuples(
        spark.read.parquet(f"{folder}/live/hits/table").select("paperId")
    ) == [("p1",)]
    sheet_row = dict(zip(*read_csv(tmp_path / "sheet/run_id=0")))
    assert (
        sheet_row["paperId"],
        sheet_row["_max_cited_year"],
        sheet_row["mean_author_hindex"],
    ) == ("p1", "2019", "4.0")
    assert [len(row) for row in read_csv(tmp_path / "export/run_id=0")] == [23, 23]
    assert (tmp_path / "pdfs/_A__title.pdf").read_bytes() == PDF
    assert (tmp_path / "txt/_A__title.txt").read_text() == "Full text ."
    assert to_sorted_tuples(
        discover_queries()["gate_enrichment"](spark, folder).select(
            "paperId", "enriched"
        )
    ) == [("p1", True)]


def test_both_lookup_modes_read_batch_size_from_params_file(tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "HttpClient", FakeClient)
    folder = write_files(
        tmp_path,
        {"hits/broad.csv": "paperId\np1\np2\np3", "params.json": '{"batch_size": 2}'},
    )
    url_args = [
        "--paper-url",
        "papers",
        "--author-url",
        "authors",
        "--references-url",
        "{id}",
    ]
    for mode_args in (["--missing-only"], []):
        assert (
            cli.main(
                [
                    "lookup",
                    folder,
                    *url_args,
                    "--params",
                    f"{folder}/params.json",
                    *mode_args,
                ]
            )
            == 0
        )
    assert sorted(
        row["batch_no"] for row in read_json(tmp_path / "answers/paper.jsonl")
    ) == [0, 0, 1]
    assert sorted(
        row["id_count"]
        for row in read_rows(folder, "lookup_calls")
        if row["endpoint"] == "paper"
    ) == [1, 2]


def test_named_queries_are_listed_and_run(spark, odd_folder, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
    assert (
        cli.main(
            ["query", "mode_overlap", odd_folder, "--save", str(tmp_path / "result")]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 4


def test_missing_input_prints_error_and_returns_exit_code_2(tmp_path, capsys):
    assert cli.main(["parse", str(tmp_path / "out"), str(tmp_path)]) == 2
    assert "No input files" in capsys.readouterr().err
