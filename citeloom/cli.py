"""The command line: one subcommand per stage, and any named query."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from functools import partial
from itertools import islice
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from citeloom.errors import InputError
from citeloom.jobs import selection
from citeloom.jobs.collect import run_collection
from citeloom.jobs.convert import TeiStore, run_conversion
from citeloom.jobs.download import PdfStore, run_downloads
from citeloom.jobs.follow import MIN_FILE_AGE_SECONDS, poll_new_pages
from citeloom.jobs.lookup import MetadataService, fetch_metadata
from citeloom.jobs.parse import run_extraction
from citeloom.jobs.requests import run_requests
from citeloom.jobs.review import run_review
from citeloom.operators.batches import Pace
from citeloom.operators.calls import Service
from citeloom.operators.conversion import remote_converter
from citeloom.operators.fetching import Fetcher, Network
from citeloom.operators.lookups import remote_lookup
from citeloom.operators.responses import DEFAULT_RULES
from citeloom.operators.skew import first_per_group
from citeloom.operators.tei.discovery import ROOT_FOLDER
from citeloom.params import DEFAULT_PARAMS, SelectionParams
from citeloom.plans.catalog import discover_queries
from citeloom.session import build_session
from citeloom.sources.datasets import export_datasets
from citeloom.sources.files import scan_pdf_folder
from citeloom.sources.folders import export_files
from citeloom.sources.http import HttpClient
from citeloom.sources.metadata import ENDPOINTS
from citeloom.sources.tables import load_table

EXIT_CODE_INVALID_INPUT = 2

_CommandHandler = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, query in sorted(discover_queries().items()):
            print(f"{name}: {_get_docstring_summary(query)}")
        return 0
    try:
        options.command(build_session(options.master), options)
    except InputError as error:
        print(error, file=sys.stderr)
        return EXIT_CODE_INVALID_INPUT
    return 0


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query and show the result, or save it as Parquet."""
    result = discover_queries()[options.name](spark, options.data_dir)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=40)


def _collect(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn landed result pages into merged JSON, hit CSVs and ledgers."""
    pages, searches = (
        load_table(spark, options.data_dir, name)
        for name in ("search_pages", "saved_searches")
    )
    folders = (f"{options.output_dir}/{name}" for name in ("raw", "hits", "logs"))
    run_collection(pages, searches, *folders).drop("mode_ledgers").show(truncate=40)


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add the hits of the pages that have landed since the last call, and show how far each harvest has come."""
    folder = f"{options.output_dir}/live"
    states = poll_new_pages(
        spark, options.data_dir, folder, options.every or 0, options.quiet_seconds
    )
    for state in islice(states, 1 if options.every is None else None):
        state.progress.show()


def _lookup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch each run's papers, authors and cited works into the data folder, and log every call."""
    params = _load_selection_params(options)
    hits = load_table(spark, options.data_dir, "hit_rows")
    client = HttpClient(timeout=params.timeout, wait=params.retry_wait)
    urls = dict(
        zip(ENDPOINTS, (options.paper_url, options.author_url, options.references_url))
    )
    if options.missing_only:
        asks = map(
            partial, (client.post_ids, client.post_ids, client.get_each), urls.values()
        )
        lookups = (
            remote_lookup(ask, *spec[1:], options.connections)
            for ask, spec in zip(asks, ENDPOINTS.values())
        )
        fetch_metadata(hits, MetadataService(*lookups), options.data_dir, params).show()
    else:
        service = Service(partial(client.ask, urls), Pace(options.connections))
        log = run_requests(
            hits, service, options.data_dir, params, options.retry_failed
        )
        log.groupBy("endpoint", "outcome").count().show()


def _select(spark: SparkSession, options: argparse.Namespace) -> None:
    """Enrich the hits and write datasets, screening sheets and a manifest of the best papers."""
    params = _load_selection_params(options)
    dataset = selection.run_selection(
        spark, options.data_dir, options.output_dir, params
    )
    if options.export:
        export_datasets(dataset, f"{options.output_dir}/export", options.export)
    selection.write_screening_sheets(dataset, options.output_dir)
    selection.write_shortlist_manifest(
        spark, options.data_dir, options.output_dir, params
    ).show(truncate=40)


def _download(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch the PDFs that a manifest lists and the store lacks."""
    quick = HttpClient(timeout=2)
    patient = HttpClient(timeout=30)
    fetchers = list(map(Fetcher, (quick.fetch, patient.fetch), DEFAULT_RULES))
    network = Network(
        fetchers,
        options.connections,
        per_host=options.per_host,
        host_quotas=dict(options.quota),
    )
    existing = scan_pdf_folder(spark, options.existing) if options.existing else None
    store = PdfStore(spark, f"{options.output_dir}/store", existing)
    downloads = run_downloads(
        options.manifest,
        store,
        f"{options.output_dir}/reports",
        network,
        options.instalments,
    )
    downloads.outcomes.groupBy("outcome").count().show()
    if options.as_files:
        export_files(store.read(), f"{options.output_dir}/pdfs").groupBy(
            "error_text"
        ).count().show(truncate=False)


def _convert(spark: SparkSession, options: argparse.Namespace) -> None:
    """Convert the PDFs in the store of an output folder to TEI."""
    pdfs = PdfStore(spark, f"{options.output_dir}/store").read()
    call = partial(HttpClient(timeout=300, wait=7).convert, options.url)
    converter = remote_converter(call, connections=options.connections)
    report = run_conversion(pdfs, converter, options.output_dir, options.instalments)
    report.groupBy("status").count().show()


def _parse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Extract clean text from TEI files, globs or folders; without any, from what convert has stored."""
    texts = run_extraction(
        spark,
        options.inputs or [ROOT_FOLDER],
        options.output_dir,
        recursive=options.recursive or not options.inputs,
        include_captions=options.include_captions,
        keep_references=options.keep_references,
        remove_citations=options.remove_citations,
        fallback=not options.no_fallback,
        recover=options.recover,
        archive=None if options.inputs else TeiStore(spark, options.output_dir).read(),
    )
    texts.groupBy("status").count().show()
    if options.as_files:
        good = first_per_group(
            texts.filter(F.col("text").isNotNull()),
            ["file_name"],
            [F.desc("file_path")],
        )
        files = good.withColumn("payload", F.encode("text", "utf-8"))
        export_files(files, f"{options.output_dir}/txt").groupBy(
            "error_text"
        ).count().show(truncate=False)


def _review(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run all four stages on recorded inputs and show each run's funnel."""
    run_review(spark, options.data_dir, options.output_dir).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="citeloom", description="Literature reviews on Spark."
    )
    parser.add_argument("--master", help="Spark master URL")
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )

    def add(
        command: _CommandHandler, *positionals: str, flags: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__.lstrip("_"),
            help=_get_docstring_summary(command),
            description=_get_docstring_summary(command),
        )
        sub.set_defaults(command=command)
        for name in positionals:
            sub.add_argument(name)
        for flag in flags:
            sub.add_argument(flag, action="store_true")
        return sub

    query = add(_query)
    query.add_argument("name", choices=sorted(discover_queries()), metavar="name")
    query.add_argument("data_dir")
    query.add_argument("--save", help="new folder for the whole result")

    add(_collect, "data_dir", "output_dir")

    follow = add(_follow, "data_dir", "output_dir")
    follow.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="look again this often, until stopped",
    )
    follow.add_argument(
        "--quiet-seconds",
        type=float,
        default=MIN_FILE_AGE_SECONDS,
        help="age at which a page is complete",
    )

    lookup = add(_lookup, "data_dir")
    select = add(_select, "data_dir", "output_dir")
    for stage in (lookup, select):
        stage.add_argument("--params", type=Path, help="JSON parameter file")
    lookup.add_argument("--paper-url", required=True, help="batch endpoint for papers")
    lookup.add_argument(
        "--author-url", required=True, help="batch endpoint for authors"
    )
    lookup.add_argument(
        "--references-url",
        required=True,
        help="endpoint for one paper's cited works, with {id}",
    )
    lookup.add_argument("--connections", type=int, default=8, help="requests at a time")
    lookup.add_argument(
        "--retry-failed",
        action="store_true",
        help="try the requests again that failed before",
    )
    lookup.add_argument(
        "--missing-only",
        action="store_true",
        help="ask once for each unknown id; no call log",
    )
    select.add_argument(
        "--export",
        choices=["csv", "parquet"],
        help="also write each run's dataset on its own",
    )

    download = add(_download, "manifest", "output_dir", flags=["--as-files"])
    download.add_argument("--existing", help="folder of PDFs that need no download")
    download.add_argument(
        "--per-host", type=int, default=2, help="requests to one host at a time"
    )
    download.add_argument(
        "--quota",
        type=_quota,
        action="append",
        default=[],
        help="HOST=N, in place of --per-host",
    )
    for remote in (download, add(_convert, "url", "output_dir")):
        remote.add_argument(
            "--connections", type=int, default=8, help="requests at a time"
        )
        remote.add_argument(
            "--instalments",
            type=int,
            default=1,
            help="parts to store one after the other",
        )

    extras = [
        "--include-captions",
        "--keep-references",
        "--remove-citations",
        "--no-fallback",
        "--recover",
    ]
    add(
        _parse, "output_dir", flags=["--recursive", *extras, "--as-files"]
    ).add_argument("inputs", nargs="*")

    add(_review, "data_dir", "output_dir")
    return parser


def _load_selection_params(options: argparse.Namespace) -> SelectionParams:
    return (
        SelectionParams.from_json(options.params.read_text("utf-8"))
        if options.params
        else DEFAULT_PARAMS
    )


def _quota(text: str) -> tuple[str, int]:
    host, requests = text.split("=")
    return host, int(requests)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
