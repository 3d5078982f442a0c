"""Tests for raw file ingestion, table storage and the shared checkpoint directory."""

import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from citeloom.errors import InputError
from citeloom.plans.collect.queries import mode_ledger
from citeloom.plans.downloads.queries import stored_pdf_digests, validate_manifest
from citeloom.plans.metadata.queries import (
    author_hindex_stats,
    canonical_external_ids,
    scan_reference_edges,
)
from citeloom.plans.selection.queries import load_hit_tables
from citeloom.sources import sinks
from citeloom.sources.files import reference_file_name, scan_manifest
from citeloom.sources.folders import to_absolute_path, export_files
from citeloom.sources.growing import AppendOnlyTable
from citeloom.sources.tables import load_table
from citeloom.workspace import (
    LOOKUP_BYTES_SETTING,
    frees_intermediates,
    materialize,
    materialize_lookup,
    release,
    get_shared_folder,
)
from tests.support import (
    assert_rows,
    get_final_plan,
    make_df,
    settings,
    to_sorted_tuples,
    write_files,
)


def test_hit_files_are_unioned_by_column_name(spark, tmp_path):
    files = {
        "hits/broad.csv": (
            '\N{BYTE ORDER MARK}paperId,mode,publicationTypes,title\r\np1,BROAD,"b, a",NA\r\np2,BROAD,,null\r\n'
        ),
        "hits/precise.csv": (
            'title,year,publication_types,publicationTypes,paperId\n"Say ""hi"",\nagain ",2013.0,"z,y",q,p1\n'
        ),
        "hits/run_id=7/precise.csv": "paperId\np3\n",
        "hits/other.csv": "paperId\nignored\n",
    }
    hits_df = load_hit_tables(spark, write_files(tmp_path, files))
    assert to_sorted_tuples(
        hits_df.select(
            "run_id",
            "_prov_csv_row",
            "mode",
            "paperId",
            "title",
            "year",
            "publication_types",
        )
    ) == [
        (0, 1, "PRECISE", "p1", 'Say "hi",\nagain ', 2013, "z,y"),
        (0, 2, "BROAD", "p1", "NA", None, "a; b"),
        (0, 3, "BROAD", "p2", "null", None, None),
        (7, 1, "PRECISE", "p3", None, None, None),
    ]


def test_values_round_trip_through_multi_part_csv(spark, tmp_path):
    titles = [
        ' a "b", c ',
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        "back\\slash\\",
        '"',
        "é😀",
        "NA",
        "#hash",
        "\t",
    ]
    rows = [(i, title, "u", title) for i, title in enumerate(titles * 3)]
    df = make_df(
        spark,
        "row_idx BIGINT, paperId STRING, open_access_pdf_url STRING, title STRING",
        rows,
    )
    sinks.write_csv(
        df.withColumn("all", F.lit(1)),
        str(tmp_path),
        df.columns,
        per=["all"],
        order=["row_idx"],
    )
    assert len(list(tmp_path.glob("*/part-*"))) > 1
    assert_rows(scan_manifest(spark, str(tmp_path)), rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_embedded_newlines_are_preserved_for_any_line_ending(spark, tmp_path, line_end):
    lines = [
        "paperId,open_access_pdf_url,title",
        'a,"x\r\ny","z\n"',
        "",
        "b,u,",
        "c,short",
        'd,u,""',
        "e,u,last",
    ]
    data_dir = write_files(tmp_path, {"manifest.csv": line_end.join([*lines, ""])})
    expected = [
        ("a", "x\r\ny", "z\n"),
        ("b", "u", None),
        ("c", "short", None),
        ("d", "u", None),
        ("e", "u", "last"),
    ]
    assert to_sorted_tuples(load_table(spark, data_dir, "manifest_rows")) == [
        (i, *row) for i, row in enumerate(expected)
    ]


def test_manifest_headers_are_trimmed_and_title_is_optional(spark, tmp_path):
    data_dir = write_files(
        tmp_path,
        {"manifest.csv": "note, open_access_pdf_url ,paperId \nx,,p0\nx,NA, p1 \n"},
    )
    assert to_sorted_tuples(validate_manifest(spark, data_dir)) == [
        (0, "p0", None, None, "dropped", None),
        (1, "p1", "NA", None, "valid", None),
    ]
    pq.write_table(
        pa.table({" paperId": [7, 8], "open_access_pdf_url ": ["u", None]}),
        tmp_path / "m.parquet",
    )
    assert to_sorted_tuples(scan_manifest(spark, str(tmp_path / "m.parquet"))) == [
        (0, "7", "u", None),
        (1, "8", None, None),
    ]


def test_manifest_allows_many_extra_columns(spark, tmp_path):
    wide_csv = "x," * 200 + "paperId,open_access_pdf_url\n" + "y," * 200 + "p1,u\n"
    data_dir = write_files(tmp_path, {"manifest.csv": wide_csv})
    assert to_sorted_tuples(load_table(spark, data_dir, "manifest_rows")) == [
        (0, "p1", "u", None)
    ]


@pytest.mark.parametrize(
    ("content", "problem"),
    [
        ("paperId,title\np1,t\n", "no column open_access_pdf_url"),
        ("paperId,open_access_pdf_url\np1,\n,u\n", "no row"),
        ("", "no row"),
    ],
)
def test_rejects_invalid_manifests(spark, tmp_path, content, problem):
    with pytest.raises(InputError, match=problem):
        validate_manifest(spark, write_files(tmp_path, {"manifest.csv": content}))


def test_service_logs_are_read_in_line_order(spark, tmp_path):
    paper_authors = [{"authorId": "a"}, {"author": {"authorId": "b"}}]
    papers = [
        {"paperId": "p1", "externalIds": {"old": 1}},
        None,
        {
            "paper": {"paperId": "p1"},
            "year": "soon",
            "externalIds": {"doi": None, "DOI": "x", "n": 2},
            "authors": paper_authors,
        },
    ]
    authors = [
        {"authorId": "b", "hIndex": 1},
        {"authorId": "a", "hIndex": 4},
        None,
        {"authorId": "b", "hIndex": 3},
    ]
    logs = {"papers.jsonl": papers, "authors.jsonl": authors}
    data_dir = write_files(
        tmp_path,
        {name: "\n".join(map(json.dumps, records)) for name, records in logs.items()},
    )
    assert to_sorted_tuples(author_hindex_stats(spark, data_dir)) == [
        ("p1", 2, 2, "4; 3", 3.5)
    ]
    assert to_sorted_tuples(canonical_external_ids(spark, data_dir)) == [
        ("p1", '{"DOI": "x", "doi": null, "n": 2}', 3)
    ]


def test_reads_reference_lists_in_current_and_legacy_schemas(spark, tmp_path):
    string_year_item = {"citedPaper": {"paperId": "x", "year": "1999"}, "year": 2001}
    current_payload = {"data": [string_year_item, 5, {"year": 2002.5}, {"year": 2003}]}
    legacy_payload = {"data": [], "references": [{"citedPaper": {"year": 1990}}]}
    files = {
        "references/references_p1.json": json.dumps(current_payload, indent=1),
        "references/references_p2.json": json.dumps(legacy_payload),
    }
    edges_df = scan_reference_edges(
        spark, write_files(tmp_path, files | {"references/log.txt": "ignored"})
    )
    assert to_sorted_tuples(edges_df) == [
        ("p1", 1, "x", 2001),
        ("p1", 4, None, 2003),
        ("p2", 1, None, 1990),
    ]


def test_ids_with_special_characters_round_trip_through_file_names(spark, tmp_path):
    ids = ["a b", "x%y", "10.1/z", "DOI:1", "a+b", "%41", "é"]
    references_df = make_df(
        spark, "id STRING, payload BINARY", [(paper_id, b"{}") for paper_id in ids]
    )
    export_files(
        references_df.withColumn("file_name", reference_file_name(F.col("id"))),
        str(tmp_path / "references"),
    )
    unescaped_ids = ["p q", "p%q", "ARXIV:2", "p+q"]
    data_dir = write_files(
        tmp_path,
        {f"references/references_{paper_id}.json": "{}" for paper_id in unescaped_ids},
    )
    assert_rows(
        load_table(spark, data_dir, "reference_lists").select("paper_id"),
        zip(ids + unescaped_ids),
    )


def test_path_without_scheme_resolves_to_default_file_system(spark, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.cluster.link./data", tmp_path.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://cluster")
    try:
        assert to_absolute_path(spark, "/data/pages") == "viewfs://cluster/data/pages"
    finally:
        hadoop_conf.set("fs.defaultFS", "file:///")


def test_mode_ledger_reads_page_files_and_search_configs(spark, tmp_path):
    files = {
        "searches/config_broad.json": json.dumps(
            {"mode": "BROAD", "query": "a", "limit": 5}, indent=2
        ),
        "searches/config_precise.json": json.dumps(
            {"mode": "PRECISE", "query": "a + b"}
        ),
        "pages/broad-bulk-p01.json": '{"token": "t", "data": [{}, {}]}',
        "pages/broad-bulk-p02.json": json.dumps(
            {"http_status": 400, "error": "bad\nquery"}, indent=2
        ),
        "pages/run_id=3/precise-bulk-p01.json": "",
    }
    ledger_df = mode_ledger(spark, write_files(tmp_path, files))
    summary_df = ledger_df.select(
        "run_id",
        "query_text",
        "page_size",
        "hits_retrieved",
        F.left("notes", F.lit(10)),
    )
    assert to_sorted_tuples(summary_df) == [
        (0, "a", 5, 2, "HTTP 400 d"),
        (3, "a + b", 1000, 0, "Unreadable"),
    ]


def test_export_files_round_trips_and_rejects_invalid_paths(spark, tmp_path):
    valid_files = [
        ("_é .pdf", b"%PDF-"),
        ("empty.pdf", b""),
        ("plain.gz", b"not compressed"),
    ]
    invalid_files = [
        ("../escape.pdf", b"x"),
        ("/absolute.pdf", b"x"),
        ("n" * 300, b"x"),
    ]
    report_df = export_files(
        make_df(spark, "file_name STRING, payload BINARY", valid_files + invalid_files),
        str(tmp_path / "pdfs"),
    )
    assert_rows(
        report_df.filter("error_text IS NOT NULL").select("file_name"),
        [(name,) for name, _ in invalid_files],
    )
    assert_rows(
        load_table(spark, str(tmp_path), "stored_pdfs").drop("modified_at"), valid_files
    )
    assert stored_pdf_digests(spark, f"file://{tmp_path}").filter("is_pdf").count() == 1


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    write_files(tmp_path, {"mine/notes.txt": "keep me"})
    for path in (tmp_path / "mine", tmp_path / "mine/notes.txt"):
        with pytest.raises(InputError, match="left untouched"):
            sinks.write_csv(spark.range(1), str(path), ["id"])
    assert (tmp_path / "mine/notes.txt").read_text() == "keep me"


@pytest.mark.parametrize("folder", ["", "run_id=1/", "run_id=1/file=broad.csv/"])
def test_unrelated_file_among_many_part_files_blocks_overwrite(spark, tmp_path, folder):
    write_files(
        tmp_path,
        {f"{folder}part-{i}": "" for i in range(3000)}
        | {f"{folder}notes.txt": "keep me"},
    )
    with pytest.raises(InputError, match="left untouched"):
        sinks.write_csv(spark.range(1), str(tmp_path), ["id"])
    assert len(list((tmp_path / folder).iterdir())) == 3001


def test_appends_are_atomic_and_reads_are_snapshot_isolated(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), "id BIGINT")
    with pytest.raises(Exception, match="disk gone"):
        table.append(spark.range(100).filter("id < 99 OR raise_error('disk gone')"))
    table.append(spark.range(3))
    snapshot_df = table.read()
    assert (
        table.append(spark.range(5)).count(),
        snapshot_df.count(),
        table.read().count(),
    ) == (5, 3, 8)


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in uri
        for uri in materialize(spark.range(3)).inputFiles()
    )


def test_release_deletes_only_materialized_tables(spark, odd_folder):
    materialized_df = materialize(spark.range(3))
    source_df = load_table(spark, odd_folder, "hit_rows")
    paths_per_df = [
        [Path(urlparse(uri).path) for uri in df.inputFiles()]
        for df in (materialized_df, source_df)
    ]
    release(materialized_df, source_df)
    assert [{path.exists() for path in paths} for paths in paths_per_df] == [
        {False},
        {True},
    ]


def test_frees_intermediates_keeps_only_returned_table(spark):
    inner_step = frees_intermediates(
        lambda: materialize_lookup(materialize(spark.range(3)))
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    assert frees_intermediates(lambda: materialize(inner_step()))().count() == 3
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(("width", "is_broadcast"), [(1, True), (1000, False)])
def test_lookup_table_is_broadcast_only_below_size_threshold(
    spark, width, is_broadcast
):
    with settings(spark, {LOOKUP_BYTES_SETTING: "5000"}):
        lookup_df = materialize_lookup(
            spark.range(10).withColumn("text", F.lit("x" * width))
        )
    assert (
        "Broadcast" in get_final_plan(spark.range(100).join(lookup_df, "id"))
    ) == is_broadcast


def test_rejects_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
