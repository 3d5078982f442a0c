"""Tests that enrichment numbers hits once and shuffles only the required columns. The rows are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from citeloom.functions.lists import normalize_list
from citeloom.functions.text import WHITE_SPACE, trim, trim_short
from citeloom.jobs.selection import build_paper_dataset
from citeloom.workspace import LOOKUP_BYTES_SETTING
from tests.support import assert_rows, make_df, settings, write_tables


@pytest.fixture(params=["0", "1000000"])
def any_lookup_size(request, spark, at_scale):
    with settings(spark, {LOOKUP_BYTES_SETTING: request.param}):
        yield


@pytest.mark.usefixtures("any_lookup_size")
def test_hits_are_numbered_once_and_reference_lists_are_not_shuffled(
    spark, odd_folder, capsys
):
    build_paper_dataset(spark, odd_folder).explain("formatted")
    plan = capsys.readouterr().out
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert plan.count("sum(1) windowspecdefinition") == 1
    assert "cast(_place" not in plan
    assert not any("data_items#" in columns for columns in exchange_inputs)
    assert sum("title#" in columns for columns in exchange_inputs) == 2


@pytest.mark.usefixtures("any_lookup_size")
def test_max_cited_year_uses_first_hit_year_even_when_null(spark, tmp_path):
    cases = [
        (1, "BROAD", "2020", 2000),
        (1, "PRECISE", "2005", 2000),
        (2, "BROAD", "2005", 2020),
        (2, "PRECISE", None, 2020),
        (3, "BROAD", "2015", 2010),
        (3, "BROAD", None, 2010),
        (4, "BROAD", "1990", 1990),
        (4, "BROAD", "1990", 1990),
        (5, "BROAD", None, 2020),
    ]
    hits = [
        {
            "hit_id": hit_id,
            "run_id": run,
            "search_mode": mode,
            "paper_id": "p",
            "pub_year": year,
        }
        for hit_id, (run, mode, year, _) in enumerate(cases)
    ]
    folder = write_tables(
        tmp_path,
        hit_rows=hits,
        paper_records=[{"record_seq": 1, "paper_id": "p"}],
        author_records=[{"record_seq": 1, "author_id": "a"}],
        reference_lists=[
            {
                "paper_id": "p",
                "data_items": [{"pub_year": year} for year in (2000, 2020, 2010)],
            }
        ],
    )
    assert_rows(
        build_paper_dataset(spark, folder).select("run_id", "_max_cited_year"),
        [(run, year) for run, *_, year in cases],
    )


def test_tag_sort_order_is_consistent_across_delimiters(spark):
    tag_lists = [
        ["b", "A", "a", "B", "b"],
        ["Ab", "A b", "A"],
        ["Review", "Review"],
        ["Study", "book"],
    ]
    df = make_df(
        spark,
        "plain STRING, other STRING",
        [("; ".join(tags), " |".join(tags)) for tags in tag_lists],
    )
    expected = [
        ("; ".join(sorted(set(tags), key=lambda tag: (tag.lower(), tag))),) * 2
        for tags in tag_lists
    ]
    assert_rows(
        df.select(*(normalize_list(F.col(name)).alias(name) for name in df.columns)),
        expected,
    )


def test_trim_short_matches_trim(spark):
    texts = [
        None,
        "",
        WHITE_SPACE,
        *(f"{pad}é 😀{pad}{pad}" for pad in WHITE_SPACE + "\x00\u180e\u200b\ufeff"),
    ]
    df = make_df(spark, "text STRING", [(text,) for text in texts])
    assert_rows(
        df.select("text", trim_short(df.text)), df.select("text", trim(df.text))
    )
