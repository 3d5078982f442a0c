"""Test the physical plans of the main queries, which determine how they scale to large tables."""

import re

import pytest
from citeloom.jobs.selection import build_paper_dataset
from citeloom.operators.search import harvest, match_facets, run_searches
from citeloom.plans.metadata.queries import page_counts
from citeloom.plans.selection.queries import selection_metrics
from citeloom.sources.tables import load_table
from tests.support import get_final_plan, settings


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


@pytest.fixture
def corpus_and_searches(spark, odd_folder):
    return [
        load_table(spark, odd_folder, name)
        for name in ("paper_corpus", "saved_searches")
    ]


def extract_shuffles(plan: str) -> list[str]:
    return re.findall(r"\bExchange (\w+)", plan)


def extract_read_schemas(plan: str) -> str:
    return " ".join(re.findall(r"ReadSchema: (.*)", plan))


@pytest.mark.parametrize("search", [run_searches, match_facets])
def test_searches_use_single_scan_without_shuffle(corpus_and_searches, search):
    plan = get_final_plan(search(*corpus_and_searches))
    assert plan.count("paper_corpus.parquet") == 1
    assert not extract_shuffles(plan)
    assert "BroadcastHashJoin" in plan


@pytest.mark.usefixtures("at_scale")
def test_large_search_table_uses_equi_join_without_broadcast(corpus_and_searches):
    assert not re.search(
        "Broadcast|Cartesian", get_final_plan(run_searches(*corpus_and_searches))
    )


def test_harvest_year_filters_are_pushed_down_to_scan(corpus_and_searches):
    plan = get_final_plan(harvest(corpus_and_searches[0]))
    assert "GreaterThanOrEqual(pub_year,2022), LessThanOrEqual(pub_year,2026)" in plan


@pytest.mark.usefixtures("at_scale")
def test_enrichment_avoids_python_udfs_and_single_partition_shuffles(spark, odd_folder):
    plan = get_final_plan(build_paper_dataset(spark, odd_folder))
    assert not re.search("Python|MapInArrow|Cartesian|NestedLoop", plan)
    assert set(extract_shuffles(plan)) == {"hashpartitioning"}


@pytest.mark.usefixtures("at_scale")
def test_full_hit_rows_are_shuffled_only_twice(spark, odd_folder, capsys):
    build_paper_dataset(spark, odd_folder).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert sum("title#" in columns for columns in shuffle_inputs) == 2


def test_unused_columns_are_pruned(spark, odd_folder):
    assert not re.search(
        "abstract|title|external_ids",
        extract_read_schemas(get_final_plan(selection_metrics(spark, odd_folder))),
    )
    assert not re.search(
        "abstract|authors",
        extract_read_schemas(get_final_plan(page_counts(spark, odd_folder))),
    )
