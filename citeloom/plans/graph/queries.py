"""Citation graph analysis and record linkage across paper versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.operators import graph
from citeloom.operators.citations import find_missed_papers
from citeloom.operators.cocitation import closest_partners
from citeloom.operators.funnel import count_studies
from citeloom.operators.hits import clean_hits
from citeloom.operators.records import get_current_papers, with_derived_paper_columns
from citeloom.operators.search import DEFAULT_SEARCHES, harvest
from citeloom.sources.tables import load_table


def snowball_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all papers reachable from the precise search's hits by forward and backward snowballing."""
    precise_searches = [
        spec for spec in DEFAULT_SEARCHES if spec.search_mode == "PRECISE"
    ]
    seeds = harvest(
        load_table(spark, data_dir, "paper_corpus"), precise_searches
    ).select(F.col("paperId").alias("paper_id"))
    return graph.snowball_search(seeds, load_table(spark, data_dir, "reference_lists"))


def citation_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each paper's PageRank on the citation graph, an influence measure that complements raw counts."""
    return graph.pagerank(load_table(spark, data_dir, "reference_lists"))


def co_cited_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cited paper's top ten co-cited papers, to find related work with no search terms in common."""
    return closest_partners(load_table(spark, data_dir, "reference_lists"))


def missed_cited_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten papers most cited by each run's hits but missed by its searches."""
    tables = (
        load_table(spark, data_dir, name)
        for name in ("hit_rows", "reference_lists", "paper_corpus")
    )
    return find_missed_papers(*tables)


def link_paper_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group paper ids into works by shared DOI or title, so that a review counts each study once."""
    return graph.link_versions(
        with_derived_paper_columns(
            get_current_papers(load_table(spark, data_dir, "paper_records"))
        )
    )


def screening_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct studies to screen per run after deduplicating hits and paper versions."""
    papers = with_derived_paper_columns(
        get_current_papers(load_table(spark, data_dir, "paper_records"))
    )
    return count_studies(
        clean_hits(load_table(spark, data_dir, "hit_rows")),
        papers,
        graph.link_versions(papers),
    )
