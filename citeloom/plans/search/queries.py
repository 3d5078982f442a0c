"""Default and saved searches over titles and abstracts."""

from pyspark.sql import DataFrame, SparkSession

from citeloom.jobs.search import run_standing_searches, run_stored_searches
from citeloom.operators import search, search_reports
from citeloom.operators.suggestions import suggest_terms
from citeloom.sources.tables import load_table, load_text_table
from citeloom.workspace import new_temp_path


def harvest_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the hits of the two default searches and write one CSV per mode."""
    output_dir = output_dir or new_temp_path(spark, "search")
    return run_standing_searches(
        load_table(spark, data_dir, "paper_corpus"), f"{output_dir}/hits"
    )


def run_saved_searches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the numbered hits of every saved search and write one CSV per search."""
    output_dir = output_dir or new_temp_path(spark, "search")
    hits = run_stored_searches(
        *_load_corpus_and_searches(spark, data_dir), f"{output_dir}/hits"
    )
    key_columns = ["search_id", "paperId", "hit_no"]
    return hits.select(*key_columns, *hits.drop(*key_columns).columns)


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return papers matching each saved search's year, field and type filters, ignoring the text query."""
    matches = search.match_facets(*_load_corpus_and_searches(spark, data_dir))
    return matches.select("search_id", "paper_id", "title", "pub_year")


def search_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return papers whose title and abstract match each saved query, ignoring the facet filters."""
    corpus, searches = _load_corpus_and_searches(spark, data_dir)
    matches = search.match_queries(corpus, "paper_id", ["title", "abstract"], searches)
    return matches.select("search_id", "paper_id", "terms_matched")


def search_proximity(
    spark: SparkSession,
    data_dir: str,
    first: str = "intrusion",
    second: str = "detection",
    max_gap: int = 2,
) -> DataFrame:
    """Return papers where ``second`` follows ``first`` within ``max_gap``, with match count and distance."""
    return search.match_proximity(
        load_table(spark, data_dir, "paper_corpus"), first, second, max_gap
    )


def search_term_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hits matched by each term of a saved query, and those that would be lost without it."""
    corpus, searches = _load_corpus_and_searches(spark, data_dir)
    return search_reports.compute_term_yield(
        search.run_searches(corpus, searches), searches
    )


def suggest_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the twenty terms most distinctive of each saved search's hits that also occur in unmatched papers."""
    return suggest_terms(*_load_corpus_and_searches(spark, data_dir))


def publication_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each saved search's hits per publication year, with running total, growth and share."""
    return search_reports.compute_yearly_trends(
        search.run_searches(*_load_corpus_and_searches(spark, data_dir))
    )


def _load_corpus_and_searches(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_text_table(spark, data_dir, "paper_corpus"), load_table(
        spark, data_dir, "saved_searches"
    )
