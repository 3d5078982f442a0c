"""Reports on saved search results: term yield, yearly trends and full-text matches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeloom.functions import search_terms as terms
from citeloom.functions.arrays import let
from citeloom.functions.dates import derive_year
from citeloom.functions.numbers import sum_or_zero
from citeloom.operators.search import match_queries, prepare_searches
from citeloom.workspace import materialize

_TERM_KEYS = ["search_id", "group_no", "term_no"]


def compute_term_yield(hits: DataFrame, searches: DataFrame) -> DataFrame:
    """Count the hits each search term matches, and those where it is the only matching term in its group.

    Hits are pre-aggregated by match pattern, which has low cardinality.
    """
    counts = (
        hits.groupBy("search_id", "matches")
        .count()
        .select(
            "search_id", "count", F.posexplode("matches").alias("group_no", "flags")
        )
        .select("*", F.posexplode("flags").alias("term_no", "is_match"))
        .withColumn("matched", F.when(F.col("is_match"), F.col("count")))
        .groupBy(*_TERM_KEYS)
        .agg(
            F.sum("count").alias("search_hits"),
            F.sum("matched").alias("matched"),
            F.sum(
                F.when(terms.count_matches(F.col("flags")) == 1, F.col("matched"))
            ).alias("sole_matches"),
        )
    )
    labels = (
        prepare_searches(searches)
        .select("search_id", F.posexplode("groups").alias("group_no", "terms"))
        .select(
            "search_id",
            "group_no",
            F.posexplode("terms.label").alias("term_no", "term"),
        )
    )
    one_based_indexes = {name: F.col(name) + 1 for name in ("group_no", "term_no")}
    return (
        labels.join(counts, _TERM_KEYS, "left").fillna(0).withColumns(one_based_indexes)
    )


def compute_yearly_trends(hits: DataFrame) -> DataFrame:
    """Count hits per search and publication year, with running total, year-over-year growth and share."""
    yearly_counts = (
        hits.withColumn("year", derive_year(F.col("publication_date")))
        .filter(F.col("year").isNotNull())
        .groupBy("search_id", "year")
        .agg(
            F.count("*").alias("papers"),
            F.count_if(F.array_contains("publication_types", "Review")).alias(
                "reviews"
            ),
            sum_or_zero("influential_citation_count").alias("influential_citations"),
        )
    )
    # Years have four digits, so each window partition has at most 10,000 rows.
    search_window = Window.partitionBy("search_id")
    year_window = search_window.orderBy("year")
    return yearly_counts.withColumns(
        {
            "papers_so_far": F.sum("papers").over(year_window),
            "growth": F.col("papers")
            / F.sum("papers").over(year_window.rangeBetween(-1, -1))
            - 1,
            "share": F.col("papers") / F.sum("papers").over(search_window),
        }
    )


def match_full_texts(texts: DataFrame, searches: DataFrame) -> DataFrame:
    """Find documents whose full text matches a query, and flag whether the title and abstract alone match."""
    front_matter_matches = let(
        terms.spaced("title", "abstract"),
        lambda front_matter: terms.satisfies_query(
            terms.term_matches(F.col("groups"), front_matter)
        ),
    )
    hits = match_queries(materialize(texts), "file_path", ["text"], searches)
    return hits.select(
        "search_id",
        "file_path",
        "terms_matched",
        front_matter_matches.alias("front_matches"),
    )
