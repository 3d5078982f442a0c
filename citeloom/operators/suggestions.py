"""Query expansion: suggest terms that are overrepresented in a search's hits and also occur in papers it misses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.arrays import let
from citeloom.functions.text import tokens
from citeloom.operators.search import match_facets, run_searches
from citeloom.operators.skew import top_per_group
from citeloom.workspace import frees_intermediates, materialize, materialize_lookup

MIN_HIT_PAPERS = 2


def paper_terms() -> Column:
    """Return the distinct unigrams and bigrams in a paper's title and abstract."""

    def add_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            words,
            lambda word, index: F.concat(word, F.lit(" "), F.get(words, index + 1)),
        )
        return F.array_union(words, F.array_compact(bigrams))

    return let(tokens("title", "abstract"), add_bigrams)


@frees_intermediates
def suggest_terms(corpus: DataFrame, searches: DataFrame, k: int = 20) -> DataFrame:
    """Return each search's top ``k`` new terms, scored by their share of hits minus their share of non-hits.

    Non-hits are papers that match the search's filters but not its query. A term needs at least two hits, one
    non-hit, a positive score and a token that is not in the query. Scores are compared as exact fractions.

    Non-hits are tokenized once, regardless of the number of searches. A term is counted only for searches
    where it occurs in multiple hits, which avoids counting the full corpus vocabulary per search.
    """
    hits = materialize(
        run_searches(corpus, searches).select("search_id", paper_terms().alias("terms"))
    )
    facet_matches = match_facets(corpus, searches)
    searches_by_paper = materialize(
        facet_matches.groupBy("paper_id").agg(
            F.collect_list("search_id").alias("pools")
        )
    )
    sizes = materialize_lookup(_compute_search_sizes(hits, searches_by_paper, searches))

    is_new = ~F.forall(
        F.split("term", " "), lambda word: F.array_contains("query_tokens", word)
    )
    hit_counts = (
        hits.select("search_id", F.explode("terms").alias("term"))
        .groupBy("search_id", "term")
        .count()
    )
    frequent_terms = hit_counts.filter(
        F.col("count") >= MIN_HIT_PAPERS
    ).withColumnRenamed("count", "hit_papers")
    candidates = materialize(
        frequent_terms.join(sizes, "search_id").filter(is_new).drop("query_tokens")
    )

    term_index = materialize_lookup(
        candidates.groupBy("term").agg(F.collect_list("search_id").alias("wanted_by"))
    )
    facet_counts = (
        corpus.join(searches_by_paper, "paper_id")
        .select("pools", F.explode(paper_terms()).alias("term"))
        .join(term_index, "term")
        .select(
            "term",
            F.explode(F.array_intersect("pools", "wanted_by")).alias("search_id"),
        )
        .groupBy("search_id", "term")
        .count()
    )
    hit_papers = F.col("hit_papers")
    other_papers = F.col("count") - F.col("hit_papers")
    numerator = hit_papers.cast("decimal(18)") * F.col("others") - other_papers.cast(
        "decimal(18)"
    ) * F.col("hits")
    scored = candidates.join(facet_counts, ["search_id", "term"]).filter(
        (other_papers > 0) & (numerator > 0)
    )
    return materialize(
        top_per_group(
            scored, ["search_id"], [numerator.desc(), "term"], k, "term_rank"
        ).select(
            "search_id",
            "term",
            "term_rank",
            hit_papers,
            other_papers.alias("other_papers"),
            (hit_papers / F.col("hits") - other_papers / F.col("others")).alias(
                "score"
            ),
        )
    )


def _compute_search_sizes(
    hits: DataFrame, searches_by_paper: DataFrame, searches: DataFrame
) -> DataFrame:
    """Return ``query_tokens`` and the counts of ``hits`` and non-hits (``others``) for searches that have both."""
    facet_counts = (
        searches_by_paper.select(F.explode("pools").alias("search_id"))
        .groupBy("search_id")
        .count()
    )
    hit_counts = hits.groupBy("search_id").agg(F.count("*").alias("hits"))
    sizes = (
        hit_counts.join(facet_counts, "search_id")
        .withColumn("others", F.col("count") - F.col("hits"))
        .drop("count")
    )
    queries = searches.select("search_id", tokens("query_text").alias("query_tokens"))
    return sizes.filter(F.col("others") > 0).join(queries, "search_id")
