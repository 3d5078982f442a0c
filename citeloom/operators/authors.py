"""Extract authors from paper bylines and compute per-paper and per-author metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeloom.functions.arrays import array_sum, array_max_by_key
from citeloom.functions.identifiers import resolve_author_id
from citeloom.functions.lists import join_list
from citeloom.operators.hits import batch_ids
from citeloom.operators.skew import attach
from citeloom.workspace import materialize


def _author_id(entry: Column) -> Column:
    return resolve_author_id(entry["author_id"], entry["author"]["author_id"])


def explode_bylines(papers: DataFrame, key: str = "paper_id") -> DataFrame:
    """Return one row of ``key``, ``byline_no`` and ``author_id`` per byline entry with an author id."""
    return (
        papers.select(key, F.posexplode("authors").alias("byline_no", "entry"))
        .select(key, "byline_no", _author_id(F.col("entry")).alias("author_id"))
        .filter(F.col("author_id").isNotNull())
    )


def distinct_author_ids(papers: DataFrame) -> DataFrame:
    """Return the distinct author ids across all bylines."""
    return explode_bylines(papers).select("author_id").distinct()


def author_id_batches(papers: DataFrame, batch_size: int) -> DataFrame:
    """Sort the distinct author ids lexicographically and split them into lookup batches."""
    return batch_ids(
        materialize(distinct_author_ids(papers)),
        "author_id",
        [],
        ["author_id"],
        batch_size,
    )


def join_paper_authors(byline_entries: DataFrame, authors: DataFrame) -> DataFrame:
    """Join each byline entry to its author's ``h_index``, dropping entries without one."""
    h_index_df = authors.select("author_id", "h_index").filter(
        F.col("h_index").isNotNull()
    )
    return attach(byline_entries, h_index_df, ["author_id"], "inner")


def compute_hindex_stats(byline_entries: DataFrame, authors: DataFrame) -> DataFrame:
    """Compute the count, byline-ordered list and mean of known author h-indexes for each paper that has any.

    Each collected list is bounded by the size of its source byline, which already fit in a single row.
    """
    ordered_h_indexes = F.sort_array(F.collect_list(F.struct("byline_no", "h_index")))[
        "h_index"
    ]
    return (
        join_paper_authors(byline_entries, authors)
        .groupBy("paper_id")
        .agg(
            F.count("*").cast("int").alias("authors_rated"),
            join_list(ordered_h_indexes.cast("array<string>")).alias(
                "authors_hindex_list"
            ),
            F.avg("h_index").alias("mean_author_hindex"),
        )
    )


def with_hindex_stats(papers: DataFrame, authors: DataFrame) -> DataFrame:
    """Add the :func:`compute_hindex_stats` columns and ``authors_listed`` to current paper records."""
    stats_df = compute_hindex_stats(explode_bylines(papers), authors)
    return papers.join(stats_df, "paper_id", "left").withColumns(
        {
            "authors_listed": F.coalesce(F.array_size("authors"), F.lit(0)),
            "authors_rated": F.coalesce("authors_rated", F.lit(0)),
        }
    )


def join_author_ratings(byline_entries: DataFrame, authors: DataFrame) -> DataFrame:
    """Return ``paper_id`` and a single-element ``ratings`` array for each byline entry with a match in ``authors``."""
    joined_df = attach(
        byline_entries,
        authors.select("author_id", "record_seq", "h_index"),
        ["author_id"],
        "inner",
    )
    return joined_df.select(
        "paper_id",
        F.array(F.struct("byline_no", "record_seq", "h_index")).alias("ratings"),
    )


def merge_ratings(rows: DataFrame) -> DataFrame:
    """Merge each paper's ``ratings``, keeping the latest per byline entry, and derive the :func:`compute_hindex_stats` columns."""
    latest_ratings = array_max_by_key(F.flatten(F.collect_list("ratings")), "byline_no")
    h_indexes = F.array_compact("ratings.h_index")
    stats_columns = {
        "authors_rated": F.size(h_indexes),
        "authors_hindex_list": F.when(
            F.size(h_indexes) > 0, join_list(h_indexes.cast("array<string>"))
        ),
        "mean_author_hindex": F.try_divide(array_sum(h_indexes), F.size(h_indexes)),
    }
    return (
        rows.groupBy("paper_id")
        .agg(latest_ratings.alias("ratings"))
        .withColumns(stats_columns)
    )


def compute_author_metrics(papers: DataFrame, authors: DataFrame) -> DataFrame:
    """Compute each author's paper count, citation count and h-index within ``papers``, alongside the reported h-index.

    The h-index is computed from the author's histogram of citation counts, which stays small even for prolific
    authors: k distinct counts require at least k * (k - 1) / 2 citations.
    """
    author_ids = F.array_distinct(F.array_compact(F.transform("authors", _author_id)))
    citation_count = F.coalesce("citation_count", F.lit(0)).alias("cited")
    histogram = papers.select(
        F.explode(author_ids).alias("author_id"), citation_count
    ).groupBy("author_id", "cited")
    cumulative_papers = F.sum("count").over(
        Window.partitionBy("author_id").orderBy(F.desc("cited"))
    )
    metrics_df = (
        histogram.count()
        .withColumn("h_bound", F.least("cited", cumulative_papers))
        .groupBy("author_id")
        .agg(
            F.sum("count").alias("papers"),
            F.sum(F.col("cited") * F.col("count")).alias("citations"),
            F.greatest(F.max("h_bound"), F.lit(0)).cast("int").alias("local_h_index"),
        )
    )
    reported_df = authors.select(
        "author_id", "author_name", F.col("h_index").alias("reported_h_index")
    )
    return metrics_df.join(reported_df, "author_id", "left").select(
        "author_id",
        "author_name",
        "papers",
        "citations",
        "local_h_index",
        "reported_h_index",
    )
