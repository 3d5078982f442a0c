"""Reference list operators: citation edges, latest cited year, reference ages and papers missed by a search."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.numbers import sum_or_zero
from citeloom.functions.text import empty_to_null
from citeloom.operators.hits import RUN_PAPER_KEYS, filter_hits_with_id
from citeloom.operators.skew import attach, exact_quantiles, top_per_group
from citeloom.workspace import materialize

RECENT_YEARS = 5


def _reference_items() -> Column:
    """Return a paper's references from the current schema, falling back to the legacy schema."""
    return F.when(F.size("data_items") > 0, F.col("data_items")).otherwise(
        F.col("reference_items")
    )


def _reference_year(item: Column) -> Column:
    return F.coalesce(item["cited_paper"]["pub_year"], item["pub_year"])


def reference_years() -> Column:
    """Return the non-null years in a paper's reference list, including duplicates."""
    return F.array_compact(F.transform(_reference_items(), _reference_year))


def cited_ids() -> Column:
    """Return the non-empty ids in a paper's reference list, including duplicates."""
    return F.filter(
        _reference_items()["cited_paper"]["paper_id"], lambda paper_id: paper_id != ""
    )


def build_citation_edges(reference_lists: DataFrame) -> DataFrame:
    """Return one row per reference that has a paper id or a year, with its 1-based position in the list."""
    item = F.col("item")
    return (
        reference_lists.select(
            "paper_id", F.posexplode(_reference_items()).alias("index", "item")
        )
        .select(
            "paper_id",
            (F.col("index") + 1).alias("item_no"),
            empty_to_null(item["cited_paper"]["paper_id"]).alias("cited_paper_id"),
            _reference_year(item).alias("cited_year"),
        )
        .dropna(how="all", subset=["cited_paper_id", "cited_year"])
    )


def cited_years(reference_lists: DataFrame) -> DataFrame:
    """Return each paper's distinct ``cited_years`` as a small array that, unlike its edges, joins one-to-one."""
    return reference_lists.select(
        "paper_id", F.array_distinct(reference_years()).alias("cited_years")
    )


def latest_cited_year(years: Column, citing_year: Column) -> Column:
    """Return the latest of ``years`` that is not after ``citing_year``.

    Falls back to ``citing_year`` if all years are later, and to the overall maximum if ``citing_year`` is null.
    """
    has_future_year = F.array_max(years) > citing_year
    eligible_years = F.when(
        has_future_year, F.filter(years, lambda year: year <= citing_year)
    ).otherwise(years)
    return F.when(
        F.size(years) > 0, F.coalesce(F.array_max(eligible_years), citing_year)
    )


def cited_year_basis(years: Column, citing_year: Column) -> Column:
    """Label which case of :func:`latest_cited_year` applies."""
    return (
        F.when(F.array_min(years).isNull(), "no_years")
        .when(citing_year.isNull(), "year_unknown")
        .when(F.array_min(years) <= citing_year, "usual")
        .otherwise("all_later")
    )


def get_latest_cited_years(
    first_hits: DataFrame, reference_lists: DataFrame
) -> DataFrame:
    """Return the latest cited year per run and paper, using the year of its first hit as the citing year."""
    years = F.col("cited_years")
    citing_year = F.col("year")
    return attach(first_hits, cited_years(reference_lists), ["paper_id"]).select(
        *RUN_PAPER_KEYS,
        citing_year.alias("citing_year"),
        latest_cited_year(years, citing_year).alias("max_cited_year"),
        cited_year_basis(years, citing_year).alias("basis"),
    )


def compute_reference_age_profile(
    reference_lists: DataFrame, corpus: DataFrame
) -> DataFrame:
    """Compute reference age statistics and the number of future-dated references per citing year."""
    citing_years = corpus.select(
        "paper_id", F.col("pub_year").alias("citing_year")
    ).dropna()
    age, count = F.col("age"), F.col("cited_works")
    histogram = materialize(
        reference_lists.select("paper_id", reference_years().alias("years"))
        .join(citing_years, "paper_id")
        .select("citing_year", F.posexplode("years").alias("index", "year"))
        .groupBy(
            "citing_year",
            (F.col("citing_year").cast("bigint") - F.col("year")).alias("age"),
        )
        .agg(
            F.count("*").alias("cited_works"),
            F.count_if(F.col("index") == 0).alias("papers"),
        )
    )
    recent_count, past_count = (
        F.when(condition, count)
        for condition in (age.between(0, RECENT_YEARS), age >= 0)
    )
    totals = histogram.groupBy("citing_year").agg(
        F.sum("papers").alias("papers"),
        F.sum(count).alias("dated_references"),
        sum_or_zero(F.when(age < 0, count)).alias("future_references"),
        (sum_or_zero(recent_count) / F.sum(past_count)).alias("recent_share"),
    )
    quantiles = exact_quantiles(
        histogram.filter(age >= 0), ["citing_year"], ["age"], [0.5, 0.9], "cited_works"
    )
    return totals.join(quantiles, "citing_year", "left").select(
        "citing_year",
        "papers",
        "dated_references",
        "future_references",
        age[0].alias("median_age"),
        age[1].alias("p90_age"),
        "recent_share",
    )


def find_missed_papers(
    hits: DataFrame, reference_lists: DataFrame, corpus: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` papers most cited by each run's papers but missing from its search results."""
    papers = filter_hits_with_id(hits).select(*RUN_PAPER_KEYS).distinct()
    links = reference_lists.select(
        "paper_id", F.array_distinct(cited_ids()).alias("cited")
    )
    # Prepend each paper to its own references, so one aggregation both counts citations and flags found papers.
    self_and_cited_ids = F.concat(F.array("paper_id"), F.coalesce("cited", F.array()))
    candidates = (
        attach(papers, links, ["paper_id"])
        .select(
            "run_id", F.posexplode(self_and_cited_ids).alias("index", "cited_paper_id")
        )
        .groupBy("run_id", "cited_paper_id")
        .agg(
            F.count("*").alias("cited_by"),
            F.bool_or(F.col("index") == 0).alias("was_found"),
        )
        .filter(~F.col("was_found"))
    )
    top_candidates = top_per_group(
        candidates,
        ["run_id"],
        [F.desc("cited_by"), "cited_paper_id"],
        k,
        "candidate_rank",
    )
    metadata = corpus.select(
        F.col("paper_id").alias("cited_paper_id"), "title", "pub_year"
    )
    return attach(top_candidates, metadata, ["cited_paper_id"]).select(
        "run_id", "cited_paper_id", "candidate_rank", "cited_by", "title", "pub_year"
    )
