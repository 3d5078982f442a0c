"""Per-run funnel metrics, from search hits to distinct studies and full texts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.functions.documents import pdf_file_name, replace_suffix
from citeloom.functions.numbers import sum_or_zero
from citeloom.functions.text import trim
from citeloom.operators.hits import RUN_PAPER_KEYS, is_precise
from citeloom.operators.manifest import is_valid_row, mark_stored
from citeloom.operators.skew import attach, first_per_group


def papers_with_records(hits: DataFrame, records: DataFrame) -> DataFrame:
    """Return each run's distinct papers with the title of their first hit, ``has_record`` and the PDF URL."""
    hits_with_id = hits.withColumnRenamed("paperId", "paper_id").filter(
        F.col("paper_id") != ""
    )
    papers = first_per_group(
        hits_with_id, RUN_PAPER_KEYS, [~is_precise(), "hit_no"]
    ).select(*RUN_PAPER_KEYS, "title")
    pdf_urls = records.select(
        "paper_id",
        F.lit(True).alias("has_record"),
        F.col("open_access_pdf.url").alias("url"),
    )
    return attach(papers, pdf_urls, ["paper_id"]).fillna(False, ["has_record"])


def classify_downloads(
    papers: DataFrame, stored_files: DataFrame, url_outcomes: DataFrame
) -> DataFrame:
    """Add ``file_name`` and ``outcome``: ``unlisted`` (no valid link), ``stored``, or the URL's outcome.

    Each paper is classified independently, even if several share a file name.
    """
    paper_id = trim(F.col("paper_id"))
    with_file_names = papers.withColumns(
        {
            "url": trim(F.col("url")),
            "file_name": pdf_file_name(trim(F.col("title")), paper_id),
        }
    )
    outcome = (
        F.when(~is_valid_row(paper_id, F.col("url")), "unlisted")
        .when(F.col("already_stored"), "stored")
        .otherwise(F.coalesce("outcome", F.lit("failed")))
    )
    with_outcomes = attach(
        mark_stored(with_file_names, stored_files),
        url_outcomes.select("url", "outcome"),
        ["url"],
    )
    return with_outcomes.select(
        *RUN_PAPER_KEYS, "has_record", "url", "file_name", outcome.alias("outcome")
    )


def count_funnel(
    page_chain: DataFrame, downloads: DataFrame, texts: DataFrame
) -> DataFrame:
    """Count each run's hits and papers, and the papers with a record, a URL, a PDF and extracted text."""
    files_with_text = texts.filter("has_text").select(
        replace_suffix(F.col("file_name"), ".pdf").alias("file_name"), "has_text"
    )
    has_pdf = F.col("outcome").isin("stored", "fetched")
    stage_counts = (
        attach(downloads, files_with_text.distinct(), ["file_name"])
        .groupBy("run_id")
        .agg(
            F.count("*").alias("papers"),
            F.count_if("has_record").alias("with_record"),
            F.count_if(F.col("outcome") != "unlisted").alias("with_url"),
            F.count_if(has_pdf).alias("with_pdf"),
            F.count_if(has_pdf & F.col("has_text")).alias("with_text"),
        )
    )
    return (
        page_chain.groupBy("run_id")
        .agg(F.sum("hits").alias("hits"))
        .join(stage_counts, "run_id", "left")
        .fillna(0)
    )


def count_studies(hits: DataFrame, papers: DataFrame, works: DataFrame) -> DataFrame:
    """Compute per-run counts for a review's flow diagram, from cleaned hits to distinct studies.

    A study is a work with at least one version found by the run. It has an abstract or a link if any of
    those versions does. ``papers`` holds paper metadata; a paper without a record counts as its own study.
    """
    paper_metadata = papers.join(
        works.select("paper_id", "work_id"), "paper_id"
    ).select(
        "paper_id",
        "work_id",
        F.col("abstract").isNotNull().alias("fetched_abstract"),
        F.col("open_access_pdf_url").isNotNull().alias("has_link"),
    )
    run_papers = hits.groupBy(*RUN_PAPER_KEYS).agg(
        F.count("*").alias("hits"), (F.count("abstract") > 0).alias("own_abstract")
    )
    studies = (
        attach(run_papers, paper_metadata, ["paper_id"])
        .groupBy("run_id", F.coalesce("work_id", "paper_id").alias("study"))
        .agg(
            F.sum("hits").alias("hits"),
            F.count("paper_id").alias("versions"),
            F.bool_or(F.col("own_abstract") | F.col("fetched_abstract")).alias(
                "has_abstract"
            ),
            F.bool_or("has_link").alias("has_link"),
        )
    )
    has_id = F.col("study").isNotNull()
    version_count = F.col("versions")
    return studies.groupBy("run_id").agg(
        F.sum("hits").alias("hits"),
        sum_or_zero(F.when(~has_id, F.col("hits"))).alias("without_id"),
        sum_or_zero(F.when(has_id, F.col("hits") - version_count)).alias(
            "repeated_hits"
        ),
        sum_or_zero(F.when(has_id, version_count - 1)).alias("other_versions"),
        F.count("study").alias("studies"),
        F.count_if(has_id & F.col("has_abstract")).alias("with_abstract"),
        F.count_if("has_link").alias("with_link"),
    )
