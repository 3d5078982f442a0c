"""Build a review's corpus: every paper in the manifest with its metadata and best available text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.operators.records import with_derived_paper_columns
from citeloom.operators.skew import attach, first_per_group
from citeloom.workspace import materialize


def select_best_texts(
    tasks: DataFrame, papers: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return each paper in the download ``tasks`` with its latest full text, falling back to its abstract or null.

    Texts are matched to papers by file name. ``shared`` flags a file also used by another paper, so the text may
    belong to that paper. Files are selected on a narrow projection, and each text is joined only once.
    """
    documents = materialize(
        texts.filter(F.col("text") != "").select(
            "file_name", "file_path", "modified_at", "text"
        )
    )
    latest_first = [F.desc("modified_at"), F.desc("file_path")]
    file_names = tasks.select(
        "paper_id", F.regexp_replace("file_name", r"\.pdf\z", ".txt").alias("file_name")
    ).distinct()
    candidates = attach(
        file_names,
        first_per_group(documents.drop("text"), ["file_name"], latest_first),
        ["file_name"],
    )
    selected = materialize(
        first_per_group(candidates, ["paper_id"], latest_first).select(
            "paper_id", "file_path"
        )
    )
    file_texts = (
        selected.groupBy("file_path")
        .count()
        .join(documents.select("file_path", "text"), "file_path")
    )
    metadata = with_derived_paper_columns(papers).select(
        "paper_id", "title", "pub_year", "citation_count", "doi", "abstract"
    )
    text_source = F.when(F.col("text").isNotNull(), "fulltext").when(
        F.col("abstract").isNotNull(), "abstract"
    )
    return attach(
        selected.join(metadata, "paper_id", "left"), file_texts, ["file_path"]
    ).select(
        *metadata.drop("abstract").columns,
        "file_path",
        (F.col("count") > 1).eqNullSafe(True).alias("shared"),
        text_source.otherwise("none").alias("text_source"),
        F.coalesce("text", "abstract").alias("text"),
    )
