"""Model-based queries that recover papers missed by filters and searches, and impute missing values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.text import tokens
from citeloom.operators.models.classification import (
    classify_texts,
    flag_suggestions,
    score_texts,
)
from citeloom.operators.models.features import assign_split
from citeloom.operators.models.page_counts import predict_pages
from citeloom.operators.models.topics import assign_topics
from citeloom.operators.records import get_current_papers, with_derived_paper_columns
from citeloom.operators.search import proximity_pairs
from citeloom.sources.tables import load_table, load_text_table
from citeloom.workspace import materialize


def predict_review_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from text whether each paper is a review, to recover untyped papers dropped by the type filter."""
    is_review = F.array_contains("publication_types", "Review").eqNullSafe(True)
    papers = _load_examples(
        spark, data_dir, F.when(F.size("publication_types") > 0, is_review)
    )
    return (
        score_texts(papers).drop("words").withColumn("predicted", F.col("score") >= 0.5)
    )


def predict_field_of_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each paper's primary field from text, to recover untagged papers dropped by the field filter."""
    return classify_texts(_load_examples(spark, data_dir, F.get("fields_of_study", 0)))


def score_topic_relevance(
    spark: SparkSession,
    data_dir: str,
    first: str = "intrusion",
    second: str = "detection",
    max_gap: int = 2,
) -> DataFrame:
    """Score each paper's similarity to the matches of a two-word query and flag likely false negatives.

    Both words are excluded from the features to prevent label leakage: the model would just learn the query.
    """
    is_match = (
        F.size(proximity_pairs(tokens("title", "abstract"), first, second, max_gap)) > 0
    )
    papers = _load_examples(spark, data_dir, is_match).withColumn(
        "words", F.array_except("words", F.lit([first, second]))
    )
    return flag_suggestions(materialize(score_texts(materialize(papers)).drop("words")))


def impute_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a page count for every paper, since the page metric has the largest weight in the score."""
    papers = with_derived_paper_columns(
        get_current_papers(load_table(spark, data_dir, "paper_records"))
    )
    return predict_pages(papers.withColumn("split", assign_split(F.col("pages_total"))))


def cluster_paper_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster papers by text into up to twelve topics, each with descriptive keywords."""
    papers = load_text_table(spark, data_dir, "paper_corpus").select(
        "paper_id", tokens("title", "abstract").alias("words")
    )
    return assign_topics(papers).select(
        "paper_id", F.size("words").alias("token_count"), "topic", "topic_words"
    )


def _load_examples(spark: SparkSession, data_dir: str, label: Column) -> DataFrame:
    corpus = load_text_table(spark, data_dir, "paper_corpus").withColumn("label", label)
    split = assign_split(F.col("label")).alias("split")
    return corpus.select(
        "paper_id", "label", split, tokens("title", "abstract").alias("words")
    )
