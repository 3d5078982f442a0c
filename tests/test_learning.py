"""Test that models beat their baselines on the holdout set, have no label leakage, and are reproducible."""

import numpy as np
import pandas as pd
import pytest

from citeloom.plans.learning import queries
from tests.support import get_data_folder, read_rows, run_statement, write_tables


@pytest.fixture(scope="module")
def supplied():
    return get_data_folder("sf0.01")


def index_by_paper_id(df) -> pd.DataFrame:
    return (
        df.toArrow()
        .to_pandas()
        .set_index("paper_id", verify_integrity=True)
        .sort_index()
    )


def compute_holdout_auc(scores: pd.DataFrame) -> float:
    holdout = scores[scores["split"] == "test"]
    is_positive = holdout["label"].astype(bool)
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (
        holdout["score"].rank()[is_positive].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)


def copy_with_fake_holdout_labels(
    data_dir: str, output_dir, table: str, **overrides
) -> str:
    """Copy a table with its holdout labels replaced by fake values and return the new data directory."""
    rows = [
        row | overrides if (row["pub_year"] or 0) >= 2025 else row
        for row in read_rows(data_dir, table)
    ]
    return write_tables(output_dir, **{table: rows})


def test_review_classifier_meets_auc_threshold_without_label_leakage(
    spark, supplied, tmp_path
):
    scores = index_by_paper_id(queries.predict_review_type(spark, supplied))
    assert compute_holdout_auc(scores) >= 0.70
    assert (scores["predicted"] == (scores["score"] >= 0.5)).all()
    relabeled_dir = copy_with_fake_holdout_labels(
        supplied, tmp_path, "paper_corpus", publication_types=["Review"]
    )
    relabeled_scores = index_by_paper_id(
        queries.predict_review_type(spark, relabeled_dir)
    )
    assert relabeled_scores["score"].equals(scores["score"])


def test_field_classifier_beats_majority_baseline_without_label_leakage(
    spark, supplied, tmp_path
):
    predictions = index_by_paper_id(queries.predict_field_of_study(spark, supplied))
    holdout = predictions[predictions["split"] == "test"]
    assert (holdout["label"] == holdout["predicted"]).mean() >= holdout[
        "label"
    ].value_counts(normalize=True).max() + 0.20
    relabeled_dir = copy_with_fake_holdout_labels(
        supplied, tmp_path, "paper_corpus", fields_of_study=["Alchemy"]
    )
    assert index_by_paper_id(queries.predict_field_of_study(spark, relabeled_dir))[
        "predicted"
    ].equals(predictions["predicted"])


def test_field_classifier_predicts_all_100_separable_classes(spark, tmp_path):
    rows = [
        {
            "paper_id": f"{field}-{year}",
            "title": f"on word{field}",
            "pub_year": year,
            "fields_of_study": [f"f{field}"],
        }
        for field in range(100)
        for year in range(2018 + field % 3, 2027)
    ]
    predictions = index_by_paper_id(
        queries.predict_field_of_study(spark, write_tables(tmp_path, paper_corpus=rows))
    )
    assert (predictions["label"] == predictions["predicted"]).all()


def test_topic_scores_ignore_holdout_labels_and_query_terms(spark, supplied, tmp_path):
    rows = [
        (
            row | {"title": f"intrusion detection {row['title'] or ''}"}
            if (row["pub_year"] or 0) >= 2025
            else row
        )
        for row in read_rows(supplied, "paper_corpus")
    ]
    scores = index_by_paper_id(queries.score_topic_relevance(spark, supplied))
    relabeled_scores = index_by_paper_id(
        queries.score_topic_relevance(spark, write_tables(tmp_path, paper_corpus=rows))
    )
    assert relabeled_scores["label"].sum() > scores["label"].sum()
    assert np.allclose(relabeled_scores["score"], scores["score"], rtol=0, atol=1e-9)


def test_topic_model_predicts_relevance_without_query_terms(spark, supplied):
    scores = index_by_paper_id(queries.score_topic_relevance(spark, supplied))
    matched_ids = run_statement(supplied, "search_proximity")["paper_id"].to_pylist()
    assert set(scores.index[scores["label"]]) == set(matched_ids)
    assert compute_holdout_auc(scores) >= 0.80
    top_unmatched_ids = (
        scores[~scores["label"]]
        .sort_values(["score", "paper_id"], ascending=[False, True])
        .index[:100]
    )
    assert set(scores.index[scores["suggested"]]) == set(top_unmatched_ids)


def test_page_count_imputation_beats_median_baseline_without_label_leakage(
    spark, supplied, tmp_path
):
    papers = index_by_paper_id(queries.impute_page_counts(spark, supplied))
    holdout = papers[papers["split"] == "test"]
    median = papers.loc[papers["split"] == "train", "pages_total"].median()
    model_mae = (holdout["pages_total"] - holdout["predicted_pages"]).abs().mean()
    assert model_mae <= 0.75 * (holdout["pages_total"] - median).abs().mean()
    relabeled_dir = copy_with_fake_holdout_labels(
        supplied, tmp_path, "paper_records", journal={"pages": "1-900"}
    )
    relabeled_papers = index_by_paper_id(
        queries.impute_page_counts(spark, relabeled_dir)
    )
    assert np.allclose(
        relabeled_papers["predicted_pages"], papers["predicted_pages"], rtol=1e-6
    )


CORPORA = {
    "one paper without text": [{"paper_id": "a"}],
    "one class and equal texts": [
        {
            "paper_id": "a",
            "title": "Same",
            "publication_types": ["Review"],
            "fields_of_study": ["Art"],
        },
        {
            "paper_id": "b",
            "title": "Same",
            "publication_types": ["Review"],
            "fields_of_study": ["Art"],
        },
    ],
    "nothing to train on": [
        {
            "paper_id": "a",
            "title": "x",
            "pub_year": 2026,
            "publication_types": [None],
            "fields_of_study": [None],
        }
    ],
}


@pytest.mark.parametrize("corpus", [*CORPORA, "odd rows"])
def test_models_return_result_for_every_paper_on_degenerate_input(
    spark, odd_folder, tmp_path, corpus
):
    data_dir = (
        odd_folder
        if corpus not in CORPORA
        else write_tables(tmp_path, paper_corpus=CORPORA[corpus])
    )
    num_papers = len(read_rows(data_dir, "paper_corpus"))
    for query in (queries.predict_review_type, queries.score_topic_relevance):
        assert (
            index_by_paper_id(query(spark, data_dir))["score"].between(0, 1).sum()
            == num_papers
        )
    fields = index_by_paper_id(queries.predict_field_of_study(spark, data_dir))
    assert set(fields["predicted"]) <= (
        set(fields.loc[fields["split"] == "train", "label"]) or {None}
    )
    topics = index_by_paper_id(queries.cluster_paper_topics(spark, data_dir))
    assert (
        list(topics["topic"].isna())
        == list(topics["topic_words"].isna())
        == list(topics["token_count"] == 0)
    )


def test_page_count_is_predicted_for_every_record(spark, odd_folder):
    papers = index_by_paper_id(queries.impute_page_counts(spark, odd_folder))
    assert len(papers) == run_statement(odd_folder, "page_counts").num_rows
    assert papers["predicted_pages"].between(1, 20).all()
