"""Page count prediction from paper metadata."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.workspace import materialize_with_metrics


def predict_pages(papers: DataFrame) -> DataFrame:
    """Add ``predicted_pages``, fitted on the train ``split`` of paper records with derived columns.

    Page count roughly follows a power law in reference count, so this uses a log-log linear regression.
    Each count feature has a missing-value indicator, so rows with missing values are kept.
    """
    counts = (
        F.col("reference_count"),
        F.col("citation_count"),
        F.array_size("authors"),
        F.length("abstract"),
    )
    features = [F.log1p(F.greatest(count, F.lit(0))) for count in counts]
    features += [F.when(count > 0, 0.0).otherwise(1.0) for count in counts]
    is_train = F.col("split") == "train"
    examples, train_metrics = materialize_with_metrics(
        papers.select(
            "paper_id", "pages_total", "split", F.array(*features).alias("features")
        ),
        fewest=F.min(F.when(is_train, F.col("pages_total"))),
        most=F.max(F.when(is_train, F.col("pages_total"))),
    )
    if train_metrics["fewest"] == train_metrics["most"]:
        return examples.drop("features").withColumn(
            "predicted_pages", F.lit(float(train_metrics["most"] or 1))
        )
    examples = examples.withColumns(
        {"features": array_to_vector("features"), "label": F.log("pages_total")}
    )
    model = LinearRegression(solver="normal", regParam=1e-4).fit(
        examples.filter(is_train)
    )
    predicted_pages = F.least(
        F.greatest(F.exp("prediction"), F.lit(1.0)), F.lit(float(train_metrics["most"]))
    )
    return model.transform(examples).select(
        "paper_id", "pages_total", "split", predicted_pages.alias("predicted_pages")
    )
