"""From raw documents to a training mix: filter, deduplicate, decontaminate, redact and mix.

Each stage takes a Spark session, the previous stage's output, and the data directory. All stages process the
full text, return empty output for empty input, and pass other columns through unchanged, regardless of name.
Duplicate rows are treated identically, except that deduplication keeps only one of them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from citeloom.llm.decontamination import remove_contaminated
from citeloom.llm.dedup import drop_near_duplicates
from citeloom.llm.mixing import round_robin_weights, mix_sources, word_count
from citeloom.llm.quality import filter_quality
from citeloom.llm.secrets import redact_secrets
from citeloom.llm.tables import load_corpus_table
from citeloom.session import build_session, configure
from citeloom.workspace import materialize, release

# Assigned round-robin to the sources in name order.
SOURCE_WEIGHTS = (1, 2, 3)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass all quality rules. Documents with null or empty text are dropped."""
    return filter_quality(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest ID in each cluster. Documents with no words are all kept."""
    configure(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a passage with the benchmark. Documents with null or empty text are kept."""
    return remove_contaminated(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping documents, updating ``n_chars`` where the text changes."""
    configure(spark)
    return redact_secrets(docs, length="n_chars" if "n_chars" in docs.columns else None)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of the word count.

    The added ``copy`` column numbers a document's repeats. A null source is treated as a separate source,
    and null text counts as zero words.
    """
    configure(spark)
    return mix_sources(docs, word_count(), round_robin_weights(*SOURCE_WEIGHTS))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scans", mask_secrets),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result in the shared directory for the next stage."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline on a data directory and write the training mix to a new output directory."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
