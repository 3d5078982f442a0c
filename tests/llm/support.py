"""Helpers for testing with small corpora. All text is synthetic."""

import math
import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_arrow_table, get_final_plan, make_df

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï\u00a0cödé 😀 İ K \x00 \x1c\u2028 end",
    "a " * 40,
]

EMBEDDINGS_SCHEMA = "vec_id LONG, embedding ARRAY<FLOAT>, label INT"
INVALID_VECTORS = [None, [], [None], [math.nan], [math.inf], [-math.inf]]


def generate_text(seed: int, num_words: int) -> str:
    """Generate seeded random text in which words rarely repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghiklmnoprstuvw", k=rng.randint(3, 9)))
        for _ in range(num_words)
    )


def tokenize_words(
    text: str | None, word_pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    """Split text into words, lowercasing only ASCII letters."""
    return re.findall(word_pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE))


def corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return make_df(spark, "doc_id LONG, text STRING", enumerate(texts))


def write_embeddings(output_dir: Path, rows: Iterable[tuple]) -> str:
    """Write an embeddings table to the directory and return the directory path."""
    pq.write_table(
        make_arrow_table(EMBEDDINGS_SCHEMA, rows), output_dir / "embeddings.parquet"
    )
    return str(output_dir)


def is_valid_vector(vector: list | None) -> bool:
    """Return whether the vector is non-empty and contains only finite values."""
    return bool(vector) and all(
        value is not None and math.isfinite(value) for value in vector
    )


def records(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect rows as dicts, sorted by the given columns (the first column by default)."""
    return (
        df.toArrow()
        .sort_by([(name, "ascending") for name in sort_cols or df.columns[:1]])
        .to_pylist()
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the query plan contains no Python, pandas or Arrow UDFs."""
    assert not re.search("Python|Pandas|InArrow", get_final_plan(df))
