"""End-to-end pipeline test on a synthetic corpus that exercises all five stages."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import generate_text, records
from tests.support import make_arrow_table

DOCUMENTS_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG, kept STRING, size STRING"
BENCHMARK_QUESTION = generate_text(900, 30)


def write_corpus(output_dir, texts: dict) -> str:
    rows = [
        (doc_id, text, None, "web", len(text or ""), "own", "own")
        for doc_id, text in texts.items()
    ]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), output_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("item_id LONG, text STRING", [(1, BENCHMARK_QUESTION)]),
        output_dir / "benchmark.parquet",
    )
    return str(output_dir)


@pytest.fixture
def planted(tmp_path):
    texts = {doc_id: generate_text(doc_id, 100) for doc_id in range(10)} | {
        10: generate_text(10, 30_000)
    }
    texts |= {20: None, 21: "", 22: "buy now " * 50}
    texts |= {30: texts[1], 31: f"{texts[2]} and more"}
    texts |= {40: f"{generate_text(40, 80)} {BENCHMARK_QUESTION}"}
    texts |= {50: f"{generate_text(50, 80)} password=made-up-for-the-test"}
    return write_corpus(tmp_path, texts), texts


def test_each_stage_affects_only_targeted_documents(spark, planted, tmp_path):
    input_dir, texts = planted
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    input_dtypes, remaining_ids = docs_df.dtypes, set(texts)
    removed_ids_per_stage = [{20, 21, 22}, {30, 31}, {40}, set(), set()]
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, removed_ids_per_stage, strict=True
    ):
        stage(spark, docs_df, input_dir).write.parquet(str(tmp_path / name))
        docs_df, remaining_ids = (
            spark.read.parquet(str(tmp_path / name)),
            remaining_ids - removed_ids,
        )
        assert [row["doc_id"] for row in records(docs_df)] == sorted(remaining_ids)
        assert docs_df.dtypes[: len(input_dtypes)] == input_dtypes
    texts[50] = f"{generate_text(50, 80)} password=[REDACTED]"
    assert [tuple(row.values()) for row in records(docs_df)] == [
        (doc_id, texts[doc_id], None, "web", len(texts[doc_id]), "own", "own", 1)
        for doc_id in sorted(remaining_ids)
    ]
    assert records(corpus_pipeline.run(spark, input_dir)) == records(docs_df)
