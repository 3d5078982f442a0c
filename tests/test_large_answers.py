"""Test that large responses are not sorted once per request, using synthetic tables."""

from pyspark.sql import functions as F

from citeloom.jobs.lookup import get_reference_store
from citeloom.operators.skew import first_large_per_group, first_per_group, top
from citeloom.plans.metadata.queries import lookup_reference_lists
from tests.support import (
    assert_rows,
    measured,
    settings,
    to_sorted_tuples,
    write_tables,
)


def test_prefilter_collisions_do_not_change_first_row_per_group(spark, monkeypatch):
    df = spark.range(3000).selectExpr(
        "nullif(id % 100, 0) AS key", "nullif(id % 7, 3) AS rank", "id"
    )
    for num_words in (1, 1024):
        monkeypatch.setattr(top, "_SIEVE_WORDS", num_words)
        ranking_args = df, ["key"], ["rank", -F.col("id")]
        assert_rows(
            first_large_per_group(*ranking_args), first_per_group(*ranking_args)
        )


def test_memory_does_not_grow_with_reference_list_size_for_hot_key(spark, tmp_path):
    num_runs, memory_usage = 2000, []
    for size in (1, 200_000):
        references = [
            {
                "paper_id": "p",
                "data_items": [
                    {"cited_paper": {"paper_id": "x" * size, "pub_year": 2001}}
                ],
            }
        ]
        hits = [
            {"hit_id": run_id, "run_id": run_id, "paper_id": "p"}
            for run_id in range(num_runs)
        ]
        data_dir = write_tables(
            tmp_path / str(size),
            hit_rows=hits,
            reference_lists=references,
            lookup_calls=[],
        )
        with settings(
            spark, {"spark.sql.parquet.columnarReaderBatchSize": "64"}
        ), measured(spark) as metrics:
            result_df = lookup_reference_lists(spark, data_dir, f"{data_dir}/out")
            assert to_sorted_tuples(
                result_df.groupBy("status", "max_cited_year").count()
            ) == [("found", 2001, num_runs)]
        assert get_reference_store(spark, f"{data_dir}/out").read().count() == 1
        memory_usage.append(metrics["memory"])
    assert memory_usage[1] < 1.2 * memory_usage[0]
