"""Test that the collect stage's direct task writes match Spark's commit protocol output, using synthetic pages."""

from pyspark.sql import DataFrameWriter

from citeloom.plans.collect import queries
from citeloom.sources import sinks
from tests.support import settings
from tests.test_many_files import read_folder_contents


def write_with_both_writers(
    query, spark, data_dir, tmp_path, monkeypatch
) -> tuple[dict, dict]:
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        with monkeypatch.context() as patch:
            patch.delattr(DataFrameWriter, "partitionBy")
            query(spark, data_dir, str(tmp_path / "tasks"))
        monkeypatch.setattr(sinks, "mounted_path", lambda *_: None)
        query(spark, data_dir, str(tmp_path / "commit"))
    return read_folder_contents(tmp_path / "tasks"), read_folder_contents(
        tmp_path / "commit"
    )


def test_direct_write_of_raw_hits_and_hit_tables_matches_committed_write(
    spark, odd_folder, tmp_path, monkeypatch
):
    direct_output, committed_output = write_with_both_writers(
        queries.collect_search_hits, spark, odd_folder, tmp_path, monkeypatch
    )
    assert {folder.parts[0] for folder in direct_output} == {"raw", "hits"}
    assert direct_output == committed_output


def test_direct_write_of_ledgers_matches_committed_write(
    spark, odd_folder, tmp_path, monkeypatch
):
    direct_output, committed_output = write_with_both_writers(
        queries.collect_harvest_ledger, spark, odd_folder, tmp_path, monkeypatch
    )
    assert {"file=ledger_broad.json", "file=harvest_ledger.json"} < {
        folder.name for folder in direct_output
    }
    assert direct_output == committed_output
