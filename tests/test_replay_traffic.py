"""Test that replayed responses are written to the call log without repeated shuffles, using synthetic tables."""

import json
import random

import pytest

from citeloom.jobs.requests import run_requests, build_replay_service
from citeloom.sources.tables import load_table
from tests.support import measured, to_sorted_tuples, write_tables


@pytest.mark.usefixtures("at_scale")
def test_response_is_shuffled_once_per_request(spark, tmp_path):
    # Use a long random payload so that shuffle compression cannot shrink it.
    abstract = random.Random(0).randbytes(50_000).hex()
    num_runs = 60
    data_dir = write_tables(
        tmp_path / "in",
        hit_rows=[
            {"hit_id": run_id, "run_id": run_id, "paper_id": "p"}
            for run_id in range(num_runs)
        ],
        paper_records=[{"record_seq": 1, "paper_id": "p", "abstract": abstract}],
        author_records=[],
        reference_lists=[],
        lookup_calls=[(1, 0, "paper", 0, 1, 200, None)],
    )
    with measured(spark) as metrics:
        hits_df = load_table(spark, data_dir, "hit_rows")
        log_df = run_requests(
            hits_df, build_replay_service(spark, data_dir), str(tmp_path / "out")
        )
    [(response, count)] = to_sorted_tuples(
        log_df.filter("endpoint = 'paper'").groupBy(log_df["answers"][0]).count()
    )
    assert (json.loads(response)["abstract"], count) == (abstract, num_runs)
    assert metrics["shuffled"] < 1.5 * num_runs * len(abstract)
