"""Look up batches of ids in the metadata service and analyze its call log.

A lookup maps a DataFrame of batches, each with an ``ids`` array, to a DataFrame of responses. The
output keeps the batch's other columns and has one row per id: its 1-based ``slot``, ``requested_id``,
``ok``, ``error_text`` and ``record``, which is null if the id is unknown.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.functions.dates import format_utc_date
from citeloom.functions.json_values import parse_json_record
from citeloom.operators.batches import Pace, format_error, map_partition_rows
from citeloom.operators.skew import attach

Lookup = Callable[[DataFrame], DataFrame]
BatchCall = Callable[[list[str]], Sequence[dict | Exception | None]]

REQUEST_KEYS = ["run_id", "endpoint", "request_no"]
HTTP_OK = 200
HTTP_THROTTLED = 429

# Endpoints whose requests must succeed for a run to be enriched at all.
ESSENTIAL_ENDPOINTS = ("paper", "author")


@dataclass(frozen=True)
class RemoteLookup:
    """A lookup backed by a remote service. Jobs submit one wave at a time and log it before starting the next."""

    call: BatchCall
    answer_schema: str
    record_schema: str
    pace: Pace

    def __call__(self, batches: DataFrame) -> DataFrame:
        result_ddl = "slot INT, requested_id STRING, ok BOOLEAN, error_text STRING, answer STRING"
        responses = map_partition_rows(
            batches,
            partial(_lookup_batches, self.call),
            f"{batches.drop('ids').schema.toDDL()}, {result_ddl}",
        )
        return responses.withColumn(
            "record",
            parse_json_record(F.col("answer"), self.answer_schema, self.record_schema),
        )


def remote_lookup(
    call: BatchCall,
    answer_schema: str,
    record_schema: str,
    connections: int | None = None,
    batches_per_task: int = 50,
) -> RemoteLookup:
    """Create a lookup that runs ``call`` on the executors in short tasks, at most ``connections`` at a time.

    ``call`` takes a batch's ids and returns a JSON-serializable dict, None or an exception for each, in
    the same order. It is responsible for backoff and retries. If it raises, only that batch fails.
    Records are parsed with ``answer_schema`` and take the field names of ``record_schema``; the raw JSON
    is kept in ``answer``.
    """
    return RemoteLookup(
        call, answer_schema, record_schema, Pace(connections, batches_per_task)
    )


def _lookup_batches(call: BatchCall, batches: Iterator[dict]) -> Iterator[tuple]:
    for batch in batches:
        ids = batch.pop("ids")
        try:
            outcomes = [
                _to_outcome_tuple(response)
                for _, response in zip(ids, call(ids), strict=True)
            ]
        except Exception as error:
            outcomes = [_to_outcome_tuple(error)] * len(ids)
        for slot, (requested_id, result) in enumerate(zip(ids, outcomes), start=1):
            yield *batch.values(), slot, requested_id, *result


def _to_outcome_tuple(response: dict | Exception | None) -> tuple:
    if isinstance(response, Exception):
        return False, format_error(response), None
    return True, None, None if response is None else json.dumps(response)


def table_lookup(records: DataFrame, id_column: str) -> Lookup:
    """Create a lookup backed by a table with one record per id. Its requests never fail."""
    records_by_id = records.select(
        F.col(id_column).alias("requested_id"),
        F.struct(*records.columns).alias("record"),
    )

    def lookup(batches: DataFrame) -> DataFrame:
        requested_ids = batches.select(
            "*", F.posexplode("ids").alias("slot", "requested_id")
        ).drop("ids")
        return attach(requested_ids, records_by_id, ["requested_id"]).withColumns(
            {
                "slot": F.col("slot") + 1,
                "ok": F.lit(True),
                "error_text": F.lit(None).cast("string"),
            }
        )

    return lookup


def with_recorded_failures(lookup: Lookup, calls: DataFrame, endpoint: str) -> Lookup:
    """Wrap ``lookup`` to replay each run's batch failures recorded in the ``calls`` log."""
    failures = failed_requests(calls.filter(F.col("endpoint") == endpoint)).select(
        "run_id",
        F.col("request_no").alias("batch_no"),
        F.lit("no call succeeded").alias("failure"),
    )
    ok = F.col("ok") & F.col("failure").isNull()
    outcome_columns = {
        "ok": ok,
        "error_text": F.coalesce("failure", "error_text"),
        "record": F.when(ok, F.col("record")),
    }

    def lookup_with_failures(batches: DataFrame) -> DataFrame:
        return (
            lookup(batches.join(failures, ["run_id", "batch_no"], "left"))
            .withColumns(outcome_columns)
            .drop("failure")
        )

    return lookup_with_failures


def failed_requests(calls: DataFrame) -> DataFrame:
    """Return the requests with no successful call."""
    succeeded = F.bool_or(F.col("http_status").eqNullSafe(HTTP_OK)).alias("succeeded")
    return (
        calls.groupBy(*REQUEST_KEYS)
        .agg(succeeded)
        .filter(~F.col("succeeded"))
        .drop("succeeded")
    )


def find_failed_runs(calls: DataFrame) -> DataFrame:
    """Return the runs with at least one failed paper or author batch."""
    return (
        failed_requests(calls.filter(F.col("endpoint").isin(*ESSENTIAL_ENDPOINTS)))
        .select("run_id")
        .distinct()
    )


def build_retry_report(calls: DataFrame) -> DataFrame:
    """Aggregate volume, retries, throttling and failures by endpoint and UTC date of each request's first call."""
    status = F.col("http_status")
    requests = (
        calls.select("call_id", *REQUEST_KEYS, status, "called_at")
        .distinct()
        .groupBy(*REQUEST_KEYS)
        .agg(
            format_utc_date(F.min("called_at")).alias("call_day"),
            F.count("*").alias("calls"),
            F.count_if(status == HTTP_OK).alias("successes"),
            F.count_if(status == HTTP_THROTTLED).alias("throttled"),
            F.count_if(status.isNull()).alias("unanswered"),
        )
    )
    return requests.groupBy("endpoint", "call_day").agg(
        F.count("*").alias("requests"),
        F.sum("calls").alias("calls"),
        F.count_if(F.col("successes") == 0).alias("failed_requests"),
        F.count_if(F.col("calls") > 1).alias("retried_requests"),
        F.sum("throttled").alias("throttled_calls"),
        F.sum("unanswered").alias("unanswered_calls"),
        F.max("calls").alias("most_calls"),
    )
