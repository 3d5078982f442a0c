"""Lookup stage: execute each run's requests with retries and record them in a durable call log."""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citeloom.functions.arrays import evaluate_once
from citeloom.functions.json_values import parse_json_record
from citeloom.operators import calls
from citeloom.operators.hits import paper_id_batches
from citeloom.operators.records import (
    get_current_authors,
    get_current_papers,
    identify_authors,
    identify_papers,
)
from citeloom.operators.skew import attach, first_large_per_group
from citeloom.params import DEFAULT_PARAMS, SelectionParams
from citeloom.sources import filesystem
from citeloom.sources.metadata import (
    RESPONSE_CODEC,
    ENDPOINTS,
    append_records,
    append_reference_lists,
    load_appendable_table,
)
from citeloom.sources.schemas import empty_table
from citeloom.sources.sinks import create_append_writer
from citeloom.sources.tables import load_table
from citeloom.workspace import materialize, release

_ID_RESOLVERS_BY_ENDPOINT = {
    "paper": (identify_papers, "paper_id"),
    "author": (identify_authors, "author_id"),
}


def run_requests(
    hits: DataFrame,
    service: calls.Service,
    data_dir: str,
    params: SelectionParams = DEFAULT_PARAMS,
    retry_failed: bool = False,
) -> DataFrame:
    """Run :func:`run_request_batches` to completion and return the call log."""
    for _ in run_request_batches(hits, service, data_dir, params, retry_failed):
        continue
    return read_call_log(hits.sparkSession, data_dir)


def run_request_batches(
    hits: DataFrame,
    service: calls.Service,
    data_dir: str,
    params: SelectionParams = DEFAULT_PARAMS,
    retry_failed: bool = False,
) -> Iterator[str]:
    """Request each run's papers, then authors, then references, yielding the endpoint after each persisted wave.

    Each task appends its calls and responses to ``lookup_calls`` in ``data_dir`` as one file. That log is the
    job's only state, so only the requests of in-flight tasks are repeated after an interruption. When an
    endpoint completes, new responses are appended to its table in ``data_dir``.

    A failed request cancels only the later endpoints of its own run. A rerun does not retry it unless
    ``retry_failed`` is set or the request's hits have been changed or removed.
    """
    spark = hits.sparkSession
    batch_size = params.batch_size
    cleanup = ExitStack()

    def read_log() -> DataFrame:
        return read_call_log(spark, data_dir)

    def materialize_scoped(df: DataFrame) -> DataFrame:
        materialized = materialize(df)
        cleanup.callback(release, materialized)
        return materialized

    def fetch(endpoint: str, batches: DataFrame) -> Iterator[str]:
        requests = calls.get_pending_requests(
            batches, endpoint, read_log(), retry_failed
        )
        distribute = partial(service.spread, endpoint) if service.spread else None
        for wave in service.pace.waves(
            service.prepare(requests, endpoint) if service.prepare else requests,
            distribute,
        ):
            call_results = calls.execute_requests(wave, service, params)
            create_append_writer(call_results).parquet(
                _call_log_path(data_dir), compression=RESPONSE_CODEC
            )
            yield endpoint
        _append_new_responses(read_log(), endpoint, data_dir)

    def drop_failed_runs(
        runs: DataFrame, endpoint: str, batches: DataFrame
    ) -> DataFrame:
        return materialize_scoped(
            runs.join(
                calls.find_failed_runs(batches, endpoint, read_log()),
                "run_id",
                "left_anti",
            )
        )

    if not filesystem.exists(spark, _call_log_path(data_dir)):
        empty_table(spark, calls.CALL_LOG).write.parquet(_call_log_path(data_dir))
    with cleanup:
        # Numbering ids takes several scans, so materialize each set of batches once and reuse it.
        paper_batches = materialize_scoped(paper_id_batches(hits, batch_size))
        yield from fetch("paper", paper_batches)
        runs = drop_failed_runs(
            hits.select("run_id").distinct(), "paper", paper_batches
        )
        author_batches = materialize_scoped(
            attach(
                calls.author_batches(read_log(), batch_size),
                runs,
                ["run_id"],
                "left_semi",
            )
        )
        yield from fetch("author", author_batches)
        runs = drop_failed_runs(runs, "author", author_batches)
        yield from fetch(
            "references",
            calls.single_id_batches(
                attach(paper_batches, runs, ["run_id"], "left_semi"), batch_size
            ),
        )


def read_call_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``lookup_calls``, including the columns this stage adds, such as each call's outcome and responses."""
    return spark.read.schema(calls.CALL_LOG).parquet(_call_log_path(data_dir))


def build_replay_service(spark: SparkSession, data_dir: str) -> calls.Service:
    """Build a service that replays the call log in ``data_dir`` and responds with the current records stored there."""

    def serialize_records(
        endpoint: str, records: DataFrame, id_column: str
    ) -> DataFrame:
        _, response_schema, record_schema = ENDPOINTS[endpoint]
        fields = StructType.fromDDL(record_schema)
        values = (
            F.col(f.name) if f.name in records.columns else F.lit(None).cast(f.dataType)
            for f in fields
        )
        return records.select(
            id_column, F.to_json(F.struct(*values).cast(f"STRUCT<{response_schema}>"))
        )

    papers, authors, reference_lists = (
        load_table(spark, data_dir, endpoint.table) for endpoint in ENDPOINTS.values()
    )
    responses = {
        "paper": serialize_records("paper", get_current_papers(papers), "paper_id"),
        "author": serialize_records(
            "author", get_current_authors(authors), "author_id"
        ),
        "references": serialize_records("references", reference_lists, "paper_id"),
    }
    return calls.recorded_service(
        load_table(spark, data_dir, "lookup_calls"), responses
    )


def _append_new_responses(call_log: DataFrame, endpoint: str, data_dir: str) -> None:
    """Append the latest response for each id to the endpoint's table, unless it is already present."""
    table, response_schema, record_schema = ENDPOINTS[endpoint]
    logged = calls.get_logged_responses(call_log, endpoint)
    latest = first_large_per_group(
        logged, ["requested_id"], [-F.unix_micros("fetched_at")]
    )
    responses = latest.withColumn(
        "record",
        evaluate_once(
            parse_json_record(F.col("answer"), response_schema, record_schema)
        ),
    )
    if endpoint not in _ID_RESOLVERS_BY_ENDPOINT:
        append_reference_lists(responses, data_dir)
        return
    resolve_ids, id_column = _ID_RESOLVERS_BY_ENDPOINT[endpoint]
    existing = resolve_ids(
        load_appendable_table(call_log.sparkSession, data_dir, table)
    )
    missing = resolve_ids(responses.select("*", "record.*")).join(
        existing, [id_column, "fetched_at"], "left_anti"
    )
    missing = materialize(missing.select("requested_id", "fetched_at", "record"))
    append_records(missing, data_dir, table)
    release(missing)


def _call_log_path(data_dir: str) -> str:
    return f"{data_dir}/lookup_calls.parquet"
