"""Requests that a run makes to the metadata service, with retries and call logging.

A request is a batch of ``ids`` for one endpoint, numbered within its run. A call is a single attempt at a request.
Successful calls are logged with their responses, so the log alone determines what is fetched and what is pending.
"""

import json
import math
import time
from bisect import bisect_right
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import count
from operator import itemgetter
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.functions.arrays import evaluate_once
from citeloom.functions.json_values import parse_json_record
from citeloom.operators.authors import explode_bylines
from citeloom.operators.batches import Pace, format_error, map_partition_rows
from citeloom.operators.hits import batch_ids
from citeloom.operators.lookups import HTTP_OK, REQUEST_KEYS
from citeloom.operators.skew import attach
from citeloom.params import SelectionParams
from citeloom.session import get_parallelism
from citeloom.sources import schemas
from citeloom.workspace import materialize

CALL_LOG = f"""{schemas.LOOKUP_CALLS},
    id_count INT, ids_digest BIGINT, outcome STRING, error_text STRING, ids ARRAY<STRING>, answers ARRAY<STRING>"""
OK, RETRY, FAILED = "ok", "retry", "failed"

# Busy statuses are retried indefinitely. Unavailable ones (service down or unreachable) have an attempt limit.
BUSY_STATUSES = (429, 500)
UNAVAILABLE_STATUSES = (502, 503, None)

_REPLAYED_IDS_PER_TASK = 50_000


class ServiceCall(NamedTuple):
    """A single request attempt. ``context`` holds data added by the service's ``prepare`` and ``spread`` hooks."""

    run_id: int
    endpoint: str
    request_no: int
    attempt: int
    ids: list[str]
    context: Any = None


class ServiceResponse(NamedTuple):
    """The result of a call. On HTTP 200, ``answers`` has one entry per id: a dict, JSON text, or None if unknown."""

    http_status: int | None
    answers: Sequence[dict | str | None] = ()


@dataclass(frozen=True)
class Service:
    """Client configuration for the metadata service.

    Attributes:
        send: Makes one call on an executor. An exception is treated as no response.
        pace: Limits on concurrent calls and on the number of requests persisted at once.
        pause: Sleeps for the given number of seconds between attempts; None disables the retry delay.
        prepare: Optional hook that adds a ``context`` to the requests for the given endpoint.
        spread: Optional hook that partitions a wave's requests for an endpoint into at most the given number of
            tasks. Data it adds to ``context`` is neither persisted nor reshuffled, so attach large payloads here.
    """

    send: Callable[[ServiceCall], ServiceResponse]
    pace: Pace = Pace()
    pause: Callable[[float], None] | None = time.sleep
    prepare: Callable[[DataFrame, str], DataFrame] | None = None
    spread: Callable[[str, DataFrame, int], DataFrame] | None = None


def recorded_service(calls: DataFrame, answers: Mapping[str, DataFrame]) -> Service:
    """Build a service that replays statuses from the ``calls`` log and responses from (id, JSON) tables.

    An attempt missing from the log gets no response, but a request with no logged attempts succeeds.
    """

    def join_logged_statuses(requests: DataFrame, endpoint: str) -> DataFrame:
        statuses = (
            calls.filter(F.col("endpoint") == endpoint)
            .groupBy(*REQUEST_KEYS, "attempt")
            .agg(F.min_by("http_status", "call_id").alias("http_status"))
            .groupBy(*REQUEST_KEYS)
            .agg(
                F.sort_array(F.collect_list(F.struct("attempt", "http_status"))).alias(
                    "statuses"
                )
            )
        )
        return requests.join(statuses, REQUEST_KEYS, "left")

    def partition_requests(
        endpoint: str, requests: DataFrame, num_partitions: int
    ) -> DataFrame:
        return _partition_with_responses(requests, answers[endpoint], num_partitions)

    # Use one wave, since every wave scans all responses. Each task persists its own calls, so a larger wave
    # loses no more work if interrupted.
    return Service(
        _replay_call,
        Pace(task_rows=2000, max_waves=1),
        pause=None,
        prepare=join_logged_statuses,
        spread=partition_requests,
    )


def _partition_with_responses(
    requests: DataFrame, responses: DataFrame, num_partitions: int
) -> DataFrame:
    """Return the requests with their replay ``context``, in at most ``num_partitions`` partitions.

    If all requests have a single id, no shuffle follows the join. Otherwise, one shuffle both groups the
    responses by request and distributes the requests across tasks.
    """
    responses = responses.toDF("id", "answer")
    request_size = F.size("ids")
    id_count, max_request_size = requests.agg(
        F.sum(request_size), F.max(request_size)
    ).first()
    if not max_request_size or max_request_size == 1:
        joined = attach(requests.withColumn("id", F.get("ids", 0)), responses, ["id"])
        context = F.struct("statuses", F.array("answer").alias("answers"))
        return (
            joined.withColumn("context", context)
            .drop("id", "answer", "statuses")
            .coalesce(num_partitions)
        )

    num_partitions = min(
        num_partitions,
        max(
            get_parallelism(requests.sparkSession),
            math.ceil(id_count / _REPLAYED_IDS_PER_TASK),
        ),
    )
    request_columns = requests.drop("ids", "statuses").columns
    context = F.struct(
        F.col("slots")[0]["statuses"].alias("statuses"),
        F.col("slots.answer").alias("answers"),
    )
    return (
        requests.select("*", F.posexplode("ids").alias("slot", "id"))
        .withColumn("statuses", F.when(F.col("slot") == 0, F.col("statuses")))
        .join(responses, "id", "left")
        .repartition(num_partitions, *REQUEST_KEYS)
        .groupBy(*request_columns)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("slot", "id", "answer", "statuses"))
            ).alias("slots")
        )
        .select(
            *request_columns, F.col("slots.id").alias("ids"), context.alias("context")
        )
    )


def _replay_call(call: ServiceCall) -> ServiceResponse:
    statuses = call.context["statuses"]
    if statuses is None:
        return ServiceResponse(HTTP_OK, call.context["answers"])
    logged = statuses[
        bisect_right(statuses, call.attempt, key=itemgetter("attempt")) - 1
    ]
    return ServiceResponse(
        logged["http_status"] if logged["attempt"] == call.attempt else None,
        call.context["answers"],
    )


def author_batches(log: DataFrame, batch_size: int) -> DataFrame:
    """Batch each run's distinct author ids from the paper responses in ``log``, in lexicographic order."""
    byline = parse_json_record(
        F.col("answer"), schemas.SERVICE_PAPER_AUTHORS, schemas.PAPER_AUTHORS
    )["authors"]
    papers = get_logged_responses(log, "paper").select(
        "run_id", evaluate_once(byline).alias("authors")
    )
    author_ids = materialize(
        explode_bylines(papers, "run_id").select("run_id", "author_id").distinct()
    )
    return batch_ids(author_ids, "author_id", ["run_id"], ["author_id"], batch_size)


def single_id_batches(batches: DataFrame, batch_size: int) -> DataFrame:
    """Split each run's batches of ``batch_size`` into single-id batches, numbered from 0 in the same order."""
    exploded = batches.select(
        "run_id", "batch_no", F.posexplode("ids").alias("slot", "id")
    )
    batch_no = F.col("batch_no") * batch_size + F.col("slot")
    return exploded.select(
        "run_id", batch_no.alias("batch_no"), F.array("id").alias("ids")
    )


def find_failed_runs(batches: DataFrame, endpoint: str, log: DataFrame) -> DataFrame:
    """Return the runs with a batch whose latest call failed. Requests no longer in ``batches`` are ignored."""
    failed_requests = _get_latest_calls(log, endpoint).filter(
        F.col("last.outcome") == FAILED
    )
    current_requests = batches.select("run_id", F.col("batch_no").alias("request_no"))
    return (
        failed_requests.join(current_requests, current_requests.columns, "left_semi")
        .select("run_id")
        .distinct()
    )


def _get_latest_calls(log: DataFrame, endpoint: str) -> DataFrame:
    latest_call = F.max(F.struct("attempt", "outcome", "ids_digest"))
    return (
        log.filter(F.col("endpoint") == endpoint)
        .groupBy(*REQUEST_KEYS)
        .agg(latest_call.alias("last"))
    )


def get_pending_requests(
    batches: DataFrame, endpoint: str, log: DataFrame, retry_failed: bool = False
) -> DataFrame:
    """Return requests for the batches with no final outcome in ``log``, resuming from the logged attempt count.

    A request becomes pending again if its ids have changed, or if it failed and ``retry_failed`` is set.
    """
    requests = batches.select(
        "run_id", F.lit(endpoint), "batch_no", "ids", F.xxhash64("ids")
    )
    joined = requests.toDF(*REQUEST_KEYS, "ids", "ids_digest").join(
        _get_latest_calls(log, endpoint), REQUEST_KEYS, "left"
    )
    is_final = F.col("last.outcome").isin([OK] if retry_failed else [OK, FAILED])
    is_complete = (
        is_final & (F.col("last.ids_digest") == F.col("ids_digest"))
    ).eqNullSafe(True)
    return (
        joined.filter(~is_complete)
        .withColumn("attempts_made", F.coalesce("last.attempt", F.lit(0)))
        .drop("last")
    )


def execute_requests(
    requests: DataFrame, service: Service, params: SelectionParams
) -> DataFrame:
    """Send each request from :func:`get_pending_requests` until it succeeds or fails; return ``CALL_LOG`` rows."""
    calls = map_partition_rows(
        requests,
        partial(_send_with_retries, service.send, service.pause, params),
        CALL_LOG,
    )
    return calls.withColumn("call_id", F.xxhash64(*REQUEST_KEYS, "attempt"))


def classify_call_outcome(
    http_status: int | None, attempt: int, attempt_limit: int
) -> str:
    """Classify a call as ``OK``, ``RETRY`` or ``FAILED``."""
    if http_status in BUSY_STATUSES or (
        http_status in UNAVAILABLE_STATUSES and attempt < attempt_limit
    ):
        return RETRY
    return OK if http_status == HTTP_OK else FAILED


def get_logged_responses(log: DataFrame, endpoint: str) -> DataFrame:
    """Return each non-null ``answer`` from an endpoint with its ``run_id``, ``requested_id`` and ``fetched_at``."""
    successful_calls = log.filter(
        (F.col("endpoint") == endpoint) & (F.col("outcome") == OK)
    )
    responses = successful_calls.select(
        "run_id", "called_at", F.inline(F.arrays_zip("ids", "answers"))
    )
    return responses.toDF("run_id", "fetched_at", "requested_id", "answer").filter(
        F.col("answer").isNotNull()
    )


def _send_with_retries(
    send: Callable[[ServiceCall], ServiceResponse],
    pause: Callable | None,
    params: SelectionParams,
    requests: Iterator[dict],
) -> Iterator[tuple]:
    for request in requests:
        key = [request[name] for name in REQUEST_KEYS]
        ids = request["ids"]
        for attempt in count(1):
            call = ServiceCall(
                *key, request["attempts_made"] + attempt, ids, request.get("context")
            )
            called_at, (status, error_text, responses) = datetime.now(UTC), _send(
                send, call
            )
            outcome = classify_call_outcome(status, attempt, params.attempt_limit)
            yield (
                *(None, *key, call.attempt, status, called_at),
                *(
                    len(ids),
                    request["ids_digest"],
                    outcome,
                    error_text,
                    None if outcome == RETRY else ids,
                    responses,
                ),
            )
            if outcome != RETRY:
                break
            if pause:
                pause(params.retry_wait)


def _send(
    send: Callable[[ServiceCall], ServiceResponse], call: ServiceCall
) -> tuple[int | None, str | None, list[str | None] | None]:
    """Send a call and return its status, error and responses. HTTP 200 with the wrong response count is an error."""
    try:
        status, responses = send(call)
        if status != HTTP_OK:
            return status, None, None
        return (
            status,
            None,
            [
                _to_json(response)
                for _, response in zip(call.ids, responses, strict=True)
            ],
        )
    except Exception as error:
        return None, format_error(error), None


def _to_json(response: dict | str | None) -> str | None:
    return (
        response
        if response is None or isinstance(response, str)
        else json.dumps(response)
    )
