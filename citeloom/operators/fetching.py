"""Fetch PDFs through an ordered list of pluggable fetchers, or replay a log of their responses.

Rows that share a file name are tried sequentially: a later row is tried only if all earlier ones failed.
Skipped rows therefore trigger no requests, and the returned attempts match the calls made exactly.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import count, groupby
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.errors import InputError
from citeloom.functions.documents import PDF_SIGNATURE, SMALL_BODY_BYTES, size_bytes
from citeloom.operators.batches import format_error, map_partition_rows
from citeloom.operators.manifest import with_request_headers
from citeloom.operators.quotas import select_next_tasks, schedule_waves_by_host
from citeloom.operators.responses import (
    DEFAULT_RULES,
    RESPONSE_KEYS,
    FetchRule,
    AttemptStep,
    build_attempt_steps,
    matches_step,
    winning_step,
)
from citeloom.operators.skew import attach
from citeloom.session import get_parallelism
from citeloom.workspace import (
    new_temp_path,
    materialize,
    materialize_with_count,
    materialize_lookup,
    release,
)

# Failure reason prefixes, followed by the URL if nothing was downloaded or the file name if the body was not a PDF.
DOWNLOAD_FAILED_PREFIX = "download failed (all retries) for "
INVALID_PDF_PREFIX = "save_failed_or_invalid_pdf for "

# Persists and returns rows that have at least ``_FILE_COLUMNS``. Rows with a non-null size are files.
PersistFn = Callable[[DataFrame], DataFrame]

_TASK_COLUMNS = ["row_idx", "paper_id", "url", "file_name"]
_FILE_COLUMNS = ["file_name", "paper_id", "size_bytes", "payload"]
_RESULT_COLUMNS = [
    "answered",
    "http_status",
    "content_type",
    "error_text",
    "size_bytes",
    "succeeded",
]
_ATTEMPT_SCHEMA = """
    row_idx BIGINT, paper_id STRING, url STRING, file_name STRING, turn BIGINT, fetcher INT, attempt INT,
    answered BOOLEAN, http_status INT, content_type STRING, error_text STRING, size_bytes BIGINT,
    succeeded BOOLEAN, is_last BOOLEAN, takes_any_body BOOLEAN, payload BINARY"""
PERSISTED_SCHEMA = f"{_ATTEMPT_SCHEMA}, body_bytes BIGINT, wave_id STRING"


class FetchRequest(NamedTuple):
    """A single attempt to fetch a URL. ``step`` counts across all fetchers, ``attempt`` within the current one."""

    url: str
    origin: str | None
    referer: str | None
    step: int
    attempt: int
    context: Any


class FetchResponse(NamedTuple):
    """The result of a single fetch attempt."""

    http_status: int | None = None
    content_type: str | None = None
    payload: bytes | None = None
    error_text: str | None = None


@dataclass(frozen=True)
class Fetcher:
    """A strategy for fetching a URL. ``fetch`` returns None if there is no response, and may raise."""

    fetch: Callable[[FetchRequest], FetchResponse | None]
    rule: FetchRule = FetchRule()


@dataclass(frozen=True)
class Network:
    """Fetches URLs using the configured fetchers and concurrency limits.

    Attributes:
        fetchers: Fetchers to try, in order.
        connections: Maximum number of concurrent fetch tasks. Defaults to enough to use every core.
        contexts: Optional table of ``url`` and ``context``, one row per URL. The context, such as
            a cookie, is passed to the fetchers with each request.
        wave_turns: Maximum rows per file name that a task processes. Remaining rows are deferred to
            a later wave to keep task size bounded.
        per_host: Maximum number of concurrent tasks per host.
        task_rows: Rows per task, not counting additional rows for its last file name.
        host_quotas: Overrides for ``per_host``, keyed by full host name (case-insensitive).
    """

    fetchers: Sequence[Fetcher]
    connections: int | None = None
    contexts: DataFrame | None = None
    wave_turns: int = 100
    per_host: int = 2
    task_rows: int = 100
    host_quotas: Mapping[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if min([self.per_host, *self.host_quotas.values()]) < 1:
            raise InputError(
                "Every host needs a quota of at least one request at a time."
            )

    def fetch(self, tasks: DataFrame, keep: PersistFn) -> DataFrame:
        """Eagerly fetch ``tasks``, persist the PDFs with ``keep``, and return one row per attempt.

        Each wave's attempts and PDFs are persisted in a single commit before being read, so downstream
        steps never repeat a download and no PDF is written twice.
        """
        spark = tasks.sparkSession
        pending = materialize(tasks.select(*_TASK_COLUMNS))
        attempts_dir = new_temp_path(spark, "attempts")
        for iteration in count():
            for wave in self._waves(pending):
                attempts = get_persisted_attempts(
                    keep(_prepare_for_persistence(wave, has_file=F.col("succeeded")))
                )
                attempts.write.mode("append").parquet(f"{attempts_dir}/{iteration}")
            reader = spark.read.schema(attempts.schema)
            previous_pending = pending
            pending, pending_count = materialize_with_count(
                _get_pending_tasks(
                    pending, reader.parquet(f"{attempts_dir}/{iteration}")
                )
            )
            release(previous_pending)
            if not pending_count:
                release(pending)
                return reader.parquet(attempts_dir, recursiveFileLookup=True)

    def _waves(self, pending: DataFrame) -> Iterator[DataFrame]:
        requests = with_request_headers(select_next_tasks(pending, self.wave_turns))
        if self.contexts is not None:
            requests = attach(requests, self.contexts, ["url"])
        connections = self.connections or get_parallelism(pending.sparkSession)
        for wave in schedule_waves_by_host(
            requests, connections, self.per_host, self.task_rows, self.host_quotas
        ):
            yield map_partition_rows(
                wave, partial(_fetch_partition, tuple(self.fetchers)), _ATTEMPT_SCHEMA
            )


@dataclass(frozen=True)
class RecordedNetwork:
    """Replays a response log to reproduce a run or test a manifest offline.

    Responses are evaluated during the scan, so only payloads that will be stored are joined.
    """

    responses: DataFrame
    rules: Sequence[FetchRule] = DEFAULT_RULES

    def fetch(self, tasks: DataFrame, keep: PersistFn) -> DataFrame:
        """Fetch ``tasks`` from the response log. See :meth:`Network.fetch`."""
        attempts = materialize(self.replay(tasks))
        successes = materialize_lookup(
            attempts.filter("succeeded").select(
                *RESPONSE_KEYS, "file_name", "paper_id", "size_bytes"
            )
        )
        valid_responses = self.responses.filter(winning_step(self.rules).isNotNull())
        files = (
            valid_responses.join(successes, RESPONSE_KEYS)
            .select(*_FILE_COLUMNS)
            .dropDuplicates(["file_name"])
        )
        wave = keep(
            _prepare_for_persistence(attempts, has_file=F.lit(False)).unionByName(
                files, allowMissingColumns=True
            )
        )
        release(attempts, successes)
        return get_persisted_attempts(wave)

    def replay(self, tasks: DataFrame) -> DataFrame:
        """Return the attempts that ``tasks`` would make, given the recorded responses."""
        steps = build_attempt_steps(self.rules)
        success_step = F.col("won_at")
        response = F.struct(
            "http_status",
            "content_type",
            "error_text",
            size_bytes(F.col("payload")).alias("size_bytes"),
        )
        evaluated = self.responses.select(
            *RESPONSE_KEYS,
            response.alias("answer"),
            winning_step(self.rules).alias("won_at"),
        )
        step_responses = (
            F.first(F.when(matches_step(step), F.col("answer")), ignorenulls=True)
            for step in steps
        )
        url_responses = evaluated.groupBy("url").agg(
            F.array(*step_responses).alias("answers"),
            F.min(success_step).alias("won_at"),
        )
        candidates = attach(tasks.select(*_TASK_COLUMNS), url_responses, ["url"])
        first_successes = (
            candidates.filter(success_step.isNotNull())
            .groupBy("file_name")
            .agg(F.min("row_idx").alias("winner"))
        )

        def build_attempt(step: AttemptStep) -> Column:
            step_response = F.col("answers")[step.number - 1]
            succeeded = success_step.eqNullSafe(step.number)
            return F.struct(
                F.lit(step.fetcher).alias("fetcher"),
                F.lit(step.attempt).alias("attempt"),
                step_response.isNotNull().alias("answered"),
                step_response.alias("answer"),
                succeeded.alias("succeeded"),
                (succeeded | F.lit(step is steps[-1])).alias("is_last"),
                F.lit(step.statuses is None).alias("takes_any_body"),
            )

        attempts = F.slice(
            F.array(*map(build_attempt, steps)),
            1,
            F.coalesce(success_step, F.lit(len(steps))),
        )
        attempted_tasks = attach(candidates, first_successes, ["file_name"]).filter(
            F.col("row_idx") <= F.coalesce("winner", "row_idx")
        )
        return (
            attempted_tasks.select(*_TASK_COLUMNS, F.inline(attempts))
            .select("*", "answer.*")
            .drop("answer")
        )


AnyNetwork = Network | RecordedNetwork


def _prepare_for_persistence(attempts: DataFrame, has_file: Column) -> DataFrame:
    size = F.col("size_bytes")
    return attempts.withColumns(
        {"body_bytes": size, "size_bytes": F.when(has_file, size)}
    )


def get_persisted_attempts(waves: DataFrame) -> DataFrame:
    """Extract the attempt rows from persisted waves, without their payloads."""
    attempts = waves.filter(F.col("row_idx").isNotNull())
    return attempts.drop("payload", "size_bytes").withColumnRenamed(
        "body_bytes", "size_bytes"
    )


def _get_pending_tasks(tasks: DataFrame, attempts: DataFrame) -> DataFrame:
    progress = attempts.groupBy("file_name").agg(
        F.bool_or("succeeded").alias("won"), F.max("row_idx").alias("tried")
    )
    unresolved = attach(tasks, progress.filter(~F.col("won")), ["file_name"], "inner")
    return unresolved.filter(F.col("row_idx") > F.col("tried")).select(*tasks.columns)


def _fetch_partition(
    fetchers: Sequence[Fetcher], tries: Iterator[dict]
) -> Iterator[tuple]:
    steps = build_attempt_steps([fetcher.rule for fetcher in fetchers])
    for _, file_rows in groupby(tries, lambda row: row["file_name"]):
        for row, step in ((row, step) for row in file_rows for step in steps):
            request = FetchRequest(
                row["url"],
                row["origin"],
                row["referer"],
                step.number,
                step.attempt,
                row.get("context"),
            )
            has_response, (status, content_type, body, error) = _send(
                fetchers[step.fetcher - 1], request
            )
            is_accepted = step.statuses is None or (
                status is not None and int(status) in step.statuses
            )
            succeeded = (
                is_accepted and body is not None and body.startswith(PDF_SIGNATURE)
            )
            yield (
                *(row[name] for name in (*_TASK_COLUMNS, "turn")),
                *(step.fetcher, step.attempt),
                *(
                    has_response,
                    status,
                    content_type,
                    error,
                    None if body is None else len(body),
                    succeeded,
                ),
                *(succeeded or step is steps[-1], step.statuses is None),
                body if succeeded else None,
            )
            if succeeded:
                break


def _send(fetcher: Fetcher, request: FetchRequest) -> tuple[bool, FetchResponse]:
    """Send a request and return ``(has_response, response)``, capturing exceptions as error text."""
    try:
        response = fetcher.fetch(request)
    except Exception as error:
        return False, FetchResponse(error_text=format_error(error))
    return response is not None, response or FetchResponse()


def resolve_task_outcomes(tasks: DataFrame, attempts: DataFrame) -> DataFrame:
    """Determine each task's ``outcome`` as if the tasks had run sequentially in row order.

    The first success for a file name is ``fetched``. Later tasks, and tasks never tried because their file
    is already stored, are ``skipped``. The rest are ``failed``, with a ``reason``. An invalid PDF is reported
    only if the last fetcher accepts any body, as a browser does; otherwise the reason is a failed download.
    """
    last_attempts = attempts.filter("is_last").select(
        "row_idx", "fetcher", "size_bytes", "succeeded", "takes_any_body"
    )
    is_fetched = F.col("succeeded")
    size = F.col("size_bytes")
    outcome = (
        F.when(is_fetched, "fetched")
        .when(is_fetched.isNull(), "skipped")
        .otherwise("failed")
    )
    reason = F.when(
        F.col("takes_any_body") & size.isNotNull(),
        F.concat(F.lit(INVALID_PDF_PREFIX), "file_name"),
    ).otherwise(F.concat(F.lit(DOWNLOAD_FAILED_PREFIX), "url"))
    return tasks.join(last_attempts, "row_idx", "left").select(
        "row_idx",
        "paper_id",
        "url",
        "file_name",
        outcome.alias("outcome"),
        F.when(outcome == "failed", reason).alias("reason"),
        F.when(is_fetched, F.col("fetcher")).alias("fetcher"),
        F.when(is_fetched, size).alias("size_bytes"),
        F.when(is_fetched, size < SMALL_BODY_BYTES).alias("is_small"),
    )


def attempt_log(attempts: DataFrame) -> DataFrame:
    """Select the attempt log columns. ``wave_id`` distinguishes attempts for the same row across runs."""
    return attempts.select(
        "row_idx", "fetcher", "attempt", "url", *_RESULT_COLUMNS, "wave_id"
    )


def with_rejected_rows(outcomes: DataFrame, validated: DataFrame) -> DataFrame:
    """Append the manifest rows that failed validation, with outcome ``rejected``."""
    rejected = validated.filter(F.col("verdict") == "rejected").withColumnRenamed(
        "verdict", "outcome"
    )
    return outcomes.unionByName(rejected.drop("title"), allowMissingColumns=True)


def collect_failures(outcomes: DataFrame) -> DataFrame:
    """Return ``paperId``, ``url`` and ``reason`` for every rejected or failed row."""
    return outcomes.filter(F.col("reason").isNotNull()).select(
        F.col("paper_id").alias("paperId"), "url", "reason"
    )
