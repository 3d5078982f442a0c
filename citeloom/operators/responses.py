"""Classify download responses and fingerprint stored files."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.dates import truncate_to_utc_hour
from citeloom.functions.documents import (
    SMALL_BODY_BYTES,
    content_digest,
    is_pdf,
    origin_label,
    size_bytes,
)
from citeloom.functions.numbers import sum_or_zero
from citeloom.operators.lookups import HTTP_THROTTLED
from citeloom.operators.skew import attach
from citeloom.workspace import materialize

RESPONSE_KEYS = ["url", "fetcher", "attempt"]


@dataclass(frozen=True)
class FetchRule:
    """A fetcher's maximum attempts per URL and the HTTP statuses accepted for a PDF (None accepts any)."""

    attempts: int = 1
    statuses: range | None = None


# Try a plain client four times, then fall back to a second client once, then a browser, which reports no status.
DEFAULT_RULES = (
    FetchRule(4, range(-(2**31), 400)),
    FetchRule(1, range(200, 300)),
    FetchRule(1, None),
)


class AttemptStep(NamedTuple):
    """One attempt in the retry and fallback sequence."""

    number: int
    fetcher: int
    attempt: int
    statuses: range | None


def build_attempt_steps(
    rules: Sequence[FetchRule] = DEFAULT_RULES,
) -> list[AttemptStep]:
    """Expand ``rules`` into an ordered list of attempts. Step, fetcher and attempt numbers are 1-based."""
    attempts = [
        (fetcher, attempt, rule.statuses)
        for fetcher, rule in enumerate(rules, start=1)
        for attempt in range(1, rule.attempts + 1)
    ]
    return [
        AttemptStep(number, *fields) for number, fields in enumerate(attempts, start=1)
    ]


def matches_step(step: AttemptStep) -> Column:
    """Return whether a response's fetcher and attempt match ``step``."""
    return (F.col("fetcher") == step.fetcher) & (F.col("attempt") == step.attempt)


def classify_responses(responses: DataFrame) -> DataFrame:
    """Distinguish PDFs from error pages and mislabelled payloads. Payloads are dropped before deduplication."""
    payload = F.col("payload")
    return responses.select(
        *RESPONSE_KEYS,
        size_bytes(payload).alias("size_bytes"),
        is_pdf(payload).alias("is_pdf"),
        (
            is_pdf(payload) | F.col("content_type").rlike("(?i)pdf").eqNullSafe(True)
        ).alias("probe_ok"),
        (size_bytes(payload) < SMALL_BODY_BYTES).eqNullSafe(True).alias("is_small"),
    ).distinct()


def winning_step(rules: Sequence[FetchRule] = DEFAULT_RULES) -> Column:
    """Return the response's step number if it is a PDF with an accepted status, otherwise null."""

    def get_step_number_if_accepted(step: AttemptStep) -> Column:
        allowed_statuses = step.statuses
        is_accepted = (
            F.lit(True)
            if allowed_statuses is None
            else F.col("http_status").between(allowed_statuses[0], allowed_statuses[-1])
        )
        return F.when(matches_step(step) & is_accepted, step.number)

    return F.when(
        is_pdf(F.col("payload")),
        F.coalesce(*map(get_step_number_if_accepted, build_attempt_steps(rules))),
    )


def extract_url_evidence(
    responses: DataFrame, rules: Sequence[FetchRule] = DEFAULT_RULES
) -> DataFrame:
    """Extract each response's ``winning_step`` and success details, and flag final attempts that have a payload."""
    steps = build_attempt_steps(rules)
    payload = F.col("payload")
    succeeded = F.col("winning_step").isNotNull()
    return responses.withColumn("winning_step", winning_step(rules)).select(
        "url",
        "winning_step",
        F.when(succeeded, F.col("fetcher")).alias("fetcher"),
        F.when(succeeded, size_bytes(payload)).alias("size_bytes"),
        F.when(succeeded, content_digest(payload)).alias("sha256"),
        F.when(succeeded, F.col("fetched_at")).alias("succeeded_at"),
        (matches_step(steps[-1]) & payload.isNotNull()).alias("has_last_body"),
    )


def merge_url_evidence(evidence: DataFrame) -> DataFrame:
    """Aggregate to one row per URL, keeping its earliest success. Row order and duplicates do not affect the result."""
    detail_columns = ("fetcher", "size_bytes", "sha256", "succeeded_at")
    first_success_aggs = (
        F.min_by(name, "winning_step").alias(name) for name in detail_columns
    )
    return evidence.groupBy("url").agg(
        F.min("winning_step").alias("winning_step"),
        *first_success_aggs,
        F.bool_or("has_last_body").alias("has_last_body"),
    )


def classify_urls(
    merged_evidence: DataFrame, rules: Sequence[FetchRule] = DEFAULT_RULES
) -> DataFrame:
    """Assign each URL an ``outcome``: fetched, invalid (the final attempt's payload was not accepted) or failed."""
    succeeded = F.col("winning_step").isNotNull()
    return merged_evidence.select(
        "url",
        F.when(succeeded, "fetched")
        .when(F.col("has_last_body"), "invalid")
        .otherwise("failed")
        .alias("outcome"),
        "fetcher",
        F.coalesce("winning_step", F.lit(len(build_attempt_steps(rules)))).alias(
            "attempts_used"
        ),
        "size_bytes",
        "sha256",
        "succeeded_at",
    )


def compute_url_outcomes(
    responses: DataFrame, rules: Sequence[FetchRule] = DEFAULT_RULES
) -> DataFrame:
    """Reduce an attempt log to one outcome per URL."""
    return classify_urls(
        merge_url_evidence(extract_url_evidence(responses, rules)), rules
    ).drop("sha256", "succeeded_at")


def compute_origin_health(
    outcomes: DataFrame, num_fetchers: int = len(DEFAULT_RULES)
) -> DataFrame:
    """Compute download metrics per origin, including the success rate and successes by fetcher."""
    success_counts = (
        F.count_if(F.col("fetcher") == number).alias(f"by_fetcher_{number}")
        for number in range(1, num_fetchers + 1)
    )
    failure_counts = (
        F.count_if(F.col("outcome") == outcome).alias(outcome)
        for outcome in ("invalid", "failed")
    )
    return outcomes.groupBy(origin_label(F.col("url")).alias("origin")).agg(
        F.count("*").alias("urls"),
        *success_counts,
        *failure_counts,
        (F.count("fetcher") / F.count("*")).alias("success_rate"),
        F.avg("attempts_used").alias("mean_attempts"),
        sum_or_zero("size_bytes").alias("bytes_fetched"),
    )


def extract_response_counters(responses: DataFrame) -> DataFrame:
    """Map each response to its ``origin``, ``hour_start`` and 0/1 counters, dropping the payload."""
    status = F.col("http_status")
    payload = F.col("payload")
    counter_conditions = {
        "attempts": F.lit(True),
        "throttled": status == HTTP_THROTTLED,
        "client_errors": status.between(400, 499) & (status != HTTP_THROTTLED),
        "server_errors": status.between(500, 599),
        "unanswered": status.isNull() & payload.isNull(),
        "pdf_bodies": is_pdf(payload),
    }
    return responses.select(
        *RESPONSE_KEYS,
        origin_label(F.col("url")).alias("origin"),
        truncate_to_utc_hour(F.col("fetched_at")).alias("hour_start"),
        *(
            condition.eqNullSafe(True).cast("bigint").alias(name)
            for name, condition in counter_conditions.items()
        ),
    )


def sum_hourly_signals(signals: DataFrame) -> DataFrame:
    """Sum the counters by origin and hour."""
    keys = ["origin", "hour_start"]
    return signals.groupBy(*keys).agg(
        *(
            F.sum(name).alias(name)
            for name in signals.drop(*keys, *RESPONSE_KEYS).columns
        )
    )


def fingerprint_files(stored_files: DataFrame) -> DataFrame:
    """Compute each file's SHA-256 digest, the number of files that share it and the first of those by name."""
    payload = F.col("payload")
    fingerprints = materialize(
        stored_files.select(
            "file_name",
            size_bytes(payload).alias("size_bytes"),
            content_digest(payload).alias("sha256"),
            is_pdf(payload).alias("is_pdf"),
        )
    )
    digest_stats = fingerprints.groupBy("sha256").agg(
        F.count("*").alias("copies"), F.min("file_name").alias("first_copy")
    )
    return attach(fingerprints, digest_stats, ["sha256"]).select(
        *fingerprints.columns, "copies", "first_copy"
    )
