"""Streaming jobs that monitor the logs of download attempts and metadata API calls."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeloom.functions.dates import periods_since_epoch
from citeloom.operators import responses
from citeloom.operators.lookups import HTTP_THROTTLED, REQUEST_KEYS
from citeloom.operators.skew import attach
from citeloom.streaming.feeds import (
    drain_into_keyed_table,
    drain_into_totals,
    without_repeats,
)

BURST_GAP_SECONDS = 60


def track_url_outcomes(attempts: DataFrame, state_dir: str) -> DataFrame:
    """Maintain each URL's outcome. A late-arriving success from an earlier attempt takes precedence."""
    table = drain_into_keyed_table(
        responses.extract_url_evidence(attempts),
        state_dir,
        ["url"],
        responses.merge_url_evidence,
    )
    return responses.classify_urls(table.read())


def track_origin_errors(attempts: DataFrame, state_dir: str) -> DataFrame:
    """Maintain attempt and error counts per origin and hour, deduplicating rows across all batches.

    Counts are sharded by hour, so a batch rewrites only the shards for its hours, regardless of the number of origins.
    """
    counters = without_repeats(responses.extract_response_counters(attempts))
    return drain_into_totals(
        counters, state_dir, ["hour_start"], responses.sum_hourly_signals
    )


def track_throttle_bursts(calls: DataFrame, state_dir: str) -> DataFrame:
    """Sessionize each run's rate-limited calls into bursts with no gap longer than ``BURST_GAP_SECONDS``.

    Session windows would need a watermark and send all of a run's calls to one task. Instead, calls are counted
    per request in fixed time slots as long as the gap. A slot cannot contain more than one burst, so bursts are
    sequences of slots, and a late call that merges two bursts updates only one slot.
    """
    throttled = calls.filter(F.col("http_status") == HTTP_THROTTLED).select(
        "call_id", *REQUEST_KEYS, "called_at"
    )
    slots = without_repeats(throttled).select(
        *REQUEST_KEYS,
        periods_since_epoch(F.col("called_at"), BURST_GAP_SECONDS).alias("slot"),
        F.col("called_at").alias("first_at"),
        F.col("called_at").alias("last_at"),
        F.lit(1).cast("bigint").alias("calls"),
    )
    slot_totals = drain_into_totals(
        slots,
        state_dir,
        ["slot"],
        lambda df: df.groupBy(*REQUEST_KEYS, "slot").agg(*_burst_aggregates()),
    )
    return _sessionize_slots(slot_totals)


def _burst_aggregates() -> list[Column]:
    return [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("calls").alias("calls"),
    ]


def _sessionize_slots(slot_totals: DataFrame) -> DataFrame:
    """Group slots into bursts. The window has one row per slot, so it scales with run duration, not call volume."""
    slot_keys = ["run_id", "slot"]
    run_window = Window.partitionBy("run_id").orderBy("slot")
    gap_micros = F.unix_micros("first_at") - F.unix_micros(
        F.lag("last_at").over(run_window)
    )
    bursts = (
        slot_totals.groupBy(*slot_keys)
        .agg(*_burst_aggregates())
        .withColumn("follows_pause", gap_micros > BURST_GAP_SECONDS * 1_000_000)
        .select(
            *slot_keys, F.count_if("follows_pause").over(run_window).alias("burst_no")
        )
    )
    return (
        attach(slot_totals, bursts, slot_keys, "inner")
        .groupBy("run_id", "burst_no")
        .agg(
            *_burst_aggregates(),
            F.count_distinct("endpoint", "request_no").alias("requests"),
        )
        .drop("burst_no")
    )
