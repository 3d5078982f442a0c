"""Build audit ledgers for harvests and compare consecutive harvests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.dates import format_utc_timestamp
from citeloom.functions.lists import join_list
from citeloom.operators.pages import (
    HARVEST_KEYS,
    MERGED_FILE_TEMPLATE,
    PAGE_FILE_TEMPLATE,
)
from citeloom.operators.skew import attach, with_neighbours
from citeloom.workspace import materialize

DEFAULT_PAGE_SIZE = 1000
MODES = ("BROAD", "PRECISE")

# Notes recorded in the ledger when pagination ends in a failure.
ERROR_NOTE = "HTTP %d during bulk fetch; saved error page and aborted."
UNREADABLE_NOTE = "Unreadable page."

_SEARCH_SETTINGS = [
    "query_text",
    "year_range",
    "fields_of_study",
    "publication_types",
    "page_size",
]
MODE_LEDGER_FIELDS = [
    "search_mode",
    "search_id",
    "date_time_utc",
    *_SEARCH_SETTINGS,
    "page_files",
    "merged_file",
    "notes",
    "hits_reported",
    "hits_retrieved",
]


def summarize_harvests(page_chain: DataFrame) -> DataFrame:
    """Return one row per harvest with its search id, timestamps, page and hit counts, and completion status."""
    page_kind = F.col("page_kind")
    note = F.when(
        page_kind == "error", F.format_string(ERROR_NOTE, "http_status")
    ).when(page_kind == "unreadable", UNREADABLE_NOTE)
    return page_chain.groupBy(*HARVEST_KEYS).agg(
        F.min_by("search_id", "page_no").alias("search_id"),
        F.min("landed_at").alias("started_at"),
        F.max("landed_at").alias("ended_at"),
        F.count("*").alias("pages"),
        F.sort_array(F.collect_list("page_no")).alias("page_numbers"),
        F.sum("hits").alias("hits_retrieved"),
        F.max(note).alias("notes"),
        F.bool_or((page_kind == "ok") & ~F.col("has_token")).alias("finished"),
    )


def mode_ledgers(page_chain: DataFrame, searches: DataFrame) -> DataFrame:
    """Join each harvest summary to its saved search settings and add the remaining ledger fields."""
    mode = F.lower("search_mode")
    page_files = F.transform(
        "page_numbers",
        lambda page_no: F.format_string(PAGE_FILE_TEMPLATE, mode, page_no),
    )
    settings = searches.select("search_id", *_SEARCH_SETTINGS)
    return attach(summarize_harvests(page_chain), settings, ["search_id"]).withColumns(
        {
            "date_time_utc": format_utc_timestamp(F.col("started_at")),
            "page_size": F.coalesce("page_size", F.lit(DEFAULT_PAGE_SIZE)),
            "page_files": join_list(page_files),
            "merged_file": F.format_string(MERGED_FILE_TEMPLATE, mode),
            # Left null because the total reported by the service is only an estimate.
            "hits_reported": F.lit(None).cast("bigint"),
        }
    )


def build_run_ledgers(ledgers: DataFrame) -> DataFrame:
    """Return one row per run with totals and a nested ``mode_ledgers`` array, broad mode first."""

    def get_mode_value(mode: str, column_name: str) -> Column:
        return F.max(F.when(F.col("search_mode") == mode, F.col(column_name)))

    nested_ledgers = F.sort_array(F.collect_list(F.struct(*MODE_LEDGER_FIELDS)))
    return ledgers.groupBy("run_id").agg(
        format_utc_timestamp(F.max("ended_at")).alias("date_time_utc"),
        join_list(nested_ledgers["search_mode"]).alias("modes"),
        get_mode_value("BROAD", "pages").alias("broad_pages"),
        get_mode_value("BROAD", "hits_retrieved").alias("broad_hits"),
        get_mode_value("PRECISE", "pages").alias("precise_pages"),
        get_mode_value("PRECISE", "hits_retrieved").alias("precise_hits"),
        F.sum("hits_retrieved").alias("total_hits"),
        F.when(F.count("notes") > 0, join_list(nested_ledgers["notes"])).alias("notes"),
        (F.count_if("finished") == len(MODES)).alias("complete"),
        nested_ledgers.alias("mode_ledgers"),
    )


def compare_harvests(page_chain: DataFrame, hits: DataFrame) -> DataFrame:
    """Count each harvest's added, dropped and first-seen papers relative to earlier harvests of the same search.

    ``hits`` holds the rows from the ``page_chain`` pages. Each hit counts towards its own harvest and,
    flagged as ``before``, towards the next one, which avoids a self-join between harvests.
    """
    harvests = materialize(
        summarize_harvests(page_chain).select(*HARVEST_KEYS, "search_id", "started_at")
    )
    ordered_harvests = materialize(
        with_neighbours(
            harvests, ["search_id"], ["started_at", *HARVEST_KEYS], ["run_id"]
        )
    )
    position_keys = ["search_id", "position"]
    hits_with_id = hits.filter(F.col("paperId") != "").select(*HARVEST_KEYS, "paperId")
    presence = materialize(
        attach(
            hits_with_id,
            ordered_harvests.select(*HARVEST_KEYS, *position_keys),
            HARVEST_KEYS,
            "inner",
        )
        .select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("delay"))
        .groupBy(
            "search_id",
            (F.col("position") + F.col("delay")).alias("position"),
            "paperId",
        )
        .agg(
            F.bool_or(F.col("delay") == 0).alias("now"),
            F.bool_or(F.col("delay") == 1).alias("before"),
        )
    )
    change_counts = presence.groupBy(*position_keys).agg(
        F.count_if("now").alias("papers"),
        F.count_if(~F.col("before")).alias("added"),
        F.count_if(~F.col("now")).alias("dropped"),
    )
    first_seen_counts = (
        presence.filter(~F.col("before"))
        .groupBy("search_id", "paperId")
        .agg(F.min("position").alias("position"))
        .groupBy(*position_keys)
        .agg(F.count("*").alias("first_seen"))
    )
    count_columns = ["papers", "added", "dropped", "first_seen"]
    return (
        ordered_harvests.join(change_counts, position_keys, "left")
        .join(first_seen_counts, position_keys, "left")
        .fillna(0, count_columns)
        .select(
            *HARVEST_KEYS,
            "search_id",
            "started_at",
            F.col("previous.run_id").alias("previous_run_id"),
            *count_columns
        )
    )
