"""Harvest progress, aggregated in two stages over segments (ranges of page numbers).

Each segment is summarized assuming the page chain reaches it. The ledger then sums the segments up to and including
the first in which the chain ends. This distributes a long harvest's pages across tasks, so no task holds them all.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.arrays import array_sum, array_max_by_key, let
from citeloom.functions.reuse import built_once
from citeloom.operators.pages import HARVEST_KEYS

PAGES_PER_SEGMENT = 1024


def compute_segment_progress(pages: DataFrame) -> DataFrame:
    """Compute one ledger row per segment of parsed pages. When streaming, a segment is re-emitted as it grows."""
    page = F.struct(
        "page_no",
        "hits",
        F.when(~F.col("has_token"), F.col("page_kind") == "ok").alias("ends_well"),
    )
    segments = pages.groupBy(
        *HARVEST_KEYS, F.floor(F.col("page_no") / PAGES_PER_SEGMENT).alias("stretch_no")
    ).agg(F.sort_array(F.collect_set(page)).alias("pages"))

    def summarize_segment(chain: Column) -> Column:
        return F.struct(
            "stretch_no",
            F.size("pages").alias("pages_landed"),
            F.size(chain).alias("chain_pages"),
            array_sum(chain["hits"]).alias("hits"),
            F.array_max(chain["page_no"]).alias("last_page_no"),
            F.array_max(chain["ends_well"]).alias("ends_well"),
        )

    summaries = segments.select(
        *HARVEST_KEYS,
        F.array(let(_truncate_at_chain_end(F.col("pages")), summarize_segment)).alias(
            "stretches"
        )
    )
    return summaries.withColumns(_ledger_columns())


def merge_progress(progress: DataFrame) -> DataFrame:
    """Merge progress into one ledger row per harvest, keeping the most complete version of each segment."""
    segments = array_max_by_key(F.flatten(F.collect_list("stretches")), "stretch_no")
    return (
        progress.groupBy(*HARVEST_KEYS)
        .agg(segments.alias("stretches"))
        .withColumns(_ledger_columns())
    )


def _truncate_at_chain_end(sorted_items: Column) -> Column:
    """Keep the pages or segments up to and including the first that ends the chain, in success or failure."""
    end_position = F.array_position(
        F.transform(sorted_items, lambda item: item["ends_well"].isNotNull()), True
    )
    return F.when(
        end_position > 0, F.slice(sorted_items, 1, end_position.cast("int"))
    ).otherwise(sorted_items)


@built_once
def _ledger_columns() -> dict[str, Column]:
    chain = _truncate_at_chain_end(F.col("stretches"))
    chain_pages = array_sum(chain["chain_pages"])
    last_page_no = F.array_max(chain["last_page_no"])
    succeeded = F.array_max(chain["ends_well"])
    return {
        "pages_landed": array_sum(F.col("stretches.pages_landed")),
        "chain_pages": chain_pages,
        "hits_retrieved": array_sum(chain["hits"]),
        "last_page_no": last_page_no,
        "missing_pages": last_page_no - chain_pages,
        "harvest_state": F.when(succeeded.isNull(), "running")
        .when(succeeded, "finished")
        .otherwise("failed"),
    }
