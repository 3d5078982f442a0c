"""Parse landed search result pages, filter out stale pages and flatten their hits.

A harvest is one search mode of one run. It writes numbered pages, each with a pagination token for
the next. The page chain ends at the first page without a token. Any later page is stale output from an
earlier, longer attempt.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.arrays import evaluate_once
from citeloom.functions.dates import derive_year
from citeloom.functions.json_values import (
    cast_variant,
    json_integer,
    json_string,
    parse_json,
)
from citeloom.functions.lists import join_list
from citeloom.operators.skew import attach, running_total
from citeloom.workspace import materialize_lookup

HARVEST_KEYS = ["run_id", "search_mode"]
PAGE_KEYS = [*HARVEST_KEYS, "page_no"]

# Page numbers have at least two digits: broad-bulk-p01.json, precise-bulk-p112.json.
PAGE_FILE_PATTERN = r"\A(broad|precise)-bulk-p(0[1-9]|[1-9][0-9]{1,8})\.json\z"
PAGE_FILE_TEMPLATE = "%s-bulk-p%02d.json"
MERGED_FILE_TEMPLATE = "%s-bulk-raw.json"

PAGE_SCHEMA = (
    "STRUCT<token VARIANT, http_status VARIANT, error VARIANT, data ARRAY<VARIANT>>"
)
HIT_SCHEMA = """STRUCT<
    paperId VARIANT, title VARIANT, publicationDate VARIANT, publicationTypes VARIANT,
    fieldsOfStudy VARIANT, influentialCitationCount VARIANT>"""

HIT_FIELDS = [
    "paperId",
    "title",
    "publicationDate",
    "year",
    "publicationTypes",
    "fieldsOfStudy",
    "influentialCitationCount",
]


def parse_pages(files: DataFrame) -> DataFrame:
    """Parse the page files in ``files``, ignoring all others. Supports batch and streaming input.

    Adds ``search_mode``, ``page_no``, ``page_kind`` (ok, error or unreadable), ``http_status``,
    ``error_text``, ``has_token``, the number of ``hits`` and the raw hits as ``data``.
    """
    file_name = F.col("file_name")
    page = F.col("page")
    status = json_integer(page["http_status"])
    is_ok = page.isNotNull() & status.isNull()
    return (
        files.filter(file_name.rlike(PAGE_FILE_PATTERN))
        .withColumn(
            "page",
            evaluate_once(cast_variant(parse_json(F.col("page_json")), PAGE_SCHEMA)),
        )
        .withColumns(
            {
                "search_mode": F.upper(
                    F.regexp_extract(file_name, PAGE_FILE_PATTERN, 1)
                ),
                "page_no": F.regexp_extract(file_name, PAGE_FILE_PATTERN, 2).try_cast(
                    "int"
                ),
                "page_kind": F.when(page.isNull(), "unreadable")
                .when(is_ok, "ok")
                .otherwise("error"),
                "http_status": status.try_cast("int"),
                "error_text": F.when(status.isNotNull(), json_string(page["error"])),
                "hits": F.coalesce(
                    F.when(is_ok, F.array_size(page["data"])), F.lit(0)
                ).cast("bigint"),
                "has_token": F.coalesce(
                    is_ok & (json_string(page["token"]) != ""), F.lit(False)
                ),
                "data": F.when(is_ok, page["data"]),
            }
        )
        .drop("page", "page_json")
    )


def mark_page_chain(pages: DataFrame) -> DataFrame:
    """Add ``in_chain``, which is true up to and including a harvest's first page without a token."""
    chain_ends = (
        pages.filter(~F.col("has_token"))
        .groupBy(*HARVEST_KEYS)
        .agg(F.min("page_no").alias("end_no"))
    )
    in_chain = F.col("end_no").isNull() | (F.col("page_no") <= F.col("end_no"))
    return (
        attach(pages, chain_ends, HARVEST_KEYS)
        .withColumn("in_chain", in_chain)
        .drop("end_no")
    )


def truncate_page_chain(pages: DataFrame) -> DataFrame:
    """Drop the stale pages after the end of each page chain."""
    return mark_page_chain(pages).filter("in_chain").drop("in_chain")


def flatten_hits(pages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode parsed pages into one row per hit, with a 1-based ``item_no``, ``raw_hit`` and the hit's fields.

    Values of the wrong JSON type become null, and non-object elements produce a row of nulls.
    With ``keep_empty``, a page without hits produces one row with a null ``item_no``.
    """
    hit = F.col("hit")
    explode = F.posexplode_outer if keep_empty else F.posexplode
    publication_date = json_string(hit["publicationDate"])
    return (
        pages.select("*", explode("data").alias("item_no", "raw_hit"))
        .withColumn("hit", cast_variant(F.col("raw_hit"), HIT_SCHEMA))
        .withColumns(
            {
                "item_no": F.col("item_no") + 1,
                "paperId": json_string(hit["paperId"]),
                "title": json_string(hit["title"]),
                "publicationDate": publication_date,
                "year": derive_year(publication_date),
                "publicationTypes": _join_tags(hit["publicationTypes"]),
                "fieldsOfStudy": _join_tags(hit["fieldsOfStudy"]),
                "influentialCitationCount": json_integer(
                    hit["influentialCitationCount"]
                ),
            }
        )
        .drop("data", "hit")
    )


def number_chain_hits(hits: DataFrame, chain_pages: DataFrame) -> DataFrame:
    """Keep the flattened hits on ``chain_pages``, adding ``mode`` and a consecutive ``hit_no`` per harvest.

    Hit numbers are derived from page offsets to avoid sorting the hits.
    """
    offsets = running_total(
        chain_pages.filter("hits > 0"),
        HARVEST_KEYS,
        ["page_no"],
        F.col("hits"),
        "hits_so_far",
    )
    offsets = materialize_lookup(
        offsets.select(
            *PAGE_KEYS, (F.col("hits_so_far") - F.col("hits")).alias("offset")
        )
    )
    hit_no = F.col("offset") + F.col("item_no")
    return (
        hits.join(offsets, PAGE_KEYS)
        .withColumns({"mode": F.col("search_mode"), "hit_no": hit_no})
        .drop("offset")
    )


def merged_json_lines(hits: DataFrame, harvests: DataFrame) -> DataFrame:
    """Serialize raw hits to ``line`` rows that, ordered by ``hit_no``, form one ``{"data": [...]}`` per harvest."""
    prefix = F.when(F.col("hit_no") == 1, '{"data": [').otherwise(",")
    closing_line = F.when(F.col("hits") == 0, '{"data": []}').otherwise("]}")
    hit_lines = hits.select(
        *HARVEST_KEYS,
        "hit_no",
        F.concat(prefix, F.coalesce("raw_hit", F.lit("null"))).alias("line")
    )
    return hit_lines.union(
        harvests.select(*HARVEST_KEYS, F.col("hits") + 1, closing_line)
    )


def _join_tags(value: Column) -> Column:
    """Join a JSON array's strings in order, or return a plain string unchanged."""
    return F.coalesce(
        join_list(F.transform(cast_variant(value, "array<variant>"), json_string)),
        json_string(value),
    )
