"""Two-pass extraction: each page votes for its best container, then text is read from the host's winning paths.

Scoring a page alone can select the wrong container, for example when the comments are longer than the
article. Voting across the host corrects this. Only votes are shuffled, and they are partially aggregated
per task first, so a host with many pages does not cause skew.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.arrays import evaluate_once
from citeloom.llm.columns import (
    join_lookup,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
)
from citeloom.llm.extraction.page import Page
from citeloom.llm.urls import split_url
from citeloom.operators.skew import attach
from citeloom.workspace import materialize, materialize_lookup, release

_VOTE_TYPE = pa.struct({"path": pa.int64(), "checksum": pa.int64()})


def vote_on_paths(
    pages: DataFrame,
    min_pages: int = 3,
    min_share: float = 0.2,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return the ``winning`` paths (by descending vote count) and ``fixed`` paths for each ``host``.

    A winning path needs at least ``min_pages`` votes and ``min_share`` of the host's votes. A path inside the
    main container is fixed if its text is identical on most of the host's pages while the articles differ.
    That alone does not remove it from an article. Pages without a host or without prose do not vote.
    """
    host_pages = pages.select(
        split_url(url)["host"].alias("host"), _normalize_html(html).alias("html")
    ).filter(F.col("host") != "")
    votes = F.arrow_udf(_extract_votes, "ARRAY<STRUCT<path LONG, checksum LONG>>")(
        "html"
    )
    page_paths = host_pages.select("host", evaluate_once(votes).alias("seen")).select(
        "host",
        F.get("seen", 0)["checksum"].alias("article"),
        F.posexplode("seen").alias("at", "it"),
    )
    is_constant = (F.min("it.checksum") == F.max("it.checksum")) & (
        F.min("article") < F.max("article")
    )
    path_stats = materialize(
        page_paths.groupBy("host", F.col("it.path").alias("path")).agg(
            F.count_if(F.col("at") == 0).alias("votes"),
            F.count("*").alias("sightings"),
            is_constant.alias("is_constant"),
        )
    )
    host_totals = path_stats.groupBy("host").agg(F.sum("votes").alias("voters"))
    is_winner = F.col("votes") >= F.greatest(
        F.col("voters") * min_share, F.lit(min_pages)
    )
    is_fixed = F.col("is_constant") & (
        F.col("sightings") >= F.greatest(F.col("voters") / 2, F.lit(min_pages))
    )
    ranked = F.sort_array(
        F.collect_list(F.when(is_winner, F.struct("votes", "path"))), asc=False
    )
    layouts = materialize_lookup(
        attach(path_stats, host_totals, ["host"])
        .filter(is_winner | is_fixed)
        .groupBy("host")
        .agg(
            ranked["path"].alias("winning"),
            F.collect_list(F.when(is_fixed & ~is_winner, F.col("path"))).alias("fixed"),
        )
    )
    release(path_stats)
    return layouts


def extract_main_text(
    pages: DataFrame, url: str = "url", html: str = "html", **vote_options
) -> DataFrame:
    """Add the article as ``text``, excluding menus, headers, footers, sidebars, notices, ads, forms and comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by
    newlines. A page with no host, or none of its host's winning paths, falls back to its own scores; ties
    resolve to the first container. A null or empty page yields an empty string. Pages are parsed in full,
    even if long, deeply nested or malformed. Every input row, including duplicates, votes and produces one
    output row, so empty input yields no rows. Other columns are preserved, but an existing ``text`` column
    is overwritten. ``vote_options`` are forwarded to :func:`vote_on_paths`.
    """
    layout_col = temp_column_name()
    joined = join_lookup(
        pages,
        vote_on_paths(pages, url=url, html=html, **vote_options),
        layout_col,
        host=split_url(url)["host"],
    )
    text = F.arrow_udf(_extract_page_texts, "string")(
        _normalize_html(html), F.col(layout_col)["winning"], F.col(layout_col)["fixed"]
    )
    return with_struct_fields(joined, F.struct(text.alias("text"))).drop(layout_col)


def _normalize_html(html: str) -> Column:
    return F.make_valid_utf8(text_or_empty(html))


def _parse_pages(htmls: pa.Array) -> Iterator[Page]:
    return (Page(html.as_py()) for html in htmls)


def _extract_votes(htmls: pa.Array) -> pa.Array:
    return pa.array(map(Page.ballot, _parse_pages(htmls)), pa.list_(_VOTE_TYPE))


def _extract_page_texts(
    htmls: pa.Array, winning: pa.Array, fixed: pa.Array
) -> pa.Array:
    layouts = zip(_parse_pages(htmls), winning.to_pylist(), fixed.to_pylist())
    return pa.array(
        (
            page.text(winning_paths or (), fixed_paths or ())
            for page, winning_paths, fixed_paths in layouts
        ),
        pa.string(),
    )
