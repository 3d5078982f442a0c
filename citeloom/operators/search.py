"""Run a table of saved searches against a table of documents.

To avoid a cross join, each search is indexed by a few join keys, at least one of which every match must
have: the word prefixes of its most selective group, or its fields of study. An equi-join on those keys
produces candidate pairs, and only those are fully evaluated. A pair that joins on several keys is kept
for the first key only, so deduplication needs no shuffle.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions import search_terms as terms
from citeloom.functions.arrays import slice_with_padding, explode_if, let
from citeloom.functions.dates import derive_year
from citeloom.functions.lists import join_list
from citeloom.functions.reuse import built_once
from citeloom.functions.text import tokens
from citeloom.operators.anchors import with_anchors
from citeloom.operators.skew import attach
from citeloom.workspace import materialize_with_metrics

BROADCAST_BYTES_SETTING = "spark.citeloom.searchBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

# Filter values are split on commas, so none can collide with this wildcard key.
_ANY_FIELD = ","


@dataclass(frozen=True)
class SearchSpec:
    """A search defined in code, with the same fields as a saved search."""

    search_mode: str
    query_text: str
    year_range: str | None = None
    fields_of_study: str | None = None
    publication_types: str | None = None


# The two predefined searches for the intrusion detection literature review.
DEFAULT_SEARCHES = (
    SearchSpec(
        "BROAD", '"intrusion detection"~2', "2022-2026", "Computer Science", "Review"
    ),
    SearchSpec(
        "PRECISE",
        '("intrusion detection"~2 | IDS | NIDS | "network intrusion*")'
        ' + (review | mapping | survey | taxonomy | overview | "state of the art")',
        "2022-2026",
        "Computer Science",
        "Review",
    ),
)


def specs_to_dataframe(spark: SparkSession, specs: Sequence[SearchSpec]) -> DataFrame:
    """Convert search specs to a DataFrame of saved searches."""
    rows = (
        F.struct(
            *(
                _string_literal(value).alias(name)
                for name, value in asdict(spec).items()
            )
        )
        for spec in specs
    )
    numbered = spark.range(1, numPartitions=1).select(
        F.posexplode(F.array(*rows)).alias("search_id", "spec")
    )
    return numbered.select("search_id", "spec.*")


def prepare_searches(searches: DataFrame) -> DataFrame:
    """Parse saved search settings into ``groups``, ``years``, ``fields`` and ``types``."""
    return searches.select(
        "search_id", F.col("search_mode").alias("mode"), *_parsed_settings()
    )


def match_facets(corpus: DataFrame, searches: DataFrame) -> DataFrame:
    """Return one row per search and paper that passes the search's year, field and type filters."""
    any_field = F.array(F.lit(_ANY_FIELD))
    index = prepare_searches(searches).drop("groups")
    index = index.withColumn("key", F.explode(F.coalesce("fields", any_field)))
    paper_keys = F.array_union(any_field, F.coalesce("fields_of_study", any_field))
    first_shared_key = F.coalesce(
        F.get(F.array_intersect("fields", "fields_of_study"), 0), F.lit(_ANY_FIELD)
    )
    pairs = _join_search_index(
        corpus,
        "paper_id",
        paper_keys,
        index,
        index.agg(_fits_broadcast(index)).first()[0],
    )
    return pairs.filter(_matches_row_facets() & (F.col("key") == first_shared_key))


def match_queries(
    documents: DataFrame,
    id_column: str,
    text_columns: Sequence[str],
    searches: DataFrame,
    condition: Column | None = None,
) -> DataFrame:
    """Return one row per search and document that satisfies both the query and ``condition``.

    The output has the document columns, the prepared search columns, ``terms_matched``, and
    ``matches``, which holds a flag for each term in each group.
    """
    pairs = candidate_pairs(documents, id_column, text_columns, searches)
    return (
        (pairs if condition is None else pairs.filter(condition))
        .withColumn("matches", _deduplicated_match_flags())
        .withColumn("terms_matched", terms.count_matches(F.flatten("matches")))
        .drop("key", "anchor", "spaced_text")
    )


def candidate_pairs(
    documents: DataFrame,
    id_column: str,
    text_columns: Sequence[str],
    searches: DataFrame,
) -> DataFrame:
    """Join documents to searches on the anchor keys, returning one row per pair and shared ``key``.

    ``documents`` is counted and sampled first, so materialize it if it is expensive to compute.
    """
    text = terms.spaced(*text_columns)
    index = with_anchors(prepare_searches(searches), documents, text)
    index = index.withColumn(
        "key", F.explode(F.array_distinct(F.array_compact("anchor.keys")))
    )
    anchor_terms = F.get("groups", "anchor.group_no")
    is_prefix = F.exists(
        anchor_terms,
        lambda term: terms.is_single_word_prefix(term)
        & (term["words"] == F.array("key")),
    )
    prefix_lengths = F.collect_set(F.when(is_prefix, F.length("key")))
    index, stats = materialize_with_metrics(
        index, fits_broadcast=_fits_broadcast(index), prefix_lengths=prefix_lengths
    )
    keys = terms.text_join_keys(F.col("spaced_text"), stats["prefix_lengths"])
    return _join_search_index(
        documents.withColumn("spaced_text", text),
        id_column,
        keys,
        index,
        stats["fits_broadcast"],
    )


def run_searches(corpus: DataFrame, searches: DataFrame) -> DataFrame:
    """Return one row per search and paper that matches both the search's filters and its query."""
    return match_queries(
        corpus, "paper_id", ["title", "abstract"], searches, _matches_row_facets()
    )


def harvest(
    corpus: DataFrame, specs: Sequence[SearchSpec] = DEFAULT_SEARCHES
) -> DataFrame:
    """Build the hit tables for ``specs`` in a single scan of the corpus.

    The filters are known up front, so they are pushed down to the scan and most papers are never tokenized.
    """

    def build_facet_filter(spec: SearchSpec) -> Column:
        return _matches_facets(
            terms.parse_year_range(_string_literal(spec.year_range)),
            terms.parse_facet_values(_string_literal(spec.fields_of_study)),
            terms.parse_facet_values(_string_literal(spec.publication_types)),
        )

    candidates = corpus.filter(reduce(or_, map(build_facet_filter, specs)))
    return run_searches(
        candidates, specs_to_dataframe(corpus.sparkSession, specs)
    ).select("mode", *hit_fields())


def hit_fields() -> list[Column]:
    """Map corpus columns to the hit table schema. The year is derived from the publication date."""
    return [
        F.col("paper_id").alias("paperId"),
        F.col("title"),
        F.col("publication_date").alias("publicationDate"),
        derive_year(F.col("publication_date")).alias("year"),
        join_list("publication_types").alias("publicationTypes"),
        join_list("fields_of_study").alias("fieldsOfStudy"),
        F.col("influential_citation_count").alias("influentialCitationCount"),
    ]


def proximity_pairs(
    token_list: Column, first: str, second: str, max_gap: int
) -> Column:
    """Return the ``position`` and ``gap`` of each ``first`` token followed by ``second`` within ``max_gap``."""

    def find_pairs(words: Column) -> Column:
        def build_pair(position: Column) -> Column:
            gap = (
                F.array_position(
                    slice_with_padding(words, position, F.lit(max_gap + 1)), second
                )
                - 1
            )
            return F.struct(position.alias("position"), gap.cast("int").alias("gap"))

        start_positions = terms.find_token_positions(words, F.lit(first), F.lit(False))
        return F.filter(
            F.transform(start_positions, build_pair), lambda pair: pair["gap"] >= 0
        )

    return let(token_list, find_pairs)


def match_proximity(
    corpus: DataFrame, first: str, second: str, max_gap: int
) -> DataFrame:
    """Find papers where ``second`` follows ``first`` within ``max_gap``, with the match count and minimum gap."""
    first, second = first.lower(), second.lower()
    text = F.lower(F.concat_ws(" ", "title", "abstract"))
    pairs = proximity_pairs(tokens("title", "abstract"), first, second, max_gap)
    return (
        corpus.filter(text.contains(first) & text.contains(second))
        .select(
            "paper_id",
            explode_if(pairs, lambda matches: F.size(matches) > 0).alias("pairs"),
        )
        .select(
            "paper_id",
            F.size("pairs").alias("matches"),
            F.array_min("pairs.gap").alias("min_gap"),
            F.array_min("pairs.position").alias("first_position"),
        )
    )


@built_once
def _parsed_settings() -> list[Column]:
    return [
        terms.parse_query_groups(F.col("query_text")).alias("groups"),
        terms.parse_year_range(F.col("year_range")).alias("years"),
        terms.parse_facet_values(F.col("fields_of_study")).alias("fields"),
        terms.parse_facet_values(F.col("publication_types")).alias("types"),
    ]


@built_once
def _deduplicated_match_flags() -> Column:
    """Emit a pair's term flags if the query matches and ``key`` belongs to the first matching anchor term."""

    def is_first_match(matches: Column) -> Column:
        first_match_index = (
            F.array_position(F.get(matches, "anchor.group_no"), True).cast("int") - 1
        )
        return terms.satisfies_query(matches) & (
            F.get("anchor.keys", first_match_index) == F.col("key")
        )

    return explode_if(
        terms.term_matches(F.col("groups"), F.col("spaced_text")), is_first_match
    )


def _join_search_index(
    documents: DataFrame,
    id_column: str,
    keys: Column,
    index: DataFrame,
    broadcast: bool,
) -> DataFrame:
    """Join documents to the search ``index`` on their exploded ``keys``."""
    if broadcast:
        return documents.withColumn("key", F.explode(keys)).join(
            F.broadcast(index), "key"
        )
    # Shuffle only IDs with the keys, then join the document text back to the matched pairs.
    postings = documents.select(id_column, F.explode(keys).alias("key"))
    return attach(postings, index, ["key"], "inner").join(documents, id_column)


def _fits_broadcast(index: DataFrame) -> Column:
    """Return an aggregate that checks whether the search index's JSON size is within the broadcast threshold."""
    max_bytes = int(
        index.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    return F.coalesce(
        F.sum(F.octet_length(F.to_json(F.struct(*index.columns)))) <= max_bytes,
        F.lit(True),
    )


def _matches_row_facets() -> Column:
    return _matches_facets(F.col("years"), F.col("fields"), F.col("types"))


def _matches_facets(years: Column, fields: Column, types: Column) -> Column:
    return (
        (years.isNull() | F.col("pub_year").between(years["first"], years["last"]))
        & (fields.isNull() | F.arrays_overlap("fields_of_study", fields))
        & (types.isNull() | F.arrays_overlap("publication_types", types))
    )


def _string_literal(value: str | None) -> Column:
    return F.lit(value).cast("string")
