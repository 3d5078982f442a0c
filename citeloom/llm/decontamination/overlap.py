"""Detect exact-match overlap between a training corpus and benchmark items.

Each task splits its documents into shards, builds a suffix array per shard, and binary-searches it for every
suffix of every item. The corpus is read once and never shuffled. Items are sent to the tasks in blocks of
bounded size; each block after the first requires an additional scan.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.arrays import array_max_by_key
from citeloom.llm.blocks import TextBlock, make_block_udf, concat_ranges
from citeloom.llm.columns import (
    join_lookup,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
)
from citeloom.llm.decontamination.suffix_array import (
    PREFIX_WORDS,
    SuffixMatches,
    SuffixArray,
    prefix_hash_slots,
)
from citeloom.llm.words import ALPHANUMERIC_TABLE, Words
from citeloom.operators.skew import running_total
from citeloom.workspace import materialize, materialize_lookup, release

_MATCHES_SCHEMA = (
    "ARRAY<STRUCT<start LONG, length LONG, item_id STRING, item_start LONG>>"
)
_SCHEMA = f"n_words LONG, item_ids ARRAY<STRING>, matches {_MATCHES_SCHEMA}"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text: str = "text",
    shard_bytes: int = 4 << 20,
    item_block_bytes: int = 48 << 20,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark``, which has ``item_id`` and ``text`` columns.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A match requires at
    least ``window`` consecutive words of an item, or all words of a shorter item. The added columns are:

    - ``n_words``: the document's word count.
    - ``n_hit``: the number of words covered by any match.
    - ``contaminated``: whether the document has any matches.
    - ``item_ids``: the distinct IDs of all matched items, as sorted strings. A null ID becomes ``""``.
    - ``matches``: the maximal exact matches, each with its ``length`` and its zero-based word offset in
      the document (``start``) and in the last item that contains it (``item_id``, ``item_start``).

    Null or empty documents and items have no words and never match. Texts are not truncated, and
    duplicate items count once. The output has one row per input row, including duplicates, so an empty
    corpus yields no rows. An empty benchmark yields no matches. Existing columns are preserved unless
    an output column has the same name.
    """

    def search_block(items: pa.Table) -> Column:
        return make_block_udf(
            _EncodedItems(items, window).find_in, _SCHEMA, shard_bytes
        )(text)

    blocks = _iter_benchmark_blocks(benchmark, item_block_bytes)
    result_df = with_struct_fields(docs, search_block(next(blocks)))
    key = F.sha2(text_or_empty(text), 256)
    extra_match_dfs = [
        materialize(
            with_struct_fields(docs.select(text), search_block(items))
            .filter(F.size("matches") > 0)
            .select(key.alias("digest"), "item_ids", "matches")
            .dropDuplicates(["digest"])
        )
        for items in blocks
    ]
    if extra_match_dfs:
        result_df = _merge_matches(
            result_df, key, reduce(DataFrame.union, extra_match_dfs)
        )
        release(*extra_match_dfs)
    return result_df.withColumns(
        {
            "n_hit": _count_covered_words(F.col("matches")),
            "contaminated": F.size("matches") > 0,
        }
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text"
) -> DataFrame:
    """Filter out the rows of ``docs`` flagged by :func:`find_contamination`, preserving the input columns."""
    nested_df = docs.select(F.struct("*").alias("document"), F.col(text).alias("text"))
    return (
        find_contamination(nested_df, benchmark, window)
        .filter(~F.col("contaminated"))
        .select("document.*")
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Collect all items to the driver in one or more blocks, each exceeding ``block_bytes`` by at most one item."""
    items_df = benchmark.select(
        text_or_empty("item_id").alias("item_id"),
        F.make_valid_utf8(text_or_empty("text")).alias("text"),
    )
    item_bytes = F.octet_length("item_id") + F.octet_length("text") + 8
    total_bytes = items_df.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items_df.toArrow()
        return
    cumulative_df = materialize(
        running_total(
            items_df.distinct(), [], ["item_id", F.sha2("text", 256)], item_bytes, "end"
        )
    )
    for start in range(0, total_bytes, block_bytes):
        if (
            block := cumulative_df.filter(
                (F.col("end") - item_bytes).between(start, start + block_bytes - 1)
            ).toArrow()
        ).num_rows:
            yield block
    release(cumulative_df)


def _merge_matches(
    result_df: DataFrame, key: Column, extra_matches_df: DataFrame
) -> DataFrame:
    array_cols = ("item_ids", "matches")
    lookup_col = temp_column_name()
    lookup_df = extra_matches_df.groupBy("digest").agg(
        *(F.flatten(F.collect_list(name)).alias(name) for name in array_cols)
    )
    merged_cols = {
        name: F.coalesce(
            F.sort_array(F.array_union(name, F.col(lookup_col)[name])), name
        )
        for name in array_cols
    }
    merged_cols["matches"] = _maximal_matches(merged_cols["matches"])
    return (
        join_lookup(result_df, materialize_lookup(lookup_df), lookup_col, digest=key)
        .withColumns(merged_cols)
        .drop(lookup_col)
    )


def _maximal_matches(matches: Column) -> Column:
    """Return the matches that are not contained in another match."""

    def append_if_maximal(acc: Column, match: Column) -> Column:
        previous = F.try_element_at(acc, F.lit(-1))
        is_contained = (
            match["start"] + match["length"] <= previous["start"] + previous["length"]
        )
        return F.when(is_contained, acc).otherwise(F.array_append(acc, match))

    return F.aggregate(
        array_max_by_key(matches, "start"),
        F.array().cast(_MATCHES_SCHEMA),
        append_if_maximal,
    )


def _count_covered_words(matches: Column) -> Column:
    def update_coverage(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["start"] + match["length"])
        word_count = acc["words"] + end - F.greatest(acc["end"], match["start"])
        return F.struct(word_count.alias("words"), end.alias("end"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        matches, F.struct(zero.alias("words"), zero.alias("end")), update_coverage
    )["words"]


class _EncodedItems:
    """A block of benchmark items dictionary-encoded as 1-based word IDs, with a 0 separator after each item."""

    def __init__(self, items: pa.Table, window: int):
        items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
        words = Words.of(
            TextBlock.of(items["text"].combine_chunks()), ALPHANUMERIC_TABLE
        )
        encoded_words = words.strings().dictionary_encode()
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        self.vocabulary = encoded_words.dictionary
        self.ids = encoded_ids.dictionary
        self.id_numbers = encoded_ids.indices.to_numpy()
        self.words, self.offsets = words.spaced(
            encoded_words.indices.to_numpy() + 1, gap=1
        )
        min_lengths = np.clip(words.counts, 1, window)
        suffix_counts = words.counts - min_lengths + 1
        self.starts = concat_ranges(self.offsets[:-1], suffix_counts).astype(np.int32)
        self.least = np.repeat(
            min_lengths.astype(np.min_scalar_type(window)), suffix_counts
        )
        self.leads = prefix_hash_slots(self.words)[self.starts]

    def find_in(self, shard: TextBlock) -> dict:
        """Find matches in one shard. Out-of-vocabulary words cannot match, so they are encoded as separators."""
        words = Words.of(shard, ALPHANUMERIC_TABLE)
        word_ids = (
            pc.index_in(words.strings(), self.vocabulary).fill_null(-1).to_numpy() + 1
        )
        encoded_shard, doc_offsets = words.spaced(word_ids, gap=1)
        suffix_array = SuffixArray(encoded_shard)
        candidate_indices = np.flatnonzero(
            suffix_array.may_begin_with(self.leads) | (self.least < PREFIX_WORDS)
        )
        query_starts, min_lengths = (
            column[candidate_indices].astype(np.int64)
            for column in (self.starts, self.least)
        )
        window_matches, longest_matches = suffix_array.search(
            self.words, query_starts, min_lengths
        )
        return {
            "n_words": words.counts,
            "item_ids": self._item_ids(window_matches, suffix_array.order, doc_offsets),
            "matches": self._matches(longest_matches, suffix_array.order, doc_offsets),
        }

    def _item_ids(
        self,
        window_matches: SuffixMatches,
        suffix_order: np.ndarray,
        doc_offsets: np.ndarray,
    ) -> pa.Array:
        id_indices = self.id_numbers[
            _find_segment_indices(self.offsets, window_matches.query)
        ]
        id_indices, low, high = np.unique(
            np.stack([id_indices, window_matches.low, window_matches.high]), axis=1
        )
        doc_indices = _find_segment_indices(
            doc_offsets, suffix_order[concat_ranges(low, high - low)]
        )
        doc_indices, id_indices = np.divmod(
            np.unique(doc_indices * len(self.ids) + np.repeat(id_indices, high - low)),
            len(self.ids),
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(doc_indices, np.arange(len(doc_offsets))),
            self.ids.take(id_indices),
        )

    def _matches(
        self,
        longest_matches: SuffixMatches,
        suffix_order: np.ndarray,
        doc_offsets: np.ndarray,
    ) -> pa.Array:
        query_item_indices = _find_segment_indices(self.offsets, longest_matches.query)
        priority_order = np.lexsort(
            [
                longest_matches.query - self.offsets[query_item_indices],
                self.id_numbers[query_item_indices],
                longest_matches.length,
            ]
        )
        longest_matches, best_match_by_slot = SuffixMatches(
            *(column[priority_order] for column in longest_matches)
        ), np.full(len(suffix_order), -1, np.int32)
        for index, (low, high) in enumerate(
            zip(longest_matches.low.tolist(), longest_matches.high.tolist())
        ):
            best_match_by_slot[low:high] = index
        slots = np.flatnonzero(best_match_by_slot >= 0)
        slots = slots[np.argsort(suffix_order[slots])]
        running_max_end = np.maximum.accumulate(
            suffix_order[slots] + longest_matches.length[best_match_by_slot[slots]]
        )
        slots = slots[np.diff(running_max_end, prepend=0) > 0]
        match_starts = suffix_order[slots]
        query_starts = longest_matches.query[best_match_by_slot[slots]]
        item_indices = _find_segment_indices(self.offsets, query_starts)
        fields = {
            "start": match_starts
            - doc_offsets[_find_segment_indices(doc_offsets, match_starts)],
            "length": longest_matches.length[best_match_by_slot[slots]],
            "item_id": self.ids.take(self.id_numbers[item_indices]),
            "item_start": query_starts - self.offsets[item_indices],
        }
        matches = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays(
            np.searchsorted(match_starts, doc_offsets), matches
        )


def _find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, "right") - 1
