"""Choose the most selective join keys for matching searches to documents: those with the lowest document frequency.

A matching document contains every word of at least one term from each group. Any group can therefore be the anchor,
with any one word representing each of its terms. The choice affects only the number of candidate pairs, never the result.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions import search_terms as terms
from citeloom.functions.arrays import array_sum, evaluate_once, let
from citeloom.functions.reuse import built_once

# Estimate document frequencies from this many rows or this fraction of the data, whichever is larger.
_SAMPLE_ROWS, _SAMPLE_SHARE = 1000, 0.001
# Track only this many of the most frequent keys; all others are treated as equally rare.
_MAX_COMMON_KEYS = 10_000


def with_anchors(searches: DataFrame, documents: DataFrame, text: Column) -> DataFrame:
    """Add an ``anchor`` struct to prepared searches: its zero-based ``group_no`` and the join ``keys`` of that group's terms.

    ``text`` holds a document's space-delimited tokens. A term with no words has a null key. Group order has no effect.
    """
    frequencies = evaluate_once(
        F.from_json(
            F.lit(json.dumps(sample_common_keys(documents, text))),
            "MAP<STRING, BIGINT>",
        )
    )
    return (
        searches.withColumn("frequencies", frequencies)
        .withColumn("anchor", _rarest_group())
        .drop("frequencies")
    )


def sample_common_keys(documents: DataFrame, text: Column) -> dict[str, int]:
    """Return the most common join keys of any length, mapped to their document frequency in a sample."""
    fraction = min(1.0, max(_SAMPLE_SHARE, _SAMPLE_ROWS / max(documents.count(), 1)))
    keys = F.explode(
        terms.text_join_keys(F.col("text"), range(1, terms.JOIN_KEY_LENGTH))
    )
    sample_df = documents.sample(fraction, seed=0).select(
        evaluate_once(text).alias("text")
    )
    key_counts_df = sample_df.select(keys.alias("key")).groupBy("key").count()
    return dict(
        key_counts_df.orderBy(F.desc("count"), "key").limit(_MAX_COMMON_KEYS).collect()
    )


@built_once
def _rarest_group() -> Column:
    def score_key(key: Column) -> Column:
        # Add-one smoothing gives unseen keys a non-zero cost. Among those, longer keys are likely to be rarer.
        doc_frequency = F.coalesce(F.try_element_at("frequencies", key), F.lit(0)) + 1
        return F.struct(
            doc_frequency.alias("documents"),
            (-F.length(key)).alias("shortness"),
            key.alias("key"),
        )

    def select_rarest_key(term: Column) -> Column:
        return F.array_min(F.transform(terms.term_join_keys(term), score_key))

    def score_group(group: Column, group_no: Column) -> Column:
        def sum_key_scores(rarest_keys: Column) -> Column:
            return F.struct(
                array_sum(F.array_compact(rarest_keys["documents"])).alias("documents"),
                rarest_keys["key"].alias("keys"),
                group_no.alias("group_no"),
            )

        return let(F.transform(group, select_rarest_key), sum_key_scores)

    return F.array_min(F.transform("groups", score_group))
