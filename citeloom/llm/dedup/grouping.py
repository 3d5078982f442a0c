"""Group and drop near-duplicate documents.

1. Sketch every document in a single scan and deduplicate documents with identical shingle sets.
2. Split signatures into LSH bands and pair each bucket member with the bucket's pivot only.
3. Filter pairs by signature, verify them against full shingle sets, and compute connected components.
4. For buckets that still span multiple components, use an exact filter to find the pairs the pivot missed.

Text is re-read only for documents that share a bucket, and shuffled only for likely pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.llm.columns import join_lookup, temp_column_name, with_struct_fields
from citeloom.llm.dedup.candidates import (
    find_cross_component_pairs,
    bucket_members,
    pivot_pairs,
    find_unresolved_nodes,
)
from citeloom.llm.dedup.components import connected_components
from citeloom.llm.dedup.sketches import MinHash
from citeloom.workspace import (
    frees_intermediates,
    materialize,
    materialize_lookup,
    release,
)


@frees_intermediates
def group_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, ``component_id`` (the smallest key in its group) and ``kept``.

    Words are sequences of non-whitespace characters, with A-Z lowercased. A text shorter than the shingle size
    has one shingle; a null or empty text has none and matches nothing. Rows with the same key are treated as one
    document, with the matches of all their texts. Rows with a null key are kept and never matched. No other
    columns are read or returned. Texts are not truncated, and empty input gives no rows.
    """
    texts = docs.select(F.col(key).alias("node"), F.col(text).alias("text"))
    sketches = materialize(
        with_struct_fields(texts, minhash.sketch("text")).drop("text")
    )
    is_matchable = (F.col("size") > 0) & F.col("node").isNotNull()
    distinct = materialize(
        sketches.filter(is_matchable)
        .groupBy("digest")
        .agg(
            F.min("node").alias("node"),
            F.any_value("signature").alias("signature"),
            F.count("*").alias("rows"),
        )
    )
    canonical = materialize_lookup(
        distinct.filter(F.col("rows") > 1).select("digest", F.col("node").alias("root"))
    )
    duplicate_edges = sketches.join(canonical, "digest").select("node", "root")
    roots = connected_components(
        duplicate_edges.union(_link_distinct_sets(distinct, texts, minhash))
    )
    component_id = F.coalesce("root", "node")
    return materialize(
        sketches.join(roots, "node", "left").select(
            F.col("node").alias(key),
            F.col("size").alias("n_shingles"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("node")).alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the rows of ``docs`` with the smallest ``key`` in their group, leaving the columns unchanged.

    Rows with the same key and text are deduplicated. Texts are not shuffled if the keys to drop can be broadcast.
    """
    groups = group_near_duplicates(docs, minhash, key, text)
    temp_col = temp_column_name()
    key_counts = groups.groupBy(F.col(key).alias("node"), "kept").count()
    duplicate_keys = materialize_lookup(
        key_counts.filter(~F.col("kept") | (F.col("count") > 1)).drop("count")
    )
    release(groups)
    joined = join_lookup(docs, duplicate_keys, temp_col, node=F.col(key))
    deduplicated = joined.filter(F.col(temp_col).isNull())
    if not duplicate_keys.filter("kept").isEmpty():
        deduplicated = deduplicated.union(
            joined.filter(F.col(temp_col)["kept"]).dropDuplicates([key, text])
        )
    return deduplicated.drop(temp_col)


def _link_distinct_sets(
    signatures: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return enough edges between the distinct shingle sets to span each connected component."""
    members = bucket_members(signatures, minhash)
    candidate_nodes = materialize_lookup(members.select("node").distinct())
    texts = materialize(texts.join(candidate_nodes, "node", "left_semi").distinct())
    pivot_edges = _verify_candidate_pairs(
        pivot_pairs(members), signatures, texts, minhash
    )
    roots = connected_components(pivot_edges)
    unresolved = materialize_lookup(find_unresolved_nodes(members, roots))
    cross_edges = _verify_candidate_pairs(
        find_cross_component_pairs(texts.join(unresolved, "node"), minhash),
        signatures,
        texts,
        minhash,
    )
    return roots.union(cross_edges)


def _verify_candidate_pairs(
    pairs: DataFrame, signatures: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    likely_pairs = _join_pair_endpoints(pairs, signatures, "signature").filter(
        minhash.signatures_agree("first", "second")
    )
    verified_pairs = _join_pair_endpoints(likely_pairs, texts, "text").filter(
        minhash.texts_link("first", "second")
    )
    return materialize(verified_pairs.select("node", "other"))


def _join_pair_endpoints(pairs: DataFrame, lookup: DataFrame, column: str) -> DataFrame:
    """Look up ``column`` for both endpoints of each pair, as ``first`` and ``second``.

    The potentially skewed endpoint is joined last, when row size reflects processing cost.
    """
    values = lookup.select("node", column)
    with_first = pairs.select("node", "other").join(
        values.toDF("node", "first"), "node"
    )
    return with_first.join(values.toDF("other", "second"), "other")
