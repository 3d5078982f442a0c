"""Find near-duplicate fingerprints in a corpus using a forest of small BK-trees.

If the bits are split into ``radius + 1`` bands, two fingerprints within the Hamming radius match on at least
one band. Each fingerprint is therefore hashed to one shard per band and searches only those shards' trees.
Oversized shards are split again using bands of the remaining bits. This loses no pairs and keeps the work
proportional to the input size, even when many fingerprints share the same bits.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeloom.llm.blocks import sizes_to_offsets
from citeloom.llm.simhash.fingerprints import FINGERPRINT_BITS
from citeloom.llm.simhash.tree import BkTree
from citeloom.workspace import (
    frees_intermediates,
    materialize,
    materialize_lookup,
    materialize_with_metrics,
)


@dataclass(frozen=True)
class ForestParams:
    """Fingerprint matching and partitioning parameters. Only ``radius`` affects the result.

    Attributes:
        radius: Maximum Hamming distance between two matching fingerprints.
        tree_size: Maximum number of fingerprints in a tree or a block of probes.
        shard_trees: Maximum number of trees in a shard before it is considered oversized.
    """

    radius: int = 2
    tree_size: int = 1024
    shard_trees: int = 4

    @property
    def shard_size(self) -> int:
        """Maximum number of fingerprints in a shard before it is considered oversized."""
        return self.tree_size * self.shard_trees


@frees_intermediates
def link_fingerprints(
    fingerprints: DataFrame, params: ForestParams = ForestParams()
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connected components as the near-duplicate pairs.

    The input must be a single column of distinct fingerprints. Each task reduces the pairs it finds to a
    spanning forest, so a dense cluster never emits all its pairs.
    """
    return materialize(
        search_forest(partition_into_blocks(fingerprints, params), params.radius)
    )


def partition_into_blocks(fingerprints: DataFrame, params: ForestParams) -> DataFrame:
    """Partition each ``shard`` into numbered blocks of at most ``tree_size`` sorted ``members``."""
    row_number = F.row_number().over(Window.partitionBy("shard").orderBy("bits"))
    assigned_df = _assign_shards(fingerprints, params).withColumn(
        "block", F.ceil(row_number / params.tree_size)
    )
    return materialize(
        assigned_df.groupBy("shard", "block").agg(
            F.sort_array(F.collect_set("bits")).alias("members")
        )
    )


def search_forest(blocks: DataFrame, radius: int) -> DataFrame:
    """Build a BK-tree per block, then query each block against its own tree and earlier trees in its shard.

    Trees are broadcast if their measured size is below the session's threshold. Otherwise a shuffle join is used.
    """
    trees_df = blocks.select(
        "shard", "block", F.arrow_udf(_build_trees, "binary")("members")
    ).toDF("shard", "tree_no", "tree")
    joined_df = blocks.join(materialize_lookup(trees_df), "shard").filter(
        F.col("tree_no") <= F.col("block")
    )

    def search_trees(trees: pa.Array, probes: pa.Array) -> pa.Array:
        edge_arrays = [
            _spanning_links(
                *BkTree.from_bytes(tree.as_py()).within(_as_uint64(block), radius)
            )
            for tree, block in zip(trees, probes)
        ]
        edge_structs = pa.StructArray.from_arrays(
            list(np.concatenate(edge_arrays, axis=1).view(np.int64)), ["one", "other"]
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets([edges.shape[1] for edges in edge_arrays]), edge_structs
        )

    return joined_df.select(
        F.inline(
            F.arrow_udf(search_trees, "ARRAY<STRUCT<one LONG, other LONG>>")(
                "tree", "members"
            )
        )
    )


def _assign_shards(fingerprints: DataFrame, params: ForestParams) -> DataFrame:
    """Return one (``shard``, ``bits``) row per assignment. Each ``mask`` selects the bits used as the shard key."""
    pending_df = fingerprints.toDF("bits").withColumn("mask", F.lit(0).cast("long"))
    masks = [0]
    row_count, result_dfs = pending_df.count(), []
    while masks:
        # Target half a tree per shard on average, so random variation rarely requires a second tree.
        shards_per_mask = max(
            1, math.ceil(2 * row_count / (len(masks) * params.tree_size))
        )
        bucket = F.pmod(
            F.xxhash64(F.col("bits").bitwiseAND(F.col("mask"))), F.lit(shards_per_mask)
        )
        expanded_df = pending_df.select(
            "bits",
            F.explode(_expand_masks(masks, params.radius)[F.col("mask")]).alias("mask"),
        )
        assigned_df = expanded_df.withColumn("shard", F.xxhash64("mask", bucket))
        can_be_split = FINGERPRINT_BITS - F.bit_count("mask") > max(
            params.radius, math.log2(params.shard_size)
        )
        shard_sizes_df = (
            assigned_df.filter(can_be_split).groupBy("mask", "shard").count()
        )
        oversized_df, metrics = materialize_with_metrics(
            shard_sizes_df.filter(F.col("count") > params.shard_size),
            total=F.sum("count"),
            masks=F.collect_set("mask"),
        )
        row_count = metrics["total"]
        masks = metrics["masks"]
        if masks:
            oversized_ids_df = materialize_lookup(oversized_df.select("shard"))
            pending_df = materialize(
                assigned_df.join(oversized_ids_df, "shard", "semi")
            )
            assigned_df = assigned_df.join(oversized_ids_df, "shard", "anti")
        result_dfs.append(assigned_df.select("shard", "bits"))
    return reduce(DataFrame.union, result_dfs)


def _expand_masks(masks: Iterable[int], radius: int) -> Column:
    """Map each mask to ``radius + 1`` masks that each add one band of its unset bits, assigned round-robin."""

    def expand_mask(mask: int) -> Column:
        unset_bits = np.array(
            [1 << bit for bit in range(FINGERPRINT_BITS) if not mask >> bit & 1],
            np.uint64,
        ).view(np.int64)
        bands = (
            np.bitwise_or.reduce(unset_bits[offset :: radius + 1])
            for offset in range(radius + 1)
        )
        return F.lit([mask | int(band) for band in bands]).cast("array<long>")

    return F.create_map(
        *chain.from_iterable(
            (F.lit(mask).cast("long"), expand_mask(mask)) for mask in masks
        )
    )


def _build_trees(blocks: pa.Array) -> pa.Array:
    return pa.array(
        [BkTree.of(_as_uint64(members)).to_bytes() for members in blocks], pa.binary()
    )


def _as_uint64(members: pa.ListScalar) -> np.ndarray:
    return members.values.to_numpy().view(np.uint64)


def _spanning_links(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return a 2 x N edge array linking each non-root key to the smallest key in its connected component."""
    keys, edges = np.unique(np.stack([src, dst])[:, src != dst], return_inverse=True)
    roots = np.arange(len(keys))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return np.stack([keys, keys[roots]])[:, keys != keys[roots]]
