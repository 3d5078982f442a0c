"""Generate candidate document pairs without enumerating all pairs in an LSH bucket."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeloom.functions.arrays import evaluate_once
from citeloom.llm.dedup.sketches import MinHash
from citeloom.operators.skew import attach
from citeloom.workspace import materialize, materialize_with_metrics, release

_BITMAP_WORDS = [f"word_{number}" for number in range(16)]
_TILE_KEY_COLUMNS = ["shingle", "with_largest", "larger_tile", "smaller_tile"]
_TILE_ROWS = 4096


def bucket_members(signatures: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the ``node``, ``bucket`` and bucket size (``crowd``) for buckets with more than one member."""
    bucketed = signatures.select(
        "node", F.explode(minhash.buckets("signature")).alias("bucket")
    )
    shared_buckets = materialize(
        bucketed.groupBy("bucket")
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") > 1)
    )
    members = materialize(bucketed.join(shared_buckets, "bucket"))
    release(shared_buckets)
    return members


def pivot_pairs(members: DataFrame) -> DataFrame:
    """Pair each ``node`` with the pivot (``other``) of each of its buckets.

    The pivot is the member with the largest sum of bucket sizes. It is the most representative of the
    bucket, and therefore the most likely to match all the other members.
    """
    scored = members.withColumn(
        "reach", F.sum("crowd").over(Window.partitionBy("node"))
    )
    pivots = scored.groupBy("bucket").agg(
        F.max(F.struct("reach", "node"))["node"].alias("other")
    )
    return (
        attach(members, pivots, ["bucket"])
        .filter(F.col("node") != F.col("other"))
        .select("node", "other")
        .distinct()
    )


def find_unresolved_nodes(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the ``node`` and ``root`` of all members of buckets that may still have an edge between components."""
    candidates = members.filter(F.col("crowd") > 2).join(roots, "node", "left")
    candidates = candidates.withColumn("root", F.coalesce("root", "node"))
    mixed_buckets = (
        candidates.groupBy("bucket")
        .agg((F.min("root") < F.max("root")).alias("mixed"))
        .filter("mixed")
    )
    return (
        attach(candidates, mixed_buckets, ["bucket"], "inner")
        .select("node", "root")
        .distinct()
    )


def find_cross_component_pairs(
    texts: DataFrame, minhash: MinHash, tile_rows: int = _TILE_ROWS
) -> DataFrame:
    """Find all pairs of (``node``, ``root``, ``text``) rows that could connect two components.

    Uses prefix filtering, which has no false negatives: a pair joins on its rarest shared shingle, and both sides
    must have enough shingles remaining (``left``). Two optimizations avoid a quadratic number of pairs. Members
    of a shingle's largest component are never paired with each other. The join condition also rejects pairs
    whose parity bitmaps differ too much, since each differing bit implies an unshared shingle
    (Sandes et al., "Bitmap Filter", 2020).

    For skewed shingles, both join sides are split into tiles of about ``tile_rows`` rows, spread across tasks.
    """

    def meets_threshold(overlap: Column, size_a: Column, size_b: Column) -> Column:
        return overlap * (100 + minhash.percent) >= (size_a + size_b) * minhash.percent

    prefixes = _build_shingle_prefixes(texts, minhash)
    prefixes = prefixes.withColumn(
        "can_be_smaller", meets_threshold(F.col("left"), F.col("size"), F.col("size"))
    )
    join_groups, num_tiles = _find_cross_component_shingles(prefixes, tile_rows)
    # Two documents can match only if their shingle difference is within their combined slack.
    slack = (
        F.col("count") * (100 + minhash.percent) - 2 * F.col("size") * minhash.percent
    )
    fields = ["node", "root", "size", "left", "slack", *_BITMAP_WORDS]
    postings = (
        prefixes.join(join_groups, "shingle")
        .withColumn("slack", slack)
        .select("*", "bitmap.*")
    )
    in_largest = F.col("root") == F.col("largest")
    larger = _replicate_across_tiles(
        postings.filter(~(F.col("with_largest") & in_largest)), "larger", "smaller"
    ).select(*_TILE_KEY_COLUMNS, *fields)
    smaller = _replicate_across_tiles(
        postings.filter("can_be_smaller").filter(F.col("with_largest") == in_largest),
        "smaller",
        "larger",
    )
    smaller = smaller.select(
        *_TILE_KEY_COLUMNS, *(F.col(name).alias(f"other_{name}") for name in fields)
    )
    if num_tiles:
        # Tiles are small but CPU-intensive, so set the partition count explicitly to stop AQE from coalescing them.
        larger, smaller = (
            side.repartition(2 * num_tiles, *_TILE_KEY_COLUMNS)
            for side in (larger, smaller)
        )

    def passes_bitmap_filter(bitmap_cols: Sequence[str]) -> Column:
        hamming_distance = sum(
            F.bit_count(F.col(name).bitwiseXOR(F.col(f"other_{name}")))
            for name in bitmap_cols
        )
        return hamming_distance * (100 + minhash.percent) <= F.col("slack") + F.col(
            "other_slack"
        )

    size = F.col("size")
    other_size = F.col("other_size")
    is_candidate = (
        passes_bitmap_filter(_BITMAP_WORDS)
        & F.when(other_size == size, F.col("other_node") < F.col("node")).otherwise(
            other_size < size
        )
        & (F.col("root") != F.col("other_root"))
        & meets_threshold(F.least("left", "other_left"), size, other_size)
    )
    pairs = larger.join(smaller, _TILE_KEY_COLUMNS).filter(
        passes_bitmap_filter(_BITMAP_WORDS[:4]) & is_candidate
    )
    return pairs.select("node", F.col("other_node").alias("other")).distinct()


def _replicate_across_tiles(
    postings: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Hash each row to one tile of ``side`` and replicate it for every tile of ``other_side``."""
    salted = postings.withColumn(
        f"{side}_tile", F.pmod(F.xxhash64("node"), F.col(f"{side}_tiles"))
    )
    return salted.withColumn(
        f"{other_side}_tile",
        F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_tiles") - 1)),
    )


def _build_shingle_prefixes(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each document's rarest shingles, out of the ``count`` that also occur in another component."""
    text_hash = F.xxhash64("text").alias("version")
    sets = texts.select(
        "node",
        "root",
        text_hash,
        evaluate_once(minhash.shingles("text")).alias("shingles"),
    )
    size = F.size("shingles").cast("long").alias("size")
    postings = sets.select("*", size).select(
        "node", "root", "version", "size", F.explode("shingles").alias("shingle")
    )
    cross_component_shingles = materialize(
        postings.groupBy("shingle")
        .agg(
            F.count("*").alias("frequency"),
            (F.min("root") < F.max("root")).alias("crosses"),
        )
        .filter("crosses")
        .drop("crosses")
    )
    bit = F.expr("shiftleft(1L, int(shingle & 63))")
    word_idx = F.shiftrightunsigned("shingle", 6) % len(_BITMAP_WORDS)
    parities = (
        F.bit_xor(F.when(word_idx == i, bit).otherwise(0)).alias(name)
        for i, name in enumerate(_BITMAP_WORDS)
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("frequency", "shingle")))[
        "shingle"
    ]
    prefix_length = F.size("shared") - F.ceil(F.col("size") * minhash.percent / 100) + 1
    prefixes = materialize(
        postings.join(cross_component_shingles, "shingle")
        .groupBy("node", "root", "size", "version")
        .agg(
            rarest_first.alias("shared"),
            F.count("*").alias("count"),
            F.struct(*parities).alias("bitmap"),
        )
        .filter(prefix_length > 0)
        .withColumn("shared", F.slice("shared", 1, prefix_length))
    )
    release(cross_component_shingles)
    exploded = prefixes.select("*", F.posexplode("shared").alias("at", "shingle"))
    return exploded.withColumn("left", F.col("count") - F.col("at"))


def _find_cross_component_shingles(
    prefixes: DataFrame, tile_rows: int
) -> tuple[DataFrame, int]:
    """Return the join groups for prefix shingles that span multiple components, and their total size in full tiles.

    Each shingle has up to two groups. When ``with_largest`` is true, the smaller document is in the shingle's
    ``largest`` component and the larger one is not. Otherwise, the smaller document is outside that component.
    """
    component_counts = prefixes.groupBy("shingle", "root").agg(
        F.count("*").alias("members"), F.count_if("can_be_smaller").alias("smaller")
    )
    totals = component_counts.groupBy("shingle").agg(
        F.max(F.struct("members", "root", "smaller")).alias("top"),
        *(F.sum(name).alias(name) for name in ("members", "smaller")),
    )
    members = F.col("members")
    top = F.col("top")
    with_largest = F.col("with_largest")
    larger_tiles = (
        F.when(with_largest, members - top["members"]).otherwise(members) / tile_rows
    )
    smaller_tiles = (
        F.when(with_largest, top["smaller"]).otherwise(
            F.col("smaller") - top["smaller"]
        )
        / tile_rows
    )
    all_groups = totals.filter(members > top["members"]).withColumn(
        "with_largest", F.explode(F.lit([False, True]))
    )
    join_groups = all_groups.filter(smaller_tiles > 0).select(
        "shingle",
        with_largest,
        top["root"].alias("largest"),
        F.ceil(larger_tiles).alias("larger_tiles"),
        F.ceil(smaller_tiles).alias("smaller_tiles"),
        (larger_tiles * smaller_tiles).alias("area"),
    )
    materialized, metrics = materialize_with_metrics(join_groups, area=F.sum("area"))
    return materialized, int(metrics["area"] or 0)
