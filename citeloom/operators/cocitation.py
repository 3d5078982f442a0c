"""Related work by co-citation: papers that appear together in the same reference lists.

Co-citation counts are the sparse product of the citation matrix with its transpose. Only pairs that occur in at
least two lists matter, so most pairs are pruned before they are generated:

- Papers cited only once are dropped. Lists that are then identical are deduplicated into one weighted list.
- Each of the longest lists is encoded as one bit in a per-paper bitmask. It contributes to the counts of pairs found
  elsewhere, and only generates pairs among papers that also appear in another of the longest lists.
- Lists are split into tiles of bounded size, so that no task generates all pairs of a long list.

Lists and papers are shuffled as integer keys, and ids are joined back only for the result. Pairs are counted with the
stripes pattern: the less cited paper is the key and receives the rest of each of its lists as one array, so pairs that
occur once are never shuffled as rows. Pairs of two highly cited papers (hubs) would skew one task, so they are
pre-aggregated map-side instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.operators.graph import get_outgoing_links
from citeloom.operators.skew import attach, number_rows, top_per_group
from citeloom.session import get_parallelism
from citeloom.workspace import (
    frees_intermediates,
    materialize,
    materialize_with_count,
    materialize_lookup,
    materialize_with_metrics,
)

MIN_CO_CITATIONS = 2

_MASK_BITS = 63
_PAIRS_PER_TASK = 20_000_000
_COUNTED_PAIRS_PER_TASK = 500_000


@frees_intermediates
def closest_partners(
    lists: DataFrame, k: int = 10, tile_papers: int = 256, hub_citations: int = 1000
) -> DataFrame:
    """Return each cited paper's top ``k`` partners among the papers co-cited with it in at least two lists.

    ``strength`` is the co-citation count divided by the geometric mean of the two citation counts. Partners are
    ranked by strength rounded to nine decimals, then by id. Duplicate references and self-citations are ignored.
    ``tile_papers`` is the tile size and the length above which a list counts as long. ``hub_citations`` is the
    citation count above which a paper counts as a hub. Neither affects the result.
    """
    links = materialize(
        get_outgoing_links(lists).withColumn("list_no", F.monotonically_increasing_id())
    )
    edges = _build_edges_with_bits(_unify_list_numbers(links), tile_papers)
    papers = _index_cited_papers(edges)
    tiles, pair_count = _tiles(attach(edges, papers, ["cited"], "inner"), tile_papers)
    pairs = _find_co_cited_pairs(tiles, pair_count, hub_citations)
    # Use a sort-merge join: papers grows with the input, and a broadcast would make one task both count and sort pairs.
    citation_counts = (
        papers.select("number", "cited_by")
        .toDF("other", "other_cited_by")
        .hint("merge")
    )
    pairs = attach(pairs, citation_counts, ["other"], "inner")

    both_directions = F.array(
        _pair_struct("one", "other"), _pair_struct("other", "one")
    )
    scored_pairs = pairs.withColumn(
        "rounded", F.round(_cosine_similarity("one_cited_by", "other_cited_by"), 9)
    )
    directed_pairs = scored_pairs.select(
        F.inline(both_directions), "co_citations", "rounded"
    )
    top_partners = top_per_group(
        directed_pairs, ["paper"], [F.desc("rounded"), "partner"], k, "partner_rank"
    )

    paper_lookup = papers.select("number", "cited", "cited_by")
    with_ids = top_partners.join(
        paper_lookup.toDF("paper", "paper_id", "paper_cited_by"), "paper"
    )
    with_ids = attach(
        with_ids,
        paper_lookup.toDF("partner", "partner_id", "partner_cited_by"),
        ["partner"],
        "inner",
    )
    strength = _cosine_similarity("paper_cited_by", "partner_cited_by").alias(
        "strength"
    )
    return materialize(
        with_ids.select(
            "paper_id", "partner_id", "partner_rank", "co_citations", strength
        )
    )


def _unify_list_numbers(links: DataFrame) -> DataFrame:
    """Assign the same ``list_no`` to rows that share a ``paper_id``, since they form one reference list."""
    duplicates = materialize_lookup(
        links.groupBy("paper_id")
        .agg(F.min("list_no").alias("first_no"), F.count("*").alias("rows"))
        .filter(F.col("rows") > 1)
    )
    joined = links.join(duplicates, "paper_id", "left")
    return joined.select(
        "paper_id", "cited", F.coalesce("first_no", "list_no").alias("list_no")
    )


def _build_edges_with_bits(links: DataFrame, length_threshold: int) -> DataFrame:
    """Return (``list_no``, ``cited``) edges with the list's mask ``bit``, which is 0 for all but the longest lists."""
    long_lists = links.select("paper_id", F.size("cited").alias("size")).filter(
        F.col("size") > length_threshold
    )
    longest_ids = [
        row.paper_id
        for row in long_lists.orderBy(F.desc("size"), "paper_id")
        .limit(_MASK_BITS)
        .collect()
    ]
    position = F.array_position(
        F.lit(longest_ids).cast("array<string>"), F.col("paper_id")
    )
    bit = F.when(F.col("place") > 0, F.expr("shiftleft(1L, int(place) - 1)")).otherwise(
        0
    )
    return links.withColumn("place", position).select(
        "list_no", bit.alias("bit"), F.explode("cited").alias("cited")
    )


def _index_cited_papers(edges: DataFrame) -> DataFrame:
    """Return papers with enough citations, with their ``cited_by`` count, ``mask`` and a ``number`` in id order."""
    papers, paper_count = materialize_with_count(
        edges.groupBy("cited")
        .agg(F.count("*").alias("cited_by"), F.bit_or("bit").alias("mask"))
        .filter(F.col("cited_by") >= MIN_CO_CITATIONS)
    )
    paper_index = F.col("number").cast("int" if paper_count < 2**31 else "bigint")
    return materialize(
        number_rows(papers, [], ["cited"], "number").withColumn("number", paper_index)
    )


def _tiles(edges: DataFrame, tile_size: int) -> tuple[DataFrame, int]:
    """Split the reference lists into tiles and return them with the total pair count.

    A tile holds two slices of a list, ``ones`` and ``others``, and the ``weight`` of their pairs. Lists are sorted
    by ascending citation count. The two slices are identical when ``is_diagonal`` is true.
    """
    is_masked = F.col("bit") != 0
    members = F.sort_array(F.collect_list(F.struct("cited_by", "number", "mask")))
    distinct_lists = (
        edges.filter(~is_masked | (F.bit_count("mask") >= MIN_CO_CITATIONS))
        .groupBy("list_no", "bit")
        .agg(members.alias("members"))
        .filter(F.size("members") > 1)
        .groupBy("members")
        .agg(F.count_if(~is_masked).alias("weight"))
    )
    slices = (
        F.slice("members", start, tile_size).alias(f"{start}s")
        for start in ("one", "other")
    )
    left_size = F.size("ones")
    right_size = F.size("others")
    tiles, metrics = materialize_with_metrics(
        distinct_lists.withColumn(
            "one", F.explode(F.sequence(F.lit(1), F.size("members"), F.lit(tile_size)))
        )
        .withColumn(
            "other", F.explode(F.sequence("one", F.size("members"), F.lit(tile_size)))
        )
        .select(
            "weight", (F.col("one") == F.col("other")).alias("is_diagonal"), *slices
        ),
        pairs=F.sum(
            F.when(F.col("is_diagonal"), left_size * (left_size - 1) / 2).otherwise(
                left_size * right_size
            )
        ),
    )
    return tiles, int(metrics["pairs"] or 0)


def _find_co_cited_pairs(
    tiles: DataFrame, pair_count: int, hub_citations: int
) -> DataFrame:
    """Return paper index pairs (``one``, ``other``) with enough ``co_citations``, less cited paper first."""
    parallelism = get_parallelism(tiles.sparkSession)
    is_hub = F.col("one_cited_by") > hub_citations
    stripes = _build_stripes(
        tiles.repartition(max(parallelism, pair_count // _PAIRS_PER_TASK))
    ).filter(~is_hub)
    stripes_by_paper = stripes.repartition(
        max(parallelism, pair_count // _COUNTED_PAIRS_PER_TASK), "one"
    )
    return _count_pairs(stripes_by_paper).union(
        _count_pairs(_build_stripes(tiles).filter(is_hub))
    )


def _build_stripes(tiles: DataFrame) -> DataFrame:
    """Expand tiles into stripes: paper ``one``, the ``others`` after it, and each pair's count in the longest lists."""
    start = F.when(F.col("is_diagonal"), F.col("index") + 2).otherwise(1)
    member_mask = F.col("member.mask")
    overlap_counts = F.transform(
        "others.mask",
        lambda mask: F.bit_count(mask.bitwiseAND(member_mask)).cast("byte"),
    )
    return (
        tiles.select(
            "weight",
            "is_diagonal",
            "others",
            F.posexplode("ones").alias("index", "member"),
        )
        .filter(start <= F.size("others"))
        .withColumn("others", F.slice("others", start, F.size("others")))
        .select(
            "weight",
            F.col("member.number").alias("one"),
            F.col("member.cited_by").alias("one_cited_by"),
            F.col("others.number").alias("others"),
            overlap_counts.alias("in_longest"),
        )
    )


def _count_pairs(stripes: DataFrame) -> DataFrame:
    """Aggregate pair counts from :func:`_build_stripes`. Needs no shuffle if the input is partitioned by ``one``."""
    return (
        stripes.select("*", F.posexplode("others").alias("index", "other"))
        .filter(F.col("one") != F.col("other"))
        .groupBy("one", "one_cited_by", "other")
        .agg(
            (F.sum("weight") + F.max(F.get("in_longest", "index"))).alias(
                "co_citations"
            )
        )
        .filter(F.col("co_citations") >= MIN_CO_CITATIONS)
    )


def _cosine_similarity(cited_by_col: str, other_cited_by_col: str) -> Column:
    return F.col("co_citations") / F.sqrt(
        F.col(cited_by_col).cast("double") * F.col(other_cited_by_col)
    )


def _pair_struct(paper_col: str, partner_col: str) -> Column:
    return F.struct(
        F.col(paper_col).alias("paper"), F.col(partner_col).alias("partner")
    )
