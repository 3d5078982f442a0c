"""Iterative algorithms on the citation graph and on links between versions of a work.

Each iteration is materialized to the shared directory, which truncates lineage and limits the cost of
a lost executor to one iteration. Intermediate tables are released once they are superseded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeloom.functions.arrays import let
from citeloom.functions.numbers import sum_or_zero
from citeloom.functions.text import tokens
from citeloom.operators.citations import cited_ids
from citeloom.operators.skew import attach
from citeloom.session import get_parallelism
from citeloom.workspace import (
    materialize,
    materialize_with_count,
    materialize_lookup,
    materialize_with_metrics,
    release,
)

DAMPING = 0.85
ITERATIONS = 20

# Shorter titles, such as "Editorial", are too generic to identify a work.
MIN_TITLE_TOKENS = 4

_LEVELS_PER_TABLE = 16
_MIN_PAPERS_PER_TASK = 10_000
_TARGETS_PER_ROW = 256


def get_outgoing_links(reference_lists: DataFrame) -> DataFrame:
    """Return each paper with a ``cited`` array of distinct cited ids, excluding self-citations."""
    cited = F.array_remove(F.array_distinct(cited_ids()), F.col("paper_id"))
    return reference_lists.select(
        "paper_id", F.coalesce(cited, F.array()).alias("cited")
    )


def snowball_search(seeds: DataFrame, reference_lists: DataFrame) -> DataFrame:
    """Run a breadth-first search from ``seeds``, backward to cited papers and forward to citing papers.

    Each paper gets its minimum ``depth`` and the smallest predecessor id at that depth. Both directions
    are traversed in the same jobs, and the search stops when an iteration finds no new papers.

    Edges are shuffled once and cached. Each iteration moves only the frontier and its neighbours;
    visited papers are shuffled only if there are too many neighbours to broadcast.
    """
    node_keys = ["direction", "paper_id"]
    adjacency = _cache_adjacency_lists(reference_lists)
    frontier, frontier_size = materialize_with_count(
        seeds.select(
            F.explode(F.lit(["backward", "forward"])).alias("direction"),
            "paper_id",
            F.lit(0).alias("depth"),
            F.lit(None).cast("string").alias("via_paper_id"),
        )
    )
    visited, levels, depth = frontier, [frontier], 0
    while frontier_size:
        depth += 1
        neighbours = materialize_lookup(
            adjacency.join(
                frontier.select(*node_keys).hint("shuffle_hash"), node_keys, "left_semi"
            )
            .select(*node_keys, F.explode("targets").alias("target"))
            .groupBy("direction", "target")
            .agg(F.lit(depth).alias("depth"), F.min("paper_id").alias("via_paper_id"))
            .withColumnRenamed("target", "paper_id")
        )
        already_visited = visited.join(neighbours, node_keys, "left_semi")
        frontier, frontier_size = materialize_with_count(
            neighbours.join(already_visited, node_keys, "left_anti")
        )
        release(neighbours)
        if depth % _LEVELS_PER_TABLE == 0:
            visited = materialize(visited)
            release(*levels)
            levels = [visited]
        visited = visited.union(frontier)
        levels.append(frontier)
    adjacency.unpersist()
    return visited


def _cache_adjacency_lists(reference_lists: DataFrame) -> DataFrame:
    """Cache the ``targets`` per paper and direction, partitioned by both. High-degree papers span multiple rows."""
    node_keys = ["direction", "paper_id"]
    position = F.row_number().over(
        Window.partitionBy("paper_id", "direction").orderBy("target")
    )
    adjacency = (
        get_outgoing_links(reference_lists)
        .select("paper_id", F.explode("cited").alias("cited"))
        .select(
            F.inline(
                F.array(
                    _link("backward", "paper_id", "cited"),
                    _link("forward", "cited", "paper_id"),
                )
            )
        )
        .repartition(get_parallelism(reference_lists.sparkSession), *node_keys)
        .withColumn("row", F.floor((position - 1) / _TARGETS_PER_ROW))
        .groupBy("paper_id", "direction", "row")
        .agg(F.collect_list("target").alias("targets"))
        .persist()
    )
    # Populate the cache now: joins can only reuse its partitioning once it is materialized.
    adjacency.count()
    return adjacency


def _link(direction: str, source: str, target: str) -> Column:
    return F.struct(
        F.lit(direction).alias("direction"),
        F.col(source).alias("paper_id"),
        F.col(target).alias("target"),
    )


def pagerank(
    reference_lists: DataFrame, damping: float = DAMPING, iterations: int = ITERATIONS
) -> DataFrame:
    """Compute the PageRank, in-degree and out-degree of every citing or cited paper.

    A score is a uniform base score plus the inflow from incoming links. Scores sum to 1, so the base
    score is derived from the total inflow, which is collected as a metric while the inflow is written.

    Links are cached as one array of numeric ids per paper and are not reshuffled. Each iteration moves
    only scores, and contributions to highly cited papers are partially aggregated before the shuffle.
    """
    links = materialize(get_outgoing_links(reference_lists))
    papers, paper_count = materialize_with_count(_index_papers(links))
    num_partitions = min(
        get_parallelism(reference_lists.sparkSession),
        1 + paper_count // _MIN_PAPERS_PER_TASK,
    )
    adjacency = _index_links(links, papers, num_partitions).persist()
    inflow, total_inflow = (
        papers.select("number", F.lit(0.0).alias("inflow")).limit(0),
        0.0,
    )

    def compute_score() -> Column:
        return (1 - total_inflow) / max(paper_count, 1) + F.coalesce(
            "inflow", F.lit(0.0)
        )

    for _ in range(iterations):
        contributions = (
            adjacency.join(inflow, "number", "left")
            .select(
                "cited", (damping * compute_score() / F.size("cited")).alias("share")
            )
            .select(F.explode("cited").alias("number"), "share")
            .groupBy("number")
            .agg(F.sum("share").alias("inflow"))
        )
        previous_inflow = inflow
        inflow, metrics = materialize_with_metrics(
            contributions, total=sum_or_zero("inflow")
        )
        total_inflow = metrics["total"]
        release(previous_inflow)
    adjacency.unpersist()
    release(links)
    return papers.join(inflow, "number", "left").select(
        "paper_id", compute_score().alias("score"), "cited_by", "cites"
    )


def _index_papers(links: DataFrame) -> DataFrame:
    """Return each paper's link counts and a numeric id, ``number``, that is unique once materialized."""
    self_and_cited = F.posexplode(F.concat(F.array("paper_id"), "cited")).alias(
        "index", "paper_id"
    )
    is_self = F.col("index") == 0
    return (
        links.withColumn("cites", F.size("cited"))
        .select("cites", self_and_cited)
        .groupBy("paper_id")
        .agg(
            F.count_if(~is_self).alias("cited_by"),
            sum_or_zero(F.when(is_self, F.col("cites"))).alias("cites"),
        )
        .withColumn("number", F.monotonically_increasing_id())
    )


def _index_links(links: DataFrame, papers: DataFrame, num_partitions: int) -> DataFrame:
    """Build adjacency lists of numeric ids, partitioned and sorted by the join key used in each iteration."""
    edges = links.join(papers, "paper_id").select(
        "number", F.explode("cited").alias("paper_id")
    )
    return (
        attach(
            edges,
            papers.select("paper_id", F.col("number").alias("target")),
            ["paper_id"],
            "inner",
        )
        .select("number", "target")
        .repartition(num_partitions, "number")
        .groupBy("number")
        .agg(F.collect_list("target").alias("cited"))
        .sortWithinPartitions("number")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest id in its component, ``root``. Roots themselves have no row.

    ``edges`` must point from a ``node`` to a smaller ``root``. Alternates the large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which halve long
    paths and never collect a node's neighbours in one place.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        large_star_edges = materialize(_large_star(edges))
        edges = materialize(_small_star(large_star_edges))
        release(previous_edges, large_star_edges)
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's smallest neighbour, if that is smaller than the target."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    return attach(edges, min_neighbours, ["root"]).select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    member = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        attach(edges, min_neighbours, ["node"])
        .select(member.alias("node"), F.col("smallest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a root has exactly one and is not itself a root."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")))
    degrees = endpoints.groupBy("col").agg(
        F.count("*").alias("edges"), F.bool_or(F.col("pos") == 0).alias("has_root")
    )
    return degrees.filter(F.col("has_root") & (F.col("edges") > 1)).isEmpty()


def link_versions(papers: DataFrame) -> DataFrame:
    """Cluster paper metadata records into works by transitively matching on DOI or title.

    Papers that share a match key are linked only to the smallest id for that key, rather than pairwise.
    """
    title_key = let(
        tokens("title"),
        lambda words: F.when(
            F.size(words) >= MIN_TITLE_TOKENS, F.array_join(words, " ")
        ),
    )
    keyed_papers = materialize(
        papers.select("paper_id", "doi", title_key.alias("title_key"))
    )
    # DOIs contain no spaces and title keys always do, so the two key types cannot collide.
    match_keys = keyed_papers.select(
        F.col("paper_id").alias("node"),
        F.explode(F.array("doi", "title_key")).alias("key"),
    ).dropna()
    shared_keys = (
        match_keys.groupBy("key")
        .agg(F.min("node").alias("root"), F.count("*").alias("papers"))
        .filter("papers > 1")
    )
    edges = (
        attach(match_keys, shared_keys, ["key"], "inner")
        .filter(F.col("node") != F.col("root"))
        .select("node", "root")
    )

    members = connected_components(edges).toDF("paper_id", "work_id")
    version_counts = members.groupBy("work_id").agg(
        (F.count("*") + 1).alias("versions")
    )
    works = keyed_papers.join(members, "paper_id", "left").withColumn(
        "work_id", F.coalesce("work_id", "paper_id")
    )
    return (
        attach(works, version_counts, ["work_id"])
        .select("paper_id", "doi", "work_id", "versions")
        .fillna(1, ["versions"])
    )
