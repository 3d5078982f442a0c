"""Test SimHash grouping against a reference that hashes each shingle and compares all pairs."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from citeloom.llm.queries import simhash_groups
from citeloom.llm.simhash import (
    ForestParams,
    fingerprint,
    group_by_simhash,
    link_fingerprints,
)
from citeloom.llm.simhash.forest import partition_into_blocks, search_forest
from citeloom.llm.simhash.tree import BkTree
from citeloom.workspace import LOOKUP_BYTES_SETTING
from tests.llm.support import EDGE_CASE_TEXTS, corpus, generate_text, tokenize_words
from tests.llm.test_dedup import find_component_roots
from tests.support import (
    assert_rows,
    get_final_plan,
    make_df,
    read_rows,
    settings,
    to_sorted_tuples,
)


def reference_fingerprint(text: str | None) -> int:
    words = tokenize_words(text)
    shingles = (
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    )
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(
            str(int(2 * votes.count("1") > len(votes))) for votes in zip(*hashes)
        ),
        2,
    )


def find_hamming_pairs(fingerprints: dict, radius: int = 2) -> list[tuple]:
    pairs = combinations(fingerprints.items(), 2)
    return [
        (a, b)
        for (a, bits_a), (b, bits_b) in pairs
        if ((bits_a ^ bits_b) % 2**64).bit_count() <= radius
    ]


def brute_force_dedup(texts: dict) -> list[tuple]:
    fingerprints = {key: reference_fingerprint(text) for key, text in texts.items()}
    roots = find_component_roots(find_hamming_pairs(fingerprints))
    return [
        (key, bits, roots.get(key, key), roots.get(key, key) == key)
        for key, bits in fingerprints.items()
    ]


def signed(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def generate_clustered_fingerprints(rng: random.Random) -> list[int]:
    """Generate random fingerprints, a near-duplicate chain, a dense cluster and a skewed group sharing 44 bits."""
    chain = [rng.getrandbits(64)]
    centre = rng.getrandbits(64)
    for _ in range(150):
        chain.append(
            chain[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        )
    dense = [
        centre ^ sum(1 << bit for bit in rng.sample(range(0, 64, 5), rng.randint(0, 5)))
        for _ in range(200)
    ]
    skewed = [rng.getrandbits(20) << 44 for _ in range(400)]
    return sorted(
        {
            *map(
                signed,
                [
                    *(rng.getrandbits(64) for _ in range(200)),
                    *chain,
                    *dense,
                    *skewed,
                    0,
                    2**64 - 1,
                ],
            )
        }
    )


@given(
    st.lists(st.integers(0, 255) | st.integers(0, 2**64 - 1), unique=True),
    st.integers(0, 64),
)
def test_bk_tree_finds_exactly_the_keys_within_radius(keys, radius):
    probes = [0, 2**64 - 1, *(key ^ 5 for key in keys[:5])]
    tree = BkTree.from_bytes(BkTree.of(np.array(keys, np.uint64)).to_bytes())
    actual = zip(
        *(side.tolist() for side in tree.within(np.array(probes, np.uint64), radius))
    )
    assert sorted(actual) == sorted(
        (a, b) for a in probes for b in keys if (a ^ b).bit_count() <= radius
    )


def test_bk_tree_matches_sequential_insertion():
    keys = [random.Random(seed).getrandbits(64) for seed in range(300)]
    children = {key: {} for key in keys}
    for key in keys[1:]:
        node = keys[0]
        while node != key:
            node = children[node].setdefault((node ^ key).bit_count(), key)
    bfs_order = [(keys[0], 0)]
    for node, _ in bfs_order:
        bfs_order.extend(
            (child, distance) for distance, child in sorted(children[node].items())
        )
    expected = [(key, distance, len(children[key])) for key, distance in bfs_order]
    assert BkTree.of(np.array(keys, np.uint64)).nodes.tolist() == expected


def test_bk_tree_search_prunes_most_nodes(monkeypatch):
    visits, original = [], BkTree.children_in_reach
    monkeypatch.setattr(
        BkTree,
        "children_in_reach",
        lambda *args: visits.append(len(args[1])) or original(*args),
    )
    keys = np.random.default_rng(0).integers(2**64, size=1024, dtype=np.uint64)
    BkTree.of(keys).within(keys, 2)
    assert sum(visits) < len(keys) ** 2 / 10


def test_fingerprints_match_reference_on_edge_cases_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "a  b\tc",
        "four words can tie",
        generate_text(0, 100_000),
        "x" * 2_000_000,
        generate_text(1, 9),
    ]
    actual = corpus(spark, texts).coalesce(1).select("doc_id", fingerprint("text"))
    assert_rows(
        actual,
        [(key, signed(reference_fingerprint(text))) for key, text in enumerate(texts)],
    )


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    [(actual, expected)] = to_sorted_tuples(
        corpus(spark, ["Ünï  B\nc"]).select(
            fingerprint("text"), F.xxhash64(F.lit("Ünï b c"))
        )
    )
    assert actual == expected


@pytest.mark.parametrize(
    "params",
    [ForestParams(), ForestParams(2, 32, 2), ForestParams(3, 64, 4), ForestParams(0)],
)
def test_connected_components_match_all_pairs_search(spark, params):
    keys = generate_clustered_fingerprints(random.Random(0))
    edges = to_sorted_tuples(
        link_fingerprints(make_df(spark, "bits LONG", zip(keys)), params)
    )
    assert find_component_roots(edges) == find_component_roots(
        find_hamming_pairs(dict(zip(keys, keys)), params.radius)
    )


def test_skewed_group_is_split_without_emitting_all_pairs(spark):
    ids = spark.range(1 << 13)
    params = ForestParams(tree_size=256)
    blocks = partition_into_blocks(ids.select(F.col("id") * 2**15), params)
    assert blocks.agg(
        F.max(F.size("members")), F.max("block") <= 2 * params.shard_trees
    ).first() == (256, True)
    n_pairs_within_radius = ids.count() * (13 + 13 * 12 // 2) // 2
    assert search_forest(blocks, 2).distinct().count() < n_pairs_within_radius / 4


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(("limit", "is_broadcast"), [("100000", True), ("1000", False)])
def test_trees_are_broadcast_only_within_size_limit(spark, limit, is_broadcast):
    keys = generate_clustered_fingerprints(random.Random(1))
    with settings(spark, {LOOKUP_BYTES_SETTING: limit}):
        edges = search_forest(
            partition_into_blocks(
                make_df(spark, "bits LONG", zip(keys)), ForestParams()
            ),
            2,
        )
        assert ("BroadcastHashJoin" in get_final_plan(edges)) == is_broadcast
    assert find_component_roots(to_sorted_tuples(edges)) == find_component_roots(
        find_hamming_pairs(dict(zip(keys, keys)))
    )


def test_groups_match_brute_force(spark):
    words = generate_text(2, 900).split()
    near_duplicates = [
        " ".join([*words[:index], "other", *words[index + 1 :]])
        for index in range(0, 900, 15)
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *near_duplicates,
        *[generate_text(3, 50)] * 100,
        *(generate_text(seed, 30) for seed in range(10, 40)),
    ]
    random.Random(0).shuffle(texts)
    expected = [
        (key, signed(bits), *rest)
        for key, bits, *rest in brute_force_dedup(dict(enumerate(texts)))
    ]
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_rows(group_by_simhash(corpus(spark, texts)), expected)


def test_groups_match_brute_force_on_sample_documents(spark, corpus_dir):
    expected = brute_force_dedup(
        {row["doc_id"]: row["text"] for row in read_rows(corpus_dir, "documents")}
    )
    assert_rows(
        simhash_groups(spark, corpus_dir),
        [(key, f"{bits:016x}", *rest) for key, bits, *rest in expected],
    )


def test_handles_null_and_duplicate_keys(spark):
    rows = [
        (5, "a"),
        (5, "a"),
        (5, "b"),
        (2, "b"),
        (None, "a"),
        (None, "c"),
        (8, None),
        (7, " "),
    ]
    groups = group_by_simhash(
        make_df(spark, "node LONG, key STRING", rows), key="node", text="key"
    )
    expected = [
        (5, 5, True),
        (5, 5, True),
        (5, 2, False),
        (2, 2, True),
        (None, 5, False),
        (None, None, True),
    ]
    assert_rows(groups.drop("fingerprint"), [*expected, (8, 7, False), (7, 7, True)])
