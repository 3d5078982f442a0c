"""Tests for near-duplicate grouping against brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from citeloom.llm.dedup import (
    MinHash,
    connected_components,
    drop_near_duplicates,
    group_near_duplicates,
)
from citeloom.llm.dedup.candidates import find_cross_component_pairs
from citeloom.llm.queries import near_duplicate_groups
from citeloom.workspace import LOOKUP_BYTES_SETTING
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    records,
    tokenize_words,
)
from tests.support import assert_rows, make_df, read_rows, settings, to_sorted_tuples


def shingles(text: str | None) -> set:
    words = tokenize_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def find_exact_jaccard_pairs(shingle_sets: dict) -> list[tuple]:
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlap_counts = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    return [
        (a, b)
        for (a, b), count in overlap_counts.items()
        if 100 * count >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - count)
    ]


def find_component_roots(edges: list[tuple]) -> dict:
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_dedup(texts: dict) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    roots = find_component_roots(find_exact_jaccard_pairs(shingle_sets))
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            roots.get(doc_id, doc_id),
            roots.get(doc_id, doc_id) == doc_id,
        )
        for doc_id in texts
    ]


def generate_near_duplicate_texts() -> list[str]:
    """Generate edited copies and overlapping texts, with many pairs on either side of the Jaccard threshold."""
    rng = random.Random(0)
    base_words = generate_text(1, 120).split()
    passage = generate_text(2, 70)
    edited_copies = [
        [
            generate_text(rng.random(), 1) if rng.random() < 0.03 else word
            for word in base_words
        ]
        for _ in range(150)
    ]
    sliding_windows = [
        generate_text(3, 400).split()[start : start + 100]
        for start in range(0, 300, 12)
    ]
    shared_suffix_texts = [
        f"{generate_text(100 + n, rng.randint(8, 40))} {passage}" for n in range(150)
    ]
    return [*map(" ".join, edited_copies + sliding_windows), *shared_suffix_texts]


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_groups_match_brute_force(spark, broadcast_bytes):
    long_text = generate_text(4, 60_000)
    words = generate_text(5, 104).split()
    boundary_texts = [" ".join(words), " ".join(words[:79]), " ".join(words[-78:])]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "a b",
        "b a",
        long_text,
        f"{long_text} end",
        *boundary_texts,
        *generate_near_duplicate_texts(),
    ]
    texts += [long_text[:99]] * 200
    random.Random(1).shuffle(texts)
    with settings(spark, {LOOKUP_BYTES_SETTING: broadcast_bytes}):
        assert_rows(
            group_near_duplicates(corpus(spark, texts)),
            brute_force_dedup(dict(enumerate(texts))),
        )


def test_groups_match_brute_force_on_sample_documents(spark, corpus_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(corpus_dir, "documents")}
    assert_rows(near_duplicate_groups(spark, corpus_dir), brute_force_dedup(texts))


@pytest.mark.parametrize("tiles", [{}, {"tile_rows": 60}])
def test_candidates_cover_cross_component_edges_and_exclude_same_component_pairs(
    spark, tiles
):
    texts = dict(enumerate(generate_near_duplicate_texts()))
    nodes_df = make_df(
        spark,
        "node LONG, root LONG, text STRING",
        [(doc_id, doc_id % 3, text) for doc_id, text in texts.items()],
    )
    pairs = {
        tuple(sorted(pair))
        for pair in to_sorted_tuples(
            find_cross_component_pairs(nodes_df, MinHash(), **tiles)
        )
    }
    edges = {
        (a, b)
        for a, b in find_exact_jaccard_pairs(
            {doc_id: shingles(text) for doc_id, text in texts.items()}
        )
        if (a - b) % 3
    }
    assert edges and edges <= pairs
    assert all((a - b) % 3 for a, b in pairs)


def test_documents_just_below_threshold_do_not_cause_pair_explosion(spark):
    rng = random.Random(0)
    base_words = generate_text(1, 150).split()
    edit_positions = [rng.sample(range(150), 4) for _ in range(400)]
    texts = [
        " ".join(
            f"{doc_id}" if i in positions else word for i, word in enumerate(base_words)
        )
        for doc_id, positions in enumerate(edit_positions)
    ]
    nodes_df = make_df(
        spark,
        "node LONG, root LONG, text STRING",
        [(doc_id, doc_id, text) for doc_id, text in enumerate(texts)],
    )
    pairs = {
        tuple(sorted(pair))
        for pair in to_sorted_tuples(find_cross_component_pairs(nodes_df, MinHash()))
    }
    edges = set(find_exact_jaccard_pairs(dict(enumerate(map(shingles, texts)))))
    assert edges <= pairs
    assert len(pairs) <= 2 * len(texts)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-150, 150), 300)
    edges = [*zip(chain, chain[1:]), *((2000, n) for n in range(1800, 2200))]
    edges += [(rng.randrange(500, 1000), rng.randrange(500, 1000)) for _ in range(300)]
    components_df = connected_components(
        make_df(spark, "a LONG, b LONG", [*edges, *edges[:50], (None, 1)])
    )
    assert_rows(
        components_df,
        [
            (node, root)
            for node, root in find_component_roots(edges).items()
            if node != root
        ],
    )


def test_handles_null_keys_duplicates_column_name_collisions_and_empty_tables(spark):
    text = generate_text(0, 30)
    rows = [
        (1, text, 9, False),
        (1, text, 9, False),
        (2, text, 9, True),
        (3, None, 9, None),
        (None, text, 9, True),
    ]
    docs_df = make_df(spark, "doc_id LONG, text STRING, node INT, kept BOOLEAN", rows)
    assert [
        tuple(row.values()) for row in records(drop_near_duplicates(docs_df))
    ] == rows[:1] + rows[3:]
    assert group_near_duplicates(corpus(spark, [])).count() == 0


def test_duplicate_key_with_different_texts_merges_groups(spark):
    text_a = generate_text(0, 30)
    text_b = generate_text(1, 24)
    docs_df = make_df(
        spark,
        "doc_id LONG, text STRING",
        [(5, text_a), (5, text_b), (2, f"{text_a} end"), (7, f"{text_b} end")],
    )
    assert_rows(
        group_near_duplicates(docs_df).drop("kept"),
        [(5, 26, 2), (5, 20, 2), (2, 27, 2), (7, 21, 2)],
    )
