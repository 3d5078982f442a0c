"""Tests for suffix array contamination search against brute-force n-gram matching."""

import hashlib
import random
from collections import defaultdict
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citeloom.llm.decontamination import find_contamination, remove_contaminated
from citeloom.llm.decontamination.suffix_array import SuffixArray
from citeloom.llm.queries import contamination_report
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    records,
    tokenize_words,
)
from tests.support import get_final_plan, make_df, read_rows

ITEMS_SCHEMA = "item_id LONG, text STRING"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_contamination(
    texts: list, items: list, window: int = 10
) -> list[tuple[int, int, list[str]]]:
    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text, WORD)
        for start in range(max(len(words) - window + 1, bool(words))):
            ids_by_ngram[tuple(words[start : start + window])].add(
                "" if item_id is None else str(item_id)
            )
    ngram_sizes = set(map(len, ids_by_ngram))
    results = []
    for words in (tokenize_words(text, WORD) for text in texts):
        matched_positions, matched_ids = set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if ids := ids_by_ngram.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ids
        results.append((len(words), len(matched_positions), sorted(matched_ids)))
    return results


def runs(text: str | None, items: list, window: int) -> list[tuple]:
    """Find the longest match starting at each word by brute force, excluding matches contained in another."""
    words, matches = tokenize_words(text, WORD), []
    for start in range(len(words)):
        candidates = [
            (start, length, "" if item_id is None else str(item_id), offset)
            for item_id, item_words in (
                (item_id, tokenize_words(item_text, WORD))
                for item_id, item_text in items
            )
            for offset in range(len(item_words))
            if (length := len(commonprefix([words[start:], item_words[offset:]])))
            >= min(window, len(item_words))
        ]
        if candidates and (
            not matches or sum(max(candidates)[:2]) > sum(matches[-1][:2])
        ):
            matches.append(max(candidates))
    return matches


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 1, 1, 2, 900]), max_size=60))
def test_suffixes_are_sorted(word_ids):
    words = [*word_ids, 0]
    order = SuffixArray(np.array(words, np.int32)).order.tolist()
    assert order == sorted(
        np.flatnonzero(words),
        key=lambda start: (words[start : words.index(0, start)], start),
    )


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 500, "item_block_bytes": 600}])
def test_contamination_matches_brute_force_on_small_vocabulary(spark, options):
    rng = random.Random(0)

    def make_text(max_words: int) -> str:
        return "".join(
            rng.choice(["a ", "A, ", "b-", "é\n"])
            for _ in range(rng.randint(4, max_words))
        )

    items = [(n % 25, make_text(14)) for n in range(30)] + [
        (None, "one"),
        (40, None),
        (41, "?"),
        (42, "a " * 20),
    ]
    texts = [*EDGE_CASE_TEXTS, *(make_text(60) for _ in range(200))]
    actual = records(
        find_contamination(
            corpus(spark, texts),
            make_df(spark, ITEMS_SCHEMA, items * 2),
            window=6,
            **options,
        )
    )
    assert [
        (row["n_words"], row["n_hit"], row["item_ids"]) for row in actual
    ] == brute_force_contamination(texts, items, 6)
    assert [[tuple(match.values()) for match in row["matches"]] for row in actual] == [
        runs(text, items, 6) for text in texts
    ]


def test_locates_longest_matches_in_very_long_texts(spark):
    short_item = generate_text(1, 40)
    long_item = generate_text(2, 5000)
    excerpt = " ".join(short_item.split()[7:30])
    texts = [
        f"{generate_text(3, 200_000)} {excerpt.upper()}. {generate_text(4, 5)} {long_item}",
        " ".join(short_item.split()[:9]),
    ]
    contaminated, clean = records(
        find_contamination(
            corpus(spark, texts),
            make_df(spark, ITEMS_SCHEMA, [(1, short_item), (2, long_item)]),
        )
    )
    assert [tuple(match.values()) for match in contaminated["matches"]] == [
        (200_000, 23, "1", 7),
        (200_028, 5000, "2", 0),
    ]
    assert (contaminated["n_hit"], clean["contaminated"]) == (5023, False)


def test_report_matches_brute_force_on_sample_documents(spark, corpus_dir):
    texts = [
        row["text"]
        for row in sorted(
            read_rows(corpus_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    expected = [
        (
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for n_words, n_hit, ids in brute_force_contamination(
            texts, [row.values() for row in read_rows(corpus_dir, "benchmark")]
        )
    ]
    report_df = contamination_report(spark, corpus_dir)
    assert [tuple(row.values())[1:6] for row in records(report_df)] == expected
    assert any(row[-1] for row in expected)
    assert "Exchange" not in get_final_plan(report_df)


def test_handles_duplicates_column_name_collisions_and_empty_tables(spark):
    rows = [
        ("a leak", True, 1),
        ("clean", True, 2),
        ("clean", True, 2),
        (None, None, 3),
    ]
    docs_df = make_df(spark, "text STRING, contaminated BOOLEAN, document INT", rows)
    items_df = make_df(spark, ITEMS_SCHEMA, [(1, "leak")])
    assert [
        tuple(row.values()) for row in records(remove_contaminated(docs_df, items_df))
    ] == rows[1:]
    assert remove_contaminated(docs_df, make_df(spark, ITEMS_SCHEMA, [])).count() == 4
    assert find_contamination(corpus(spark, []), items_df).count() == 0
