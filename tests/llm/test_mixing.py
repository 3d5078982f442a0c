"""Tests for source mixing against a reference that sorts each source by hash."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from citeloom.llm.mixing import (
    round_robin_weights,
    explicit_weights,
    mix_sources,
    plan_mix,
    word_count,
)
from citeloom.llm.queries import source_mix
from citeloom.workspace import LOOKUP_BYTES_SETTING
from tests.llm.support import (
    assert_no_python_udfs,
    generate_text,
    records,
    tokenize_words,
)
from tests.support import make_df, read_rows, settings

DOC_SIZES_SCHEMA = "doc_id LONG, source STRING, size LONG"


def allocate_budget(sizes: dict, budget: float = 1.0) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: index % 3 + 1 for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        remaining_budget = budget * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            capped_targets := {
                source: 3 * sizes[source]
                for source in uncapped_weights
                if shares[source] > 3 * sizes[source]
            }
        ):
            return targets | shares
        targets |= capped_targets


def test_thresholds_match_hash_order_and_samples_nest_across_budgets(spark):
    rng = random.Random(0)
    budgets = (0.1, 1.0, 2.5, 4.0)
    sources = ["hot"] * 60 + ["a", "B", "é", "😀", "\uffee", "", None] * 3 + ["tiny"]
    rows = [(n, rng.choice(sources), rng.randrange(100)) for n in range(30_000)] + [
        (-1, "void", 0),
        (-2, "a", None),
    ]
    with settings(spark, {LOOKUP_BYTES_SETTING: "0"}):
        plan_df = plan_mix(
            make_df(spark, DOC_SIZES_SCHEMA, rows),
            F.col("size"),
            round_robin_weights(1, 2, 3),
            budgets,
        )
        plan_rows = records(
            plan_df.withColumn(
                "hash", F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id"), 4)
            ),
            "hash",
        )
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size or 0
    assert all(
        row["copies"] == sorted(row["copies"]) and row["copies"][-1] <= 3
        for row in plan_rows
    )
    for index, budget in enumerate(budgets):
        for source, target in allocate_budget(sizes, budget).items():
            source_rows = [row for row in plan_rows if row["source"] == source]
            copies = [row["copies"][index] for row in source_rows]
            assert (
                source_rows[0]["source_size"],
                source_rows[0]["targets"][index],
            ) == (sizes[source], pytest.approx(target))
            assert (
                copies == sorted(copies, reverse=True) and copies[0] - copies[-1] <= 1
            )
            assert (
                abs(
                    sum(
                        count * (row["size"] or 0)
                        for count, row in zip(copies, source_rows)
                    )
                    - target
                )
                <= 50
            )


def test_mix_meets_source_targets_on_sample_documents(spark, corpus_dir):
    docs = {row["doc_id"]: row for row in read_rows(corpus_dir, "documents")}
    mix_df = source_mix(spark, corpus_dir)
    rows = records(mix_df)
    sizes = Counter()
    sampled_sizes = Counter()
    for row in rows:
        assert row["size"] == len(tokenize_words(docs[row["doc_id"]]["text"]))
        sizes[docs[row["doc_id"]]["source"]] += row["size"]
        sampled_sizes[docs[row["doc_id"]]["source"]] += row["taken"]
    targets = allocate_budget(sizes)
    assert [row["target"] for row in rows] == pytest.approx(
        [targets[docs[doc_id]["source"]] for doc_id in sorted(docs)]
    )
    assert all(
        abs(sampled_sizes[source] - targets[source])
        <= max(row["size"] for row in rows) / 2
        for source in sizes
    )
    assert_no_python_udfs(mix_df)


def test_mix_plan_is_deterministic_across_partition_counts(spark):
    docs_df = make_df(
        spark, DOC_SIZES_SCHEMA, [(n, "ab"[n % 2], n % 7) for n in range(200)]
    )
    single_partition_df, multi_partition_df = (
        plan_mix(
            docs_df.repartition(n), F.col("size"), explicit_weights({"a": 1, "b": 4})
        )
        for n in (1, 5)
    )
    assert records(single_partition_df) == records(multi_partition_df)


def test_handles_nulls_duplicates_long_texts_column_name_collisions_and_empty_tables(
    spark,
):
    schema = "doc_id LONG, source STRING, text STRING, size STRING, copies STRING"
    long_text = generate_text(0, 100_000)
    rows = [(1, None, "x y", "s", "c")] * 2 + [
        (None, "unlisted", long_text, "s", "c"),
        (3, "empty", None, None, None),
    ]
    mixed_df = mix_sources(
        make_df(spark, schema, rows),
        word_count(),
        explicit_weights({None: 1, "empty": 1}),
    )
    assert [tuple(row.values()) for row in records(mixed_df, "copy")] == [
        (*rows[0], copy) for copy in (1, 1, 2, 2, 3, 3)
    ]
    assert (
        mix_sources(
            make_df(spark, schema, []), word_count(), round_robin_weights(1, 2)
        ).count()
        == 0
    )


def test_documents_with_null_keys_are_sampled_individually(spark):
    docs_df = make_df(
        spark,
        "doc_id LONG, source STRING, text STRING",
        [(None, "a", generate_text(seed, 8)) for seed in range(100)],
    )
    assert (
        mix_sources(docs_df, word_count(), round_robin_weights(1), budget=0.5).count()
        == 50
    )
