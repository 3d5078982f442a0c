"""Tests for the quality filter cascade: metrics, rule outcomes and rule ordering."""

import random
from collections import Counter

from pyspark.sql import functions as F

from citeloom.llm.quality import (
    DEFAULT_RULES,
    QualityRule,
    RuleProfile,
    filter_quality,
    evaluate_quality,
    profile_rules,
)
from citeloom.llm.queries import quality_report
from citeloom.llm.statements import load_corpus_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    corpus,
    generate_text,
    records,
)
from tests.support import assert_table, get_final_plan, make_df, read_rows, run_sql


def repeat_words(text: str | None) -> int:
    words = (text or "").encode().split()
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    return len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )


def test_report_matches_reference_sql_and_labels_on_sample_documents(spark, corpus_dir):
    report_df = quality_report(spark, corpus_dir)
    assert_table(
        report_df.drop("kept"), run_sql(corpus_dir, load_corpus_sql("quality_measures"))
    )
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_rows(corpus_dir, "labels")
        if row["quality"] is not None
    }
    rows = records(report_df)
    assert not any(row["kept"] and row["base_failed"] for row in rows)
    base_passed_rows = [
        row for row in rows if row["doc_id"] in labels and not row["base_failed"]
    ]
    label_matches = [row["kept"] == labels[row["doc_id"]] for row in base_passed_rows]
    assert sum(label_matches) >= 0.99 * len(label_matches)


def test_repeated_ngram_coverage_matches_brute_force(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * count for count in (7, 8, 9)),
        *(" ".join(rng.choices("ab", k=rng.randint(5, 60))) for _ in range(300)),
        f"{generate_text(0, 100_000)} {generate_text(0, 50)}",
    ]
    actual = records(
        evaluate_quality(corpus(spark, texts), [], report=["n_repeat_words"])
    )
    assert [row["n_repeat_words"] for row in actual] == list(map(repeat_words, texts))


def test_base_metrics_match_python_reference(spark):
    rng, fragments = random.Random(1), [
        "a ",
        "A ",
        "é😀\t",
        "#<",
        "\u00a0",
        "\n",
        "\r\n",
        "\x0b\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8 + "A " * 8,
        *("".join(rng.choices(fragments, k=40)) for _ in range(300)),
    ]

    def compute_metrics(text: str) -> tuple:
        words = text.encode().split()
        lines = [line for line in text.encode().split(b"\n") if line.split()]
        n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
            set(lines)
        )
        return (
            len(words),
            len(b"".join(words).decode()),
            n_symbols,
            n_dup_lines,
            repeat_words(text),
        )

    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    actual = records(evaluate_quality(corpus(spark, texts), [], report=metric_names))
    assert [tuple(map(row.get, metric_names)) for row in actual] == [
        compute_metrics(text or "") for text in texts
    ]


def test_each_rule_rejects_matching_low_quality_text(spark):
    words = generate_text(0, 60).split()
    texts = {
        None: " ".join(words),
        "too_few_words": " ".join(words[:19]),
        "repeated_passages": " ".join(words + words[:20]),
        "symbols": " | ".join(words),
        "repeated_lines": " ".join(words)
        + "".join(f"\nhome\nback\n{word}" for word in words[:9]),
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "shouting": " ".join(words).upper(),
        "few_letters": " ".join(map(str, range(100, 160))),
        "word_length": " ".join(word * 9 for word in words),
    }
    evaluated_df = evaluate_quality(corpus(spark, texts.values()))
    assert (
        [row["rejected_by"] for row in records(evaluated_df)]
        == list(texts)
        == [None, *(rule.name for rule in DEFAULT_RULES)]
    )
    assert_no_python_udfs(evaluated_df)
    assert "Exchange" not in get_final_plan(evaluated_df)


def test_rule_ordering_uses_conditional_selectivity():
    outcome_counts = {
        (True, True, False, False): 50,
        (False, False, True, False): 5,
        (False,) * 4: 45,
    }
    assert RuleProfile([20, 10, 100, 15], outcome_counts).best_order() == [1, 2, 3, 0]


def test_cheaper_rule_runs_first_when_selectivity_is_equal(spark):
    has_odd_length = F.length("text") % 2 == 1
    rules = [
        QualityRule(
            "costly", lambda doc: (doc["n_repeat_words"] == 0) & has_odd_length
        ),
        QualityRule("cheap", lambda doc: has_odd_length),
    ]
    profile = profile_rules(
        corpus(spark, (generate_text(seed, 2000) for seed in range(60))), rules
    )
    assert profile.costs[0] > profile.costs[1]
    assert profile.best_order() == [1, 0]


def test_evaluation_short_circuits_after_first_rejection(spark):
    rules = [
        QualityRule("all", lambda doc: doc["n_words"] >= 0),
        QualityRule("trap", lambda doc: F.raise_error(doc.text).isNull()),
    ]
    assert (
        records(evaluate_quality(corpus(spark, ["word"]), rules, sample_rows=0))[0][
            "rejected_by"
        ]
        == "all"
    )


def test_handles_nulls_duplicates_column_name_collisions_and_empty_tables(spark):
    rows = [(generate_text(0, 30), False, 1, 2)] * 2 + [
        (None, True, 1, 2),
        ("", None, None, None),
    ]
    docs_df = make_df(spark, "text STRING, kept BOOLEAN, document INT, runs INT", rows)
    assert [tuple(row.values()) for row in records(filter_quality(docs_df))] == rows[:2]
    assert filter_quality(corpus(spark, [])).count() == 0
