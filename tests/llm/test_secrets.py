"""Test the combined DFA scanner against one regular expression per rule. All credentials here are fake."""

import hashlib
import random
import re

import numpy as np
import pytest

from citeloom.llm.queries import secret_report
from citeloom.llm.secrets import (
    BASE_RULES,
    DEFAULT_RULES,
    SecretRule,
    redact_secrets,
    scan_secrets,
)
from citeloom.llm.secrets.automaton import compile_forward_dfa, compile_reverse_dfa
from tests.llm.support import EDGE_CASE_TEXTS, corpus, generate_text, records
from tests.support import get_final_plan, make_df, read_rows

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
    *(
        (
            rule.kind,
            re.compile(rule.pattern),
            "secret" if "<secret>" in rule.pattern else 0,
            rule.min_length,
        )
        for rule in DEFAULT_RULES[len(BASE_RULES) :]
    ),
]
TEXT_FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "secret",
        "token",
        "to\u212aen",
        "api_key",
        "APIKEY",
        "=",
        ":",
        " ",
        "'",
        '"',
        "\n",
    ),
    *(
        "AKIA",
        "QRSTUV",
        "0123456789abcdef",
        "abcd",
        "é😀",
        ".",
        "-",
        "ghp_",
        "eyJ",
        "Bearer ",
        "://",
        "@",
        "xoxb-",
    ),
]


def spans_of(text: str | None) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_spans_match_per_rule_regexes(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 150)))
            for _ in range(3000)
        ),
        "token=secret = abcdefghij",
        generate_text(0, 300_000) + " é passwd: 'abcdefgh'",
        "AKIA" + "Z" * 3000 + " " + "f" * 100_000,
        "made://up:" + "g" * 5000 + "@host and " + "g" * 5000 + "@",
    ]
    actual = [
        [tuple(span.values()) for span in row["secrets"]]
        for row in records(scan_secrets(corpus(spark, texts)))
    ]
    assert actual == list(map(spans_of, texts))
    assert len({span[0] for spans in actual for span in spans}) >= 6


def test_report_matches_reference_on_sample_documents(spark, corpus_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(corpus_dir, "documents")}
    report = records(secret_report(spark, corpus_dir))
    assert [row["doc_id"] for row in report] == sorted(texts)
    for row in report:
        spans = spans_of(texts[row["doc_id"]])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert (row["spans"], row["base_sha256"]) == (
            serialized,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert all(
            row[f"n_{rule.kind}"] == sum(span[0] == rule.kind for span in spans)
            for rule in BASE_RULES
        )
    assert any(row["spans"] for row in report)


def test_compiled_dfas_are_minimal():
    assert len(compile_forward_dfa(["(a|b)*abb"]).accepts) == 5
    compact_dfa = compile_forward_dfa(["a{1,3}b?"])
    expanded_dfa = compile_forward_dfa(["ab?|aab?|aaa|aaab"])
    assert len(compact_dfa.accepts) == len(expanded_dfa.accepts) == 6


def test_vectorized_states_match_sequential_scan():
    automaton = compile_reverse_dfa([r"x(..)*y", r"\d+[^a]\s"])
    data = bytes(random.Random(2).choices(b"xy1a ", k=3000))
    expected, state = [], 0
    for byte in data:
        expected.append(
            state := automaton.transitions[state, automaton.byte_classes[byte]]
        )
    assert np.array_equal(automaton.states_after(data), expected)


@pytest.mark.parametrize("pattern", ["a*", r"\bkey", "a+?b", r"(a)\1", "(?=a)a"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_forward_dfa([pattern])


def test_redaction_removes_secrets_and_preserves_other_data(spark):
    private_key = "-----BEGIN PRIVATE KEY-----\nTUFERVVQ\n-----END PRIVATE KEY-----"
    texts = [
        None,
        "",
        "plain é",
        f'é token = "{"ab" * 20}" end',
        f"AKIA{'Q' * 16}, {private_key}!",
    ]
    docs = make_df(
        spark,
        "doc_id LONG, text STRING, n_chars LONG",
        [(n, text, -1) for n, text in enumerate(texts)],
    )
    redacted = redact_secrets(docs, length="n_chars")
    assert [(row["text"], row["n_chars"]) for row in records(redacted)] == [
        *((text, -1) for text in texts[:3]),
        ('é token = "[REDACTED]" end', 26),
        ("[REDACTED], [REDACTED]!", 23),
    ]
    assert redacted.dtypes == docs.dtypes
    assert not any(row["secrets"] for row in records(scan_secrets(redacted)))


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    docs = make_df(
        spark, "text STRING, secrets INT, `a.b` INT", [("pin 1234", 1, 2)] * 2
    )
    scanned = scan_secrets(docs, [SecretRule("pin", r"pin (?P<secret>\d+)", 4)])
    assert (
        records(scanned)
        == [
            {
                "text": "pin 1234",
                "secrets": [{"kind": "pin", "start": 0, "end": 8}],
                "a.b": 2,
            }
        ]
        * 2
    )
    assert "Exchange" not in get_final_plan(scanned)
    assert (
        scan_secrets(corpus(spark, [])).count()
        == redact_secrets(corpus(spark, [])).count()
        == 0
    )
