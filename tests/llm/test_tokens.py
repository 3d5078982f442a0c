"""Test token counts against the underlying tokenizer library."""

import os
import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from citeloom.errors import InputError
from citeloom.llm.queries import token_counts
from citeloom.llm.tokens import Vocabulary, count_tokens
from tests.llm.support import EDGE_CASE_TEXTS, corpus, generate_text, records
from tests.support import make_df, read_rows

TEXT_FRAGMENTS = [
    *(
        "'",
        "'s",
        "'ll",
        "'re",
        "'T",
        "'d",
        "ve",
        "m",
        "t",
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\u00a0",
        "\u3000",
        "\x85",
    ),
    *(
        "\x1c",
        "\u200b",
        "the",
        "Été",
        "e\u0301",
        "漢字",
        "12",
        "²",
        "٣",
        "!",
        "...",
        "😀",
        "<|endoftext|>",
        "<|",
        "\x00",
    ),
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def reference_token_counts(
    tokenizer: Tokenizer, texts: list[str | None]
) -> list[tuple[int, int]]:
    non_null_texts = (text or "" for text in texts)
    return [
        (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False)))
        for text in non_null_texts
    ]


def generate_edge_case_texts(fragments: list[str]) -> list[str | None]:
    rng = random.Random(0)
    random_chars = [
        chr(code)
        for code in rng.sample(range(0x32000), 4000)
        if not 0xD800 <= code < 0xE000
    ]
    return [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(5000)),
        *(
            "".join(rng.choices(fragments * 100 + random_chars, k=30))
            for _ in range(500)
        ),
        generate_text(0, 100_000),
        "x" * 50_000 + " " * 5000,
    ]


def test_counts_match_library_on_edge_cases(spark, vocabulary):
    texts = generate_edge_case_texts(TEXT_FRAGMENTS)
    actual = records(count_tokens(corpus(spark, texts), vocabulary))
    assert [
        (row["n_bytes"], row["n_tokens"]) for row in actual
    ] == reference_token_counts(vocabulary.tokenizer, texts)


def test_sentencepiece_counts_match_library(spark, corpus_dir):
    sentencepiece_vocab = Vocabulary.load(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    sample_texts = [row["text"] for row in read_rows(corpus_dir, "documents")]
    texts = [
        "the end",
        *generate_edge_case_texts(
            [*TEXT_FRAGMENTS, "\u2581", "<s>", "</s>", "<unk>", "<0x41>"]
        ),
        *sample_texts,
    ]
    actual = records(count_tokens(corpus(spark, texts), sentencepiece_vocab))
    expected = [
        (
            len((text or "").encode()),
            len(sentencepiece_vocab.tokenizer.encode(text or "")),
        )
        for text in texts
    ]
    assert [(row["n_bytes"], row["n_tokens"]) for row in actual] == expected
    assert actual[0]["n_whole"] == 2


def test_counts_match_library_on_sample_documents(spark, corpus_dir, vocabulary):
    texts = [
        row["text"]
        for row in sorted(
            read_rows(corpus_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    expected = [
        (size, count, count > 512)
        for size, count in reference_token_counts(vocabulary.tokenizer, texts)
    ]
    assert [
        tuple(row.values())[1:] for row in records(token_counts(spark, corpus_dir))
    ] == expected


def test_whole_tokens_exclude_entries_unreachable_by_bpe_merges(spark):
    tokens = ["a", "b", "c", "ab", "bc", "abc"]
    tokenizer = Tokenizer(
        models.BPE(dict(zip(tokens, range(6))), [("b", "c"), ("a", "b"), ("ab", "c")])
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    verified_vocab = Vocabulary.prove(tokenizer)
    assert verified_vocab.whole_tokens.to_pylist() == [b"a", b"ab", b"b", b"bc", b"c"]
    actual = records(count_tokens(corpus(spark, ["abc", "ab"]), verified_vocab))
    assert [(row["n_tokens"], row["n_whole"]) for row in actual] == [(2, 0), (1, 1)]


def test_rejects_unsupported_tokenizers():
    with pytest.raises(InputError):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_handles_duplicate_rows_column_collisions_invalid_utf8_and_empty_input(
    spark, vocabulary
):
    docs = make_df(spark, "text STRING, n_tokens STRING", [("the end", "x")] * 2)
    assert [row["n_tokens"] for row in records(count_tokens(docs, vocabulary))] == [
        2,
        2,
    ]
    invalid_utf8_docs = spark.sql("SELECT CAST(X'61FF' AS STRING) AS text")
    assert count_tokens(invalid_utf8_docs, vocabulary).select("n_bytes").first() == (4,)
    assert count_tokens(corpus(spark, []), vocabulary).count() == 0
