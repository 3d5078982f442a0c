"""Tests for column expressions, using fixed examples and comparisons with plain Python on generated input."""

import json
import sys
import unicodedata
from datetime import date

import pytest
from hypothesis import HealthCheck, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from citeloom.functions import (
    dates,
    documents,
    identifiers,
    json_values,
    lists,
    numbers,
    text,
)
from tests.support import make_df

hypothesis_settings = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def evaluate(spark, function, inputs) -> list:
    df = make_df(spark, "value STRING", [(value,) for value in inputs])
    return (
        df.select(function(F.col("value")).alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


def canonical(value):
    return json_values.canonical_json(value, json_values.parse_json(value))


def listed_doi(value):
    return identifiers.doi_from_external_ids(json_values.parse_json(value))


def file_name(title):
    return documents.pdf_file_name(title, F.lit("paper-1"))


EXAMPLES = {
    dates.derive_year: {
        "2023-05-01": 2023,
        "20231": 2023,
        "May 2023": None,
        " 2023": None,
        "٢٠٢٣": None,
    },
    dates.full_date: {
        "2020-02-29": date(2020, 2, 29),
        "2021-02-29": None,
        "2021-2-1": None,
        "2021-02-01\n": None,
    },
    numbers.coerce_integer: {
        "2013.0": 2013,
        " -2013.9\t": -2013,
        "nan": None,
        "2013d": None,
        "1e3": None,
        "": None,
    },
    numbers.page_count: {
        "10 - 19": 10,
        "7-7": 1,
        "123-45": None,
        "e1-e9": None,
        "12": None,
        "1–9": None,
        "1--9": None,
    },
    lists.normalize_list: {
        "b, B; a;; b": "a; B; b",
        '["y", "x, z"]': "x, z; y",
        "[a,b]": "[a,b]",
        "[]": None,
        "": None,
    },
    identifiers.normalize_doi: {
        "HTTPS://DX.DOI.ORG/10.1/AB/": "10.1/ab",
        "doi:10.1/X": "doi:10.1/x",
        "10.1/a b": None,
        "10.1/": None,
    },
    identifiers.doi_from_url: {
        "https://doi.org/10.2/U?x=1 y": "10.2/u?x=1",
        "https://a.example/10.2/u": None,
    },
    listed_doi: {
        '{"DOI": null, "doi": "10.1/A"}': "10.1/a",
        '{"DOI": "bad", "doi": "10.1/a"}': None,
        "[]": None,
    },
    canonical: {
        '{"DOI":"10.1/É","CorpusId":7}': '{"CorpusId": 7, "DOI": "10.1/É"}',
        '{"a": 1, "a": 2}': '{"a": 2}',
        '{"a": [1e2, 100.0, 2.50]}': '{"a": [100, 100, 2.5]}',
        '{"a": 1} x': None,
        '{"a": 1}]': None,
        "{'a': 1}": None,
        "{}": None,
    },
    file_name: {
        "IDS: a résumé": "IDS__a_résumé.pdf",
        "😀": "_.pdf",
        "": "paper-1.pdf",
        None: "paper-1.pdf",
    },
    documents.url_origin: {
        "HTTPS://Me@A.example:8/a b?c": "https://Me@A.example:8",
        "a.example/x": None,
        "https:///x": None,
    },
    documents.text_file_name: {
        "x/A.GROBID.TEI.XML": "A.txt",
        "a.b.xml": "a.b.txt",
        "a.tei": "a.txt",
        "x.y/a": "a.txt",
    },
    text.strip_citations: {
        "a [1, 3-5] b (Lee et al., 2020a).": "a b .",
        "(Lee & Kim, 2020) (Müller, 2020) (Lee 2020) [1,,2]": "(Lee & Kim, 2020) (Müller, 2020) (Lee 2020) [1,,2]",
        f"[{', '.join(['1'] * 50_000)}]": "",
        None: None,
    },
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    assert evaluate(spark, function, EXAMPLES[function]) == list(
        EXAMPLES[function].values()
    )


def test_whitespace_handling_matches_python(spark):
    samples = [f"{char}a{char}b {char}c{char}" for char in map(chr, range(0x3100))]
    assert evaluate(spark, text.trim, samples) == [sample.strip() for sample in samples]
    assert evaluate(spark, text.normalize_whitespace, samples) == [
        " ".join(sample.split()) for sample in samples
    ]


def test_fold_case_matches_unicode_equivalence_classes(spark):
    letters = [
        char
        for char in map(chr, range(sys.maxunicode))
        if unicodedata.category(char) in ("Lu", "Ll", "Lt")
    ]
    folded = evaluate(spark, text.fold_case, letters)
    assert folded == evaluate(
        spark, text.fold_case, [letter.casefold() for letter in letters]
    )
    assert len(set(folded)) == len({letter.casefold() for letter in letters})


edge_case_text = st.text(
    'ab,: "\\/u01FdD8é\x0b\x1f\n\x7f\N{FULLWIDTH TILDE}😀', max_size=8
)
integers = st.integers() | st.integers(-(10**45), 10**45)
json_value = st.recursive(
    st.none() | st.booleans() | integers | edge_case_text | integers.map(str),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(edge_case_text, children, max_size=4),
    max_leaves=6,
)


search_term = st.tuples(
    st.lists(st.sampled_from(["a", "b", "ab"]), max_size=3).map(" ".join),
    st.sampled_from(["", "*", "~1", "*~2", "~9999999999"]),
).map("".join)
search_text = st.lists(st.sampled_from(["a", "B", "ab", "abb", "x"]), max_size=9).map(
    ", ".join
)


@pytest.mark.parametrize(
    ("pattern", "matching"),
    [
        ("*.xml", ["a.xml"]),
        ("**/*.xml", ["a.xml", "b/a.xml"]),
        ("[a-b]/?.xml", ["b/a.xml"]),
        ("[!a]*", ["(+)[", "A.XML"]),
        ("(+)[", ["(+)["]),
    ],
)
def test_matches_glob(spark, pattern, matching):
    paths = ["(+)[", "A.XML", "a.xml", "b/a.xml"]
    match_flags = evaluate(
        spark, lambda path: documents.matches_glob(path, pattern), paths
    )
    assert [path for path, is_match in zip(paths, match_flags) if is_match] == matching
