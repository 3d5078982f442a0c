"""Test URL rules and learned path templates. All hosts are fictitious."""

import math
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from citeloom.llm.queries import URL_RULES, url_verdicts
from citeloom.llm.statements import load_corpus_sql
from citeloom.llm.urls import has_unsafe_word, classify_urls
from citeloom.workspace import LOOKUP_BYTES_SETTING
from tests.llm.support import assert_no_python_udfs, generate_text, records
from tests.support import (
    make_arrow_table,
    assert_rows,
    assert_table,
    make_df,
    run_sql,
    settings,
)


def test_rules_match_reference_sql_on_sample_pages(spark, corpus_dir):
    verdicts = url_verdicts(spark, corpus_dir)
    rule_verdict = F.when(F.col("rule").isNotNull(), F.col("verdict")).alias("verdict")
    expected = run_sql(corpus_dir, load_corpus_sql("url_rules"))
    assert_table(
        verdicts.select("page_id", "host", "path", "rule", rule_verdict), expected
    )
    assert {row["verdict"] for row in records(verdicts)} == {"allow", "block"}
    assert_no_python_udfs(verdicts)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    deep_path = "/en" + "/a-b" * 20_000 + "/" + "a-" * 20_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("http://EXAMPLE.com", "example.com", "", None, "allow"),
        (
            "http://É.Example.COM/en/A?q=/#f",
            "É.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("x://net/es/\n://b", "net", "/es/\n://b", "net/es/", "block"),
        ("http://example.net:80/fr/", "example.net:80", "/fr/", None, "allow"),
        ("http://example.net?/fr/", "example.net", "", None, "allow"),
        (
            f"http://example.com{deep_path}",
            "example.com",
            deep_path,
            "example.com/en/",
            "block",
        ),
    ]
    pages = make_df(
        spark,
        "page_id LONG, url STRING",
        [(n, case[0]) for n, case in enumerate(cases)],
    )
    classified = records(classify_urls(pages, URL_RULES, has_unsafe_word("url")))
    assert [
        tuple(row[name] for name in ("url", "host", "path", "rule", "verdict"))
        for row in classified
    ] == cases


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_templates_propagate_labels_to_unlabelled_urls(spark, broadcast_bytes):
    cases = {
        "a.example/news/{n}": (False, "/*/*", "allow"),
        "a.example/blog/{word}": (False, "/*/*", "allow"),
        "b.example/{word}/posts/{n}.html": (False, "/*/posts/*", "allow"),
        "b.example/{word}/tags/{word}": (True, "/*/tags/*", "block"),
        "c.example/p/{n}": (True, "/*/{n}", "block"),
        "c.example/p/how-to-{word}-well": (False, "/*/{slug}", "allow"),
    }
    rows = [
        (
            "http://" + url_pattern.format(n=n, word=generate_text(n, 1)),
            label if n % 2 else None,
            template,
            verdict,
        )
        for url_pattern, (label, template, verdict) in cases.items()
        for n in range(60)
    ]
    rows += [
        (f"http://c.example/unseen/{n}", None, "/unseen/{n}", "allow")
        for n in range(20)
    ]
    rows += [("http://d.example/only", True, "/*", "allow")]
    pages = make_df(
        spark,
        "url STRING, bad BOOLEAN, wanted_template STRING, wanted_verdict STRING",
        rows,
    )
    with settings(spark, {LOOKUP_BYTES_SETTING: broadcast_bytes}):
        classified = records(classify_urls(pages, [], F.col("bad")))
    assert len(classified) == len(rows)
    for row in classified:
        assert (row["template"], row["verdict"]) == (
            row["wanted_template"],
            row["wanted_verdict"],
        ), row["url"]


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    schema = "url STRING, host INT, shape INT, labels INT"
    pages = make_df(spark, schema, [("http://casino.example", 1, 2, 3)] * 5)
    classified = records(classify_urls(pages, [], has_unsafe_word("url")))
    assert [(row["host"], row["shape"], row["verdict"]) for row in classified] == [
        ("casino.example", 2, "block")
    ] * 5
    assert (
        classify_urls(
            make_df(spark, schema, []), URL_RULES, has_unsafe_word("url")
        ).count()
        == 0
    )


def reference_template_tree(
    rows: list[tuple], template: str = "", level: int = 0
) -> list[tuple]:
    """Return (id, template, purity) for each of a host's (id, segments, label) rows, recursing by path level."""

    def get_labels(subset: list[tuple]) -> list[bool]:
        return [label for _, _, label in subset if label is not None]

    leaves, descendants = (
        [row for row in rows if (len(row[1]) > level) == is_deeper]
        for is_deeper in (False, True)
    )
    purity = (sum(get_labels(leaves)) + 0.5) / (len(get_labels(leaves)) + 1.5)
    results = [(row[0], template or "/", purity) for row in leaves]
    pooled_labels = get_labels(descendants)
    children = defaultdict(list)
    for segment in {row[1][level] for row in descendants}:
        branch = [row for row in descendants if row[1][level] == segment]
        branch_labels = get_labels(branch)
        should_split = len(branch) >= 10
        if len(branch_labels) >= 3:
            bad_rate = sum(pooled_labels) / len(pooled_labels)
            sibling_fraction = 1 - len(branch_labels) / len(pooled_labels)
            std_error = math.sqrt(
                len(branch_labels) * bad_rate * (1 - bad_rate) * sibling_fraction
            )
            should_split = (
                sibling_fraction > 0
                and abs(sum(branch_labels) - len(branch_labels) * bad_rate)
                > 2 * std_error
            )
        children[segment if should_split else "*"] += branch
    return results + [
        row
        for child, child_rows in children.items()
        for row in reference_template_tree(child_rows, f"{template}/{child}", level + 1)
    ]


def test_templates_match_recursive_reference_on_random_hosts(spark):
    rng = random.Random(0)
    pages_by_host = defaultdict(list)
    for page_id in range(3000):
        host, segments = rng.choice([0, 0, 0, *range(8)]), rng.choices(
            "xxxxyz", k=rng.randint(0, 12)
        )
        is_bad = rng.random() < (
            0.9 if segments[host : host + 4 : 3] == ["x", "y"] else 0.1
        )
        pages_by_host[host].append(
            (page_id, segments, is_bad if rng.random() < host / 7 + 0.02 else None)
        )
    rows = [
        (key, f"http://h{host}/{'/'.join(path)}", label)
        for host, pages in pages_by_host.items()
        for key, path, label in pages
    ]
    classified = classify_urls(
        make_df(spark, "number INT, url STRING, bad BOOLEAN", rows), [], F.col("bad")
    )
    assert_rows(
        classified.select("number", "template", "purity"),
        [
            row
            for pages in pages_by_host.values()
            for row in reference_template_tree(pages)
        ],
    )


@pytest.mark.parametrize("depth", [8, 3000])
def test_distinguishes_urls_with_long_common_path_prefix(spark, depth):
    labels = {"junk": True, "fine": False}
    rows = [
        (f"http://a.example{'/x' * depth}/{section}/{n}", label)
        for section, label in labels.items()
        for n in range(50)
    ]
    classified = classify_urls(
        make_df(spark, "url STRING, bad BOOLEAN", rows), [], F.col("bad")
    )
    assert_rows(
        classified.groupBy("bad", "verdict").count(),
        [(True, "block", 50), (False, "allow", 50)],
    )


def test_blocks_unfetched_urls_sharing_a_template_with_junk_pages(spark, tmp_path):
    rng, rows = random.Random(1), []
    for page_id in range(1200):
        host = page_id % 4
        section = rng.choice(["news", "tags", "shop", "wiki"])
        in_junk_section = section == ["tags", "shop", "tags", None][host]
        is_junk = rng.random() < (0.97 if in_junk_section else 0.02)
        text = (
            "Buy &amp; save $$$ " * 30
            if is_junk
            else f"{generate_text(page_id, 60)} caf&eacute;"
        )
        html = f"<script>{'a &lt; b && ' * 99}</script><nav>{'Home | ' * 99}</nav><p class=x>{text}</p>"
        url = f"http://h{host}.example/{section}/{generate_text(page_id, 1)}"
        rows.append((page_id, url, html if page_id % 3 else None, in_junk_section))
    table = make_arrow_table(
        "page_id LONG, url STRING, html STRING, in_junk_section BOOLEAN", rows
    )
    pq.write_table(table, tmp_path / "pages.parquet")
    blocked = {
        row["page_id"]
        for row in records(url_verdicts(spark, str(tmp_path)))[::3]
        if row["verdict"] == "block"
    }
    assert blocked == {
        page_id for page_id, _, _, in_junk_section in rows[::3] if in_junk_section
    }
