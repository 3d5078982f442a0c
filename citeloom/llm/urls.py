"""URL filtering with manual rules and learned path templates, using only built-in Spark functions.

Each host's paths form a tree. Segments that vary from page to page become wildcards, sibling branches with
statistically indistinguishable labels are merged, and a template is blocked if nearly all its labelled URLs are bad.
The tree is built from counts per host and path shape, so skewed hosts are partially aggregated before any shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.llm.columns import (
    join_lookup,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
)
from citeloom.operators.skew import attach
from citeloom.workspace import (
    frees_intermediates,
    materialize,
    materialize_lookup,
    materialize_with_metrics,
)

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"
_COUNT_COLUMNS = ("urls", "labels", "bad")

# Regex patterns for variable path segments and their placeholders. The order matters.
_VARIABLE_SEGMENT_PATTERNS = (
    (r"^(?=[^.]*[0-9])(?=[^.]*[a-fA-F])[0-9a-fA-F-]{8,}(?=\.|\z)", "{id}"),
    (r"^[^-.]++(?:-[^-.]++){3,}+", "{slug}"),
    (r"[0-9]+", "{n}"),
)

# Keywords that indicate gambling, drug, adult, advertising and spam sites.
UNSAFE_WORDS = (
    *("casino", "poker", "bets", "betting", "gambling", "pills", "viagra"),
    *("adult", "porn", "xxx", "escort", "ads", "adserver", "spam", "warez", "phishing"),
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.com/en/``."""
        return self.host + self.path


@dataclass(frozen=True)
class TreeParams:
    """Parameters for learning and scoring path templates.

    A branch with at least ``min_labels`` labels is split from its siblings if its bad-label rate differs from theirs
    by more than ``z_score`` standard errors. With fewer labels, it is split if it has at least ``min_urls`` URLs. A
    template's purity is its bad-label rate, smoothed with the pseudo-counts ``prior_bad`` and ``prior_good``.
    Templates with a purity of at least ``min_purity`` are blocked.
    """

    min_labels: int = 3
    z_score: float = 2.0
    min_urls: int = 10
    prior_bad: float = 0.5
    prior_good: float = 1.0
    min_purity: float = 0.8


def split_url(url: Column | str) -> Column:
    """Parse a URL into a struct of ``host`` (ASCII-lowercased) and ``path``. Both are empty if it is null or lacks ``://``."""
    host, path = (
        F.regexp_extract(text_or_empty(url), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return F.struct(
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
    )


def has_unsafe_word(url: Column | str, words: Sequence[str] = UNSAFE_WORDS) -> Column:
    """Check whether the URL contains any of ``words`` as a whole word. A weak label for when no URLs have been audited."""
    return F.arrays_overlap(
        F.split(F.lower(text_or_empty(url)), r"\P{L}+"), F.lit(list(words))
    )


@frees_intermediates
def learn_templates(
    urls: DataFrame, bad: Column, params: TreeParams = TreeParams(), url: str = "url"
) -> DataFrame:
    """Learn a ``template`` and its ``purity`` for each ``host`` and path ``shape`` in ``urls``.

    ``bad`` is each row's label, or null if it is unlabelled. Duplicate rows are all counted.
    """
    parsed_df = with_struct_fields(
        urls.select(F.col(url).alias("url"), bad.alias("bad")), split_url("url")
    )
    count_exprs = (
        F.count("*").alias("urls"),
        F.count("bad").alias("labels"),
        F.count_if("bad").alias("bad"),
    )
    shapes_df = (
        parsed_df.filter(F.col("host") != "")
        .groupBy("host", _generalise_path(F.col("path")).alias("shape"))
        .agg(*count_exprs)
    )
    segments = F.regexp_extract_all("shape", F.lit("[^/]+"), 0)
    root_template = F.when(F.col("shape") == "", "/").otherwise("")
    pending_df = shapes_df.withColumns(
        {
            "leaf": F.monotonically_increasing_id(),
            "template": root_template,
            "rest": segments,
        }
    )
    has_remaining_segments = F.size("rest") > 0
    completed_dfs = []
    while True:
        current_df, metrics = materialize_with_metrics(
            pending_df, open=F.count_if(has_remaining_segments)
        )
        completed_dfs.append(current_df.filter(~has_remaining_segments))
        if not metrics["open"]:
            break
        pending_df = _extend_templates(
            current_df.filter(has_remaining_segments), params
        )
    leaves_df = reduce(DataFrame.union, completed_dfs)
    purity = (F.sum("bad") + params.prior_bad) / (
        F.sum("labels") + params.prior_bad + params.prior_good
    )
    purity_df = leaves_df.groupBy("host", "template").agg(purity.alias("purity"))
    scored_df = attach(leaves_df, purity_df, ["host", "template"])
    return materialize_lookup(scored_df.select("host", "shape", "template", "purity"))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    bad: Column,
    params: TreeParams = TreeParams(),
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict`` columns.

    The longest matching rule applies, with ties broken by the longer host and then by rule order.
    If no rule matches, a URL is blocked when its template, learned from the ``bad`` labels, reaches ``min_purity``.
    A URL without a host, such as a null one, has no rule or template and is allowed. URLs are never
    truncated. Each input row, including duplicates, produces one output row, so empty input gives empty output.
    Other columns pass through unless an output column has the same name.
    """
    templates_df = learn_templates(pages, bad, params, url)
    lookup_col = temp_column_name()
    host, path = F.col("host"), F.col("path")
    rule_matches = (
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: (-len(rule.name), -len(rule.host)))
    )
    matched_rule = F.coalesce(
        *rule_matches, F.lit(None).cast("STRUCT<name STRING, verdict STRING>")
    )
    template_verdict = F.when(
        F.col(lookup_col)["purity"] >= params.min_purity, BLOCK
    ).otherwise(ALLOW)
    output_columns = {
        "rule": matched_rule["name"],
        "template": F.col(lookup_col)["template"],
        "purity": F.col(lookup_col)["purity"],
        "verdict": F.coalesce(matched_rule["verdict"], template_verdict),
    }
    parsed_df = with_struct_fields(pages, split_url(url))
    return (
        join_lookup(
            parsed_df, templates_df, lookup_col, host=host, shape=_generalise_path(path)
        )
        .withColumns(output_columns)
        .drop(lookup_col)
    )


def _generalise_path(path: Column) -> Column:
    """Replace ids, slugs and numbers with placeholders, and join the path's non-empty segments with slashes."""

    def generalise_segment(segment: Column) -> Column:
        for pattern, placeholder in _VARIABLE_SEGMENT_PATTERNS:
            segment = F.regexp_replace(segment, pattern, placeholder)
        return segment

    return F.array_join(
        F.transform(F.regexp_extract_all(path, F.lit("[^/]+"), 0), generalise_segment),
        "/",
    )


def _extend_templates(leaves_df: DataFrame, params: TreeParams) -> DataFrame:
    """Extend each template with the segments in ``rest``, up to and including its node's next branch point.

    A node's paths do not diverge before a branch point, so all its remaining levels can be evaluated at once.
    The number of passes therefore depends on the number of branch points on a path, not on its depth.
    """
    node_keys = ["host", "node"]
    level_keys = ["host", "node", "level"]
    keyed_df = leaves_df.withColumn("node", F.xxhash64("template"))
    segments_df = keyed_df.select(
        "leaf",
        *node_keys,
        *_COUNT_COLUMNS,
        F.posexplode("rest").alias("level", "segment"),
    )
    branches_df = segments_df.groupBy(*level_keys, "segment").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    level_totals_df = branches_df.groupBy(*level_keys).agg(
        F.sum("labels").alias("all_labels"),
        F.sum("bad").alias("all_bad"),
        (F.count("*") > 1).alias("forks"),
    )
    splits_df = materialize(
        attach(branches_df, level_totals_df, level_keys)
        .filter(_should_split_branch(params))
        .select(*level_keys, "segment", "forks")
    )
    template_segment = (
        F.when(F.col("forks").isNull(), WILDCARD)
        .otherwise(F.col("segment"))
        .alias("step")
    )
    segments_by_leaf = attach(segments_df, splits_df, [*level_keys, "segment"]).groupBy(
        "leaf"
    )
    segments_by_leaf = segments_by_leaf.agg(
        F.sort_array(F.collect_list(F.struct("level", template_segment)))["step"].alias(
            "steps"
        )
    )
    branch_points_df = (
        splits_df.filter("forks").groupBy(*node_keys).agg(F.min("level").alias("fork"))
    )
    num_consumed = F.coalesce(F.col("fork") + 1, F.size("rest"))
    updated_columns = {
        "template": F.concat_ws("/", "template", F.slice("steps", 1, num_consumed)),
        "rest": F.slice("rest", num_consumed + 1, F.size("rest")),
    }
    return (
        attach(keyed_df.join(segments_by_leaf, "leaf"), branch_points_df, node_keys)
        .withColumns(updated_columns)
        .select(*leaves_df.columns)
    )


def _should_split_branch(params: TreeParams) -> Column:
    """Return whether a branch keeps its own segment. Other branches merge into a wildcard with a shared subtree."""
    bad_rate = F.try_divide("all_bad", "all_labels")
    sibling_fraction = 1 - F.try_divide("labels", "all_labels")
    deviation = F.abs(F.col("bad") - F.col("labels") * bad_rate)
    is_significant = (sibling_fraction > 0) & (
        deviation
        > params.z_score
        * F.sqrt(F.col("labels") * bad_rate * (1 - bad_rate) * sibling_fraction)
    )
    return F.when(F.col("labels") >= params.min_labels, is_significant).otherwise(
        F.col("urls") >= params.min_urls
    )
