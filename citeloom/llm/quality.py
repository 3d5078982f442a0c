"""Document quality rules with short-circuit evaluation, using only built-in Spark functions.

A document is rejected by the first rule it fails, and the remaining rules are skipped. Rules are ordered
by profiling their cost and rejections on a sample. The order affects performance and which rule is
reported, but never which documents are kept. Documents are not shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.arrays import let
from citeloom.llm.columns import WORD, text_or_empty, with_struct_fields

_WINDOW_DOUBLINGS = 3
REPEAT_WINDOW = 2**_WINDOW_DOUBLINGS
_SMALL_DUPLICATE_COUNT = 32
DEFAULT_SAMPLE_ROWS = 2_000


def _split_nonblank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def _count_duplicates(items: Column) -> Column:
    return let(items, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))


def _count_characters(text: Column, character_class: str) -> Column:
    return F.length(
        F.array_join(F.regexp_extract_all(text, F.lit(f"{character_class}+"), 0), "")
    )


def _window_hashes(words: Column) -> Column:
    """Hash the n-gram starting at each word by repeatedly doubling the window. Incomplete windows are null."""

    def double_window(hashes: Column, width: int) -> Column:
        next_hashes = F.slice(hashes, width + 1, F.size(hashes))
        return F.zip_with(
            hashes,
            next_hashes,
            lambda left, right: F.shiftleft(left, width).bitwiseXOR(right),
        )

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    for level in range(_WINDOW_DOUBLINGS):
        hashes = let(hashes, partial(double_window, width=2**level))
    return hashes


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Most texts have no duplicate hashes and exit early. Otherwise, each n-gram is serialized with its start
    index appended, and the strings are sorted to make duplicates adjacent. If there are only a few duplicate
    hashes, only their n-grams are serialized.
    """
    ngram_count = F.size(words) - REPEAT_WINDOW + 1

    def serialize_ngram(start: Column) -> Column:
        return F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW)), start
        )

    def find_duplicate_starts(entries: Column) -> Column:
        def select_duplicates(ngrams: Column) -> Column:
            return F.filter(
                entries,
                lambda _, i: ngrams[i].isin(F.get(ngrams, i - 1), F.get(ngrams, i + 1)),
            )

        duplicates = let(
            F.transform(
                entries, lambda entry: F.substring_index(entry, " ", REPEAT_WINDOW)
            ),
            select_duplicates,
        )
        return F.sort_array(
            F.transform(
                duplicates, lambda entry: F.substring_index(entry, " ", -1).cast("int")
            )
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        def count_exact(duplicate_hashes: Column) -> Column:
            def is_candidate(start: Column) -> Column:
                return (
                    F.size(duplicate_hashes) > _SMALL_DUPLICATE_COUNT
                ) | F.array_contains(duplicate_hashes, hashes[start])

            entries = F.sort_array(
                F.transform(
                    F.filter(F.sequence(F.lit(0), ngram_count - 1), is_candidate),
                    serialize_ngram,
                )
            )
            return let(let(entries, find_duplicate_starts), count_covered_words)

        duplicate_hashes = let(
            F.sort_array(hashes),
            lambda arr: F.filter(arr, lambda x, i: x == F.get(arr, i + 1)),
        )
        return F.when(_count_duplicates(hashes) == 0, 0).otherwise(
            let(duplicate_hashes, count_exact)
        )

    return F.when(ngram_count < 2, 0).otherwise(
        let(F.slice(_window_hashes(words), 1, ngram_count), count_from_hashes)
    )


# Metrics available to rules. Each is a function of the text and its words.
QUALITY_METRICS: Mapping[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": lambda text, words: F.length(F.concat_ws("", words)),
    "n_symbols": lambda text, words: _count_characters(text, "[#*$%&|<>]"),
    "n_capitals": lambda text, words: _count_characters(text, r"\p{Lu}"),
    "n_non_letters": lambda text, words: _count_characters(
        F.concat_ws("", words), r"[^\p{L}\p{M}]"
    ),
    "n_lines": lambda text, words: F.size(_split_nonblank_lines(text)),
    "n_dup_lines": lambda text, words: _count_duplicates(_split_nonblank_lines(text)),
    "n_stutters": lambda text, words: F.size(
        F.filter(words, lambda word, i: word == F.get(words, i - 1))
    ),
    "n_repeat_words": lambda text, words: _count_repeated_ngram_words(words),
}


@dataclass(frozen=True)
class DocumentMetrics:
    """The input to a rule. A metric such as ``doc["n_words"]`` is computed only if the rule is evaluated."""

    text: Column
    words: Column
    known: Mapping[str, Column]

    def __getitem__(self, metric: str) -> Column:
        if metric in self.known:
            return self.known[metric]
        return QUALITY_METRICS[metric](self.text, self.words).cast("long")


@dataclass(frozen=True)
class QualityRule:
    """A named rejection predicate. A null result does not reject the document."""

    name: str
    rejects: Callable[[DocumentMetrics], Column]


BASE_RULES = (
    QualityRule("too_few_words", lambda doc: doc["n_words"] < 20),
    QualityRule(
        "repeated_passages",
        lambda doc: 100 * doc["n_repeat_words"] > 30 * doc["n_words"],
    ),
)
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("symbols", lambda doc: 10 * doc["n_symbols"] > doc["n_words"]),
    QualityRule("repeated_lines", lambda doc: 2 * doc["n_dup_lines"] > doc["n_lines"]),
    QualityRule(
        "stuttering", lambda doc: 100 * doc["n_stutters"] > 30 * doc["n_words"]
    ),
    QualityRule("shouting", lambda doc: 2 * doc["n_capitals"] > doc["word_chars"]),
    QualityRule(
        "few_letters", lambda doc: 100 * doc["n_non_letters"] > 80 * doc["word_chars"]
    ),
    QualityRule(
        "word_length",
        lambda doc: ~F.try_divide(doc["word_chars"], doc["n_words"]).between(2, 20),
    ),
)


@dataclass(frozen=True)
class RuleProfile:
    """Mean cost per rule in nanoseconds, and sampled document counts per combination of rule results."""

    costs: Sequence[float]
    verdicts: Mapping[tuple[bool, ...], int]

    def best_order(self) -> list[int]:
        """Order rule indices greedily by additional rejections per unit cost, breaking ties by lower cost."""
        order, remaining = [], dict(self.verdicts)

        def score_rule(index: int) -> tuple[float, float]:
            cost = max(self.costs[index], 1.0)
            return (
                sum(count for verdict, count in remaining.items() if verdict[index])
                / cost,
                -cost,
            )

        while candidates := [
            index for index in range(len(self.costs)) if index not in order
        ]:
            order.append(max(candidates, key=score_rule))
            remaining = {
                verdict: count
                for verdict, count in remaining.items()
                if not verdict[order[-1]]
            }
        return order


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    text: str = "text",
    sample_rows: int = DEFAULT_SAMPLE_ROWS,
) -> RuleProfile:
    """Run every rule on about ``sample_rows`` documents, timing each evaluation on the executor."""

    def time_rule(doc: DocumentMetrics, rule: QualityRule) -> Column:
        start_ns, end_ns = (
            F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
            for _ in range(2)
        )
        is_rejected = F.coalesce(rule.rejects(doc), F.lit(False))
        return F.struct(
            start_ns.alias("before"),
            is_rejected.alias("rejects"),
            end_ns.alias("after"),
        )

    sample_df = docs.select(text).sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    timed_runs = _evaluate_per_document(
        text,
        (),
        lambda doc: F.struct(
            F.array(*(time_rule(doc, rule) for rule in rules)).alias("runs")
        ),
    )
    durations = (
        F.sum(F.col("runs")[i]["after"] - F.col("runs")[i]["before"])
        for i in range(len(rules))
    )
    groups = (
        with_struct_fields(sample_df, timed_runs)
        .groupBy(F.col("runs.rejects").alias("verdict"))
        .agg(F.count("*").alias("documents"), F.array(*durations).alias("times"))
        .collect()
    )
    sample_size = max(sum(group.documents for group in groups), 1)
    costs = [
        sum(group.times[i] for group in groups) / sample_size for i in range(len(rules))
    ]
    return RuleProfile(
        costs, {tuple(group.verdict): group.documents for group in groups}
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    text: str = "text",
    sample_rows: int = DEFAULT_SAMPLE_ROWS,
) -> DataFrame:
    """Add a ``kept`` flag and ``rejected_by``, the name of the first rule that rejects the document.

    The ``QUALITY_METRICS`` named in ``report`` are computed for every document, added as columns and reused by
    the rules. All metrics are 0 for null or empty text, so it has too few words. Texts are not truncated.
    Returns one row per input row, including duplicates; empty input gives empty output. Other columns are
    preserved unless an output column has the same name.
    """
    order = profile_rules(docs, rules, text, sample_rows).best_order() if rules else []

    def apply_rules(doc: DocumentMetrics) -> Column:
        rejections = (F.when(rules[i].rejects(doc), rules[i].name) for i in order)
        rejected_by = F.coalesce(*rejections, F.lit(None).cast("string"))
        return F.struct(
            *(doc[name].alias(name) for name in report),
            rejected_by.alias("rejected_by"),
        )

    return with_struct_fields(
        docs, _evaluate_per_document(text, report, apply_rules)
    ).withColumn("kept", F.col("rejected_by").isNull())


def filter_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES, text: str = "text"
) -> DataFrame:
    """Return the rows of ``docs`` that pass every rule, with their columns unchanged."""
    packed_df = docs.select(F.struct("*").alias("document"), F.col(text).alias("text"))
    return evaluate_quality(packed_df, rules).filter("kept").select("document.*")


def _evaluate_per_document(
    text_col: str, report: Sequence[str], func: Callable[[DocumentMetrics], Column]
) -> Column:
    """Apply ``func`` to each document, computing its words and the reported metrics only once."""
    text = text_or_empty(text_col)

    def evaluate(words: Column) -> Column:
        metrics = F.array(*(DocumentMetrics(text, words, {})[name] for name in report))
        return let(
            metrics,
            lambda arr: func(
                DocumentMetrics(
                    text, words, {name: arr[i] for i, name in enumerate(report)}
                )
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(WORD), 0), evaluate)
