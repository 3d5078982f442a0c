"""Search query parsing and matching, evaluated per row so that queries can be stored in a column.

A query consists of groups joined by ``+`` (AND), each containing terms joined by ``|`` (OR). A term is
a sequence of one or more words. ``~N`` allows up to N other tokens between adjacent words, and ``*``
makes the last word a prefix. Quotes and brackets act only as token separators.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeloom.functions.text import TOKEN_CHARACTERS, regexp_extract_or_null, tokens

# Terms are joined to texts on a short token prefix, which supports both whole-word and prefix matches.
JOIN_KEY_LENGTH = 5

_UNBOUNDED_GAP = 2**31 - 1
_YEAR_RANGE_PATTERN = r"\A(?:[0-9]{4}|[0-9]{4}-(?:[0-9]{4})?|-[0-9]{4})\z"


def parse_query_groups(query_text: Column) -> Column:
    """Parse a query into an array of groups, each an array of terms.

    Each term is a struct of ``label``, ``words``, ``gap``, ``is_prefix`` and the ``phrase`` to search for
    in text normalized by :func:`spaced`.
    """
    return F.transform(
        F.split(query_text, r"\+"),
        lambda group: F.transform(F.split(group, r"\|"), _parse_term),
    )


def _parse_term(text: Column) -> Column:
    term_text = F.substring_index(text, "~", 1)
    words = tokens(term_text)
    is_prefix = text.contains("*")
    gap_digits = regexp_extract_or_null(text, r"\A[^~]*~([0-9]+)")
    gap = F.when(gap_digits.isNull(), 0).otherwise(
        F.coalesce(gap_digits.try_cast("int"), F.lit(_UNBOUNDED_GAP))
    )
    phrase = F.when(is_prefix, F.rtrim(spaced(term_text))).otherwise(spaced(term_text))
    return F.struct(
        F.btrim(text, F.lit(" ()")).alias("label"),
        words.alias("words"),
        gap.alias("gap"),
        is_prefix.alias("is_prefix"),
        F.when(F.size(words) > 0, phrase).alias("phrase"),
    )


def spaced(*texts: Column | str) -> Column:
    """Join the lowercased tokens with one space on each side, so that phrases can be matched as substrings."""
    return F.regexp_replace(
        F.lower(F.concat_ws(" ", F.lit(""), *texts, F.lit(""))),
        f"[^{TOKEN_CHARACTERS}]+",
        " ",
    )


def is_single_word_prefix(term: Column) -> Column:
    """Check whether a term is a single word matched as a token prefix."""
    return term["is_prefix"] & (F.size(term["words"]) == 1)


def term_join_keys(term: Column) -> Column:
    """Return a term's join keys: token prefixes that every matching text must contain.

    A short prefix that follows other words is excluded, since every text would need keys of an extra length.
    """
    words = term["words"]

    def is_key_candidate(word: Column, index: Column) -> Column:
        return (
            ~term["is_prefix"]
            | (index == 0)
            | (index < F.size(words) - 1)
            | (F.length(word) >= JOIN_KEY_LENGTH)
        )

    return F.transform(
        F.filter(words, is_key_candidate),
        lambda word: F.substring(word, 1, JOIN_KEY_LENGTH),
    )


def text_join_keys(text: Column, prefix_lengths: Iterable[int]) -> Column:
    """Return the distinct join keys of :func:`spaced` text, including shorter keys for ``prefix_lengths``."""
    lengths = sorted({JOIN_KEY_LENGTH, *prefix_lengths})
    return F.array_distinct(
        F.concat(
            *(F.regexp_extract_all(text, F.lit(f" ([^ ]{{1,{n}}})")) for n in lengths)
        )
    )


def term_matches(groups: Column, text: Column) -> Column:
    """Return a match flag for each term in each group. ``text`` must be normalized by :func:`spaced`."""

    def matches_term(term: Column) -> Column:
        has_all_words = F.forall(term["words"], lambda word: text.contains(word))
        return (
            F.when(term["phrase"].isNull(), False)
            .when(text.contains(term["phrase"]), True)
            .otherwise(
                (term["gap"] > 0) & has_all_words & _matches_with_gaps(term, text)
            )
        )

    return F.transform(groups, lambda group: F.transform(group, matches_term))


def _matches_with_gaps(term: Column, text: Column) -> Column:
    """Check for a proximity match word by word, tracking the end positions of partial matches.

    An equivalent regular expression risks catastrophic backtracking on long gaps.
    """
    words = term["words"]

    def matches_tokens(token_list: Column) -> Column:
        def find_positions(word: Column, index: Column) -> Column:
            return find_token_positions(
                token_list, word, term["is_prefix"] & (index == F.size(words) - 1)
            )

        def extend_matches(ends: Column, starts: Column) -> Column:
            def is_within_gap(start: Column) -> Column:
                return F.exists(
                    ends, lambda end: (start - end - 1).between(0, term["gap"])
                )

            return F.when(ends.isNull(), starts).otherwise(
                F.filter(starts, is_within_gap)
            )

        return (
            F.size(
                F.aggregate(
                    F.transform(words, find_positions),
                    F.lit(None).cast("array<int>"),
                    extend_matches,
                )
            )
            > 0
        )

    return F.exists(F.array(F.split(text, " ")), matches_tokens)


def find_token_positions(token_list: Column, word: Column, is_prefix: Column) -> Column:
    """Return the 1-based positions of tokens that equal ``word``, or start with it if ``is_prefix`` is true."""

    def get_match_position(token: Column, index: Column) -> Column:
        return F.when(token.startswith(word) & (is_prefix | (token == word)), index + 1)

    return F.array_compact(F.transform(token_list, get_match_position))


def satisfies_query(matches: Column) -> Column:
    """Check whether every group returned by :func:`term_matches` has a matching term."""
    return F.forall(matches, lambda group: F.array_contains(group, True))


def count_matches(flags: Column) -> Column:
    """Count the true values in an array of match flags."""
    return F.size(F.array_remove(flags, False))


def parse_year_range(year_range: Column) -> Column:
    """Parse ``2024``, ``2020-2026``, ``2018-`` or ``-2024`` into inclusive ``first`` and ``last`` years.

    Returns null if no range is set. Any other format produces an empty range that matches no year.
    """
    is_valid = year_range.rlike(_YEAR_RANGE_PATTERN)
    first = F.coalesce(
        regexp_extract_or_null(year_range, r"\A([0-9]{4})").cast("int"), F.lit(-(2**31))
    )
    last = F.coalesce(
        regexp_extract_or_null(year_range, r"([0-9]{4})\z").cast("int"),
        F.lit(2**31 - 1),
    )
    bounds = F.struct(
        F.when(is_valid, first).otherwise(1).alias("first"),
        F.when(is_valid, last).otherwise(0).alias("last"),
    )
    return F.when(year_range != "", bounds)


def parse_facet_values(facet_filter: Column) -> Column:
    """Split a comma-separated filter into distinct, untrimmed values, or return null if it is not set."""
    return F.when(facet_filter != "", F.array_distinct(F.split(facet_filter, ",")))
