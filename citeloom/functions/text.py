"""Whitespace normalization, tokenization, case folding and citation marker removal."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Library-wide definition of whitespace: Unicode whitespace plus the separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
NOT_SPACE = r"[^\p{IsWhite_Space}\x1c-\x1f]"

TOKEN_CHARACTERS = r"\p{L}\p{N}"

# Citation markers: "[3]" or "[1, 4-6]", and "(Lee et al., 2020a)".
NUMERIC_CITATION_PATTERN = (
    rf"\[{SPACE}*+\p{{Nd}}++(?:{SPACE}*+[,\-–]{SPACE}*+\p{{Nd}}++)*+{SPACE}*+\]"
)
AUTHOR_YEAR_CITATION_PATTERN = rf"\({SPACE}*+[A-Z][A-Za-z.\-{SPACE}]{{1,60}}+,{SPACE}*+\p{{Nd}}{{4}}[a-z]?{SPACE}*+\)"


def trim(text: Column) -> Column:
    """Remove all leading and trailing whitespace. Spark's built-in ``trim`` removes only U+0020."""
    return F.regexp_replace(text, rf"\A{SPACE}++|(?<!{SPACE}){SPACE}++\z", "")


def trim_short(text: Column) -> Column:
    """Like :func:`trim`, for ids and tags. Much faster, but uses several times the input size in memory."""
    return F.btrim(F.make_valid_utf8(text), F.lit(WHITE_SPACE))


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim."""
    # The pattern skips single ASCII spaces, so most strings need no replacement.
    return F.trim(F.regexp_replace(text, f"{SPACE}(?:{SPACE}++|(?<! ))", " "))


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. All other strings, including whitespace-only ones, are unchanged."""
    return F.nullif(text, F.lit(""))


def blank_to_null(text: Column) -> Column:
    """Convert empty or whitespace-only strings to null. All other strings are unchanged."""
    return F.when(text.rlike(NOT_SPACE), text)


def regexp_extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match, or return null if it is empty or there is no match."""
    return empty_to_null(F.regexp_extract(text, pattern, group))


def tokens(*texts: Column | str) -> Column:
    """Tokenize the inputs, in order, into lowercase runs of Unicode letters and numbers.

    Null inputs produce no tokens. No stemming or Unicode normalization is applied.
    """
    return F.regexp_extract_all(
        F.lower(F.concat_ws(" ", *texts)), F.lit(f"[{TOKEN_CHARACTERS}]+"), 0
    )


def fold_case(text: Column) -> Column:
    """Return a comparison key equivalent to full Unicode case folding, so that ``ß`` equals ``SS``.

    Lowercasing and then uppercasing merges the same letters as case folding, but also merges the dotless
    ``ı``. That letter is first replaced with U+FFFF, a noncharacter that is not legal in XML.
    """
    return F.upper(F.lower(F.replace(text, F.lit("ı"), F.lit("\uffff"))))


def strip_citations(text: Column) -> Column:
    """Replace numeric and then author-year citation markers with a space, and normalize whitespace."""
    return normalize_whitespace(
        F.regexp_replace(
            _strip_numeric_citations(text), AUTHOR_YEAR_CITATION_PATTERN, " "
        )
    )


def count_numeric_citations(text: Column) -> Column:
    """Count the numeric citation markers that :func:`strip_citations` removes."""
    return F.regexp_count(text, F.lit(NUMERIC_CITATION_PATTERN))


def count_author_year_citations(text: Column) -> Column:
    """Count the author-year citation markers that :func:`strip_citations` removes."""
    return F.regexp_count(
        _strip_numeric_citations(text), F.lit(AUTHOR_YEAR_CITATION_PATTERN)
    )


def _strip_numeric_citations(text: Column) -> Column:
    return F.regexp_replace(text, NUMERIC_CITATION_PATTERN, " ")
