"""URL labelling based on page content, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.llm.columns import text_or_empty
from citeloom.llm.quality import evaluate_quality

# Regex replacements for comments and boilerplate elements, block boundaries, remaining tags, and character
# references. The order matters.
_MARKUP_REPLACEMENTS = (
    (
        r"(?is)<!--.*?(?:-->|\z)|<(script|style|title|nav|aside|footer)[\s>].*?(?:</\1\s*>|\z)",
        " ",
    ),
    (r"(?i)</?(?:p|div|br|li|tr|h[1-6])(?:[\s/][^<>]*+)?>", "\n"),
    (r"<[!/?A-Za-z][^<>]*+>|&nbsp;", " "),
    (r"&(?!amp;|lt;|gt;)#?\w++;", "x"),
    (r"&(?:amp|lt|gt);", "&"),
)


def extract_approximate_text(html: Column | str) -> Column:
    """Extract approximate page text, accurate enough for quality checks. Null HTML yields an empty string."""
    text = text_or_empty(html)
    for pattern, replacement in _MARKUP_REPLACEMENTS:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def label_by_quality(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace the HTML column with ``bad``: true if the page's text fails the quality rules, null for null HTML."""
    packed = pages.select(
        F.struct("*").alias("page"), extract_approximate_text(html).alias("text")
    )
    is_rejected = F.when(F.col("page")[html].isNotNull(), ~F.col("kept"))
    labelled = evaluate_quality(packed).select(
        F.col("page").withField("bad", is_rejected).dropFields(html).alias("page")
    )
    return labelled.select("page.*")
