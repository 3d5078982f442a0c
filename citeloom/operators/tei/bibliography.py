"""Extract bibliography entries and their in-text citation counts from TEI documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.arrays import evaluate_once, slice_with_padding, let
from citeloom.functions.text import empty_to_null, regexp_extract_or_null

# XML attributes that shredding must preserve for :func:`cited_works`.
ATTRIBUTES = ("{http://www.w3.org/XML/1998/namespace}id", "when", "type", "target")
_ID, _WHEN, _TYPE, _TARGET = range(len(ATTRIBUTES))


def cited_works(documents: DataFrame) -> DataFrame:
    """Return one row per bibliography entry in each shredded document. An invalid file yields one error row.

    Everything is computed within the document's row, so no shuffle is needed.
    """

    def is_entry(element: Column) -> Column:
        return _is_tei_tag(element, "biblStruct") & _is_tei_tag(
            F.get("elements", element["parent_no"] - 1), "listBibl"
        )

    def parse_entry(entry: Column, index: Column) -> Column:
        return let(
            _descendants(entry),
            lambda descendants: _entry_fields(entry, index, descendants),
        )

    citations = F.filter(
        "elements",
        lambda elem: _is_tei_tag(elem, "ref") & (elem["attributes"][_TYPE] == "bibr"),
    )
    return (
        documents.withColumn(
            "targets",
            evaluate_once(
                F.transform(citations, lambda ref: ref["attributes"][_TARGET])
            ),
        )
        .select(
            "file_path",
            "error_text",
            F.inline_outer(F.transform(F.filter("elements", is_entry), parse_entry)),
        )
        .filter(F.col("entry_no").isNotNull() | F.col("error_text").isNotNull())
    )


def _entry_fields(entry: Column, index: Column, descendants: Column) -> Column:
    def find_all(tag: str) -> Column:
        return F.filter(descendants, lambda element: _is_tei_tag(element, tag))

    def extract_texts(elements: Column) -> Column:
        return F.array_remove(F.transform(elements, _element_text), "")

    def find_surnames(authors: Column) -> Column:
        return F.filter(
            find_all("surname"),
            lambda name: F.exists(
                authors, lambda a: name["no"].between(a["no"], a["last_no"])
            ),
        )

    entry_id = entry["attributes"][_ID]
    years = F.transform(
        find_all("date"),
        lambda date: regexp_extract_or_null(
            date["attributes"][_WHEN], r"\A([0-9]{4})(?![0-9])"
        ),
    )
    return F.struct(
        (index + 1).alias("entry_no"),
        entry_id.alias("entry_id"),
        F.get(extract_texts(find_all("title")), 0).alias("title"),
        empty_to_null(
            F.array_join(extract_texts(let(find_all("author"), find_surnames)), "; ")
        ).alias("authors"),
        F.get(F.array_compact(years), 0).cast("int").alias("year"),
        F.size(
            F.filter("targets", lambda target: target == F.concat(F.lit("#"), entry_id))
        ).alias("mentions"),
    )


def _is_tei_tag(element: Column, tag: str) -> Column:
    return element["in_tei"] & (element["tag"] == tag)


def _descendants(element: Column) -> Column:
    return slice_with_padding(
        F.col("elements"), element["no"], element["last_no"] - element["no"]
    )


def _element_text(element: Column) -> Column:
    return F.array_join(
        slice_with_padding(F.col("runs"), element["runs_before"], element["run_count"])[
            "text"
        ],
        " ",
    )
