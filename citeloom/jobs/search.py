"""Search a local corpus, producing the same hit tables as a remote harvest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.operators.search import (
    DEFAULT_SEARCHES,
    SearchSpec,
    harvest,
    hit_fields,
    run_searches,
    specs_to_dataframe,
)
from citeloom.operators.skew import number_rows
from citeloom.sources import sinks
from citeloom.workspace import materialize


def run_standing_searches(
    corpus: DataFrame, csv_dir: str, specs: Sequence[SearchSpec] = DEFAULT_SEARCHES
) -> DataFrame:
    """Write one hit CSV per search mode, ordered by paper id, and return the hits."""
    hits = materialize(harvest(corpus, specs))
    _write_hit_csvs(
        hits, specs_to_dataframe(corpus.sparkSession, specs), csv_dir, per=[]
    )
    return hits


def run_stored_searches(
    corpus: DataFrame, searches: DataFrame, csv_dir: str
) -> DataFrame:
    """Write one hit CSV per saved search, ordered by paper id, and return the hits with their ``hit_no``."""
    hits = materialize(
        run_searches(corpus, searches).select("search_id", "mode", *hit_fields())
    )
    _write_hit_csvs(hits, searches, csv_dir, per=["search_id"])
    return number_rows(hits, ["search_id"], ["paperId"], "hit_no")


def _write_hit_csvs(
    hits: DataFrame, searches: DataFrame, csv_dir: str, per: list[str]
) -> None:
    join_keys = per or ["mode"]
    groups = searches.select(*per, F.col("search_mode").alias("mode"))
    empty_groups = groups.join(
        hits.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    sinks.GroupFileWriter(csv_dir, groups, per).add_hit_tables(
        hits, ["paperId"], empty_groups
    )
