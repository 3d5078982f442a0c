"""End-to-end review pipeline: collect, select, download and parse, then compute the funnel counts."""

import hashlib
import uuid
from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.jobs.collect import read_harvests
from citeloom.jobs.parse import default_texts
from citeloom.operators import funnel
from citeloom.operators.pages import HARVEST_KEYS, HIT_FIELDS
from citeloom.operators.records import get_current_papers
from citeloom.operators.responses import compute_url_outcomes
from citeloom.sources import filesystem
from citeloom.sources.sinks import create_overwrite_writer
from citeloom.sources.tables import load_table, load_text_table, table_path


def run_review(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Process every run from raw result pages to full texts and return the number of papers left after each step.

    Downloads are classified from the recorded responses. Each stage commits a table in ``output_dir``. A rerun
    recomputes only the stages that are incomplete or whose inputs have changed. A deleted input is treated
    as unchanged.
    """
    read_table = partial(load_table, spark, data_dir)
    run_stage = _StageCache(spark, data_dir, output_dir).run
    get_harvests = cache(lambda: read_harvests(read_table("search_pages")))

    def find_papers() -> DataFrame:
        return funnel.papers_with_records(
            hits, get_current_papers(read_table("paper_records"))
        )

    def classify_downloads() -> DataFrame:
        return funnel.classify_downloads(
            papers,
            read_table("stored_pdfs"),
            compute_url_outcomes(read_table("fetch_responses")),
        )

    def extract_texts() -> DataFrame:
        columns = (
            "file_path",
            "file_name",
            "status",
            "error_text",
            "text",
            (F.col("text") != "").alias("has_text"),
        )
        return default_texts(load_text_table(spark, data_dir, "tei_files")).select(
            *columns
        )

    page_chain = run_stage("pages", ["search_pages"], lambda: get_harvests().chain)
    hits = run_stage(
        "hits",
        ["pages"],
        lambda: get_harvests().hits.select(*HARVEST_KEYS, "hit_no", *HIT_FIELDS),
    )
    papers = run_stage("papers", ["hits", "paper_records"], find_papers)
    downloads = run_stage(
        "downloads", ["papers", "stored_pdfs", "fetch_responses"], classify_downloads
    )
    texts = run_stage("texts", ["tei_files"], extract_texts)
    return run_stage(
        "funnel",
        ["downloads", "texts"],
        lambda: funnel.count_funnel(page_chain, downloads, texts),
    )


class _StageCache:
    """Cache of stage outputs. Each completion marker records the version of every input table or upstream stage."""

    def __init__(self, spark: SparkSession, data_dir: str, output_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.output_dir = output_dir
        self.versions: dict[str, str] = {}

    def run(
        self, name: str, inputs: Sequence[str], compute: Callable[[], DataFrame]
    ) -> DataFrame:
        path = f"{self.output_dir}/{name}"
        input_versions = [
            self.versions.get(source) or self._table_state(source) for source in inputs
        ]
        markers = (
            child
            for child in filesystem.list_child_names(self.spark, path)
            if child.startswith("_version-")
        )
        _, version, *cached_versions = next(markers, "-").split("-")
        if not version or any(
            current and current != cached
            for current, cached in zip(input_versions, cached_versions)
        ):
            version = uuid.uuid4().hex[:16]
            create_overwrite_writer(compute(), path).parquet(path)
            filesystem.create_marker(
                self.spark,
                "-".join(map(str, [f"{path}/_version", version, *input_versions])),
            )
        self.versions[name] = version
        return self.spark.read.parquet(path)

    def _table_state(self, name: str) -> str | None:
        path = table_path(self.spark, self.data_dir, name)
        return (
            path
            and hashlib.sha256(
                filesystem.fingerprint(self.spark, path).encode()
            ).hexdigest()[:16]
        )
