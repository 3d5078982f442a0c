"""Incremental jobs on a data directory. Raw pages and TEI files are streamed in place, and tables are replayed.

Subsequent calls with the same ``output_dir`` process only new data.
"""

from pyspark.sql import DataFrame, SparkSession

from citeloom.operators.records import get_current_authors, get_current_papers
from citeloom.sources.tables import load_table, table_path
from citeloom.streaming import traffic
from citeloom.streaming.records import track_hindexes
from citeloom.workspace import new_temp_path

_FILE_WATCHERS = {}

# Deduplication key columns for each table.
_ROW_KEYS = {
    "search_pages": ["run_id", "file_name"],
    "author_records": ["record_seq"],
    "fetch_responses": ["url", "fetcher", "attempt"],
    "lookup_calls": ["call_id"],
    "tei_files": ["file_path", "modified_at"],
}
