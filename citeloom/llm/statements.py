"""Reference DuckDB SQL that the tests use to verify the results of some corpus queries."""

from pathlib import Path


def load_corpus_sql(name: str) -> str:
    """Read ``sql/<name>.sql``, a self-contained query over the input tables."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")
