"""Tests that each query with an equivalent SQL statement returns the same schema and rows as that statement."""

from pathlib import Path

import pytest

from citeloom.plans.catalog import discover_queries
from citeloom.plans.statements import list_statement_names
from tests.support import assert_table, get_data_folder, run_statement

QUERIES = discover_queries()


@pytest.mark.parametrize(
    "tables",
    ["supplied", "odd", *(["dirty"] if Path(get_data_folder("odd")).exists() else [])],
)
@pytest.mark.parametrize(
    "name", [name for name in list_statement_names() if name in QUERIES]
)
def test_query_matches_sql_statement(
    spark, spark_at_scale, odd_folder, side_by_side, name, tables
):
    def assert_matches_sql(name: str, tables: str) -> None:
        supplied_dir = get_data_folder("odd" if tables == "dirty" else "sf0.01")
        session, data_dir = (
            (spark_at_scale, odd_folder) if tables == "odd" else (spark, supplied_dir)
        )
        expected = run_statement(data_dir, name)
        assert expected.num_rows > 0
        assert_table(QUERIES[name](session, data_dir), expected)

    side_by_side(assert_matches_sql, name=name, tables=tables)
