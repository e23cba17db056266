"""Compare each predefined query that has a SQL equivalent with the DuckDB result."""

import importlib

import pytest

from tests.support import assert_matches_sql

# Strict parsing cannot be expressed in SQL; the ingestion tests compare it with reference parsers.
QUERIES_WITHOUT_SQL = {"quarantine_file_lines"}


def queries_with_sql(*module_names):
    for module_name in module_names:
        query_module = importlib.import_module(f"roaslake.queries.{module_name}")
        sql_module = importlib.import_module(f"roaslake.queries.{module_name}_sql")
        for name, query in vars(query_module).items():
            is_defined_in_module = (
                getattr(query, "__module__", None) == query_module.__name__
            )
            if (
                is_defined_in_module
                and not name.startswith("_")
                and name not in QUERIES_WITHOUT_SQL
            ):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize(
    ("query", "sql"),
    list(
        queries_with_sql(
            "report", "quality", "alerts", "incremental", "analysis", "steps"
        )
    ),
)
def test_query_matches_sql_on_edge_case_data(spark, awkward_tables, query, sql):
    assert_matches_sql(query(spark, awkward_tables), sql, awkward_tables)


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql("jobs")))
def test_job_matches_sql_on_publishable_data(spark, small_tables, query, sql):
    assert_matches_sql(query(spark, small_tables), sql, small_tables)
