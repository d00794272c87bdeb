"""Compare queries with their reference SQL on sample and edge-case data, and test empty inputs."""

import pytest

from scorehall.queries.catalog import discover_queries
from tests.builders import write_tables
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if query.sql]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_tables(spark, odd_dir, name):
    assert_matches_sql(QUERIES[name].run(spark, odd_dir), QUERIES[name].sql, odd_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(
        QUERIES[name].run(spark, sample_dir), QUERIES[name].sql, sample_dir
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    rows = QUERIES[name].run(spark, empty_dir).collect()
    assert len(rows) == (9 if name == "orphan_audit" else 0)
