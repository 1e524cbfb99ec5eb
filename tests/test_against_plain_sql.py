"""Check that every query with a SQL equivalent returns exactly the same rows as that SQL."""

from pathlib import Path

import pytest

import shiftlake
from shiftlake.catalog import named_queries
from shiftlake.plain_sql import plain_sql
from tests.comparing import assert_matches_sql

QUERIES = named_queries()
QUERIES_WITH_SQL = sorted(
    QUERIES.keys() & {path.stem for path in Path(shiftlake.__path__[0]).rglob("*.sql")}
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, small_dir, name):
    assert_matches_sql(QUERIES[name](spark, small_dir), plain_sql(name), small_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables_with_tiny_partitions(
    spark, awkward_dir, tiny_partitions, name
):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), plain_sql(name), awkward_dir)
