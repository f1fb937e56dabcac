"""Tests that each query with an equivalent SQL statement returns the same rows as that SQL."""

from pathlib import Path

import pytest

from tests.awkward import write_edge_case_export
from tests.support import assert_matches_sql, write_export
from wardveil import plans

QUERIES = plans.discover_queries()
QUERIES_WITH_SQL = sorted(
    (file.parents[1].name, file.stem)
    for file in Path(plans.__file__).parent.glob("*/sql/*.sql")
    if file.stem in QUERIES
)
QUERIES_WITHOUT_SQL = sorted(QUERIES.keys() - {name for _, name in QUERIES_WITH_SQL})


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    return write_edge_case_export(tmp_path_factory.mktemp("awkward"), seed=2)


@pytest.mark.parametrize(("package", "name"), QUERIES_WITH_SQL)
def test_query_matches_sql(spark, export, package, name):
    assert_matches_sql(
        QUERIES[name](spark, export), plans.read_query_sql(package, name), export
    )


@pytest.mark.parametrize(("package", "name"), QUERIES_WITH_SQL)
def test_query_matches_sql_on_empty_tables(spark, empty, package, name):
    assert_matches_sql(
        QUERIES[name](spark, empty), plans.read_query_sql(package, name), empty
    )


@pytest.mark.parametrize(("package", "name"), QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_values(spark, awkward, package, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward), plans.read_query_sql(package, name), awkward
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_runs_on_empty_tables(spark, empty, name):
    rows = QUERIES[name](spark, empty).collect()
    assert not any(value for row in rows for value in row if not isinstance(value, str))
