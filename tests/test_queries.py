"""Check each built-in query against its reference SQL in DuckDB, and on empty tables."""

import inspect

import pytest

from paywarden.queries import all_queries
from tests.comparing import assert_matches_sql, get_physical_plan

QUERIES = all_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.mark.parametrize("snapshot", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, request, name, snapshot):
    data_dir = request.getfixturevalue(snapshot)
    result = QUERIES[name](spark, data_dir)
    assert_matches_sql(result, data_dir, STATEMENTS[name])
    assert not [node for node in SLOW_OPERATORS if node in get_physical_plan(result)]


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in STATEMENTS])
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
