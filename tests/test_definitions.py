"""Test that every query with a SQL definition returns exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from coursetrail.definitions import definition, find_definition_files
from tests.support.catalog import discover_queries
from tests.support.expected import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & find_definition_files().keys())
# The tiny dataset has no users affected by an outage and no break-in attempts.
DATASET_OVERRIDES = dict.fromkeys(
    ["outage_claims", "outage_extensions", "break_in_attempts"], "large_folder"
)
CASES = [
    (name, data_set)
    for name in QUERIES_WITH_SQL
    for data_set in (DATASET_OVERRIDES.get(name, "tiny_folder"), "awkward_folder")
]
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def check(spark, name, folder):
    result = QUERIES[name](spark, folder)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert_matches_sql(result, folder, definition(name))


@pytest.fixture(scope="module")
def checks(spark, request):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""
    cases = [
        (item.callspec.params["name"], item.callspec.params["data_set"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, data_set): pool.submit(
            check, spark, name, request.getfixturevalue(data_set)
        )
        for name, data_set in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data_set"), CASES)
def test_query_matches_sql_definition(checks, name, data_set):
    checks[name, data_set].result()
