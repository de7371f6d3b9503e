"""Test every query against its reference SQL definition on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from batchlens.catalog import QUERIES, QUERIES_BY_SUBJECT
from batchlens.definitions import get_definition_names
from tests.support import assert_same_rows, run_sql_definition

SQL_DEFINED_QUERIES = sorted(get_definition_names() & set(QUERIES))
STEP_QUERIES = {query.__name__ for query in QUERIES_BY_SUBJECT["steps"]}

CASES = [
    *((name, "awkward") for name in SQL_DEFINED_QUERIES),
    *((name, "sample") for name in SQL_DEFINED_QUERIES if name not in STEP_QUERIES),
]
QUADRATIC_OR_ROW_WISE = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def outcomes(request, spark, strained_spark, small_dir, awkward_dir, empty_dir):
    """Map each selected case to a future for its result and physical plan.

    Cases run concurrently because small Spark jobs spend most of their time waiting.
    """
    inputs = {
        "sample": (spark, small_dir),
        "awkward": (strained_spark, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def run_query(name: str, dataset: str):
        result_df = QUERIES[name](*inputs[dataset])
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_sql_definition(outcomes, small_dir, awkward_dir, name, tables):
    result, plan = outcomes[name, tables].result()
    expected = run_sql_definition(
        small_dir if tables == "sample" else awkward_dir, name
    )

    assert [(f.name, f.type) for f in result.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(result, expected)
    assert not [operator for operator in QUADRATIC_OR_ROW_WISE if operator in plan]
    assert (
        tables == "sample" or result.num_rows > 0
    ), "the awkward plant should exercise this"


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", sorted(set(QUERIES) - STEP_QUERIES))
def test_query_returns_no_rows_for_empty_tables(outcomes, name, tables):
    result, _ = outcomes[name, tables].result()
    assert result.num_rows == 0
