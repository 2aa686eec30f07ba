"""Every job with an SQL definition returns exactly the same result as that definition."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from dealmeter.cli import JOBS
from dealmeter.definitions import render_sql_definition, has_sql_definition
from tests.support import assert_same_table, physical_plan, run_sql, use_tiny_slices

JOBS_WITH_SQL_DEFINITION = [name for name in JOBS if has_sql_definition(name)]
UNWANTED_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InMemoryTable",
)


@pytest.fixture(scope="module", params=["typical", "awkward", "empty"])
def runs(request, spark):
    """Run the selected jobs on one dataset concurrently, since small jobs are mostly idle."""
    source = request.getfixturevalue(request.param)
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)

    def run_job(name: str):
        result = JOBS[name](spark, source)
        return result.toArrow(), physical_plan(result)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=5
    ) as pool:
        if request.param == "awkward":
            use_tiny_slices(patch)
        yield request.param, source, {
            name: pool.submit(run_job, name) for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_result_matches_sql_definition(runs, name):
    dataset_name, source, futures = runs
    result, plan = futures[name].result()

    assert_same_table(result, run_sql(source, render_sql_definition(name)))
    assert result.num_rows > 0 or dataset_name == "empty"
    assert not [operator for operator in UNWANTED_OPERATORS if operator in plan]
