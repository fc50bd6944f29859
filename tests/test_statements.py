"""Verify that every job with reference SQL returns exactly the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tableshift.catalog import has_reference_sql, discover_jobs, read_reference_sql
from tests.support import assert_matches_sql, executed_plans

JOBS_WITH_SQL = [name for name in discover_jobs() if has_reference_sql(name)]
FORBIDDEN_PLAN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def compare_with_statement(spark, name: str, data_dir: str) -> None:
    with executed_plans(spark) as plans:
        result_df = discover_jobs()[name](spark, data_dir)
        assert_matches_sql(result_df, read_reference_sql(name), data_dir)
    plan_text = "".join(plans)
    assert "Scan" in plan_text
    assert not [
        operator for operator in FORBIDDEN_PLAN_OPERATORS if operator in plan_text
    ]


@pytest.fixture(scope="module")
def comparisons(spark, request, tmp_path_factory):
    """Run the selected comparisons in a thread pool, since small jobs leave most cores idle."""
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {}
    for item in request.session.items:
        if item.module is request.module:
            name = item.callspec.params["name"]
            database = item.callspec.params["database"]
            # Use a unique path so that a migration phase cannot stop another comparison's sync.
            symlink_path = tmp_path_factory.mktemp(name) / database
            symlink_path.symlink_to(request.getfixturevalue(database))
            futures[name, database] = pool.submit(
                compare_with_statement, spark, name, str(symlink_path)
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("database", ["awkward", "sample"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name, database):
    comparisons[name, database].result()
