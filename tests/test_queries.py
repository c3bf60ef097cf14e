"""Test every query against its reference SQL on sample data, edge-case rows and empty tables."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from reelmart.directory import QUERIES, TOPICS
from reelmart.plain_sql import build_standalone_sql, find_sql_files
from tests.support import (
    assert_same_table,
    get_physical_plan,
    run_sql,
    get_sample_dir,
    capture_write_plans,
)

REFERENCE_SQL_FILES = find_sql_files()
# Single-step queries are components of the other queries, so they only need the edge-case rows.
CASES = [
    (name, inputs)
    for name in QUERIES
    for inputs in ("sample", "awkward", "empty")
    if name not in TOPICS["single steps"] or inputs == "awkward"
    if name in REFERENCE_SQL_FILES or inputs == "empty"
]
# Together, these queries read every raw table in the "odd" edge-case sample.
EDGE_CASE_SAMPLE_QUERIES = (
    "build_warehouse",
    "ingest_rating_drops",
    "user_profiles",
    *TOPICS["quality"],
)
CASES += [(name, "odd") for name in EDGE_CASE_SAMPLE_QUERIES]
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def folders(awkward_inputs, empty_inputs):
    sample_dirs = {"sample": get_sample_dir("sf0.001"), "odd": get_sample_dir("odd")}
    return {**sample_dirs, "awkward": awkward_inputs, "empty": empty_inputs}


@pytest.fixture(scope="module")
def stored_plans():
    with capture_write_plans() as plans:
        yield plans


@pytest.fixture(scope="module")
def outcomes(request, spark, folders, stored_plans):
    """Run the selected cases in a thread pool, since small Spark jobs spend most of their time waiting."""

    def run_query(name, inputs):
        result_df = QUERIES[name](spark, folders[inputs])
        return result_df.toArrow(), get_physical_plan(result_df)

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["inputs"])
        for item in request.session.items
        if item.function is test_query_gives_the_stated_result
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "inputs"), CASES)
def test_query_gives_the_stated_result(outcomes, folders, name, inputs):
    actual_table, plan = outcomes[name, inputs].result()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    if name in REFERENCE_SQL_FILES:
        assert_same_table(
            actual_table, run_sql(build_standalone_sql(name), folders[inputs])
        )
    else:
        assert actual_table.num_rows == 0


def test_write_plans_avoid_unscalable_operators(spark, outcomes, stored_plans, folders):
    QUERIES["build_star"](spark, folders["awkward"])
    wait(outcomes.values())
    assert any("Exchange" in plan for plan in stored_plans)
    assert not [
        plan
        for plan in stored_plans
        for operator in UNSCALABLE_OPERATORS
        if operator in plan
    ]
