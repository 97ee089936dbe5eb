"""Test that every query with a reference SQL statement matches it and has a scalable plan."""

import re
from importlib import import_module

import pytest

from hangarcast.plans import batch, steps, streams
from hangarcast.plans.catalog import QUERIES
from tests.compare import assert_matches_sql, get_physical_plan

STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
UNWANTED_OPERATORS = (
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|MapIn(?:Arrow|Pandas)"
)


def find_unwanted_operators(plans):
    return re.findall(f"{UNWANTED_OPERATORS}|ExistingRDD", "".join(plans))


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, odd_fleet, name, written_plans):
    result = QUERIES[name](spark, odd_fleet)
    assert_matches_sql(result, odd_fleet, STATEMENTS[name])
    assert not find_unwanted_operators([get_physical_plan(result)])
    # Spark exposes each micro-batch as an RDD scan, so allow it for streaming queries.
    allowed = {"ExistingRDD"} if hasattr(streams, name) else set()
    assert set(find_unwanted_operators(written_plans)) <= allowed


def test_all_stages_use_scalable_write_plans(spark, odd_fleet, written_plans):
    batch.run_all_stages(spark, odd_fleet)
    assert "Join" in "".join(written_plans) and not find_unwanted_operators(
        written_plans
    )


def test_matrix_from_raw_files_uses_four_shuffles(
    spark, odd_fleet, configure, written_plans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    batch.build_training_matrix(spark, odd_fleet)
    (plan,) = (plan for plan in written_plans if "Join" in plan)
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 4


@pytest.mark.parametrize(
    "name", [name for name in STATEMENTS if not hasattr(steps, name)]
)
def test_query_matches_reference_sql_on_empty_input(spark, empty_fleet, name):
    assert_matches_sql(QUERIES[name](spark, empty_fleet), empty_fleet, STATEMENTS[name])
