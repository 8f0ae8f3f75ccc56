"""Compare each named query with its reference SQL, if any, on data that includes edge cases."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from tagtide.plans.catalog import QUERIES
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    rows,
    fetch_sql_rows,
    get_reference_sql,
)

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "MapInArrow",
    "MapInPandas",
)
# Thread-local property that Spark propagates to the streaming queries and helper threads it starts.
QUERY_NAME = "tagtide.tests.query"


@pytest.fixture(scope="module")
def outcomes(request, spark, odd_dir):
    """Run the selected queries concurrently, since a single query leaves most cores idle.

    Capture each query's physical plan along with the plans of its intermediate writes and checkpoints.
    """
    plans = defaultdict(str)
    dataframe_cls = type(spark.range(0))

    def with_plan_capture(action):
        def wrapper(df, *args):
            plans[spark.sparkContext.getLocalProperty(QUERY_NAME)] += get_physical_plan(
                df
            )
            return action(df, *args)

        return wrapper

    def run_query(name: str):
        spark.sparkContext.setLocalProperty(QUERY_NAME, name)
        result_df = QUERIES[name](spark, odd_dir)
        return (
            result_df.columns,
            rows(result_df),
            get_physical_plan(result_df) + plans[name],
        )

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(
            dataframe_cls,
            "write",
            property(with_plan_capture(dataframe_cls.write.fget)),
        )
        patch.setattr(
            dataframe_cls, "checkpoint", with_plan_capture(dataframe_cls.checkpoint)
        )
        futures = {name: pool.submit(run_query, name) for name in query_names}
    assert None not in plans
    return futures


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(outcomes, odd_db, name):
    columns, actual, plan = outcomes[name].result()
    expected = fetch_sql_rows(odd_db, get_reference_sql(name))

    assert expected
    assert columns == odd_db.sql(get_reference_sql(name)).columns
    assert_same_rows(actual, expected)
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []
