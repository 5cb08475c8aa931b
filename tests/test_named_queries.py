"""Compare each named query with its equivalent SQL on sample, edge-case and empty datasets.

The edge-case ("awkward") dataset runs with auto-broadcast disabled to exercise the join plans used for large tables.
"""

import re
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.comparing import assert_same_rows, connect_duckdb
from tickflow.plans.catalog import equivalent_sql, named_queries

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if equivalent_sql(query)]


def assert_scalable_plan(df: DataFrame) -> DataFrame:
    """Assert the plan has no Cartesian product, nested loop join or row-at-a-time Python UDF, and return ``df``."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not re.findall(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    return df


@pytest.fixture(scope="module", autouse=True)
def check_the_plan_of_every_write():
    original_write = DataFrameWriter.parquet

    def write_with_plan_check(writer: DataFrameWriter, path: str) -> None:
        assert_scalable_plan(writer._df)
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_with_plan_check)
        yield


@pytest.fixture(scope="module")
def results(request, spark, data_dirs) -> dict[tuple[str, str], Future]:
    """Run the selected test cases concurrently, since a single query leaves most cores idle."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_query(name: str, data: str):
        session = no_broadcast_session if data == "awkward" else spark
        return assert_scalable_plan(QUERIES[name](session, data_dirs[data])).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(results, data_dirs, name, data):
    with connect_duckdb(data_dirs[data]) as connection:
        expected = connection.sql(equivalent_sql(QUERIES[name])).to_arrow_table()
    assert expected.num_rows > 0 or data == "empty"
    assert_same_rows(results[name, data].result(), expected)


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in QUERIES if f"`{name}`" not in readme] == []
