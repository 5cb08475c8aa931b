"""Tests that compare the skew-handling operators with their naive equivalents."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead, spark_partition_id

from tests.building import make_df
from tests.comparing import to_sorted_rows
from tickflow import schemas
from tickflow.operators.components import connected_components
from tickflow.operators.joins import lookup_join, salted_join
from tickflow.operators.series import (
    RunningAggregate,
    with_balanced_slices,
    with_row_number,
    with_running_aggregates,
)
from tickflow.schemas import LONG, STRING
from tickflow.session import temporary_settings


@pytest.fixture(scope="module")
def rows(spark):
    rng = Random(0)
    keys = rng.choices(["hot", "cold", None], [8, 1, 1], k=600)
    values = rng.choices([None, *range(-50, 50)], k=600)
    steps = rng.sample(range(-2000, 2000), k=600)
    return make_df(
        spark,
        schemas.columns(key=STRING, step=LONG, value=LONG),
        zip(keys, steps, values),
    )


def test_running_aggregates_match_window_functions(rows):
    actual_df = with_running_aggregates(
        rows,
        keys=["key"],
        order=["step"],
        slice_by=expr("floor(step / 70)"),
        total=RunningAggregate(F.sum, "value"),
        best_before=RunningAggregate(F.max, "value", exclusive=True),
        rest=RunningAggregate(F.sum, "value", ahead=True),
        next_step=RunningAggregate(F.min, "step", ahead=True, exclusive=True),
    )
    key_window = Window.partitionBy("key").orderBy("step")
    expected_df = rows.select(
        "*",
        F.sum("value").over(key_window),
        F.max("value").over(key_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.sum("value").over(key_window.rowsBetween(0, Window.unboundedFollowing)),
        lead("step").over(key_window),
    )
    assert to_sorted_rows(actual_df) == to_sorted_rows(expected_df)


def test_row_numbering_matches_window_function_and_splits_hot_key(spark, rows):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_rows = to_sorted_rows(
            with_row_number(rows, "position", ["value", "step"], keys=["key"])
        )
        slice_sizes = (
            with_balanced_slices(rows, ["key", "step"])
            .groupBy("slice")
            .count()
            .collect()
        )
    expected_df = rows.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY value, step)"
    )
    assert numbered_rows == to_sorted_rows(expected_df)
    assert max(size for _, size in slice_sizes) < 200


@pytest.fixture(scope="module")
def lookup(spark):
    return make_df(
        spark,
        schemas.columns(key=STRING, label=LONG),
        [("hot", 1), ("hot", 2), ("absent", 3)],
    )


def test_lookup_join_broadcasts_only_within_threshold(spark, rows, lookup, capsys):
    for threshold, expect_shuffle in (("10m", False), ("1", True)):
        with temporary_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            lookup_join(rows, lookup, ["key"], "step").explain()
        assert ("SortMergeJoin" in capsys.readouterr().out) == expect_shuffle


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, lookup, how):
    joined_df = salted_join(rows, lookup, ["key"], "step", how, rows_per_share=20)
    assert to_sorted_rows(joined_df) == to_sorted_rows(rows.join(lookup, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, rows, lookup):
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, shuffle_conf):
        joined_df = salted_join(rows, lookup, ["key"], "step", rows_per_share=10)
        partition_sizes = Counter(joined_df.select(spark_partition_id()).collect())
    assert max(partition_sizes.values()) < partition_sizes.total() / 2


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain_edges = [(f"c{i:03}", f"c{i + 1:03}") for i in range(120)]
    hub_edges = [("h", f"h{i}") for i in range(60)]
    edges_df = make_df(
        spark,
        schemas.columns(a=STRING, b=STRING),
        chain_edges + hub_edges + [("p", "pq"), ("pq", "p")],
    )

    members = to_sorted_rows(connected_components(edges_df))
    assert len(members) == 121 + 61 + 2
    assert len({component for _, component in members}) == 3
    assert all(node[0] == component[0] for node, component in members)
