"""Tests for physical plan properties that determine whether a query scales."""

import re

import pytest

from tickflow.plans.catalog import named_queries


@pytest.fixture
def plan_of(spark, sample_dirs, capsys):
    def explain(query_name: str) -> str:
        named_queries()[query_name](spark, sample_dirs["sf0.001"]).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


def count_operators(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name, columns",
    [
        ("freshness_check", {"event_time"}),
        ("approx_load_latency", {"event_time", "processed_at"}),
        ("approx_hot_keys", {"msg_key", "appended_at"}),
        ("ohlc_bars", {"tick_id", "symbol", "price", "event_time"}),
        ("realized_volatility", {"symbol", "window_start", "avg_price"}),
    ],
)
def test_scan_prunes_unused_columns(plan_of, name, columns):
    assert get_scanned_columns(plan_of(name)) == columns


@pytest.mark.parametrize(
    "name, bound",
    [
        ("daily_summary", "LessThan(event_time"),
        ("reconcile_bars", "GreaterThanOrEqual(event_time"),
        ("reconcile_bars", "GreaterThanOrEqual(window_start"),
    ],
)
def test_time_filters_are_pushed_down(plan_of, name, bound):
    assert any(
        bound in pushed_filters
        for pushed_filters in re.findall(r"PushedFilters: (.*)", plan_of(name))
    )


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("inspect_messages", 0),
        ("clock_mismatches", 0),
        ("rollup_bars", 1),
        ("moving_average_bands", 1),
    ],
)
def test_plan_has_no_extra_shuffles(plan_of, name, shuffles):
    assert count_operators(plan_of(name), "Exchange") == shuffles


def test_downstream_filters_do_not_repeat_json_parsing(plan_of):
    assert plan_of("clock_mismatches").count("from_json(ArrayType") == 1
