"""Tests that compare approximate queries with exact results, on groups large enough to be approximated."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.building import at, to_epoch_millis, write_data_dir
from tests.comparing import to_sorted_rows
from tickflow.plans.log.queries import approx_hot_keys
from tickflow.plans.monitoring.queries import approx_distinct_ticks, approx_load_latency
from tickflow.plans.series.queries import approx_price_quantiles


@pytest.fixture(scope="module")
def tables() -> dict[str, list[tuple]]:
    rng = Random(0)
    rows_by_table = generate_edge_case_tables(seed=2)
    for i in range(60_000):
        event_time = at(rng.uniform(0, 200))
        price = rng.lognormvariate(0, 1)
        processed_at = event_time + timedelta(seconds=rng.expovariate(0.2))
        rows_by_table["price_ticks"].append(
            (10**12 + i, f"S{i % 9000}", price, None, event_time, None, processed_at)
        )
        rows_by_table["lake_ticks"].append(
            ("BUSY", price, None, event_time, None, None)
        )
        key = rng.choices([b"HOT", b"WARM", b"COOL", b"%d" % i], [300, 21, 9, 670])[0]
        rows_by_table["tick_messages"].append((20, i, key, None, event_time))
    return rows_by_table


@pytest.fixture(scope="module")
def data_dir(tables, tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("large_groups"), **tables)


def assert_quantiles(
    estimates: list, values: list, probabilities: list[float], error: float
) -> None:
    assert estimates == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities):
        assert estimate in values
        assert sum(value < estimate for value in values) <= (probability + error) * len(
            values
        )
        assert sum(value <= estimate for value in values) >= (
            probability - error
        ) * len(values)


def test_latency_percentiles_are_within_rank_error_bound(spark, tables, data_dir):
    latencies_by_window = defaultdict(list)
    for *_, event_time, _, processed_at in tables["price_ticks"]:
        if processed_at is not None:
            latencies_by_window[to_epoch_millis(processed_at) // 300_000].append(
                to_epoch_millis(processed_at) - to_epoch_millis(event_time)
            )

    result = to_sorted_rows(approx_load_latency(spark, data_dir))
    assert len(result) == len(latencies_by_window)
    for window_start, n_ticks, *estimates, max_latency in result:
        latencies = latencies_by_window[to_epoch_millis(window_start) // 300_000]
        assert (n_ticks, max_latency) == (len(latencies), max(latencies))
        assert_quantiles(estimates, latencies, [0.5, 0.95, 0.99], error=0.001)


def test_price_percentiles_are_within_rank_error_bound(spark, tables, data_dir):
    prices_by_symbol_day = defaultdict(list)
    for symbol, price, _, event_time, *_ in tables["lake_ticks"]:
        if event_time is not None and math.isfinite(price):
            prices_by_symbol_day[symbol, event_time.date()].append(price)

    result = to_sorted_rows(approx_price_quantiles(spark, data_dir))
    assert len(result) == len(prices_by_symbol_day)
    for symbol, day, n_ticks, *estimates in result:
        assert n_ticks == len(prices_by_symbol_day[symbol, day])
        assert_quantiles(
            estimates, prices_by_symbol_day[symbol, day], [0.01, 0.5, 0.99], error=0.002
        )


def test_distinct_counts_are_within_five_percent(spark, tables, data_dir):
    ticks_by_scope = defaultdict(list)
    for symbol, price, source, event_time, *_ in tables["lake_ticks"] + [
        row[1:] for row in tables["price_ticks"]
    ]:
        if event_time is not None:
            for scope in ("all", str(event_time.date())):
                ticks_by_scope[scope].append(
                    (symbol, "NaN" if math.isnan(price) else price, source, event_time)
                )

    result = to_sorted_rows(approx_distinct_ticks(spark, data_dir))
    assert len(result) == len(ticks_by_scope)
    for scope, n_rows, n_ticks, n_symbols in result:
        assert n_rows == len(ticks_by_scope[scope])
        assert n_ticks == pytest.approx(
            len(set(ticks_by_scope[scope])), rel=0.05, abs=2
        )
        assert n_symbols == pytest.approx(
            len({tick[0] for tick in ticks_by_scope[scope]}), rel=0.05, abs=2
        )


def test_hot_keys_include_all_above_two_percent_and_none_below_one_percent(
    spark, tables, data_dir
):
    counts_by_hour = defaultdict(Counter)
    for _, _, key, _, appended_at in tables["tick_messages"]:
        counts_by_hour[appended_at.replace(minute=0, second=0, microsecond=0)][
            (key or b"").hex().upper()
        ] += 1

    result = to_sorted_rows(approx_hot_keys(spark, data_dir))
    for hour, key, estimate, total in result:
        assert total == counts_by_hour[hour].total()
        assert (
            counts_by_hour[hour][key] >= 0.01 * total
            and abs(estimate - counts_by_hour[hour][key]) <= 0.005 * total
        )
    reported_keys = {row[:2] for row in result}
    for hour, counts in counts_by_hour.items():
        assert {
            (hour, key)
            for key, n in counts.most_common(50)
            if n >= 0.02 * counts.total()
        } <= reported_keys


def test_empty_tables_return_only_zero_totals(spark, data_dirs):
    assert to_sorted_rows(approx_distinct_ticks(spark, data_dirs["empty"])) == [
        ("all", 0, 0, 0)
    ]
    for query in (approx_load_latency, approx_price_quantiles, approx_hot_keys):
        assert query(spark, data_dirs["empty"]).count() == 0
