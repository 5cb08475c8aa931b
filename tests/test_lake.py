import math
import string
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward_data import EDGE_CASE_SYMBOLS
from tests.building import at, make_df, to_epoch_millis, make_tick
from tests.comparing import to_sorted_rows
from tickflow import schemas
from tickflow.jobs.lake import archive, compact
from tickflow.sources.lake import Lake, StreamedLake
from tickflow.sources.tables import ConcurrentWriteError, ParquetTable


def make_lake_row(symbol: str, second: float) -> tuple:
    return symbol, 1.0, None, at(second), to_epoch_millis(at(second)), at(second).date()


def test_edge_case_symbols_round_trip(spark, warehouse):
    symbols = [*EDGE_CASE_SYMBOLS, "[a]\\?", "a:b", "#", "TAZM-XQD"]
    warehouse.lake.append(
        make_df(
            spark, schemas.LAKE_TICKS, [make_lake_row(symbol, 1) for symbol in symbols]
        )
    )
    for requested_symbols in (symbols, ["TAZM/XQD"], ["007", ""], []):
        result_df = warehouse.lake.read_symbols(requested_symbols, after=at(0)).select(
            "symbol"
        )
        assert to_sorted_rows(result_df) == [
            (symbol,) for symbol in sorted(requested_symbols)
        ]


def test_range_query_prunes_date_and_symbol_partitions(spark, warehouse):
    rows = [
        make_lake_row(symbol, second)
        for symbol in ("007", "7")
        for second in (-86400, 0, 5, 86400)
    ]
    warehouse.lake.append(make_df(spark, schemas.LAKE_TICKS, rows))

    result_df = warehouse.lake.read_symbols(["007"], after=at(0))
    assert to_sorted_rows(result_df.select("event_time")) == [(at(5),), (at(86400),)]
    assert {Path(file).parts[-3:-1] for file in result_df.inputFiles()} == {
        ("dt=2025-03-13", "symbol=007"),
        ("dt=2025-03-14", "symbol=007"),
    }


def test_symbol_with_special_characters_reads_only_its_own_partition(spark, warehouse):
    similar_symbols = [
        f"TAZM{infix}XQD" for infix in (*string.punctuation, " ", "A", "ORV", "%2F")
    ]
    symbols = sorted({*EDGE_CASE_SYMBOLS, *similar_symbols})
    warehouse.lake.append(
        make_df(
            spark, schemas.LAKE_TICKS, [make_lake_row(symbol, 1) for symbol in symbols]
        )
    )

    files_per_symbol = [
        warehouse.lake.read_symbols([symbol], after=at(0)).inputFiles()
        for symbol in symbols
    ]
    assert sorted(files_per_symbol) == [
        [file] for file in sorted(warehouse.lake.read().inputFiles())
    ]


def test_reads_lake_written_with_native_partition_by(spark, warehouse):
    rows = [make_lake_row(symbol, 0) for symbol in ("", "007", "A/B")]
    make_df(spark, schemas.LAKE_TICKS, rows).write.partitionBy("dt", "symbol").parquet(
        warehouse.lake.name
    )
    assert (
        to_sorted_rows(warehouse.lake.read().select(schemas.LAKE_TICKS.names)) == rows
    )


def test_compaction_sorts_rows_and_bounds_file_count_and_size(spark, warehouse):
    row_counts = {"SMALL": 7, "FULL": 100, "HOT": 730}
    rows = [
        make_lake_row(symbol, i * 37 % 1000)
        for symbol, n_rows in row_counts.items()
        for i in range(n_rows)
    ]
    rows += [make_lake_row("COPIES", 0)] * 450
    for batch_index in range(3):
        warehouse.lake.append(make_df(spark, schemas.LAKE_TICKS, rows[batch_index::3]))
    target = Lake(spark, warehouse.path("compacted"), rows_per_file=100)
    compact(warehouse.lake.read(), target)

    assert to_sorted_rows(target.read()) == to_sorted_rows(warehouse.lake.read())
    for symbol, n_rows in {**row_counts, "COPIES": 450}.items():
        files = list(Path(target.name).glob(f"dt=2025-03-13/symbol={symbol}/*.parquet"))
        assert 1 <= len(files) <= (1 if n_rows <= 100 else 2 * math.ceil(n_rows / 100))
        assert (
            n_rows <= 100 or len({file.name.split("-")[1] for file in files}) > 1
        ), "one task wrote it all"
        for file in files:
            event_times = pq.ParquetFile(file).read().column("event_time").to_pylist()
            assert event_times == sorted(event_times) and len(event_times) <= 100

    with pytest.raises(ValueError, match="already holds"):
        compact(warehouse.lake.read(), target)


def test_compacts_date_partitions_incrementally(spark, warehouse):
    rows = [make_lake_row("A", second) for second in (-5, 0, 5)]
    warehouse.lake.append(make_df(spark, schemas.LAKE_TICKS, rows))
    target = Lake(spark, warehouse.path("compacted"))
    for second, expected_count in ((0, 2), (-5, 3)):
        compact(warehouse.lake.read(), target, days=[at(second).date()])
        assert target.read().count() == expected_count
    with pytest.raises(ValueError, match="already holds"):
        compact(warehouse.lake.read(), target, days=[at(0).date()])


def test_archive_is_idempotent_after_partial_failure(spark, warehouse, monkeypatch):
    ticks, lake = warehouse.ticks, warehouse.lake
    old_ticks = [make_tick(tick_id, "A", 1, -60, source=None) for tick_id in range(3)]
    ticks.append(
        make_df(spark, schemas.PRICE_TICKS, [*old_ticks, make_tick(9, "A", 1, 0)])
    )
    lake.append(make_df(spark, schemas.LAKE_TICKS, [make_lake_row("A", -60)]))

    def simulate_crash(*_, **__):
        raise InterruptedError

    for patch_target, expected_lake_count in (
        ((Lake, "append"), 1),
        ((ParquetTable, "rewrite_days"), 3),
    ):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(*patch_target, simulate_crash)
            archive(ticks, lake, before=at(0))
        assert (ticks.read().count(), lake.read().count()) == (4, expected_lake_count)

    for _ in range(2):
        assert archive(ticks, lake, before=at(0)).count() == 0
        assert (ticks.read().count(), lake.read().count()) == (1, 3)


def test_archive_aborts_on_concurrent_write_without_data_loss(
    spark, warehouse, monkeypatch
):
    ticks, lake = warehouse.ticks, warehouse.lake
    ticks.append(make_df(spark, schemas.PRICE_TICKS, [make_tick(1, "A", 1, -60)]))
    concurrent_tick_df = make_df(spark, schemas.PRICE_TICKS, [make_tick(2, "A", 1, 5)])
    monkeypatch.setattr(lake, "append", lambda _: ticks.append(concurrent_tick_df))

    with pytest.raises(ConcurrentWriteError):
        archive(ticks, lake, before=at(0))
    assert to_sorted_rows(ticks.read().select("tick_id")) == [(1,), (2,)]


@pytest.mark.parametrize("n_ticks", [0, 4, 9])
def test_append_and_count_writes_all_ticks_within_file_row_limit(
    spark, tmp_path, n_ticks
):
    lake = Lake(spark, str(tmp_path), rows_per_file=4)
    ticks_df = make_df(
        spark, schemas.PRICE_TICKS, [make_tick(i, "A", i, i) for i in range(n_ticks)]
    )
    assert lake.append_and_count(ticks_df) == n_ticks
    prices_per_file = [
        pq.ParquetFile(file).read()["price"].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    ]
    assert sorted(sum(prices_per_file, [])) == list(range(n_ticks))
    assert all(
        len(prices) <= 4 and prices == sorted(prices) for prices in prices_per_file
    )


def test_streamed_lake_rejects_batch_appends(spark, tmp_path):
    lake = StreamedLake(spark, str(tmp_path))
    for append in (lake.append, lake.append_and_count):
        with pytest.raises(ValueError, match="only ingest"):
            append(make_df(spark, schemas.PRICE_TICKS, [make_tick(1, "A", 1, 0)]))
