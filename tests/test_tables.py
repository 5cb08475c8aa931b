import shutil
import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit, nullif, spark_partition_id

from tests.building import at, make_bar, make_df, append_parquet_file, make_message
from tests.comparing import to_sorted_rows
from tickflow import schemas
from tickflow.sources.jdbc import JdbcTable
from tickflow.sources.scratch import materialize, scratch_block, get_shared_folder
from tickflow.sources.tables import BARS_LAYOUT, MAX_DAYS_LISTED, TICKS_LAYOUT
from tickflow.sources.warehouse import read_table, run_sql
from tickflow.streaming.ingest import Ingest


@pytest.fixture
def bars(spark):
    return lambda *rows: make_df(spark, schemas.MINUTE_BARS, rows)


def test_unwritten_table_reads_as_empty(warehouse):
    assert not warehouse.bars.exists()
    assert (
        warehouse.bars.read().dtypes
        == make_df(warehouse.spark, BARS_LAYOUT.schema, []).dtypes
    )
    assert to_sorted_rows(warehouse.bars.read()) == []


def test_null_in_required_column_aborts_write(warehouse, bars):
    with pytest.raises(Exception, match="symbol must not be null"):
        warehouse.bars.append(bars(make_bar("A", 0, 1), make_bar(None, 0, 1)))
    assert to_sorted_rows(warehouse.bars.read()) == []


def test_read_returns_latest_upsert_before_and_after_compaction(warehouse, bars):
    table = warehouse.bars
    table.append(bars(make_bar("A", 0, 1), make_bar("A", 1, 1), make_bar("A", -1, 1)))
    table.upsert(bars(make_bar("A", 0, 2), make_bar("B", 0, 2)))
    table.upsert(bars(make_bar("A", 0, 3)))
    expected = [
        make_bar("A", -1, 1),
        make_bar("A", 0, 3),
        make_bar("A", 1, 1),
        make_bar("B", 0, 2),
    ]
    assert (to_sorted_rows(table.read()), table.pending_revisions()) == (expected, 2)
    assert to_sorted_rows(table.read([at(0).date()])) == expected[1:]
    assert to_sorted_rows(table.read([at(-60).date()])) == expected[:1]
    table.compact()
    assert (to_sorted_rows(table.read()), table.pending_revisions()) == (expected, 0)


def test_merging_upserts_rewrites_only_affected_partitions(warehouse, bars):
    table = warehouse.bars
    day_start_minutes = [-2880, -1440, 0]
    table.append(bars(*[make_bar("A", minute, 1) for minute in day_start_minutes]))
    (oldest_file,) = table.read([at(-2880 * 60).date()]).inputFiles()
    for minute in day_start_minutes[1:]:
        table.upsert(bars(make_bar("A", minute, 2)))
        table.fold_changes()
    table.append(bars(make_bar("B", -2880, 3)))

    assert oldest_file in table.read().inputFiles() and table.pending_revisions() == 0
    for path in warehouse.superseded_paths():
        for file in Path(path).rglob("*.parquet"):
            file.write_bytes(b"expired for the test")
    expected = [
        make_bar("A", -2880, 1),
        make_bar("A", -1440, 2),
        make_bar("A", 0, 2),
        make_bar("B", -2880, 3),
    ]
    assert to_sorted_rows(table.read()) == expected
    assert to_sorted_rows(table.read_after(at(-86_401))) == expected[1:3]
    assert (
        sum(
            file.read_bytes().startswith(b"PAR1")
            for file in Path(table.name).rglob("*.parquet")
        )
        == 4
    )


def test_failed_replace_leaves_table_unchanged(warehouse, bars):
    table = warehouse.bars
    table.replace(bars(make_bar("A", 0, 1)))
    files_before = set(Path(table.name).rglob("*.parquet"))
    with pytest.raises(Exception, match="must not be null"):
        table.replace(table.read().withColumn("symbol", nullif("symbol", lit("A"))))
    assert to_sorted_rows(table.read()) == [make_bar("A", 0, 1)]

    table.replace(bars())
    assert to_sorted_rows(table.read()) == []
    assert files_before <= set(Path(table.name).rglob("*.parquet"))


def test_append_ignores_orphan_files_from_crashed_write(warehouse, bars):
    table = warehouse.bars
    table.append(bars(make_bar("A", 0, 1)))
    (file,) = Path(table.name).rglob("*.parquet")
    staging_dir = (
        file.parent.parent
        / "_temporary/0/task_202503130000_0001_m_000000"
        / file.parent.name
    )
    staging_dir.mkdir(parents=True)
    shutil.copy(file, staging_dir / "part-00000-orphan.parquet")

    table.append(bars(make_bar("B", 0, 1)))
    assert to_sorted_rows(table.read()) == [make_bar("A", 0, 1), make_bar("B", 0, 1)]


def test_task_retries_do_not_duplicate_rows(warehouse, bars):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    rows = [make_bar("A", minute, 1) for minute in range(50)]
    warehouse.bars.append(
        bars(*rows).mapInArrow(fail_on_first_attempt, BARS_LAYOUT.schema)
    )
    assert to_sorted_rows(warehouse.bars.read()) == rows


def test_time_based_reads_prune_date_partitions(warehouse, bars):
    table = warehouse.bars
    table.append(
        bars(make_bar("A", -2000, 1), make_bar("A", 0, 1), make_bar("A", 5, 1))
    )
    for file in Path(table.name).rglob("dt=2025-03-11/*.parquet"):
        file.write_bytes(b"ruined for the test")

    assert to_sorted_rows(table.read_after(at(0))) == [make_bar("A", 5, 1)]
    assert to_sorted_rows(
        table.missing(bars(make_bar("A", 0, 9), make_bar("B", 0, 9)))
    ) == [make_bar("B", 0, 9)]


def test_sql_binds_parameters_as_values(spark, warehouse, bars):
    injection_payload = "x' OR '1'='1"
    warehouse.bars.append(bars(make_bar("A", 0, 1), make_bar(injection_payload, 0, 2)))
    statement = "SELECT avg_price FROM minute_bars WHERE symbol = :symbol"
    assert to_sorted_rows(
        run_sql(spark, warehouse.root, statement, {"symbol": injection_payload})
    ) == [(2.0,)]


def test_sql_time_filter_prunes_earlier_partitions(spark, warehouse, bars):
    warehouse.bars.append(
        bars(make_bar("A", -1440, 1), make_bar("A", 0, 2), make_bar("A", 5, 3))
    )
    recent_df = run_sql(
        spark, warehouse.root, "SELECT avg_price FROM minute_bars", after=at(0)
    )
    assert to_sorted_rows(recent_df) == [(3.0,)]
    assert {Path(file).parent.name for file in recent_df.inputFiles()} == {
        "dt=2025-03-13"
    }


def test_rows_are_matched_when_day_count_exceeds_listing_limit(warehouse, bars):
    warehouse.bars.append(
        bars(make_bar("A", -1440, 1), make_bar("A", 1440 * (MAX_DAYS_LISTED + 4), 2))
    )
    multi_day_df = bars(
        *[make_bar("A", 1440 * day, 3) for day in range(MAX_DAYS_LISTED + 5)]
    )
    assert to_sorted_rows(
        warehouse.bars.read_around(multi_day_df).select("avg_price")
    ) == [(2.0,)]
    assert warehouse.bars.missing(multi_day_df).count() == MAX_DAYS_LISTED + 4


def test_read_table_raises_on_missing_data_dir(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path / "absent"), "price_ticks")


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir in file for file in files)


def test_scratch_block_deletes_only_its_own_files(spark):
    existing_df = materialize(spark.range(3))
    with scratch_block(spark):
        files = [
            Path(file.removeprefix("file://"))
            for file in materialize(existing_df).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert existing_df.count() == materialize(existing_df).count() == 3


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=spark_context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


@pytest.fixture
def database(spark):
    """Return a factory for tables in an in-memory Derby database, which is embedded in the JVM and needs no server."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    sql_types = {"symbol": "VARCHAR(400)", "string": "CLOB", "timestamp": "TIMESTAMP"}
    return lambda name, layout: JdbcTable(
        spark, url, name, layout, sql_types=sql_types, connections=2
    )


def test_ingest_creates_and_loads_jdbc_tables_idempotently(warehouse, database):
    append_parquet_file(
        warehouse.log.path,
        schemas.TICK_MESSAGES,
        [make_message(0, "A", 1, -5), make_message(1, "A", 3, 95)],
    )
    tick_table = database("price_ticks", TICKS_LAYOUT)
    bar_table = database("minute_bars", BARS_LAYOUT)
    for checkpoint in ("first", "after_losing_the_first"):
        Ingest(
            warehouse.log.stream(),
            warehouse.checkpoint(checkpoint),
            tick_table,
            bar_table,
        ).run(drain=True)

    assert to_sorted_rows(tick_table.read().select("price", "event_time")) == [
        (1.0, at(-5)),
        (3.0, at(95)),
    ]
    assert to_sorted_rows(tick_table.read_after(at(-5)).select("price")) == [(3.0,)]
    assert to_sorted_rows(bar_table.read()) == [make_bar("A", -1, 1, n_ticks=1)]


def test_jdbc_append_inserts_missing_rows_on_key_conflict(database, bars):
    table = database("minute_bars", BARS_LAYOUT)
    table.append(bars(make_bar("A", 0, 1)))
    table.append(bars(make_bar("A", 0, 1), make_bar("A", 1, 1)))
    assert to_sorted_rows(table.read()) == [make_bar("A", 0, 1), make_bar("A", 1, 1)]


def test_jdbc_read_partitions_are_balanced_despite_outlier_dates(database, bars):
    table = database("minute_bars", BARS_LAYOUT)
    rows = [
        make_bar("A", minute, 1)
        for minute in (-(10**7), *range(0, 18_000, 1000), 10**8)
    ]
    table.append(bars(*rows))

    assert to_sorted_rows(table.read()) == rows
    assert to_sorted_rows(table.read().groupBy(spark_partition_id()).count()) == [
        (0, 10),
        (1, 10),
    ]
    assert to_sorted_rows(
        table.read_after(at(60 * 10_500)).groupBy(spark_partition_id()).count()
    ) == [(0, 4), (1, 4)]
