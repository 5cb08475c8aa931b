"""Helpers for building small test inputs. All symbols, venues and prices in the tests are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickflow import schemas

T0 = datetime(2025, 3, 13, tzinfo=UTC)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``T0``."""
    return T0 + timedelta(seconds=seconds)


def to_epoch_millis(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def make_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_data_dir(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables not in ``tables`` are written empty."""
    for name, schema in schemas.BY_TABLE.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def append_parquet_file(path: str, schema: StructType, rows: Iterable[tuple]) -> None:
    """Add one Parquet file to a directory to simulate an upstream write."""
    directory = Path(path)
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(schema, rows),
        directory / f"landed-{len(list(directory.iterdir()))}.parquet",
    )


def make_tick(
    tick_id: int, symbol: str, price: float, second: float, source: str | None = "venue"
) -> tuple:
    """Build a tick row stored five seconds after its event time."""
    return (
        tick_id,
        symbol,
        float(price),
        source,
        at(second),
        to_epoch_millis(at(second)),
        at(second + 5),
    )


def make_bar(symbol: str, minute: float, price: float, n_ticks: int = 30) -> tuple:
    """Build a one-minute bar row with a constant price."""
    price = float(price)
    return symbol, at(60 * minute), at(60 * minute + 60), price, price, price, n_ticks


def make_raw_message(
    offset: int, value: bytes | None, key: bytes | None = None, partition: int = 0
) -> tuple:
    return partition, offset, key, value, T0


def make_message(
    offset: int, symbol: str, price: float, second: float, source: str = "venue"
) -> tuple:
    """Build a valid tick message in partition 0."""
    fields = {
        "symbol": symbol,
        "price": price,
        "source": source,
        "event_time": at(second).isoformat(),
        "ingest_ts": to_epoch_millis(at(second)),
    }
    return make_raw_message(offset, json.dumps(fields).encode(), symbol.encode())


def make_snapshot(
    snapshot_id: int, second: float, producer_id: int = 1, **prices: str
) -> tuple:
    """Build a snapshot row for a successful poll, with one quote per ``symbol=price`` keyword argument."""
    payload = json.dumps(
        [{"symbol": symbol, "price": price} for symbol, price in prices.items()]
    )
    return snapshot_id, producer_id, at(second), 200, payload


def delete_last_checkpoint_commits(warehouse) -> None:
    """Delete each stream's latest checkpoint commit to simulate a crash after writing its last batch."""
    for commits_dir in Path(warehouse.root).glob("checkpoints/**/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
