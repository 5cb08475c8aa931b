"""Generate a small randomized market data feed with a high proportion of edge cases.

Covers timestamps on or within a microsecond of boundaries, tied prices, id gaps that span slices, and
symbols that are unsafe in file paths. All data, including the malformed messages, is synthetic.
"""

import json
import math
from datetime import timedelta
from itertools import accumulate
from random import Random

from tests.building import EPOCH, at, to_epoch_millis

VALID_SYMBOLS = ["KORVXQD", "ELZNXQD", "AXQD", "BXQD", "AB", "CB", "DC", "XQDE"]
EDGE_CASE_SYMBOLS = [
    *[
        "",
        "007",
        "7",
        " KORVXQD",
        "axqd\t",
        "TAZM/XQD",
        "A=B%20",
        "it's",
        "..",
        "_x",
        "~x",
        "{a,b}*",
    ],
    *["line\n", "__HIVE_DEFAULT_PARTITION__", "L" * 300, "雲石", "ﬁ", "\U0001f537"],
]
SYMBOLS = VALID_SYMBOLS * 8 + EDGE_CASE_SYMBOLS
SOURCES = ["north", "north", "south", "North", "", None]
PRICES = [100.0, 100.0, 101.0, 99.0, 102.0, 98.0, 100.125, 250.0, 0.005] * 3
EDGE_CASE_PRICES = [0.0, -0.0, -3.0, math.nan, math.inf, -math.inf]

MALFORMED_PAYLOADS = [
    *[
        None,
        b"",
        b"ping",
        b"\xff\xfe",
        b"null",
        b"5",
        b"{}",
        b'[{"symbol":"AB"}]',
        b'{"symbol":"AB","pri',
    ],
    b'{"symbol":"A\xff","price":1,"ingest_ts":5}',
    b'{"symbol":"AB","price":1,"ingest_ts":5} and more',
    b'{"symbol":"AB","price":1,"ingest_ts":5}{"symbol":"CB"}',
    b"{'symbol':'AB','price':1,'ingest_ts':5}",
]
EDGE_CASE_FIELDS = {
    "symbol": [None, 7, True, ["a"]],
    "price": [None, "1.5", "NaN", "-Infinity", True, {"price": 1}, 3],
    "source": [5, False],
    "event_time": [
        *[
            None,
            17,
            "soon",
            "2025-03-13T00:00:07",
            "2025-02-30T00:00:07Z",
            "2025-03-13T01:00:07.5+01:00",
        ],
        *[
            "2025-03-13T00:00:07.1234567Z",
            "2025-03-13 00:00:07Z",
            "1969-12-31T23:59:59.9995Z",
        ],
    ],
    "ingest_ts": [
        None,
        "5",
        5.5,
        0,
        -1,
        1741820400,
        253402300800000,
        2**63 - 1,
        2**63,
        2**70,
    ],
    "Symbol": ["AB"],
    'say "hi"': ["", 'a\\"', [1, {"b": None}], {"symbol": "AB"}, None, -1e-9],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name."""
    rng = Random(seed)
    ticks = _generate_ticks(rng)
    return {
        "price_ticks": ticks,
        "lake_ticks": _generate_lake_rows(rng, ticks),
        "tick_messages": (messages := _generate_messages(rng, ticks)),
        "consumer_offsets": _generate_commits(rng, messages),
        "minute_bars": _generate_bars(rng, ticks),
        "quote_snapshots": (snapshots := _generate_snapshots(rng)),
        "dashboard_views": _generate_views(rng),
        "producers": [
            (1, "north", " korvxqd,\tAXQD ,,axqd,7,TAZM/XQD, ab　,NEVER", 15.0),
            (2, None, "BXQD,雲石,KORVXQD", 0.5),
            (3, 'a "quoted" venue', " , ", 2.0),
            (4, "idle", "DC", 2.0),
        ],
        "trading_pairs": [
            *[(f"{base}XQD", base, "XQD") for base in ("KORV", "A", "B", "UNPRICED")],
            *[
                ("AB", "A", "B"),
                ("CB", "C", "B"),
                ("DC", "D", "C"),
                ("XQDE", "XQD", "E"),
            ],
            *[
                ("ELZNXQD", "B", "XQD"),
                ("007", "D", "F"),
                ("7", "F", "F"),
                ("it's", "FAR", "AWAY"),
            ],
        ],
        "symbol_labels": [("KORVXQD", "◆ Korv"), ("", "blank"), ("NEVER", "unused")],
        **_generate_audit_tables(rng, snapshots),
    }


def _generate_audit_tables(
    rng: Random, snapshots: list[tuple]
) -> dict[str, list[tuple]]:
    """Extend ``snapshots`` with many identical quotes, dropping and duplicating some at each pipeline stage."""
    polls, ticks = [], []
    for snapshot_id in _generate_increasing_ids(rng, 60, 1000):
        (producer_id, source), second = rng.choice(
            [(1, "north"), (2, None)]
        ), rng.randint(0, 2)
        prices = rng.choices([1.5, 0.0, -0.0, math.nan, rng.random()], k=3)
        payload = json.dumps(
            [
                {"symbol": "KORVXQD", "price": str(price).replace("nan", "NaN")}
                for price in prices
            ]
        )
        polls.append(
            (
                snapshot_id,
                producer_id,
                at(second + rng.choice([0, 0.000999])),
                200,
                payload,
            )
        )
        ticks += [
            ("KORVXQD", price, source, at(second), to_epoch_millis(at(second)))
            for price in prices
        ]
    message_ticks, stored_ticks, lake_ticks = (
        rng.choices(ticks, k=len(ticks) - 20) for _ in range(3)
    )
    values = [
        json.dumps(dict(symbol=s, price=p, source=src, ingest_ts=ts)).encode()
        for s, p, src, _, ts in message_ticks
    ]
    return {
        "audit_snapshots": snapshots + polls + polls[:5],
        "audit_messages": [
            (0, offset, None, value, at(0))
            for offset, value in enumerate(values + MALFORMED_PAYLOADS)
        ],
        "audit_ticks": [
            (tick_id, *tick, None) for tick_id, tick in enumerate(stored_ticks)
        ],
        "audit_lake": [(*tick, None) for tick in lake_ticks]
        + [("KORVXQD", 1.5, None, None, None, None)],
    }


def _random_boundary_timestamp(rng: Random):
    """Return a random timestamp on or near a time boundary used by the queries."""
    boundary = rng.choice([-7200, -3600, 0, 3600, 5400, 6600, 6900, 7200])
    return at(
        boundary
        + 30 * rng.randint(-12, 12)
        + rng.choice([0, 0, 0, 0.001, -0.001, 1e-6, -1e-6])
    )


def _generate_increasing_ids(rng: Random, count: int, start: int) -> list[int]:
    return list(
        accumulate(
            (rng.choice([1, 1, 1, 2, 40_000]) for _ in range(count)), initial=start
        )
    )


def _generate_ticks(rng: Random) -> list[tuple]:
    quotes = [
        (
            rng.choice(SYMBOLS),
            rng.choice(PRICES + EDGE_CASE_PRICES),
            rng.choice(SOURCES),
            _random_boundary_timestamp(rng),
        )
        for _ in range(1500)
    ]
    quotes += [
        ("AB", 7.0, None, EPOCH + timedelta(seconds=second))
        for second in (-90.5, -1, 0, 1741820)
    ]
    quotes += [("PEG", 1.0, "north", at(second)) for second in range(-600, 600, 20)]
    quotes += [("RISING", 1.0 + step, "north", at(step * 25)) for step in range(20)]
    for source in ("north", None):
        second, price = -3000.0, 5.0
        for _ in range(400):
            second += rng.choices([0, 10, 30, 60, 60.000001], [4, 10, 20, 10, 1])[0]
            price = rng.choices([price, rng.choice([5.0, 6.0, 0.0])], [10, 1])[0]
            quotes.append(
                (
                    "STICKY",
                    rng.choices([price, math.nan], [40, 1])[0],
                    source,
                    at(second),
                )
            )
    quotes += rng.choices(quotes, k=300) + [quotes[0]] * 40
    rng.shuffle(quotes)
    delays = [None, *(timedelta(seconds=seconds) for seconds in (0, 5, 30, 300, -900))]
    return [
        (
            tick_id,
            symbol,
            price,
            source,
            event_time,
            to_epoch_millis(event_time),
            None if delay is None else event_time + delay,
        )
        for tick_id, (symbol, price, source, event_time), delay in zip(
            _generate_increasing_ids(rng, len(quotes), -1_000_000),
            quotes,
            rng.choices(delays, k=len(quotes)),
        )
    ]


def _generate_lake_rows(rng: Random, ticks: list[tuple]) -> list[tuple]:
    rows = [
        ("AB", 1.0, None, None, None, None),
        ("", 1.0, None, None, None, at(0).date()),
    ]
    rows += [
        ("007", 2.0, None, at(-36 * 3600 + offset), None, None) for offset in (0, 1e-6)
    ]
    for _, symbol, price, source, event_time, _, _ in rng.choices(ticks, k=700):
        event_time -= timedelta(days=rng.choice([0, 0, 1]))
        rows.append(
            (
                symbol,
                price,
                source,
                event_time,
                to_epoch_millis(event_time),
                event_time.date(),
            )
        )
    return rows


def _generate_messages(rng: Random, ticks: list[tuple]) -> list[tuple]:
    rows = []
    for partition, first_offset in ((0, 0), (1, 2**31 - 5), (7, 65_530)):
        for offset in _generate_increasing_ids(rng, 600, first_offset):
            _, symbol, price, source, event_time, ingest_ts, _ = rng.choice(ticks)
            fields = dict(
                symbol=symbol,
                price=price,
                source=source,
                event_time=event_time.isoformat(),
                ingest_ts=ingest_ts,
            )
            field_name = rng.choice(list(EDGE_CASE_FIELDS))
            if rng.random() < 0.25:
                fields[field_name] = rng.choice(EDGE_CASE_FIELDS[field_name])
            elif rng.random() < 0.05:
                fields.pop(field_name, None)
            value = json.dumps(fields, ensure_ascii=rng.random() < 0.5).encode()
            rows.append(
                (
                    partition,
                    offset,
                    rng.choice([symbol.encode()] * 9 + [None, b"", b"\xff"]),
                    rng.choice(MALFORMED_PAYLOADS) if rng.random() < 0.05 else value,
                    max(event_time, at(-8000))
                    + timedelta(seconds=rng.choice([0, 0, 0, 30, 90, 1200, -30])),
                )
            )
    return rows + [(9, 3, None, None, at(0))]


def _generate_commits(rng: Random, messages: list[tuple]) -> list[tuple]:
    rows = [
        ("idle", 55, 0, at(0)),
        ("past_end", 0, 2**40, at(0)),
        ("tick_loader", 9, 50, at(0)),
    ]
    for partition, offset, *_ in rng.choices(messages[:1200], k=30):
        rows.append(
            (
                rng.choice(["tick_loader", "Tick_Loader", ""]),
                partition,
                offset,
                at(offset % 3),
            )
        )
    return rows + rows[-3:]


def _generate_bars(rng: Random, ticks: list[tuple]) -> list[tuple]:
    bars = {}
    market_returns = [rng.gauss(0, 1) for _ in range(2300)]
    for symbol_index, symbol in enumerate(VALID_SYMBOLS + EDGE_CASE_SYMBOLS):
        n_minutes = (
            len(market_returns)
            if symbol_index < 2
            else rng.choice([3, 14, 15, 31, 200, 900])
        )
        start_minute = (
            0 if symbol_index < 2 else rng.randint(1320, 1400) - n_minutes // 9
        )
        beta, noise = rng.choice([(1, 0.3), (1, 0.7), (-1, 0.3), (0, 1)])
        volatility = 0 if symbol == "DC" else rng.choice([1e-3, 1e-2])
        price = 10.0 ** rng.randint(-4, 4)
        n_ticks = rng.choice([1, 6, 30, 120])
        for minute in range(
            start_minute, min(start_minute + n_minutes, len(market_returns))
        ):
            price *= math.exp(
                volatility * (beta * market_returns[minute] + noise * rng.gauss(0, 1))
            )
            start_offsets = rng.choices(
                [[0], [], [0, 17.5]], [20, 1, 8 if symbol_index == 2 else 0.2]
            )[0]
            for offset in start_offsets:
                measures = [
                    price,
                    price * (1 - volatility),
                    price * (1 + volatility),
                    n_ticks,
                ]
                if rng.random() < 0.03:
                    measures[rng.randrange(3)] = rng.choice(
                        [None, 2 * price, *EDGE_CASE_PRICES]
                    )
                if rng.random() < 0.02:
                    measures[3] = rng.choice([None, 0, -1])
                bars[symbol, at((minute - 2140) * 60 + offset)] = measures
    for _, symbol, price, _, event_time, _, _ in rng.choices(ticks, k=60):
        bars.setdefault(
            (symbol, event_time.replace(second=0, microsecond=0)),
            [price, price, price, 1],
        )
    durations = rng.choices([60, 120], [99, 1], k=len(bars))
    return [
        (symbol, start, start + timedelta(seconds=duration), *measures)
        for ((symbol, start), measures), duration in zip(bars.items(), durations)
    ]


def _generate_snapshots(rng: Random) -> list[tuple]:
    prices = [
        "1.50",
        " 2 ",
        "3e-2",
        "NaN",
        "-Infinity",
        4,
        0.1,
        math.nan,
        None,
        "",
        "1,204.5",
        "1d",
        True,
    ]
    invalid_elements = [
        None,
        5,
        '{"symbol":"AXQD","price":"1"}',
        [{"symbol": "AXQD"}],
        {},
    ]
    invalid_payloads = [
        None,
        "",
        "null",
        "<html>",
        '{"symbol":"AXQD"}',
        '[{"symbol":"AX',
        "[] []",
    ]
    rows = []
    for snapshot_id in range(300):
        elements = [
            (
                {"symbol": rng.choice([*SYMBOLS, 7, None]), "price": rng.choice(prices)}
                if rng.random() < 0.9
                else rng.choice(invalid_elements)
            )
            for _ in range(rng.randint(0, 6))
        ]
        payload = (
            json.dumps(elements)
            if rng.random() < 0.85
            else rng.choice(invalid_payloads)
        )
        status = rng.choice([200] * 8 + [None, 503])
        rows.append(
            (
                snapshot_id,
                rng.choice([1, 1, 1, 2, 3, 99]),
                _random_boundary_timestamp(rng),
                status,
                payload,
            )
        )
    return rows + rng.choices(rows, k=40)


def _generate_views(rng: Random) -> list[tuple]:
    lookbacks = [1, 1, 2, 8, 9, 10, 10, 17, 60, 65, 600, 0, -5, 2**31 - 1]
    symbols = [*SYMBOLS, *["STICKY"] * 20, "NEVER", None]
    requests = [
        (_random_boundary_timestamp(rng), rng.choice(symbols), rng.choice(lookbacks))
        for _ in range(400)
    ]
    return [
        (view_id, *request)
        for view_id, request in enumerate(requests + rng.choices(requests, k=100))
    ]
