"""Synthetic test data. All names, prices and deliberately malformed payloads are fictional."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tickplay.sources.tables import TABLE_SCHEMAS

START = datetime(2025, 3, 12, tzinfo=UTC)
START_MS = int(START.timestamp()) * 1000
NAN, INF = math.nan, math.inf

MARKET_CODES = ["KRW-BTC", "KRW-ETH", "KRW-XRP", "KRW-A-B", "BTC-ETH", "ETH-A-B"]
MARKET_CODES += ["krw-btc", "KRW-BTC ", "X"]
USERNAMES = ["", " ", "ann", "Ann", "ann ", "é", "é", "😀", "￮", 'a"b\n', None]
EDGE_CASE_COINS = [
    None,
    "",
    "[]",
    "null",
    '"KRW-BTC"',
    '["KRW-BTC',
    "[1,2]",
    '[null,"X",null]',
    "{}",
]
EDGE_CASE_COINS += [
    '["😀","￮",""]',
    '[["X"],{"a":true},false]',
    '[\n "KRW-ETH",\n "KRW-ETH"\n]',
]
EDGE_CASE_SELLS = [
    None,
    "",
    "{}",
    "null",
    "undefined",
    '{"time":5,"coin":"KR',
    '[{"coin":"X","time":1}]',
]
EDGE_CASE_SELLS += [
    '{"coin":"X"}',
    '{"time":7}',
    '{"Coin":"X","time":3}',
    '{"coin":7,"time":-2}',
]
EDGE_CASE_SELLS += [
    f'{{"coin":"Y","time":{time}}}' for time in ('"5"', "5.0", "99999999999", "null")
]
EDGE_CASE_SELLS += [
    f'{{"coin":"X","time":{time}}}' for time in (2**31 - 1, -(2**31), 70000, 61)
]


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(**offset)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with nulls."""
    fields = [
        field.with_name(field.name.lower())
        for field in to_arrow_schema(TABLE_SCHEMAS[table_name])
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def append_parquet_file(directory: Path, table_name: str, rows: list[dict]) -> None:
    """Write the rows to a new Parquet file in the directory."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        directory / f"{len(list(directory.iterdir())):03}.parquet",
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> Path:
    """Write each table to the data directory as two Parquet files."""
    for table_name in TABLE_SCHEMAS:
        for part in (0, 1):
            append_parquet_file(
                data_dir / f"{table_name}.parquet",
                table_name,
                tables.get(table_name, [])[part::2],
            )
    return data_dir


def plays(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a `game_plays` DataFrame, defaulting to IDs from 0 and a `received_at` of `START`."""
    rows_with_defaults = [
        {"play_id": play_id, "received_at": START, **row}
        for play_id, row in enumerate(rows)
    ]
    return make_df(spark, "game_plays", rows_with_defaults)


def make_tick(code: str, trade_timestamp: int, price: float | str, **overrides) -> dict:
    """Build a `tick_store` row."""
    decimal_price = Decimal(str(price))
    return {
        "code": code,
        "trade_timestamp": trade_timestamp,
        "timestamp": trade_timestamp,
        "high_price": decimal_price,
        "low_price": decimal_price,
        "trade_price": decimal_price,
        "change": "EVEN",
        "change_price": Decimal(0),
        "change_rate": Decimal(0),
    } | overrides


def payload(row: dict, **raw_overrides: str | None) -> str:
    """Serialize a tick as JSON. `raw_overrides` sets a field's raw JSON text, or omits it if None."""
    serialized = {
        name: str(v) if isinstance(v, Decimal) else json.dumps(v)
        for name, v in row.items()
    }
    fields = [
        f'"{name}": {text}'
        for name, text in (serialized | raw_overrides).items()
        if text is not None
    ]
    return "{" + ", ".join(fields) + "}"


def message(
    offset: int, text: str | None, partition: int = 0, **time_offset: float
) -> dict:
    """Build a `tick_messages` row logged `time_offset` (default: `offset` seconds) after `START`."""
    logged_at = at(**(time_offset or {"seconds": offset}))
    return dict(
        partition_id=partition, msg_offset=offset, logged_at=logged_at, payload=text
    )


def to_parquet_bytes(**columns: list | pa.Array) -> bytes:
    """Serialize the given columns as an in-memory Parquet file."""
    stream = pa.BufferOutputStream()
    pq.write_table(pa.table(columns), stream)
    return stream.getvalue().to_pybytes()


def make_landing_files() -> dict[str, bytes]:
    """Build landing files keyed by path: valid ones under ok/, the rest grouped by error type."""
    valid_bytes = to_parquet_bytes(
        userName=["ann", "ann"], remainingTime_1=[7, 2**31], balance=[1.5, None]
    )
    return {
        "ok/usual.parquet": valid_bytes,
        "ok/deep/er/copy of it+%41.bin": valid_bytes,
        "ok/hour=07/drifted.parquet": to_parquet_bytes(
            extra=[{"a": 1}], LEVERAGE=pa.array([25], pa.int32()), username=["bob"]
        ),
        "ok/no-rows.parquet": to_parquet_bytes(coins=pa.array([], pa.string())),
        "wrong_type/text.parquet": to_parquet_bytes(userName=["eve"], leverage=["25"]),
        "wrong_type/float.parquet": to_parquet_bytes(
            balance=pa.array([1.5], pa.float32())
        ),
        "unreadable/cut-off.parquet": valid_bytes[:-9],
        "unreadable/damaged-page.parquet": valid_bytes[:4]
        + b"\xff" * 200
        + valid_bytes[204:],
        "unreadable/empty.parquet": b"",
        "unreadable/empty.done": b"",
        "unreadable/plays.json": b'{"userName": "eve"}',
    }


def write_folder(directory: Path, files: dict[str, bytes]) -> str:
    """Write each file to its relative path under the directory and return the directory path."""
    for path, content in files.items():
        (directory / path).parent.mkdir(parents=True, exist_ok=True)
        (directory / path).write_bytes(content)
    return str(directory)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate shuffled rows for every table, with frequent ties in timestamps and values."""
    rng = random.Random(seed)
    store_ticks = _random_store_ticks(rng)
    tables = {
        "game_plays": _add_duplicates(
            rng, [{"play_id": n, **_random_play(rng)} for n in range(600)]
        ),
        "play_posts": _add_duplicates(
            rng, [_random_post(rng, post_id) for post_id in range(300)]
        ),
        "ticker_feed": [_random_ticker_frame(rng, frame_id) for frame_id in range(500)],
        "tick_messages": _add_duplicates(rng, _random_messages(rng, store_ticks)),
        "tick_store": store_ticks,
        "landing_files": [
            {
                "file_path": path,
                "modified_at": _random_timestamp(rng),
                "file_bytes": content,
            }
            for path, content in make_landing_files().items()
        ],
        "market_feed": [_random_fetch(rng, fetch_id) for fetch_id in range(60)],
        "market_codes": [
            _random_market(rng, code) for code in [*MARKET_CODES[:4], "KRW-GONE", "1"]
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 2)


def _random_seconds(rng: random.Random) -> int:
    """Return a random offset in whole seconds near a day, hour or half-hour boundary."""
    half_hour = rng.choice([0, 1, 2, 3, 5, 47, 48, 49, 95, 96, 97, 98, 100, 192])
    return half_hour * 1800 + rng.choice(
        [0, 0, 0, -60, 60, -30, 30, 1, -1, 120, -840, 900]
    )


def _random_timestamp(rng: random.Random) -> datetime:
    return at(
        seconds=_random_seconds(rng),
        microseconds=rng.choice([0, 0, 0, 1, -1, 1000, 1500]),
    )


def _random_epoch_ms(rng: random.Random) -> int:
    return START_MS + _random_seconds(rng) * 1000 + rng.choice([0, 0, 1, -1])


def _random_market_code(rng: random.Random) -> str:
    return rng.choice(MARKET_CODES[:1] * 4 + MARKET_CODES)


def _to_json_random_spacing(rng: random.Random, value: list | dict) -> str:
    """Serialize a value as JSON, randomly choosing compact or spaced separators."""
    return json.dumps(value, separators=rng.choice([(",", ":"), (", ", ": ")]))


def _random_play(rng: random.Random) -> dict:
    coins = [_random_market_code(rng) for _ in range(rng.choice([1, 2, 3, 3, 5]))]
    typical_balances = [1e6] * 6 + [
        rng.randrange(900, 1100) * 1000.0,
        rng.uniform(0, 2e6),
    ] * 12
    row = {
        "received_at": _random_timestamp(rng),
        "username": rng.choice(
            ["guest", rng.choice(USERNAMES), f"p{rng.randrange(150)}"]
        ),
        "coins": rng.choice(
            [_to_json_random_spacing(rng, coins)] * 3 + [rng.choice(EDGE_CASE_COINS)]
        ),
        "leverage": rng.choice([1, 1, 1, 25, 25, 100, 100, 0, -3, None]),
        "airecommend_1": rng.choice([True, False, None]),
        "airecommend_2": rng.choice([True, False, False, None]),
    }
    edge_case_balances = {0: [NAN], -3: [INF, -INF]}.get(
        row["leverage"], [None, -5.5, 0.0]
    )
    row["balance"] = rng.choice(typical_balances + edge_case_balances * 2)
    for slot in (1, 2, 3):
        sell = {
            "coin": rng.choice([*coins, "X"]),
            "time": rng.choice([0, 1, 30, 59, 60]),
        }
        sell_json = _to_json_random_spacing(rng, sell)
        row[f"userselltime_{slot}"] = rng.choice(
            [sell_json, sell_json, rng.choice(EDGE_CASE_SELLS)]
        )
        row[f"remainingtime_{slot}"] = rng.choice(
            [*range(16), -1, 2**31 - 1, 2**31, None, None]
        )
    return row


def _random_post(rng: random.Random, post_id: int) -> dict:
    play = _random_play(rng)
    fields = {
        name: play[name.lower()] for name in TABLE_SCHEMAS["game_plays"].names[2:]
    }
    if fields["balance"] is None or not math.isfinite(fields["balance"]):
        fields["balance"] = rng.choice([None, "NaN", "12", 12])
    if rng.random() < 0.5:
        fields["coins"] = [
            _random_market_code(rng),
            rng.choice([_random_market_code(rng), "😀\\", "한", None, 7]),
        ]
        fields["userSellTime_1"] = {"time": 9, "coin": _random_market_code(rng)}
    fields[rng.choice([*fields, "Leverage", "extra"])] = rng.choice(
        [None, "5", 5, 5.5, True, {}]
    )
    body = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
    body = rng.choice(
        [body] * 30 + [None, "", "{}", "null", body[:-1], f"[{body}]", f"{body}}}"]
    )
    return {"post_id": post_id, "received_at": play["received_at"], "body": body}


def _random_ticker_frame(rng: random.Random, frame_id: int) -> dict:
    edge_case_values = [
        None,
        0.0,
        -1.0,
        NAN,
        INF,
        0.1,
        1e-7,
        5e-19,
        2.82879384806159e17,
        2e23,
    ]
    row = {
        "frame_id": frame_id,
        "received_at": _random_timestamp(rng),
        "code": rng.choice([_random_market_code(rng)] * 9 + [None, '["q"]\\']),
        "change": rng.choice(["RISE", "FALL", None]),
        "ask_bid": rng.choice(["ASK", "BID", "bid", None]),
        "trade_timestamp": rng.choice([_random_epoch_ms(rng)] * 19 + [None]),
        "timestamp": rng.choice([_random_epoch_ms(rng)] * 19 + [None]),
        "stream_type": rng.choice(["REALTIME"] * 8 + ["SNAPSHOT", None]),
    }
    for name in TABLE_SCHEMAS["ticker_feed"].names:
        row.setdefault(
            name,
            rng.choice(
                [100.0, 102.0, 98.0, 101.0] * 3 + [rng.choice(edge_case_values)]
            ),
        )
    return row


def _random_store_ticks(rng: random.Random) -> list[dict]:
    """Generate dense ticks for all markets, plus 60 hourly ticks each for C-1, C-2 and C-3.

    C-1 and C-3 are independent random walks and C-2 is their sum, so it correlates with both.
    """
    rows = {}
    for _ in range(900):
        code = _random_market_code(rng)
        trade_timestamp = _random_epoch_ms(rng)
        scale = Decimal("1e-12") if code == "BTC-ETH" else Decimal(1)
        price = 5 if code == "X" else rng.choice([0, -1, *range(90, 110)])
        rate = Decimal(rng.randrange(100)) / 1000
        change = rng.choice(["RISE", "FALL", None])
        rows[code, trade_timestamp] = make_tick(
            code, trade_timestamp, price * scale, change=change, change_rate=rate
        )
    levels = [1000, 1000]
    for hour in range(-62, -2):
        levels = [level + rng.randrange(-20, 21) for level in levels]
        for code, price in (
            ("C-3", levels[0]),
            ("C-1", levels[1]),
            ("C-2", sum(levels)),
        ):
            rows[code, hour] = make_tick(code, START_MS + hour * 3_600_000, price)
    return list(rows.values())


def _random_messages(rng: random.Random, store_ticks: list[dict]) -> list[dict]:
    ticks = rng.sample(store_ticks, 80) + [
        make_tick(_random_market_code(rng), _random_epoch_ms(rng) + 7, 3)
        for _ in range(60)
    ]
    edge_case_values = [
        None,
        "null",
        '""',
        '"n/a"',
        '"1,5"',
        "true",
        "[1]",
        "1e30",
        '"2.5e1"',
        "7",
    ]
    rows = []
    for offset in rng.sample(range(-70, 400), 420):
        row = rng.choice([ticks[0], rng.choice(ticks), rng.choice(ticks)])
        trade_timestamp = row["trade_timestamp"]
        raw_overrides = rng.choice(
            [{}] * 4
            + [
                {
                    "trade_price": rng.choice(
                        ["0", "1.5e2", '"7.25"', "0.1234567890123456785"]
                    )
                }
            ]
            * 2
            + [
                {
                    "trade_timestamp": rng.choice(
                        [
                            f'"{trade_timestamp}"',
                            f"{trade_timestamp}.9",
                            "9223372036854775808",
                        ]
                    )
                }
            ]
            + [
                {
                    rng.choice(
                        [name for name in row if name != "trade_timestamp"]
                    ): rng.choice(edge_case_values)
                }
            ]
        )
        text = payload(row, **raw_overrides)
        text = rng.choice(
            [text] * 40 + [None, "", "{}", text[:-1], f"[{text}]", f"{text} x"]
        )
        partition = rng.choice([0] * 8 + [1, 2])
        rows.append(
            message(offset, text, partition) | {"logged_at": _random_timestamp(rng)}
        )
    return rows


def _random_fetch(rng: random.Random, fetch_id: int) -> dict:
    def make_market_entry(code: str) -> dict:
        flag = rng.choice([False] * 6 + [True, True, None, "true", 1])
        caution = rng.choice(
            [{"PRICE_FLUCTUATIONS": flag}, {"price_fluctuations": True}, None, 3]
        )
        event = rng.choice(
            [{"warning": flag, "caution": caution}] * 6 + [{}, None, "none", []]
        )
        name = rng.choice(["Coin"] * 12 + ["coin", None])
        return {
            "market": code,
            "korean_name": "코인",
            "english_name": name,
            "market_event": event,
        }

    entries = [make_market_entry(rng.choice(MARKET_CODES[:6])) for _ in range(7)]
    invalid_entries = [None, 5, {"market": "X"}]
    invalid_entries += [
        make_market_entry("X") | {name: 1} for name in ("market", "korean_name")
    ]
    valid_body = json.dumps(entries)
    invalid_bodies = [
        None,
        "[]",
        '{"error":1}',
        valid_body[:-1],
        json.dumps([*entries, rng.choice(invalid_entries)]),
    ]
    body = rng.choice([valid_body] * 12 + invalid_bodies + invalid_bodies[-1:] * 3)
    return {"fetch_id": fetch_id, "fetched_at": _random_timestamp(rng), "body": body}


def _random_market(rng: random.Random, code: str) -> dict:
    flags = {
        name: rng.choice([False, False, True, None])
        for name in TABLE_SCHEMAS["market_codes"].names
    }
    return flags | {
        "market": code,
        "korean_name": "코인",
        "english_name": rng.choice(["Coin", None]),
    }
