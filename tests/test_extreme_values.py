"""Test that no query fails when its input contains data type boundary values."""

import random
import sys
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from tests.made_up import MARKET_CODES, generate_edge_case_tables, payload, write_tables
from tickplay.queries.catalog import QUERIES
from tickplay.sources.schemas import AMOUNT, DOUBLE, INSTANT, LONG
from tickplay.sources.tables import TABLE_SCHEMAS

EXTREME_VALUES = {
    LONG: [-(2**63), 2**63 - 1, -(2**53), 2**53, -1, 0, 10**15, -(10**14)],
    DOUBLE: [sys.float_info.max, -sys.float_info.max, 5e-324, -0.0],
    AMOUNT: [Decimal(f"{'9' * 20}.{'9' * 18}"), Decimal("1e-18")],
    INSTANT: [datetime(year, 1, 2, tzinfo=UTC) for year in (1, 1969, 9999)],
}
KEY_COLUMNS = {
    "game_plays": "play_id",
    "play_posts": "post_id",
    "ticker_feed": "frame_id",
    "tick_messages": "msg_offset",
    "tick_store": "trade_timestamp",
    "market_feed": "fetch_id",
}


def make_extreme_rows(rng, table, rows):
    """Yield copies of randomly sampled `rows` with new, extreme keys and random boundary values."""
    for key in [
        *EXTREME_VALUES[LONG][:4],
        *EXTREME_VALUES[LONG][6:],
        *range(10**9, 10**9 + 30),
    ]:
        row = dict(rng.choice(rows))
        for field in TABLE_SCHEMAS[table]:
            if field.dataType in EXTREME_VALUES and rng.random() < 0.4:
                row[field.name.lower()] = rng.choice(EXTREME_VALUES[field.dataType])
        yield row | {KEY_COLUMNS[table]: key} | (
            {"code": MARKET_CODES[0]} if "code" in row else {}
        )


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, side_by_side):
    rng, tables = random.Random(3), generate_edge_case_tables()
    extreme_rows = {
        table: list(make_extreme_rows(rng, table, tables[table]))
        for table in KEY_COLUMNS
    }
    extreme_rows["tick_store"] += [
        row | {"code": "BTC-ETH"} for row in extreme_rows["tick_store"]
    ]
    for row, tick in zip(extreme_rows["tick_messages"], extreme_rows["tick_store"]):
        row["payload"] = payload(tick)
    tables = {
        table: rows + extreme_rows.get(table, []) for table, rows in tables.items()
    }
    input_dir = str(write_tables(tmp_path_factory.mktemp("extreme"), tables))

    def run_query(name):
        QUERIES[name](spark, input_dir).write.format("noop").mode("append").save()

    return side_by_side(run_query)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_extreme_values(results, name):
    results[name].result()
