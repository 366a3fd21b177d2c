"""Test JSON parsing of messages, posts and market lists with synthetic, often malformed input."""

import json
import math
import random
import struct
from decimal import Decimal

from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, run_sql_as_dicts
from tests.made_up import START, make_df, message, payload, make_tick
from tickplay.functions.json_text import parse_strict
from tickplay.plans import markets
from tickplay.plans.plays import coin_list, sell
from tickplay.plans.posts import decode_posts
from tickplay.plans.ticks import decode_messages, encode_frames, filter_markets
from tickplay.queries.ticks import tick_encode
from tickplay.sources.message_log import KafkaLog, from_kafka_records, to_kafka_records
from tickplay.sources.schemas import TICKER_SCHEMA

TOO_LARGE_TO_STORE = 1e20


def assert_decoded(spark, column, cases):
    """Assert that each payload yields the expected `column` value or rejection reason."""
    rows = [message(offset, text) for offset, text in enumerate(cases)]
    decoded_df = decode_messages(make_df(spark, "tick_messages", rows)).orderBy(
        "msg_offset"
    )
    assert (
        dict(zip(cases, (row.reason or row[column] for row in decoded_df.collect())))
        == cases
    )


def assert_field_decoded(spark, field, cases):
    payload_cases = {
        payload(make_tick("A", 1, 1), **{field: text}): value
        for text, value in cases.items()
    }
    assert_decoded(spark, field, payload_cases)


def test_amounts_preserve_decimal_precision(spark):
    valid = {
        "0.1": "0.1",
        "1e-7": "0.0000001",
        '"2.5E+3"': "2500",
        "-3": "-3",
        "12345678901234567890.123456789012345678": "12345678901234567890.123456789012345678",
        "0.0000000000000000005": "0.000000000000000001",
        "0.00000000000000000049": "0",
        "1e-10000": "0",
        "0e999999999999": "0",
        '"1e-999999999"': "0",
        r'"\u0031.5"': "1.5",
        "1" + "0" * 1200 + "e-1200": "1",
        "0.1" + "9" * 60: "0.2",
    }
    invalid = [
        None,
        "null",
        "true",
        '""',
        '"NaN"',
        '"1,5"',
        '"15,"',
        "[1]",
        "1e20",
        "1e999999999",
    ]
    invalid += [
        r'"1\u002c5"',
        '"1e999999999"',
        '"1d"',
        '" 1"',
        "99999999999999999999." + "9" * 19,
    ]
    cases = {text: Decimal(value) for text, value in valid.items()}
    for field in ("trade_price", "change_rate"):
        assert_field_decoded(spark, field, cases | dict.fromkeys(invalid, field))


def test_timestamps_are_truncated_toward_zero(spark):
    cases = {
        "1.9": 1,
        "-1.9": -1,
        "1.7e12": 17 * 10**11,
        '"17"': 17,
        str(2**63 - 1): 2**63 - 1,
    }
    nines = "9" * 40
    cases |= {
        f"1.{nines}": 1,
        f"-0.{nines}": 0,
        f"1{nines}e-40": 1,
        f'"-2.{nines}"': -2,
    }
    cases |= {
        "1.99999999999999999999": 1,
        f"{2**63 - 1}.{nines}": 2**63 - 1,
        "1e-10000": 0,
    }
    invalid = [str(2**63), '"1,700"', '"soon"', "1e10000", f'"1.{nines}.5"']
    assert_field_decoded(
        spark, "timestamp", cases | dict.fromkeys(invalid, "timestamp")
    )


def test_string_fields_require_json_strings(spark):
    strings = {'"KRW-BTC "': "KRW-BTC ", '"krw"': "krw", '"7"': "7", '"true"': "true"}
    non_strings = [None, "7", "true", "[]", '{"A": 1}']
    assert_field_decoded(
        spark, "code", strings | dict.fromkeys([*non_strings, '""', "null"], "code")
    )
    change_cases = {'""': "", "null": None} | dict.fromkeys(non_strings, "change")
    assert_field_decoded(spark, "change", strings | change_cases)


def test_rejection_reason_is_first_validation_failure(spark):
    valid = payload(make_tick("A", 1, 1))
    malformed = [
        None,
        "",
        " ",
        "null",
        "7",
        f"[{valid}]",
        valid[:-1],
        f"{valid} x",
        f"{valid}{valid}",
    ]
    malformed += [
        valid.replace('"', "'"),
        f"{valid}}}]",
        f'{valid},"x":1',
        f'{valid}}},{{"value":{valid}',
    ]
    malformed += [
        f'{valid}],"x":[0',
        f'1],"values":[{valid}',
        f'{valid}],"end_of_text":true}} x',
    ]
    malformed += [
        payload(make_tick("7", 1, 1), change_rate=text)
        for text in ("01", "1.", "1 2", "1,2:3")
    ]
    cases = dict.fromkeys(malformed, "not_an_object") | {
        f" {valid}\n": "A",
        "{}": "code",
        valid.replace('"code"', '"Code"'): "code",
        payload(make_tick("A", 1, 1), change_rate=None, low_price="null"): "low_price",
    }
    assert_decoded(spark, "code", cases)


def test_encoded_frames_round_trip(spark, data_dir):
    def nullify_non_finite(value):
        return None if isinstance(value, float) and not math.isfinite(value) else value

    frames = run_sql_as_dicts(data_dir, "SELECT * FROM ticker_feed")
    messages = tick_encode(spark, str(data_dir)).collect()
    assert all(row.message_key is None for row in messages)
    assert {row.frame_id: json.loads(row.payload) for row in messages} == {
        row["frame_id"]: {
            name: nullify_non_finite(row[name]) for name in TICKER_SCHEMA.names
        }
        for row in frames
    }


def test_prices_are_serialized_in_shortest_round_trip_form(spark):
    rng = random.Random(1)
    bit_patterns = (rng.randrange(0x3C30 << 48, 0x4500 << 48) for _ in range(3000))
    prices = [0.1, 2e23, 2.82879384806159e17, 1e19]
    prices += [struct.unpack("d", struct.pack("Q", bits))[0] for bits in bit_patterns]
    rows = [
        {"frame_id": frame_id, "trade_price": price}
        for frame_id, price in enumerate(prices)
    ]
    for row in encode_frames(make_df(spark, "ticker_feed", rows)).collect():
        encoded_price = json.loads(row.payload, parse_float=Decimal)["trade_price"]
        price = prices[row.frame_id]
        assert float(encoded_price) == price
        assert encoded_price == Decimal(repr(price)) or price > TOO_LARGE_TO_STORE


def test_filter_markets_accepts_list_or_dataframe(spark):
    ticks_df = make_df(
        spark, "tick_store", [make_tick(code, 1, 1) for code in ("A", "a", "A ", "B")]
    )
    allowlist_df = make_df(
        spark, "market_codes", [{"market": "A"}, {"market": "A"}, {"market": "C"}]
    )
    assert_rows_equal(filter_markets(ticks_df, ["A", "C"]).select("code"), [("A",)])
    assert_rows_equal(filter_markets(ticks_df, allowlist_df).select("code"), [("A",)])


def test_kafka_records_have_null_key_and_utf8_json_value(spark):
    encoded_df = encode_frames(make_df(spark, "ticker_feed", [{"code": "코인"}]))
    records_df = to_kafka_records(encoded_df)
    key, value = records_df.first()
    assert key is None and json.loads(value.decode())["code"] == "코인"
    consumed_df = records_df.withColumns(
        {"partition": F.lit(3), "offset": F.lit(9), "timestamp": F.lit(START)}
    )
    assert_rows_equal(from_kafka_records(consumed_df), [(3, 9, START, value.decode())])


def test_kafka_consumers_subscribe_or_are_assigned_partitions():
    assert KafkaLog("broker:9092", "ticks").consumer_options(25) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "ticks",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "25",
    }
    log = KafkaLog(
        "broker:9092", "ticks", [0, 1], options={"startingOffsets": "earliest"}
    )
    assert log.consumer_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "assign": '{"ticks": [0, 1]}',
        "startingOffsets": "earliest",
    }
    assert (
        log.producer_options().items()
        >= {"topic": "ticks", "kafka.acks": "all"}.items()
    )


def assert_post_decoded(spark, field, cases):
    bodies = [f'{{"{field}": {text}, "remainingTime_3": 3}}' for text in cases]
    rows = [{"post_id": post_id, "body": body} for post_id, body in enumerate(bodies)]
    decoded_rows = (
        decode_posts(make_df(spark, "play_posts", rows)).orderBy("post_id").collect()
    )
    assert dict(zip(cases, (row[field.lower()] for row in decoded_rows))) == cases
    assert all(row.remainingtime_3 == 3 for row in decoded_rows)


def test_string_columns_decode_to_string_or_compact_json(spark):
    cases = {
        r'"[\"A\", \"B\"]"': '["A", "B"]',
        '[ "A", null, 7 ]': '["A",null,7]',
        r'{"z": true, "a": "한😀\\uD"}': r'{"z":true,"a":"한😀\\uD"}',
        r'"\\uD83D"': r"\uD83D",
        "null": None,
    }
    assert_post_decoded(spark, "coins", cases)


def test_non_string_columns_are_null_on_type_mismatch(spark):
    wrong_types = dict.fromkeys(['"5"', '""', '"true"', '"NaN"', "[1]", "{}", "null"])
    invalid_longs = dict.fromkeys(["5.0", "5e0", str(2**63), "true"])
    assert_post_decoded(
        spark, "leverage", {"5": 5, "-0": 0} | wrong_types | invalid_longs
    )
    assert_post_decoded(spark, "aiRecommend_1", {"true": True, "1": None} | wrong_types)
    assert_post_decoded(
        spark, "balance", {"5": 5.0, "2.5e3": 2500.0, "true": None} | wrong_types
    )


def mutate_text(text, count=4000):
    """Yield copies of `text` with at most one character inserted, replaced or removed."""
    rng = random.Random(2)
    for _ in range(count):
        index = rng.randrange(len(text) + 1)
        replacement = rng.choice(["", *'"\\,:[]{} \n0-_aé'])
        yield text[:index] + replacement + text[index + rng.randrange(2) :]


def loaded(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


def test_fuzzed_posts_are_accepted_iff_well_formed(spark):
    play = {
        "userName": "a",
        "coins": ["A", None],
        "leverage": 10,
        "x": [{}],
        "aiRecommend_1": True,
    }
    bodies = list(
        mutate_text(json.dumps(play | {"userSellTime_1": {"coin": "A", "time": 1.5}}))
    )
    bodies += ['{"userName":"a"}],"x":[0', '{"x":[{}],"userName":"a"}']
    rows = [{"post_id": post_id, "body": body} for post_id, body in enumerate(bodies)]
    valid_rows = (
        decode_posts(make_df(spark, "play_posts", rows))
        .filter("reason IS NULL")
        .collect()
    )
    assert {bodies[row.post_id] for row in valid_rows} == set(filter(loaded, bodies))


def test_fast_path_parsing_matches_strict_parser(spark):
    rows = list(
        zip(mutate_text('["A-1","B"]'), mutate_text('{"coin":"A-1","time":10}'))
    )
    df = spark.createDataFrame(rows, "coins string, sell string")
    coins_match = coin_list().eqNullSafe(parse_strict("coins", "array<string>"))
    sell_matches = sell("sell").eqNullSafe(
        parse_strict("sell", "struct<coin: string, time: int>")
    )
    assert df.filter(~coins_match | ~sell_matches).collect() == []


def listed(**overrides):
    return {"market": "A", "korean_name": None, "english_name": "Coin"} | overrides


def fetches(spark, bodies):
    rows = [
        {"fetch_id": n, "fetched_at": START, "body": body}
        for n, body in enumerate(bodies)
    ]
    return make_df(spark, "market_feed", rows)


def test_missing_flag_is_false_and_invalid_flag_is_null(spark):
    cases = [
        ({"warning": True, "caution": {"PRICE_FLUCTUATIONS": True}}, True, True),
        ({"warning": None, "caution": {"PRICE_FLUCTUATIONS": "true"}}, None, None),
        ({"warning": 1, "caution": {"price_fluctuations": True}}, None, False),
        ({"caution": [True], "warning": True}, True, False),
        ({"caution": None}, False, False),
        (None, False, False),
        ("warning", False, False),
    ]
    body = json.dumps([*(listed(market_event=event) for event, *_ in cases), listed()])
    expected_flags = [flags for _, *flags in cases] + [[False, False]]
    flattened_df = markets.flatten(fetches(spark, [body]))
    assert_rows_equal(
        flattened_df.select("position", "market_warning", "price_fluctuations"),
        [(position, *flags) for position, flags in enumerate(expected_flags, 1)],
    )


def test_fetch_validation_is_all_or_nothing(spark):
    reasons = {
        json.dumps([listed()]): None,
        "[]": None,
        json.dumps([listed(), listed(market=7)]): "element 2 lacks market",
        json.dumps([listed(), None]): "element 2 lacks market",
        json.dumps(
            [{"market": "A", "korean_name": "코인"}]
        ): "element 1 lacks english_name",
        json.dumps(listed()): "not an array of objects",
        json.dumps([listed()])[:-1]: "not an array of objects",
        None: "not an array of objects",
    }
    validated_df = markets.validate_fetches(fetches(spark, reasons))
    assert_rows_equal(validated_df.select("body", "reason"), list(reasons.items()))
    assert_rows_equal(
        markets.flatten(fetches(spark, reasons)).select("fetch_id"), [(0,)]
    )


def test_fuzzed_fetches_are_accepted_iff_well_formed(spark):
    def is_valid(body):
        return loaded(body) and all(
            listed().keys() <= market.keys() for market in loaded(body)
        )

    event = {"warning": True, "caution": {"PRICE_FLUCTUATIONS": False, "other": [1]}}
    bodies = list(mutate_text(json.dumps([listed(market_event=event)] * 2)))
    valid_rows = markets.flatten(fetches(spark, bodies)).select("fetch_id").collect()
    assert {bodies[row.fetch_id] for row in valid_rows} == set(filter(is_valid, bodies))
