"""Test the report's aggregation rules on hand-written plays, and its published output files."""

import json

import pytest

from tests.comparing import assert_rows_equal, read_folder_contents
from tests.made_up import NAN, make_landing_files, to_parquet_bytes, plays, write_folder
from tickplay.folders import Folder
from tickplay.jobs.report import publish_report, read_skipped_files
from tickplay.plans.plays import top_plays
from tickplay.plans.report import SNAPSHOTS, finalize_aggregates, tally


def snapshot(df, name):
    return finalize_aggregates(tally(df, [SNAPSHOTS[name]]), [SNAPSHOTS[name]]).drop(
        "snapshot"
    )


def make_plays_with_values(spark, column, *values):
    return plays(spark, *({column: value} for value in values))


def lines(folder):
    return {
        name: sorted(content.decode().splitlines())
        for name, content in read_folder_contents(folder).items()
    }


def test_coin_ratio_is_relative_to_total_selections(spark):
    # The last four values are intentionally not valid JSON arrays.
    raw_coins = ['["A","A"]', '["A",null]', "[1]", "[]", None, '["A"', '"A"', ""]
    ratios_df = snapshot(
        make_plays_with_values(spark, "coins", *raw_coins), "coin_ratio"
    )
    assert_rows_equal(ratios_df, [("A", 3, 60.0), (None, 1, 20.0), ("1", 1, 20.0)])


def test_only_top_decile_coin_ratios_are_rounded(spark):
    df = plays(spark, {"coins": json.dumps(["A"] + ["B"] * 31), "balance": 1.0})
    assert_rows_equal(snapshot(df, "coin_ratio"), [("A", 1, 3.125), ("B", 31, 96.875)])
    assert_rows_equal(
        snapshot(df, "top_10_percent_coin_ratio"), [("A", 1, 3.13), ("B", 31, 96.88)]
    )


def test_sells_without_coin_count_in_slot_averages_but_not_coin_averages(spark):
    df = plays(
        spark,
        {
            "userselltime_1": '{"coin":"A","time":10}',
            "userselltime_2": '{"coin":"A","time":-4}',
        },
        {"userselltime_1": '{"time":20}', "userselltime_2": '{"coin":"B","time":"5"}'},
        {
            "userselltime_1": '{"Coin":"C","time":60}',
            "userselltime_3": '{"coin":"B","time":5.0}',
        },
    )
    assert_rows_equal(snapshot(df, "sell_time_avg"), [(30.0, -4.0, None)])
    assert_rows_equal(snapshot(df, "coin_avg_sell_time"), [("A", 3.0), ("B", None)])


def test_only_third_page_time_is_64_bit(spark):
    columns = ("remainingtime_1", "remainingtime_2", "remainingtime_3")
    df = plays(spark, dict.fromkeys(columns, 2**32), dict.fromkeys(columns, -2))
    assert_rows_equal(snapshot(df, "page_time_avg"), [(-2.0, -2.0, 2.0**31 - 1)])


def test_null_keys_form_their_own_group(spark):
    ratios_df = snapshot(
        make_plays_with_values(spark, "leverage", 5, None, None, None), "leverage_ratio"
    )
    assert_rows_equal(ratios_df, [(5, 1, 25.0), (None, 3, 75.0)])


@pytest.mark.parametrize(
    "balances, top",
    [
        ([*map(float, range(1, 11))], [9.0, 10.0]),
        ([*map(float, range(1, 12))], [10.0, 11.0]),
        ([1.0, 2.0, 2.0, 2.0, None], [2.0, 2.0, 2.0]),
        ([1.0, 2.0, NAN, NAN], [2.0, NAN, NAN]),
        ([None, NAN], []),
    ],
)
def test_top_decile_threshold_is_not_interpolated(spark, balances, top):
    top_df = top_plays(make_plays_with_values(spark, "balance", *balances))
    assert_rows_equal(
        top_df.select("balance", "threshold"), [(balance, top[0]) for balance in top]
    )


def test_top_plays_include_nan_from_file_with_only_low_balances(spark, tmp_path):
    balances_by_file = {"a": [1.0, NAN], "b": [5.0] * 20}
    for name, balances in balances_by_file.items():
        placeholder_columns = {
            "play_id": [0] * len(balances),
            "username": [""] * len(balances),
        }
        write_folder(
            tmp_path, {name: to_parquet_bytes(balance=balances, **placeholder_columns)}
        )
    assert top_plays(spark.read.parquet(str(tmp_path))).count() == 21


def test_rerun_after_partial_publish_overwrites_all_snapshots(
    spark, tmp_path, monkeypatch
):
    content = to_parquet_bytes(
        leverage=[5, None], aiRecommend_1=[True, True], balance=[NAN, 2.0]
    )
    landing_dir = write_folder(tmp_path / "landing", {"plays": content})
    results_dir = write_folder(
        tmp_path / "results", {f"{name}.json": b"old" for name in SNAPSHOTS}
    )
    original_move = Folder.move_over

    def move_then_fail(folder, *args):
        original_move(folder, *args)
        if folder.path == results_dir:
            raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "move_over", move_then_fail)
        publish_report(
            spark, landing_dir, results_dir, audit_folder=f"{tmp_path}/audit"
        )
    assert list(lines(tmp_path / "results").values()).count(["old"]) == 19

    publish_report(spark, landing_dir, results_dir, audit_folder=f"{tmp_path}/audit")
    published = lines(tmp_path / "results")
    assert len(published) == len(list((tmp_path / "results").iterdir())) == 20
    assert ["old"] not in published.values()
    assert published["coin_ratio.json"] == []
    assert published["page_time_avg.json"] == ["{}"]
    assert published["avg_balance.json"] == ['{"avg_balance":"NaN"}']
    assert published["ai_recommend_1_ratio.json"] == [
        '{"aiRecommend_1":true,"count":2,"ratio":100.0}'
    ]
    assert published["top_10_percent_leverage_ratio.json"] == [
        '{"count":1,"ratio":50.0}',
        '{"leverage":5,"count":1,"ratio":50.0}',
    ]


@pytest.mark.parametrize("name", ["ok/visible", "ok/.hidden-from-spark"])
def test_invalid_files_are_skipped_and_reported(spark, tmp_path, name):
    files = make_landing_files()
    files[name] = files.pop("ok/usual.parquet")
    landing_dir = write_folder(tmp_path / "landing", files)
    snapshots = [SNAPSHOTS["leverage_ratio"], SNAPSHOTS["page_time_avg"]]
    landing = publish_report(
        spark, landing_dir, f"{tmp_path}/results", snapshots, f"{tmp_path}/audit"
    )
    assert lines(tmp_path / "results") == {
        "leverage_ratio.json": [
            '{"count":4,"ratio":80.0}',
            '{"leverage":25,"count":1,"ratio":20.0}',
        ],
        "page_time_avg.json": ['{"avg_time_1":7.0}'],
    }
    expected_skipped = [(path,) for path in files if not path.startswith("ok/")]
    assert_rows_equal(landing.skipped.select("file_path"), expected_skipped)


@pytest.mark.parametrize("files", [{}, {"_SUCCESS": b""}, {"notes.txt": b"no plays"}])
def test_existing_snapshots_are_preserved_without_valid_input_files(
    spark, tmp_path, files
):
    results_dir = write_folder(tmp_path / "results", {"coin_ratio.json": b"old"})
    landing_dir = write_folder(tmp_path / "landing", files)
    audit_dir = f"{tmp_path}/audit"
    publish_report(spark, landing_dir, results_dir, audit_folder=audit_dir)
    assert_rows_equal(
        read_skipped_files(spark, audit_dir).select("file_path"), [*zip(files)]
    )
    assert read_folder_contents(tmp_path / "results") == {"coin_ratio.json": b"old"}
