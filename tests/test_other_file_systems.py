"""Test the jobs on a Hadoop file system whose URI scheme neither Python nor PyArrow supports."""

import pytest

from tests.comparing import assert_rows_equal, read_folder_contents
from tests.made_up import (
    START_MS,
    make_landing_files,
    message,
    to_parquet_bytes,
    payload,
    make_tick,
    append_parquet_file,
    write_folder,
)
from tickplay.jobs.report import publish_report
from tickplay.jobs.ticks import open_dead_letters, open_store
from tickplay.plans.report import SNAPSHOTS
from tickplay.sources.landing import load_landing_folder
from tickplay.sources.message_log import FolderLog
from tickplay.streaming.ticks import upsert_ticks


@pytest.fixture
def mounted(spark, tmp_path):
    """Mount tmp_path in a Hadoop ViewFs mount table and return its viewfs:// URI."""
    mount_table = f"mount{abs(hash(tmp_path))}"
    spark.conf.set(f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri())
    return f"viewfs://{mount_table}/data"


def test_report_skips_invalid_files_and_overwrites_snapshots(spark, tmp_path, mounted):
    write_folder(tmp_path / "landing", make_landing_files())
    write_folder(tmp_path / "results", {"avg_balance.json": b"old"})
    publish_report(
        spark, f"{mounted}/landing", f"{mounted}/results", [SNAPSHOTS["avg_balance"]]
    )
    assert (
        read_folder_contents(tmp_path / "results")["avg_balance.json"]
        == b'{"avg_balance":1.5}\n'
    )


def test_local_and_viewfs_paths_load_same_data(spark, tmp_path, mounted):
    files = make_landing_files() | {"_hidden/.too": to_parquet_bytes(leverage=[1])}
    local = load_landing_folder(spark, write_folder(tmp_path / "landing", files))
    remote = load_landing_folder(spark, f"{mounted}/landing")
    assert (remote.plays.count(), remote.skipped_files) == (6, 7)
    assert_rows_equal(remote.plays, local.plays)
    assert_rows_equal(remote.audit, local.audit)


def test_consumer_resumes_from_checkpoint(spark, tmp_path, mounted):
    paths = [f"{mounted}/{name}" for name in ("store", "quarantine", "progress")]
    for price in (1, 2):
        messages = [
            message(0, None),
            message(price, payload(make_tick("KRW-BTC", START_MS, price))),
        ]
        append_parquet_file(tmp_path / "log", "tick_messages", messages)
        upsert_ticks(spark, FolderLog(f"{mounted}/log"), *paths)
    assert_rows_equal(open_store(spark, paths[0]).read().select("trade_price"), [(2,)])
    assert open_dead_letters(spark, paths[1]).read().count() == 1
